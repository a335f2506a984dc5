"""Paragraph extraction and boilerplate detection (menus, adverts, comments and so on) for HTML pages.

Markup only identifies boilerplate candidates. Wrappers can be named after content next to the article, and
sections after their topic, so an element's content can override its markup. Reader comments often have no
identifying class or id, so they are detected by structure.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

from matinee.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Run,
    parse,
)

# Tags whose content is never extracted, and tags whose content is extracted regardless of class or id.
NON_TEXT_TAGS = frozenset(
    "audio button canvas head iframe noscript object script select style svg template textarea title video".split()
)
LITERAL_TAGS = HEADING_TAGS | {"code", "pre"}
ROOT_TAGS = ("", "html", "body")

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
ROLE_WORDS = frozenset(
    "ad ads advert advertisement adverts aside breadcrumb breadcrumbs comment comments cookie disclaimer disqus footer "
    "gdpr header login masthead modal nav navbar newsletter pager pagination popup promo related replies reply respond "
    "sidebar signup sponsored subscribe toolbar topbar widget".split()
)
# Boilerplate keywords that could also be the topic of an article section.
TOPIC_WORDS = frozenset(
    "advertising banner consent cookies copyright menu navigation notice responses share sharing side social "
    "sponsor".split()
)
BOILERPLATE_WORDS = ROLE_WORDS | TOPIC_WORDS
# Keywords for a single story, and a superset that also covers the main content area.
STORY_WORDS = frozenset("article entry post story".split())
ARTICLE_WORDS = STORY_WORDS | {"content", "main"}
# Keywords that only describe a position or container.
LAYOUT_WORDS = ARTICLE_WORDS | frozenset(
    "area bar block body bottom box column container inner item left list outer page panel right section site slot "
    "text thread top wrap wrapper".split()
)
# Prefixes of modifier classes such as "has-sidebar" and "tag-cookies", which do not identify the element's role.
MODIFIER_WORDS = frozenset("category has no tag with without".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ )?(reader )?(comments|replies)( \(\d+\))?:?", re.IGNORECASE
)

# Boilerplate confidence levels: no match, partial class/id match, full class/id match, and tag or role match.
UNMARKED, HINTED, NAMED, DECLARED = range(4)
FULL_PARAGRAPH, LONGEST_BYLINE = 25, 60
SENTENCE_TERMINATORS = tuple(".!?。")
SECTION_HEADING_TAGS = ("h1", "h2", "h3")


class Paragraph(NamedTuple):
    """A block of visible text and its number of link characters."""

    block: Element
    text: str
    link_chars: int

    @property
    def is_prose(self) -> bool:
        """Whether this is body text: not a heading, and at least ``FULL_PARAGRAPH`` characters excluding links."""
        return (
            self.block.tag not in HEADING_TAGS
            and len(self.text) - self.link_chars >= FULL_PARAGRAPH
        )

    @property
    def is_title(self) -> bool:
        """Whether this is an ``h1`` without links. A linked ``h1`` is usually the site name."""
        return self.block.tag == "h1" and not self.link_chars

    @property
    def is_byline(self) -> bool:
        """Whether this could be an author name or date: short, and neither a sentence nor a section heading."""
        is_short = len(self.text) <= LONGEST_BYLINE and not self.text.endswith(
            SENTENCE_TERMINATORS
        )
        return is_short and self.block.tag not in (
            *SECTION_HEADING_TAGS,
            "figcaption",
            "pre",
            "td",
            "th",
        )


class PrefixSums:
    """Prefix sums for constant-time range sum queries."""

    def __init__(self, values: Iterable[int]):
        self._totals = [0, *accumulate(values)]

    def __getitem__(self, indices: range) -> int:
        return (
            self._totals[indices.stop] - self._totals[indices.start] if indices else 0
        )


class Page:
    """A parsed HTML page with its ``elements`` and ``paragraphs``.

    ``children`` maps each element to its children that contain text, and ``own_prose`` counts how many of
    those are prose paragraphs.
    """

    def __init__(self, html: str):
        self.elements, runs = parse(html)
        self._is_literal = self.inherited(
            element.tag in LITERAL_TAGS for element in self.elements
        )
        self.paragraphs = list(self._read(runs))
        self.titles = PrefixSums(paragraph.is_title for paragraph in self.paragraphs)
        self.sections = PrefixSums(
            paragraph.block.tag in SECTION_HEADING_TAGS for paragraph in self.paragraphs
        )
        prose_blocks = (
            para.block
            for para in self.paragraphs
            if para.is_prose and not para.is_byline
        )
        self.own_prose = Counter(
            block.parent for block in prose_blocks if block.tag == "p"
        )

        self._starts, self._ends = [len(self.paragraphs)] * len(self.elements), [
            0
        ] * len(self.elements)
        for index, (block, _, _) in enumerate(self.paragraphs):
            self._starts[block.number], self._ends[block.number] = (
                min(self._starts[block.number], index),
                index + 1,
            )
        for element in reversed(self.elements[1:]):
            for bounds, combine in ((self._starts, min), (self._ends, max)):
                bounds[element.parent.number] = combine(
                    bounds[element.parent.number], bounds[element.number]
                )
        self.children: dict[Element, list[Element]] = defaultdict(list)
        for element in filter(self.span, self.elements[1:]):
            self.children[element.parent].append(element)

    def span(self, element: Element) -> range:
        """Return the index range of the paragraphs inside an element."""
        return range(self._starts[element.number], self._ends[element.number])

    def inherited(self, flags: Iterable[bool]) -> list[bool]:
        """Return whether the flag is set on each element or any of its ancestors."""
        result = []
        for element, flag in zip(self.elements, flags):
            result.append(
                flag or bool(element.parent) and result[element.parent.number]
            )
        return result

    def _read(self, runs: list[Run]) -> Iterator[Paragraph]:
        """Yield paragraphs, excluding inline boilerplate and non-text elements such as scripts."""
        excluded = self.inherited(
            element.tag in NON_TEXT_TAGS for element in self.elements
        )
        for element in self.elements[1:]:
            if element.tag not in BLOCK_TAGS:
                excluded[element.number] |= (
                    excluded[element.parent.number] or self._mark(element) >= NAMED
                )
        for block, fragments in runs:
            visible = [
                fragment
                for fragment in fragments
                if not excluded[fragment.element.number]
            ]
            if text := " ".join("".join(fragment.text for fragment in visible).split()):
                link_text = "".join(
                    fragment.text for fragment in visible if fragment.in_link
                )
                yield Paragraph(block, text, len(" ".join(link_text.split())))

    def _mark(self, element: Element, harmless: Collection[str] = ()) -> int:
        get_attr = element.attributes.get
        if (
            element.tag in BOILERPLATE_TAGS
            and element.tag not in harmless
            or get_attr("role") in BOILERPLATE_ROLES
        ):
            return DECLARED
        if element.tag in ROOT_TAGS:
            return UNMARKED
        if element.tag == "form" or element.attributes and _is_hidden(element):
            return NAMED
        names = [] if self._is_literal[element.number] else _tokenize_names(element)
        other_words = [
            words - BOILERPLATE_WORDS
            for words in names
            if words.difference(harmless) & BOILERPLATE_WORDS
        ]
        return max(
            (NAMED if words <= LAYOUT_WORDS else HINTED for words in other_words),
            default=UNMARKED,
        )

    def suspects(self, trusted: Collection[Element] = ()) -> dict[Element, int]:
        """Return the confidence level of each boilerplate candidate that is not in ``trusted``.

        Candidates whose content overrides their markup are mapped to ``UNMARKED``.
        """
        levels = {
            element: level
            for element, level in self._marked()
            if element not in trusted
        }
        in_boilerplate = self.inherited(
            bool(levels.get(element)) for element in self.elements
        )
        comments = _CommentThreadDetector(self, in_boilerplate).comments()
        return levels | {
            element: NAMED for element in comments if element not in trusted
        }

    def _marked(self) -> Iterator[tuple[Element, int]]:
        """Yield each boilerplate candidate with its confidence level.

        The level is reset to ``UNMARKED`` if the element wraps the article, is the article body, or is a section
        named after its topic. A story's own header is not treated as a candidate.
        """
        prose_chars = PrefixSums(
            len(paragraph.text) * paragraph.is_prose for paragraph in self.paragraphs
        )
        link_chars = PrefixSums(paragraph.link_chars for paragraph in self.paragraphs)
        main_counts = PrefixSums(
            is_declared_article(element) and element.tag != "article"
            for element in self.elements
        )
        form_counts = PrefixSums(element.tag == "form" for element in self.elements)
        in_story = self.inherited(
            is_declared_article(element) or has_name_keyword(element, STORY_WORDS)
            for element in self.elements
        )

        for element in filter(self.span, self.elements[1:]):
            has_prose_sibling = (
                self.own_prose[element.parent] > 0
                and element.parent.tag not in ROOT_TAGS
            )
            is_story_part = (
                in_story[element.number]
                or has_prose_sibling
                or any(name & STORY_WORDS for name in _tokenize_names(element))
            )
            if level := self._mark(
                element, harmless=["header"] if is_story_part else []
            ):
                span = self.span(element)
                subtree = range(element.number, element.last + 1)
                has_most_prose = (
                    2 * prose_chars[span] > prose_chars[self.span(self.elements[0])]
                )
                wraps_article = level < DECLARED and (
                    main_counts[subtree] or self.titles[span] and has_most_prose
                )
                is_story_body = (
                    has_most_prose
                    and in_story[element.number]
                    and not has_prose_sibling
                )
                is_body = level == HINTED and (
                    is_story_body
                    or prose_chars[span]
                    and is_declared_or_named_article(element)
                )
                is_text = (
                    level < DECLARED
                    and link_chars[span] <= prose_chars[span]
                    and not form_counts[subtree]
                )
                is_section = is_text and self._names_a_topic(element, level)
                yield element, (
                    UNMARKED if wraps_article or is_body or is_section else level
                )

    def _names_a_topic(self, element: Element, level: int) -> bool:
        """Return whether the element's class or id describes its topic rather than its role.

        Ids and section class names describe the topic, while other class names describe the role.
        """
        if _is_hidden(element) or any(
            name & ROLE_WORDS for name in _tokenize_names(element)
        ):
            return False
        matched_by_id = not any(
            name & TOPIC_WORDS for name in _tokenize_names(element, ["class"])
        )
        is_section = element.tag == "section" or self.sections[self.span(element)] > 0
        return (
            matched_by_id or is_section
            if level == HINTED
            else matched_by_id and element.tag == "section"
        )


class _CommentThreadDetector:
    """Detects reader comments by structure: posts that follow a story's prose, with no more story after them."""

    def __init__(self, page: Page, in_boilerplate: list[bool]):
        self.page = page
        self.span = page.span
        self.in_furniture = in_boilerplate
        self.prose = PrefixSums(
            para.is_prose and not in_boilerplate[para.block.number]
            for para in page.paragraphs
        )
        self.in_article = page.inherited(
            element.tag == "article" for element in page.elements
        )

    def comments(self) -> Iterator[Element]:
        """Yield the comment posts, or their outermost ancestor that contains no other prose."""
        story_starts = {None: 0}
        for parent in filter(self.span, self.page.elements):
            is_story = self.page.titles[
                self.span(parent)
            ] or is_declared_or_named_article(parent)
            story_starts[parent] = (
                self.span(parent).start if is_story else story_starts[parent.parent]
            )
            thread = self._posts(parent)
            if (
                thread
                and self.prose[range(story_starts[parent], self.span(thread[0]).start)]
            ):
                while self._hold_all_prose(thread, self.span(thread[0].parent)):
                    thread = [thread[0].parent]
                if not self._story_goes_on(thread[-1]):
                    yield from thread

    def _posts(self, parent: Element) -> list[Element]:
        """Return children that look like posts: those under a comments heading, nested articles or bylined containers.

        Containers without bylines only count outside an article, directly after a story whose paragraphs are not
        individually wrapped in containers.
        """
        children = [
            child
            for child in self.page.children[parent]
            if not self.in_furniture[child.number]
        ]
        span = self.span(parent)
        in_article = self.in_article[parent.number]
        if len(children) > 1 and COMMENTS_HEADING_PATTERN.fullmatch(
            self.page.paragraphs[span.start].text
        ):
            return children
        if in_article and (
            nested_articles := [child for child in children if child.tag == "article"]
        ):
            return nested_articles

        tags = ("div",) if in_article else ("article", "div", "li")
        containers = [
            child
            for child in children
            if child.tag in tags and not self.page.sections[self.span(child)]
        ]
        with_byline = list(filter(self._is_signed, containers))
        if len(with_byline) > 1 and self._hold_all_prose(
            with_byline, range(self.span(with_byline[0]).start, span.stop)
        ):
            return with_byline
        posts = [
            container
            for container in containers
            if container.tag != "li" and not in_article
        ]
        return (
            posts
            if len(posts) > 2
            and self._hold_all_prose(posts, span)
            and self._follows_story(parent)
            else []
        )

    def _follows_story(self, element: Element) -> bool:
        story = self.page.paragraphs[self.span(element).start - 1].block.parent
        return self.page.own_prose[story] > 1 and (
            story is element.parent or self.page.titles[self.span(story)] > 0
        )

    def _is_signed(self, container: Element) -> bool:
        span = self.span(container)
        return len(span) > 1 and any(
            self.page.paragraphs[index].is_byline for index in (span[0], span[-1])
        )

    def _hold_all_prose(self, posts: list[Element], span: range) -> bool:
        return self.prose[span] == sum(self.prose[self.span(post)] for post in posts)

    def _story_goes_on(self, thread: Element) -> bool:
        remaining = range(self.span(thread).stop, self.span(thread.parent).stop)
        next_block = (
            self.page.paragraphs[remaining.start].block
            if self.prose[remaining]
            else None
        )
        return (
            bool(next_block)
            and next_block.tag in PARAGRAPH_TAGS
            and next_block.parent is thread.parent
        )


def is_declared_article(element: Element) -> bool:
    """Return whether the element's tag, ``role`` or ``itemprop`` identifies it as the article."""
    get_attr = element.attributes.get
    return (
        element.tag in ("article", "main")
        or get_attr("role") == "main"
        or get_attr("itemprop") == "articleBody"
    )


def is_declared_or_named_article(element: Element) -> bool:
    """Return whether the element's semantic markup, class or id identifies it as the article."""
    return is_declared_article(element) or has_name_keyword(element, ARTICLE_WORDS)


def has_name_keyword(element: Element, keywords: frozenset[str]) -> bool:
    """Return whether a non-root element has a class or id with one of ``keywords`` and no boilerplate keyword."""
    names = [] if element.tag in ROOT_TAGS else _tokenize_names(element)
    return any(name & keywords and not name & BOILERPLATE_WORDS for name in names)


def _tokenize_names(
    element: Element, attributes: Iterable[str] = ("class", "id")
) -> list[set[str]]:
    """Split each class name and id into a set of lowercase words, skipping modifier names."""
    if not element.attributes:
        return []
    names = " ".join(
        element.attributes.get(attribute) or "" for attribute in attributes
    ).split()
    tokenized = (
        [word.lower() for word in NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return [
        set(words) for words in tokenized if words and words[0] not in MODIFIER_WORDS
    ]


def _is_hidden(element: Element) -> bool:
    get_attr = element.attributes.get
    style_match = HIDDEN_STYLE_PATTERN.search(get_attr("style") or "")
    return (
        "hidden" in element.attributes
        or get_attr("aria-hidden") == "true"
        or bool(style_match)
    )
