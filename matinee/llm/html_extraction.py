"""Main-content extraction from web pages by DOM tree scoring.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors, decaying with
distance. A container's score is discounted by its link density and for every enclosing element that is suspected
boilerplate ("furniture"). The highest-scoring container outside the boilerplate is selected, along with any
siblings that belong to the same article.

If that yields at most an isolated line, a fallback pass takes the best container even inside boilerplate and
trusts its ancestors. This prevents a misleading wrapper name from discarding the whole article.
"""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame

from matinee.llm.characters import to_strings
from matinee.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, PARAGRAPH_TAGS, Element
from matinee.llm.page_furniture import (
    ARTICLE_WORDS,
    DECLARED,
    FULL_PARAGRAPH,
    ROOT_TAGS,
    Page,
    Paragraph,
    is_declared_or_named_article,
    is_declared_article,
    has_name_keyword,
)
from matinee.llm.workers import map_texts

POST_TAGS = ("article", "div")
PROSE_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure hgroup ol table ul".split()
)

# A paragraph scores one point at FULL_PARAGRAPH characters, plus up to three more for its length.
CHARS_PER_POINT, MAX_LENGTH_POINTS = 100, 3
# Fraction of a paragraph's points given to its container and each successive ancestor, excluding root elements.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multiplier for a container declared or named as the article. Applied again if it contains the title.
ARTICLE_FACTOR = 3
# Score multipliers inside suspected boilerplate that was cleared by its content, and inside actual boilerplate.
SUSPECT_FACTOR, FURNITURE_FACTOR = 0.5, 0.2
SIBLING_SCORE_RATIO = 0.2
MENU_LINK_DENSITY = 0.5
# Shorter text may be an isolated line rather than the article or part of it.
MIN_ARTICLE_CHARS = 120


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the :func:`main_text` of each row (``page_id``, ``url``, ``html``).

    ``text`` is empty if the page is null, empty or has no article. Duplicate rows are preserved. Pages are
    never truncated, extra columns are ignored, and empty input produces empty output.
    """

    def extract_batch(html_batch) -> list[list[str]]:
        return [[main_text(html) for html in to_strings(html_batch)]]

    return map_texts(
        pages_df, "html", extract_batch, "text string", keep=["page_id", "url"]
    )


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, with whitespace collapsed to single spaces.

    Character references are decoded. If containers tie on score, the first is selected.
    """
    scores = Scores(Page(html))
    article = scores.article()
    if _count_prose_paragraphs(article) <= 1 and not _has_heading(article[:-1]):
        article = (
            _extract_fallback_article(
                scores, sum(len(paragraph.text) for paragraph in article)
            )
            or article
        )
    return " ".join(paragraph.text for paragraph in article)


def _extract_fallback_article(
    first_pass: "Scores", n_found_chars: int
) -> list[Paragraph]:
    """Extract from the best container flagged as boilerplate by name alone, if the result looks like an article.

    The container must outscore the first pass unless that found very little text. If the page declares an article,
    only containers inside it whose names indicate article content are considered.
    """
    page = first_pass.page
    articles = {
        element for element in first_pass.candidates if element.tag == "article"
    }
    is_declared = page.inherited(
        first_pass.marks.get(element) == DECLARED for element in page.elements
    )
    candidates = [
        element
        for element in page.elements
        if first_pass.in_furniture[element.number] and not is_declared[element.number]
    ]
    if articles:
        in_article = page.inherited(element in articles for element in page.elements)
        candidates = [
            element
            for element in candidates
            if in_article[element.number] and has_name_keyword(element, ARTICLE_WORDS)
        ]
    best = max(candidates, key=first_pass.score, default=None)
    if (
        not best
        or n_found_chars >= MIN_ARTICLE_CHARS
        and first_pass.score(best) <= max(map(first_pass.score, first_pass.candidates))
    ):
        return []
    article = Scores(page, trusted=set(_iter_self_and_ancestors(best))).article()
    return (
        article
        if _count_prose_paragraphs(article)
        + (_has_heading(article) or is_declared_or_named_article(best))
        > 1
        else []
    )


class Scores:
    """Content statistics indexed by element number. Boilerplate does not propagate points or text counts upward."""

    def __init__(self, page: Page, trusted: Collection[Element] = ()):
        self.page = page
        self.marks = page.suspects(trusted)
        self.in_furniture = page.inherited(map(self.is_furniture, page.elements))
        self.candidates = [
            element
            for element in page.elements
            if not self.in_furniture[element.number]
        ]
        self.titled = {
            paragraph.block.parent
            for paragraph in page.paragraphs
            if paragraph.is_title
        }
        self.chars, self.link_chars, self.points = (
            [0] * len(page.elements) for _ in range(3)
        )
        for paragraph in page.paragraphs:
            self._count(paragraph)

        self.trust = [1.0]
        for element in page.elements[1:]:
            factor = (
                FURNITURE_FACTOR
                if self.is_furniture(element)
                else SUSPECT_FACTOR ** (element in self.marks)
            )
            self.trust.append(self.trust[element.parent.number] * factor)
        for element in reversed(page.elements[1:]):
            if not self.is_furniture(element):
                self.chars[element.parent.number] += self.chars[element.number]
                self.link_chars[element.parent.number] += self.link_chars[
                    element.number
                ]

    def _count(self, paragraph: Paragraph) -> None:
        block, text, link_chars = paragraph
        self.chars[block.number] += len(text)
        self.link_chars[block.number] += link_chars
        length_points = min(len(text) / FULL_PARAGRAPH, 1) + min(
            len(text) / CHARS_PER_POINT, MAX_LENGTH_POINTS
        )
        points = length_points + sum(map(text.count, ",，、،"))
        container = (
            block.parent
            if block.tag in PARAGRAPH_TAGS and not self.is_furniture(block)
            else block
        )
        for ancestor, weight in zip(
            _iter_self_and_ancestors(container), ANCESTOR_SCORE_WEIGHTS
        ):
            if ancestor is container or ancestor.tag not in ROOT_TAGS:
                self.points[ancestor.number] += points * weight
            if self.is_furniture(ancestor):
                break

    def is_furniture(self, element: Element) -> bool:
        """Return whether the element itself is flagged as boilerplate and has not been cleared."""
        return bool(self.marks.get(element))

    def score(self, element: Element) -> float:
        """Score how likely the element is to be the article's container."""
        points = self._prose_points(element) * self.trust[element.number]
        return points and points * ARTICLE_FACTOR ** (
            is_declared_or_named_article(element) + (element in self.titled)
        )

    def article(self) -> list[Paragraph]:
        """Return the paragraphs of the best container and related siblings, excluding nested boilerplate and menus."""
        roots = set(self._with_siblings(self._best_container()))
        is_included = []
        for element in self.page.elements:
            is_inside = bool(element.parent) and is_included[element.parent.number]
            is_included.append(
                element in roots
                or is_inside
                and not (self.is_furniture(element) or self._is_menu(element))
            )
        return [
            paragraph
            for paragraph in self.page.paragraphs
            if is_included[paragraph.block.number]
        ]

    def _link_density(self, element: Element) -> float:
        return self.link_chars[element.number] / max(self.chars[element.number], 1)

    def _prose_points(self, element: Element) -> float:
        return self.points[element.number] * (1 - self._link_density(element))

    def _is_menu(self, element: Element) -> bool:
        """Return whether a container or list is mostly links and is not just a self-linking title."""
        if (
            element.tag not in ("div", "ol", "section", "ul")
            or self._link_density(element) <= MENU_LINK_DENSITY
        ):
            return False
        return any(
            self.page.paragraphs[index].block.tag != "h1"
            for index in self.page.span(element)
        )

    def _is_scattered(self, element: Element) -> bool:
        """Return whether the text is spread over many children with none holding most, as in comments and teasers."""
        posts = [
            child for child in self.page.children[element] if child.tag in POST_TAGS
        ]
        sizes = [
            self.chars[post.number] for post in posts if not self.is_furniture(post)
        ]
        return len(sizes) > 2 and sum(sizes) > self.chars[element.number] / 2 > max(
            sizes
        )

    def _best_container(self) -> Element:
        """Return the highest-scoring container, expanded to its enclosing article or, failing that, its wrappers."""
        best = max(self.candidates, key=self.score)
        if article := next(
            (
                ancestor
                for ancestor in _iter_self_and_ancestors(best)
                if ancestor.tag == "article"
            ),
            None,
        ):
            return article
        while best.parent and not is_declared_article(best):
            is_fragment = best.tag in PROSE_TAGS or best.tag not in CONTAINER_TAGS
            if (
                not is_fragment
                and self.chars[best.parent.number] > self.chars[best.number]
            ):
                break
            best = best.parent
        return best

    def _with_siblings(self, best: Element) -> Iterator[Element]:
        """Yield ``best`` and the siblings that contain its title, score well, continue it or are plain prose.

        If ``best`` is a declared article, only its title and other declared articles are eligible.
        """
        yield best
        page = self.page
        top_score = max(
            map(self._prose_points, page.elements[best.number : best.last + 1])
        )
        for sibling in page.children[best.parent]:
            if (
                self.is_furniture(sibling)
                or self._link_density(sibling) > MENU_LINK_DENSITY
            ):
                continue
            has_title = (
                page.titles[page.span(sibling)] and not page.titles[page.span(best)]
            )
            is_noise = (
                sibling in self.marks
                or self.chars[sibling.number] < MIN_ARTICLE_CHARS
                and not page.own_prose[sibling]
            )
            scores_well = (
                self._prose_points(sibling) >= SIBLING_SCORE_RATIO * top_score
                and not is_noise
            )
            tag_and_class = (sibling.tag, sibling.attributes.get("class"))
            is_continuation = tag_and_class == (
                best.tag,
                best.attributes.get("class"),
            ) and (tag_and_class[1] or best.tag == "section")
            if is_declared_article(best):
                should_include = is_declared_article(sibling) and scores_well
            else:
                should_include = (
                    is_continuation
                    or sibling.tag in PROSE_TAGS
                    or scores_well
                    and not self._is_scattered(sibling)
                )
            if should_include or has_title and sibling.number < best.number:
                yield sibling


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _count_prose_paragraphs(paragraphs: list[Paragraph]) -> int:
    return sum(paragraph.is_prose for paragraph in paragraphs)


def _has_heading(paragraphs: list[Paragraph]) -> bool:
    return any(paragraph.block.tag in HEADING_TAGS for paragraph in paragraphs)
