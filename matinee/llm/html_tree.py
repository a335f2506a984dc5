"""Parse HTML into a flattened element tree and its text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by layout role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary th".split()
)
CONTAINER_TAGS = frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form head header hgroup html "
    "main menu nav ol section table tbody td tfoot thead tr ul".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | {"hr"}
HEAD_CONTENT_TAGS = frozenset(
    "base link meta noscript script style template title".split()
)
# Maps a start tag to the open blocks that it implicitly closes, repeating while the innermost block matches.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS)

# Markup that browsers accept but Python's parser rejects: marked sections and overlong numeric character references.
MARKED_SECTION_PATTERN = re.compile(r"<!\[")
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# An unterminated tag or comment consumes the rest of the page, matching browser behavior.
UNFINISHED_TAG_PATTERN = re.compile(r"<[a-zA-Z/!?]")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. Its descendants are numbered from ``number + 1`` to ``last``, inclusive."""

    number: int
    tag: str
    attributes: dict
    parent: "Element | None" = field(repr=False)
    last: int = 0


class TextNode(NamedTuple):
    """Decoded text, its innermost enclosing element, and whether it is inside a link."""

    text: str
    element: Element
    in_link: bool


class Run(NamedTuple):
    """The text between two block boundaries, and its innermost enclosing block."""

    block: Element
    pieces: list[TextNode]


def parse(html: str) -> tuple[list[Element], list[Run]]:
    """Parse ``html`` into elements and text runs, both in document order. The first element is a synthetic root."""
    builder = _TreeBuilder()
    builder.feed(
        LONG_CHAR_REF_PATTERN.sub(r"&#\1", MARKED_SECTION_PATTERN.sub("<! [", html))
    )
    if not UNFINISHED_TAG_PATTERN.match(builder.rawdata):
        builder.close()
    for element in reversed(builder.elements[1:]):
        element.parent.last = max(element.parent.last, element.last)
    return builder.elements, builder.runs


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element(0, "", {}, None)
        self.elements, self.runs = [root], []
        self._open = [root]
        self._open_blocks = [root]
        self._n_open = Counter()
        self._in_run = False

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if (
            self._open[-1].tag == "head"
            and tag not in HEAD_CONTENT_TAGS
            or tag == "body"
        ):
            self.handle_endtag("head")
        if tag in BLOCK_TAGS:
            self._in_run = False
            while (
                innermost_tag := self._open_blocks[-1].tag
            ) == "p" or innermost_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(innermost_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            element = Element(
                len(self.elements),
                tag,
                dict(attributes),
                self._open[-1],
                len(self.elements),
            )
            self.elements.append(element)
            self._open.append(element)
            self._n_open[tag] += 1
            if tag in BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p"):
            self.handle_data(" ")
        while self._n_open[tag]:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self._in_run = False
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._in_run:
            if data.isspace():
                return
            if self._open[-1].tag == "head":
                self.handle_endtag("head")
            self.runs.append(Run(self._open_blocks[-1], []))
            self._in_run = True
        self.runs[-1].pieces.append(
            TextNode(data, self._open[-1], self._n_open["a"] > 0)
        )
