"""Lenient parsing of real-world HTML into elements and text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit a text block.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


@dataclass(slots=True)
class Element:
    """A parsed HTML element.

    ``parent`` and ``block`` are indices into ``Outline.elements``. ``block`` refers to the nearest
    block-level ancestor, or to the element itself if it is block-level.
    """

    tag: str
    attributes: dict[str, str | None]
    parent: int
    block: int
    in_link: bool


@dataclass(frozen=True)
class Outline:
    """The elements and text blocks of a page.

    Elements are in document order after a synthetic root. Blocks hold (element index, text) pairs.
    """

    elements: list[Element]
    blocks: list[list[tuple[int, str]]]


def parse_outline(html: str) -> Outline:
    """Parse HTML, closing open elements as a browser would and ignoring unmatched end tags.

    A single ``<br>`` is treated as whitespace; consecutive ones end the current block.
    """
    parser = _OutlineParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.outline


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.outline = Outline([Element("", {}, -1, 0, False)], [[]])
        self._open = [0]
        self._open_by_tag = defaultdict(list)
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_implied(tag)
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        elements = self.outline.elements
        attributes = dict(attrs)
        index = len(elements)
        parent = elements[self._open[-1]]
        block_index = index if tag in _BLOCK_TAGS else parent.block
        in_link = parent.in_link or tag == "a" and "href" in attributes
        elements.append(Element(tag, attributes, self._open[-1], block_index, in_link))
        self._open.append(index)
        self._open_by_tag[tag].append(index)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("body", "html"):
            self._end(self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,)))
        if tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        self.outline.blocks[-1].append((self._open[-1], data))
        self._after_break &= data.isspace()

    def close(self) -> None:
        """Drop an unterminated tag or comment, as browsers do, instead of parsing it as text."""
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class rejects unknown types."""
        return self.parse_bogus_comment(i, report)

    def _end_implied(self, tag: str) -> None:
        if tag not in _HEAD_TAGS and self._open_by_tag["head"]:
            self._end(self._innermost(("head",)))
        if tag in _BLOCK_TAGS:
            self._end(self._innermost(("p",)))
            if self.outline.elements[self._open[-1]].tag in HEADING_TAGS:
                self._end(self._open[-1])
        if tag in _IMPLIED_END_TAGS:
            target_index, scope_index = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if target_index > scope_index:
                self._end(target_index)

    def _innermost(self, tags: frozenset[str] | tuple[str, ...]) -> int:
        return max(
            [0, *(indices[-1] for tag in tags if (indices := self._open_by_tag[tag]))]
        )

    def _end(self, index: int) -> None:
        """Close the open element at ``index`` and its descendants. The root is never closed."""
        while index and self._open[-1] >= index:
            tag = self.outline.elements[self._open.pop()].tag
            self._open_by_tag[tag].pop()
            if tag in _BLOCK_TAGS:
                self._end_block()

    def _end_block(self) -> None:
        if self.outline.blocks[-1]:
            self.outline.blocks.append([])
