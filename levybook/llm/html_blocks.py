"""Parse the visible text of a web page into blocks, each linked to its enclosing elements.

Real-world HTML is often malformed, so the parser reads tags in one pass and closes elements roughly as browsers do.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

# HTML tags, grouped by how they affect text extraction.
SECTION_TAGS = frozenset(
    "article aside body center details dialog div footer form header main menu nav section".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
_FLOW_TAGS = frozenset(
    "address blockquote dd dl dt fieldset figcaption figure hgroup legend li ol p pre summary ul".split()
)
_BLOCK_TAGS = SECTION_TAGS | HEADING_TAGS | _TABLE_TAGS | _FLOW_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed head hr html img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object option select svg template video".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"tr", "td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"},
}

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s>/])(?:[^<>]*+(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Used to truncate long numeric character references: int() rejects strings with thousands of digits,
# and eight significant digits already exceed the maximum code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``path`` is the id of the sequence of tags and classes from the root to the element.

    ``section`` is the nearest enclosing section, table cell or root, which may be the element itself.
    """

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    path: int
    section: "Element" = field(init=False)

    def __post_init__(self) -> None:
        self.section = (
            self.parent.section
            if self.parent and self.tag != "td" and self.tag not in SECTION_TAGS
            else self
        )

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(eq=False, slots=True)
class TextBlock:
    """A run of text between block boundaries. ``unlinked`` is the number of characters outside links."""

    text: str
    unlinked: int
    element: Element


def parse_html(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the block-level elements and text blocks of a page in document order. A ``<br>`` ends a block."""
    builder, position = _PageBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        builder.add_text(html[position : match.start()])
        position = match.end()
        if match["end"]:
            builder.end(match["tag"].lower())
        elif match["tag"]:
            builder.start(match["tag"].lower(), match["attributes"])
    builder.add_text(html[position:])
    builder.end_block()
    return builder.elements, builder.blocks


class _PageBuilder:
    def __init__(self) -> None:
        self._current = Element("", {}, None, 0)
        self.elements, self.blocks = [self._current], []
        self._open: list[tuple[str, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._paths: dict[tuple[int, str, str], int] = {}
        self._pieces: list[str] = []
        self._hidden = 0
        self._linked = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if text and not self._hidden:
            self._pieces.append(unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)))
            if self._in_link:
                self._linked += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(text, max(len(text) - self._linked, 0), self._current)
                )
            self._pieces, self._linked = [], 0

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and raw_attributes.endswith("/")
        ):
            return
        attributes = (
            {
                name.lower(): "".join(values)
                for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            if raw_attributes
            else {}
        )
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        self._open.append((tag, is_hidden))
        self._open_tags[tag] += 1
        self._hidden += is_hidden

    def _start_block(self, tag: str, attributes: dict[str, str]) -> None:
        self.end_block()
        while (
            self._current.tag == "p"
            or self._current.tag in HEADING_TAGS
            or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.end(self._current.tag)
        # Distinguish sections by their first CSS class, ignoring any numeric suffix.
        css_class = (
            (attributes.get("class", "").split() or [""])[0].rstrip("0123456789")
            if tag in SECTION_TAGS
            else ""
        )
        path = self._paths.setdefault(
            (self._current.path, tag, css_class), len(self._paths) + 1
        )
        self._current = Element(tag, attributes, self._current, path)
        self.elements.append(self._current)

    def end(self, tag: str) -> None:
        if tag in ("p", "br"):
            self.end_block()
        self._in_link &= tag != "a"
        # An inline end tag never closes a block-level element.
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or self._open[-1][0] not in _BLOCK_TAGS
        ):
            closed_tag, is_hidden = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._hidden -= is_hidden
            self._in_link &= closed_tag != "a"
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
                self._current = self._current.parent
            if closed_tag == tag:
                break
