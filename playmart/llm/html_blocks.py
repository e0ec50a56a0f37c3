"""Parse real-world HTML into text blocks, each linked to its element in the DOM tree.

The parser is iterative, runs in linear time and tolerates malformed input: tags may be unclosed,
misnested or truncated.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = HEADINGS | {"p"}
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Start tag -> (tags it implicitly closes, scope tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
           | !-- (?:-?> | .*?(?:--!?>|\Z))
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*+[0-9]{8,};?|&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. ``box`` is its nearest block-level ancestor, or itself if it is block-level."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None = None
    depth: int = 0
    box: Element | None = None
    is_unseen: bool = False
    is_link: bool = False


@dataclass(slots=True)
class Block:
    """Visible text between two block-level tags, with the innermost element containing it all."""

    text: str
    element: Element
    link_density: float


@dataclass(slots=True)
class Page:
    """A parsed page. Elements and blocks are in document order; the first element is the root."""

    title: str | None = None
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse an HTML page, decoding entities and collapsing and trimming whitespace in its text."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        if raw_text := html[position : match.start()]:
            builder.add_text(raw_text)
        position = match.end()
        closing_slash, tag, raw_attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.close(tag)
        elif tag not in _RAW_TEXT_ENDS:
            builder.open(tag, raw_attributes)
        elif not raw_attributes.endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
            if tag == "title" and builder.page.title is None:
                builder.page.title = _collapse_whitespace(
                    _decode_entities(html[match.end() : position])
                )
    builder.add_text(html[position:])
    builder.end_block()
    return builder.page


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _collapse_whitespace(text: str) -> str:
    # The ASCII space is the only whitespace character that isprintable() accepts.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Return attribute values by lowercase name, keeping the first of any duplicates."""
    matches = _ATTRIBUTE.findall(raw_attributes)[::-1]
    return {
        name.lower(): _decode_entities(double or single or unquoted)
        for name, double, single, unquoted in matches
    }


class _TreeBuilder:
    """Builds a page by tracking the stack of open elements and buffering the current block."""

    def __init__(self):
        root = Element("", {})
        root.box = root
        self.page = Page(elements=[root])
        self._stack = [root]
        self._open = defaultdict(list)
        self._texts, self._holder = [], None
        self._characters = self._linked = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        current = self._stack[-1]
        if current.is_unseen:
            return
        self._texts.append(text := _decode_entities(raw_text))
        if n_chars := len(text.strip()):
            self._characters += n_chars
            self._linked += n_chars * current.is_link
            self._after_break = False
            ancestor = self._holder or current
            while (
                ancestor.depth > current.depth
                or self._stack[ancestor.depth] is not ancestor
            ):
                ancestor = ancestor.parent
            self._holder = ancestor

    def end_block(self) -> None:
        if self._characters:
            text = _collapse_whitespace("".join(self._texts))
            self.page.blocks.append(
                Block(text, self._holder, self._linked / self._characters)
            )
            self._texts, self._holder = [], None
            self._characters = self._linked = 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            return self._break_line()
        is_block = tag in _BLOCK_TAGS
        if is_block and (
            tag in _IMPLIED_END_TAGS or self._stack[-1].box.tag in _TEXT_BLOCK_TAGS
        ):
            self._end_implied(tag)
        parent = self._stack[-1]
        is_void = tag in _VOID_TAGS
        is_hidden = parent.is_unseen or tag in _IGNORED_TAGS
        element = Element(
            tag, {}, parent, parent.depth + 1, parent.box, is_hidden, parent.is_link
        )
        self.page.elements.append(element)
        if raw_attributes:
            element.attributes = _parse_attributes(raw_attributes)
            element.is_link |= tag == "a" and "href" in element.attributes
            element.is_unseen |= _is_hidden(element.attributes)
            is_void |= raw_attributes == "/" or raw_attributes.endswith(
                ('"/', "'/", " /")
            )
        if is_block:
            element.box = element
            if not element.is_unseen:
                self.end_block()
        if not is_void:
            self._stack.append(element)
            self._open[tag].append(element)

    def close(self, tag: str) -> None:
        current = self._stack[-1]
        if tag in HEADINGS and current.box.tag in HEADINGS:
            tag = current.box.tag
        if not self._open[tag]:
            if tag == "p" and not current.is_unseen:
                self.end_block()
            return
        element = self._open[tag][-1]
        # A misnested inline tag, as in <b><p></b>, must not close the block it overlaps.
        if (
            tag in _BLOCK_TAGS
            or element.box is current.box
            or element.is_unseen
            or element.is_link
        ):
            self._pop_to(element.depth)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as a space and two consecutive ones as a paragraph break."""
        if self._after_break:
            self.end_block()
        self.add_text(" ")
        self._after_break = not self._stack[-1].is_unseen

    def _end_implied(self, tag: str) -> None:
        current = self._stack[-1]
        closes_block = current.box.tag == "p" or (
            current.box.tag in HEADINGS and tag in _TEXT_BLOCK_TAGS
        )
        if closes_block and current.is_unseen == current.box.is_unseen:
            self._pop_to(current.box.depth)
        end_tags, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        for end_tag in end_tags:
            if self._open[end_tag] and self._open[end_tag][-1].depth > self._deepest(
                scope_tags
            ):
                self._pop_to(self._open[end_tag][-1].depth)

    def _deepest(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._open[tag][-1].depth for tag in tags if self._open[tag]), default=0
        )

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._open[element.tag].pop()
            if element.box is element and not element.is_unseen:
                self.end_block()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and _HIDDEN_STYLE.search(attributes["style"]) is not None
        )
    )
