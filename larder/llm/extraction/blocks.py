"""Parse HTML into leaf text blocks, tolerating malformed markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Matches a comment, a raw-text element, a tag, or a declaration.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE,
)

# Matches numeric character references that could exceed Python's integer conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Elements that do not end a block of text.
_INLINE_TAGS = frozenset(
    """abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
# Void elements and document-level wrappers.
_PATH_EXCLUDED_TAGS = frozenset(
    "area base body col embed head hr html link meta param track".split()
)
# Elements whose text is not rendered as prose.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Any block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}


class Element(NamedTuple):
    """A block-level element. ``parent`` is the index of an earlier element; 0 is the root."""

    parent: int
    tag: str
    attributes: str


class Block(NamedTuple):
    """A text block with its link text length and the DOM steps up and down from the previous block."""

    text: str
    element: int
    linked: int
    steps_up: int
    steps_down: int


class Page:
    """A parsed HTML page, with ``elements`` and ``blocks`` in document order.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` becomes a space,
    and two in a row end a block. Time and memory are linear in page size at any nesting depth.
    """

    def __init__(self, html: str):
        self.elements = [Element(0, "", "")]
        self.blocks: list[Block] = []
        self._path = [0]
        self._open: Counter[str] = Counter()
        self._silenced = 0
        self._in_link = self._after_break = False
        self._parts: list[str] = []
        self._linked = 0
        self._last_depth = self._least_depth = 1

        html = _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
        tokens = iter(_MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}")))
        self._add_text(next(tokens))
        for _, slash, tag, attributes, text in zip(*[tokens] * 5):
            if tag and (tag := tag.lower()) not in _INLINE_TAGS:
                self._add_tag(tag, bool(slash), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self._silenced:
            return
        self._parts.append(text := unescape(text))
        self._after_break = self._after_break and text.isspace()
        if self._in_link:
            self._linked += len(text.strip())

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        elif is_end_tag:
            if tag not in _NON_TEXT_TAGS and not (
                self._silenced and self._is_within_silence(tag)
            ):
                self._end_block()
            while self._open[tag] and self._close() != tag:
                continue
        else:
            if tag not in _NON_TEXT_TAGS and not self._silenced:
                self._end_block()
                while self.elements[self._path[-1]].tag in _IMPLIED_END_TAGS.get(
                    tag, ("p",)
                ):
                    self._close()
            if tag not in _PATH_EXCLUDED_TAGS and not attributes.endswith("/"):
                self.elements.append(Element(self._path[-1], tag, attributes))
                self._path.append(len(self.elements) - 1)
                self._open[tag] += 1
                self._silenced += tag in _NON_TEXT_TAGS

    def _is_within_silence(self, end_tag: str) -> bool:
        return not self._open[end_tag] or self.elements[self._path[-1]].tag == end_tag

    def _close(self) -> str:
        tag = self.elements[self._path.pop()].tag
        self._open[tag] -= 1
        self._silenced -= tag in _NON_TEXT_TAGS
        self._least_depth = min(self._least_depth, len(self._path))
        return tag

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            depth = len(self._path)
            steps = self._last_depth - self._least_depth, depth - self._least_depth
            self.blocks.append(
                Block(text, self._path[-1], min(self._linked, len(text)), *steps)
            )
            self._last_depth = self._least_depth = depth
        self._parts, self._linked = [], 0
