"""Parse HTML into lines of text, one per block, each with context flags derived from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Bit flags for the elements enclosing a line, in any combination. FURNITURE marks boilerplate.
FURNITURE, MAIN, ARTICLE, PROSE = 1, 2, 4, 8

# HTML tags grouped by their role in a page.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote caption figcaption".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select svg".split()
)
_CONTAINER_TAGS = frozenset(
    "html body main article section div ul ol dl table tr figure details address hr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS | _CONTAINER_TAGS | (_BOILERPLATE_TAGS - {"button", "select", "svg"})
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z0-9])(?<!has-)(?<!with-)(?<!no-)"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer|menu"
    r"|nav|navbar|navigation|newsletter|notice|promo|related|share|sidebar|sponsored|subscribe)(?![a-z])"
)
_NAMING_ATTRIBUTE = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""")
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|title|template|noscript|iframe|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.IGNORECASE | re.DOTALL,
)


def extract_page_lines(html: str) -> list[tuple[str, int]]:
    """Return ``(text, flags)`` for each block with visible text, in document order.

    Character references are decoded and whitespace is collapsed. An unclosed element ends
    with its parent, and unmatched closing tags are ignored.
    """
    parser, (first_text, *parts) = _ParserState(), _MARKUP.split(html)
    parser.add_text(first_text)
    for slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes.lower())
        if text:
            parser.add_text(text)
    parser.end_line()
    return parser.lines


class _ParserState:
    """Track the extracted lines and a stack of open elements, stored as ``(tag, flags, block_flags)``."""

    def __init__(self) -> None:
        self.lines: list[tuple[str, int]] = []
        self._elements = [("", 0, 0)]
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._is_all_links = True

    def add_text(self, text: str) -> None:
        _, flags, block_flags = self._elements[-1]
        if flags == block_flags:
            self._texts.append(unescape(text))
            self._is_all_links &= self._n_open["a"] > 0 or not text.strip()

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.close("p")
            if (
                tag in _PROSE_TAGS
                and tag != "blockquote"
                and self._elements[-1][0] == tag
            ):
                self.close(tag)
        if tag == "br":
            self._texts.append(" ")
        if tag in _VOID_TAGS or (not is_block and attributes.endswith("/")):
            return
        _, flags, block_flags = self._elements[-1]
        flags = _element_flags(tag, attributes, flags)
        self._elements.append((tag, flags, flags if is_block else block_flags))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            if self._elements[-1][0] in _BLOCK_TAGS:
                self.end_line()
            closed_tag = self._elements.pop()[0]
            self._n_open[closed_tag] -= 1

    def end_line(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            flags = self._elements[-1][2]
            self.lines.append((text, flags & ~PROSE if self._is_all_links else flags))
        self._texts, self._is_all_links = [], True


def _element_flags(tag: str, attributes: str, parent_flags: int) -> int:
    if tag == "main":
        return MAIN
    if tag in ("html", "body") or (tag == "header" and parent_flags & ARTICLE):
        return parent_flags
    has_boilerplate_name = attributes and any(
        map(_BOILERPLATE_NAME.search, _NAMING_ATTRIBUTE.findall(attributes))
    )
    if has_boilerplate_name or tag in _BOILERPLATE_TAGS:
        return parent_flags | FURNITURE
    return parent_flags | (
        ARTICLE if tag == "article" else PROSE if tag in _PROSE_TAGS else 0
    )
