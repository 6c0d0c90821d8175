"""Parse an HTML page into text blocks, each with its word count, link density and zone."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

BLOCKS_TYPE = (
    "array<struct<text: string, words: int, link_density: double,"
    " is_heading: boolean, zone: string>>"
)

# A block's zone is inferred from the markup: main content, boilerplate or unknown.
ARTICLE = "article"
FURNITURE = "furniture"
UNMARKED = "unmarked"

# HTML elements grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and keywords in a class, id or role, that commonly indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply share sidebar"
    " social sponsor sponsored subscribe widget".split()
)
_ARTICLE_NAMES = frozenset("article articlebody content entry main post story".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_STATE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none")


class _ElementContext(NamedTuple):
    """The state that text inherits from its enclosing element."""

    tag: str = ""
    zone: str = UNMARKED
    is_link: bool = False
    is_heading: bool = False
    is_hidden: bool = False


class _PageParser:
    """Accumulates a page's text blocks in linear time, tolerating unclosed and unmatched tags."""

    def __init__(self) -> None:
        self.blocks: list[tuple] = []
        self._pieces: list[tuple[str, _ElementContext]] = []
        self._stack = [_ElementContext()]
        self._open: Counter[str] = Counter()

    def text(self, text: str) -> None:
        if text and not self._stack[-1].is_hidden:
            self._pieces.append((_decode_entities(text), self._stack[-1]))

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS
        if is_block and not any(self._open[name] for name in _INVISIBLE_TAGS):
            self.end("p")
        if tag == "a" or tag in _OPTIONAL_END_TAGS and self._stack[-1].tag == tag:
            self.end(tag)
        if tag == "br":
            self.text(" ")
        elif is_block and not self._stack[-1].is_hidden:
            self.end_block()
        if tag not in _VOID_TAGS and not (
            tag in _INVISIBLE_TAGS and attributes.endswith("/")
        ):
            self._stack.append(_build_child_context(self._stack[-1], tag, attributes))
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        while self._open[tag]:
            closed = self._stack.pop()
            self._open[closed.tag] -= 1
            if closed.tag not in _INLINE_TAGS and not closed.is_hidden:
                self.end_block()
            if closed.tag == tag:
                break

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if words := "".join(text for text, _ in fragments).split():
            link_chars = sum(
                len("".join(text.split())) for text, ctx in fragments if ctx.is_link
            )
            _, ctx = max(fragments, key=lambda fragment: len(fragment[0].strip()))
            link_density = link_chars / sum(map(len, words))
            features = len(words), link_density, ctx.is_heading, ctx.zone
            self.blocks.append((" ".join(words), *features))


def extract_text_blocks(html: str | None) -> list[tuple]:
    """Extract the visible text between block-level tags, in document order, as `BLOCKS_TYPE`."""
    html = html or ""
    parser = _PageParser()
    position = 0
    while markup := _MARKUP.search(html, position):
        parser.text(html[position : markup.start()])
        position = markup.end()
        tag = (markup[2] or "").lower()
        if markup[1]:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            end_tag = re.compile(rf"</{tag}\b", re.I).search(html, position)
            position = end_tag.start() if end_tag else len(html)
        elif tag:
            parser.start(tag, markup[3])
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating overlong numeric ones (invalid and too long for `int`)."""
    return unescape(re.sub(r"&#0*(\d{1,9})\d*", r"&#\1", text)) if "&" in text else text


def _build_child_context(
    parent: _ElementContext, tag: str, attributes: str
) -> _ElementContext:
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    keywords = set()
    if attrs and tag not in _INLINE_TAGS and tag not in ("html", "body"):
        labels = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        keywords = set(re.findall("[a-z]+", _STATE_CLASS.sub("", labels)))

    is_page_header = (
        tag == "header" or "header" in keywords
    ) and parent.zone != ARTICLE
    zone = parent.zone
    if tag == "main":
        zone = ARTICLE
    elif tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_NAMES or is_page_header:
        zone = FURNITURE
    elif zone == UNMARKED and (tag == "article" or keywords & _ARTICLE_NAMES):
        zone = ARTICLE

    is_hidden = (
        tag in _INVISIBLE_TAGS
        or "hidden" in attrs
        or _DISPLAY_NONE.search(attrs.get("style", ""))
    )
    return _ElementContext(
        tag,
        zone,
        parent.is_link or tag == "a" and "href" in attrs,
        parent.is_heading or tag in _HEADING_TAGS,
        parent.is_hidden or bool(is_hidden),
    )
