"""Parse an HTML page into visible text blocks annotated with markup features."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, void elements (no end tag), and elements whose content is not visible text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_AD_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup related replies reply
    share sharing sidebar signup social subscribe toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Elements treated as content headers rather than site headers, even if their class contains "header".
_CONTENT_HEADER_TAGS = frozenset("caption h2 h3 h4 h5 h6 th thead".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element(NamedTuple):
    """A block-level element. ``path`` is a hash of the tags and classes from the root to the element."""

    tag: str
    parent: int
    path: int
    is_furniture: bool


class Block(NamedTuple):
    """Text contained directly in one element. ``is_link`` is true if it is mostly link text."""

    element: int
    is_link: bool
    text: str


class Page(NamedTuple):
    """Elements and blocks in document order. Element 0 is the root, and a parent precedes its children."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML into blocks, decoding character references and collapsing whitespace.

    Missing end tags are inferred and unmatched ones are ignored. A single ``<br>`` becomes a space,
    and two in a row end the block.
    """
    parser = _BlockParser()
    # HTML has no marked sections, and some versions of the parser raise an error on them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page([Element("html", 0, 0, False)], [])
        self._current = 0
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_length = 0
        self._in_link = self._after_break = False
        self._invisible_tag = ""
        self._open_invisibly: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._invisible_tag:
            self._open_invisibly[tag] += 1
        elif tag in _BLOCK_TAGS or (
            "-" in tag and _find_boilerplate_markers(tag, dict(attrs))
        ):
            self.end_block()
            while self.page.elements[self._current].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_element()
            if tag not in _VOID_TAGS:
                self._open_element(tag, dict(attrs))
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._texts.append(" ")
            self._after_break = True
        elif tag in _INVISIBLE_TAGS or (
            attrs
            and tag not in _VOID_TAGS
            and tag != "html"
            and _is_hidden_or_ad(dict(attrs))
        ):
            self._invisible_tag, self._open_invisibly = tag, Counter([tag])
        elif tag == "a":
            href = dict(attrs).get("href")
            is_permalink = self.page.elements[self._current].tag in HEADING_TAGS and (
                href or ""
            ).startswith("#")
            self._in_link = href is not None and not is_permalink

    def handle_endtag(self, tag: str) -> None:
        if self._invisible_tag and self._open_invisibly[tag]:
            self._open_invisibly[tag] -= 1
            if not self._open_invisibly[self._invisible_tag]:
                self._invisible_tag = ""
        elif tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self._invisible_tag = ""
            self.end_block()
            while self._close_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._invisible_tag:
            self._texts.append(data)
            self._link_length += len(data.strip()) if self._in_link else 0
            self._after_break = self._after_break and data.isspace()

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.page.blocks.append(
                    Block(self._current, self._link_length > 0.6 * len(text), text)
                )
            self._texts, self._link_length = [], 0

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        path = zlib.crc32(
            f"{tag}.{attributes.get('class')}".encode(),
            self.page.elements[self._current].path,
        )
        markers = _find_boilerplate_markers(tag, attributes)
        if self._open["article"] or self._open["main"]:
            markers.discard("header")
        self.page.elements.append(
            Element(
                tag, self._current, path, bool(markers) and tag not in ("body", "main")
            )
        )
        self._current = len(self.page.elements) - 1
        self._open[tag] += 1

    def _close_element(self) -> str:
        tag, self._current, _, _ = self.page.elements[self._current]
        self._open[tag] -= 1
        self._in_link = False
        return tag


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _is_hidden_or_ad(attributes: dict[str, str | None]) -> bool:
    """Return whether an inline element is hidden or an ad.

    Other boilerplate keywords are ignored because they also appear in content, like ``comment`` in code.
    """
    return _is_hidden(attributes) or not _AD_KEYWORDS.isdisjoint(
        _tokenize_names(attributes.get("class"))
    )


def _tokenize_names(*names: str | None) -> set[str]:
    return {
        token.lower()
        for name in filter(None, names)
        for token in _NAME_TOKEN_PATTERN.findall(name)
    }


def _find_boilerplate_markers(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the markers that identify an element as boilerplate.

    Custom tag names are treated like class names. Heading ids are ignored because they only repeat
    the heading text.
    """
    markers = (
        _tokenize_names(tag) & _BOILERPLATE_KEYWORDS
        if "-" in tag
        else {tag} & _BOILERPLATE_TAGS
    )
    if attributes:
        tokens = _tokenize_names(
            attributes.get("class"),
            None if tag in HEADING_TAGS else attributes.get("id"),
        )
        markers |= tokens & _BOILERPLATE_KEYWORDS
        if tokens & _ARTICLE_KEYWORDS or tag in _CONTENT_HEADER_TAGS:
            markers.discard("header")
        markers |= {attributes.get("role")} & _BOILERPLATE_ROLES
        if _is_hidden(attributes):
            markers.add("hidden")
    return markers
