"""Strip the markup from an HTML page and split its text into lines.

Pages are often minified, so source line breaks are ignored. Each text block becomes one line, and the markup between
blocks becomes blank lines: none between consecutive paragraphs or list items, one at a section boundary, and a full gap
around a container, meaning an article or, outside an article, any container element with nested blocks.

Elements are dropped if they are never rendered, or if their tag, role, class or id marks them as boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by layout behavior.
_RAW_TEXT_TAGS = _names("script style title textarea iframe noembed noframes")
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _names(
    "template noscript svg canvas audio video object select datalist button label"
)
_BOILERPLATE_TAGS = _names("nav aside header footer menu dialog search")
_SUBHEADING_TAGS = _names("h2 h3 h4 h5 h6")
_CONTAINER_TAGS = _names("article main div center td")
_FLOW_TAGS = _names(
    "p br hr h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption details summary "
    "table caption thead tbody tfoot tr th fieldset legend form section body"
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _CONTAINER_TAGS | _FLOW_TAGS
# Maps a start tag to the open elements it implicitly closes (optional end tags). Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in roles, classes and ids that mark a page header or other boilerplate. Layout keywords are ambiguous: they
# mark either boilerplate or a layout wrapper that contains some.
_HEADER_KEYWORDS = _names("header masthead logo")
_BOILERPLATE_KEYWORDS = _names(
    "footer contentinfo copyright navigation navbar breadcrumb breadcrumbs pagination pager complementary banner "
    "advert adverts advertisement advertising adsbygoogle sponsor sponsored promo cookie cookies consent gdpr "
    "newsletter subscribe signup login popup dialog alertdialog byline disqus"
)
_LAYOUT_KEYWORDS = _names(
    "nav menu sidebar aside widget ad ads comment comments reply replies related recommended share sharing social "
    "notice alert modal search toolbar"
)
# Modifier classes that describe an element or its topic rather than its role, such as has-sidebar or tag-cookies.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\S*\b(?:has|with|without|no|tag|category)[-_]\S*"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | (/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects very long integer strings, so truncate numeric references. Eight digits already exceed Unicode's range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """The text of one block. ``length`` counts its characters, excluding whitespace and link text."""

    text: str = ""
    length: int = 0
    headline: bool = False
    in_article: bool = False
    subheading: bool = False


class _ElementRole(IntEnum):
    TEXT = 0
    # Treated as boilerplate unless an <h1> or <main> is found inside, which shows that it wraps the whole page.
    DOUBTFUL = 1
    FURNITURE = 2


@dataclass(slots=True)
class _Element:
    name: str
    standing: _ElementRole
    has_gap: bool = False


def extract_lines(html: str, gap_size: int) -> list[Line]:
    """Return a page's lines, with ``gap_size`` blank lines around containers. Malformed HTML is parsed best-effort."""
    builder = _LineBuilder(gap_size)
    for text, is_end_tag, tag, attributes in _tokenize_html(html):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.close(tag)
        elif tag:
            builder.open(tag, attributes)
    builder.end_line()
    return builder.lines


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each tag."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield html[position : match.start()], bool(slash), (
            "" if tag in _RAW_TEXT_TAGS else tag
        ), attributes
        position = match.end()
        if tag in _RAW_TEXT_TAGS and not slash and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    yield html[position:], False, "", ""


def _classify_element(tag: str, attributes: str, in_article: bool) -> _ElementRole:
    """Classify an element by its tag and attributes. An article's header holds its title, so it is not boilerplate."""
    if tag in _IGNORED_TAGS or (
        tag in _BOILERPLATE_TAGS and not (in_article and tag == "header")
    ):
        return _ElementRole.FURNITURE
    if attributes and tag not in ("html", "body", "main"):
        attr_values = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if (
            "hidden" in attr_values
            or attr_values.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
        ):
            return _ElementRole.FURNITURE
        if tag in _BLOCK_TAGS:
            identifiers = " ".join(
                attr_values.get(key, "") for key in ("role", "class", "id")
            ).split()
            tokens = {
                token.lower()
                for identifier in identifiers
                if not _MODIFIER_CLASS_PATTERN.match(identifier)
                for token in _NAME_TOKEN_PATTERN.findall(identifier)
            }
            if tokens & _BOILERPLATE_KEYWORDS or (
                tokens & _HEADER_KEYWORDS and not in_article
            ):
                return _ElementRole.FURNITURE
            if tokens & _LAYOUT_KEYWORDS:
                return _ElementRole.DOUBTFUL
    return _ElementRole.DOUBTFUL if tag == "form" else _ElementRole.TEXT


class _LineBuilder:
    """Builds lines from HTML tokens, tracking the completed lines, the current line and the stack of open elements."""

    def __init__(self, gap_size: int):
        self.lines: list[Line] = []
        self._gap = [Line()] * gap_size
        self._pieces: list[str] = []
        self._length = 0
        self._open = [_Element("", _ElementRole.TEXT)]
        self._blocks = self._open.copy()
        self._depths: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if self._open[-1].standing:
            return
        text = (
            unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
        )
        self._pieces.append(text)
        if not self._depths["a"] or (self._depths["h1"] and self._depths["article"]):
            self._length += sum(map(len, text.split()))

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            is_headline = self._depths["h1"] > 0
            in_article = self._depths["article"] > 0
            self.lines.append(
                Line(
                    text,
                    self._length,
                    is_headline,
                    in_article,
                    self._blocks[-1].name in _SUBHEADING_TAGS,
                )
            )
        self._pieces, self._length = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._begin_block(tag)
        elif tag == "a":
            self.close(tag)
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        in_article = self._depths["article"] > 0
        element = _Element(
            tag,
            max(
                self._open[-1].standing, _classify_element(tag, attributes, in_article)
            ),
        )
        self._open.append(element)
        if tag in _BLOCK_TAGS:
            if not element.standing and not in_article:
                self._set_off(self._blocks[-1])
                if tag in ("article", "section"):
                    self._set_off(element)
            self._blocks.append(element)
        self._depths[tag] += 1

    def close(self, tag: str) -> None:
        """Close an element and any unclosed descendants. An inline end tag never closes a block."""
        if tag in _BLOCK_TAGS:
            self.end_line()
        if not self._depths[tag]:
            return
        while (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or self._open[-1] is not self._blocks[-1]
        ):
            if self._pop() == tag:
                break

    def _begin_block(self, tag: str) -> None:
        self.end_line()
        if tag == "br":
            return
        while self._blocks[-1].name == "p" or self._blocks[
            -1
        ].name in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        if tag in ("h1", "main"):
            for element in reversed(self._open):
                if element.standing is not _ElementRole.DOUBTFUL:
                    break
                element.standing = _ElementRole.TEXT

    def _set_off(self, element: _Element) -> None:
        if not element.has_gap:
            element.has_gap = True
            self.lines += self._border(element)

    def _border(self, element: _Element) -> list[Line]:
        return (
            self._gap
            if element.name in _CONTAINER_TAGS
            else self._gap[: element.name == "section"]
        )

    def _pop(self) -> str:
        element = self._open.pop()
        self._depths[element.name] -= 1
        if element is self._blocks[-1]:
            self._blocks.pop()
        if element.has_gap:
            self.lines += self._border(element)
        return element.name
