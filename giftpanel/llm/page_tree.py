"""Parse possibly malformed HTML into block elements and their text, in linear time and without recursion."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd caption figcaption address summary".split()
)

# Block tags end the preceding text block, void tags have no content, and boilerplate tags never contain article text.
_BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr main menu nav "
    "ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in class names, IDs and roles that indicate boilerplate or content.
_BOILERPLATE_WORD_PATTERN = re.compile(
    r"ads?|advert\w*|adsbygoogle|alert\w*|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo|"
    r"cookies?|dialog|disqus|foot|footer|gdpr|login|masthead|menu\w*|modal|nav|navbar|navigation|newsletter|notices?|"
    r"pager|pagination|popup|promo\w*|recommended|related|repl(?:y|ies)|search|share|sharing|side|sidebar|signup|"
    r"social|sponsor\w*|subscribe|toolbar|topbar|widgets?"
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = frozenset("has no with without".split())
# Boilerplate keywords that site builders also use on wrappers around article text.
_WIDGET_WORDS = frozenset("widget widgets".split())
_WRAPPER_WORDS = _WIDGET_WORDS | set("menu nav navbar side sidebar".split())
# On a post, class names such as "tag-social" describe its topic rather than its role.
_TOPIC_PREFIXES = ("category-", "tag-")
_MAX_WRAPPERS = 32

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# These numeric references are outside the Unicode range, and Python refuses to parse very long integers.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Do not split on digits, so that a generated name such as "c3ad9f" does not match the keyword "ad".
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """An HTML element classified as boilerplate or content.

    ``marks`` (boilerplate markers) and ``is_content`` are derived from the element's own tag and attributes.
    ``is_furniture`` (the boilerplate flag) and ``in_content`` are also inherited from its ancestors.
    """

    tag: str
    parent: Element | None
    attributes: str = ""
    marks: frozenset[str] = frozenset()
    is_content: bool = False
    is_furniture: bool = False
    in_content: bool = False


@dataclass
class Block:
    """Text between two block boundaries, with its innermost enclosing block element."""

    element: Element
    text: str
    link_chars: int


class PageTree:
    """A parsed page with its ``elements`` (parents before children) and non-boilerplate ``blocks`` in document order.

    With ``trust_content``, a content element clears the boilerplate markers of its enclosing layout wrappers, and
    widgets inside an article are treated as part of it.
    """

    def __init__(self, html: str, trust_content: bool = False):
        self._trust_content = trust_content
        self.elements = [Element("body", None)]
        self.blocks: list[Block] = []
        self._open = [(self.elements[0], self.elements[0])]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if closing:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if not self._open[-1][0].is_furniture:
            self._parts.append(
                text := unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", raw_text))
            )
            self._link_chars += len(text.strip()) if self._in_link else 0
            self._after_break &= text.isspace()

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._add_text(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                (open_tag := self._open[-1][1].tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(open_tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent, block = self._open[-1]
        in_article = self._n_open["article"] + self._n_open["main"] > 0
        element = Element(
            tag, block, attributes, *_classify_element(tag, attributes, in_article)
        )
        if parent.is_furniture and (element.is_content or tag == "h1"):
            self._unmask_wrappers(element)
        if self._trust_content and in_article:
            element.marks -= _WIDGET_WORDS
        element.is_furniture = bool(element.marks) or parent.is_furniture
        element.in_content = element.is_content or parent.in_content
        if tag in _BLOCK_TAGS:
            self.elements.append(block := element)
        self._in_link |= tag == "a" and "href" in attributes.lower()
        self._open.append((element, block))
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag == "p":
            self._end_block()
        target_depth = self._n_open[tag] - 1
        while self._n_open[tag] > target_depth >= 0:
            innermost_tag = self._open[-1][0].tag
            if innermost_tag in _BLOCK_TAGS:
                if tag not in _BLOCK_TAGS and tag not in _BOILERPLATE_TAGS:
                    return
                self._end_block()
            self._in_link &= innermost_tag != "a"
            self._n_open[innermost_tag] -= 1
            self._open.pop()

    def _unmask_wrappers(self, descendant: Element) -> None:
        """Clear boilerplate markers from ancestors that wrap the main content.

        Some sites wrap the whole page in a form, or in a layout container named after its sidebar.
        """
        ancestors = [element for element, _ in self._open[-_MAX_WRAPPERS:]]
        marked = [element for element in ancestors if element.marks]
        in_layout = all(
            element.tag in ("div", "section") and element.marks <= _WRAPPER_WORDS
            for element in marked
        )
        in_form = [element.tag for element in marked] == ["form"]
        is_trusted = self._trust_content and descendant.is_content and in_layout
        if (
            is_trusted
            or descendant.tag == "main"
            or (in_form and descendant.tag in ("article", "h1"))
        ):
            for element in ancestors:
                element.marks, element.is_furniture = frozenset(), False


def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[frozenset[str], bool]:
    """Return an element's boilerplate markers and content flag, based on its tag and attributes."""
    is_content = tag in ("article", "main")
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return frozenset([tag]), False
    if not attributes:
        return frozenset(), is_content
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return frozenset(["hidden"]), False
    markers = set()
    topic_markers = set()
    has_content_hint = tag == "main"
    # Ignore a heading's ID, which usually repeats its text and says nothing about its role.
    hint_attrs = (
        ("class", "role")
        if tag in HEADING_TAGS
        else ("class", "role", "id", "itemprop")
    )
    for name in " ".join(attrs.get(attribute, "") for attribute in hint_attrs).split():
        words = {
            word.lower().rstrip("0123456789")
            for word in _NAME_WORD_PATTERN.findall(name)
        }
        if words & _LAYOUT_WORDS:
            continue
        if boilerplate_words := set(filter(_BOILERPLATE_WORD_PATTERN.fullmatch, words)):
            (topic_markers if name.startswith(_TOPIC_PREFIXES) else markers).update(
                boilerplate_words
            )
        elif "header" not in words:
            has_content_hint |= bool(words & _CONTENT_WORDS)
        elif not (in_article or words & (_CONTENT_WORDS - {"main"})):
            markers.add("header")
    if not has_content_hint:
        return frozenset(markers | topic_markers), is_content
    return frozenset(() if is_content else markers), True
