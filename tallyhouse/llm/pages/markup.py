"""Parse HTML into visible text blocks and classify each block's page zone from its markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Page zones: boilerplate, unmarked, main content, and an article within the main content.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# Inline elements, void elements (no end tag), and elements implicitly closed by a sibling in the same group.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
    "strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_TAG_GROUPS = {"li": 1, "dd": 2, "dt": 2, "td": 3, "th": 3, "option": 4}
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav noscript object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
# Exact class, id, role and itemprop names that indicate content.
_MAIN_NAMES = frozenset("main main-content".split())
_ARTICLE_NAMES = frozenset(
    "article article-body articlebody entry-content post-body post-content".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Class names such as "has-sidebar" or "tag-social" describe a page rather than name a part of it.
_MODIFIER_PREFIX = re.compile(r"(?:category|has|no|tag|with)[-_]")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def extract_visible_blocks(html: str) -> list[tuple[int, str]]:
    """Return ``(zone, text)`` for each non-empty block, decoding character references and collapsing whitespace.

    Runs in linear time. Malformed HTML is parsed on a best-effort basis: unclosed elements end with their parent, and
    unmatched end tags are ignored.
    """
    parser = _PageParser()
    parts = _MARKUP.split(html)
    parser.add_text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            tag = tag.lower()
            if tag not in _INLINE_TAGS:
                parser.end_block()
            if closing_slash:
                parser.close(tag)
            elif (
                tag not in _VOID_TAGS
                and not attributes.endswith(('"/', "'/", " /"))
                and attributes != "/"
            ):
                parser.open(tag, attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self):
        self.blocks: list[tuple[int, str]] = []
        self._elements = [("", UNMARKED)]
        self._open = Counter()
        self._pieces = []
        self._zone = UNMARKED
        self._only_links = True

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS and self._open["p"] and not self._open["svg"]:
            self.close("p")
        if (
            tag in _SIBLING_TAG_GROUPS
            and _SIBLING_TAG_GROUPS.get(self._elements[-1][0])
            == _SIBLING_TAG_GROUPS[tag]
        ):
            self.close(self._elements[-1][0])
        parent_zone = self._elements[-1][1]
        if tag == "article" and self._open["form"]:
            parent_zone = UNMARKED
        self._elements.append(
            (tag, _classify_element_zone(tag, attributes, parent_zone))
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > max(target_depth, 0):
            self._open[self._elements.pop()[0]] -= 1

    def add_text(self, text: str) -> None:
        zone = self._elements[-1][1]
        if text.strip():
            if self._pieces and zone == FURNITURE != self._zone:
                return
            if not self._pieces or self._zone == FURNITURE != zone:
                self._pieces, self._zone = [], zone
            self._only_links &= self._open["a"] > self._open["h1"]
        elif not self._pieces:
            return
        self._pieces.append(
            unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
        )

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                is_menu_item = self._only_links and self._zone == UNMARKED
                self.blocks.append((FURNITURE if is_menu_item else self._zone, text))
            self._pieces, self._only_links = [], True


def _classify_element_zone(tag: str, attributes: str, parent_zone: int) -> int:
    attribute_zone = (
        _infer_zone_from_attributes(attributes)
        if attributes and tag not in ("html", "body", "a")
        else UNMARKED
    )
    if tag == "main":
        return max(parent_zone, MAIN)
    if (
        FURNITURE in (parent_zone, attribute_zone)
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and parent_zone == UNMARKED)
    ):
        return FURNITURE
    return ARTICLE if tag == "article" else max(parent_zone, attribute_zone)


def _infer_zone_from_attributes(attributes: str) -> int:
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return FURNITURE
    names = [
        name
        for key in ("class", "id", "role", "itemprop")
        for name in values.get(key, "").split()
    ]
    words = (
        word
        for name in names
        if not _MODIFIER_PREFIX.match(name)
        for word in re.findall("[a-z]+", name)
    )
    if (
        not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        or "header" in names
        or "site-header" in names
    ):
        return FURNITURE
    if not _ARTICLE_NAMES.isdisjoint(names):
        return ARTICLE
    return UNMARKED if _MAIN_NAMES.isdisjoint(names) else MAIN
