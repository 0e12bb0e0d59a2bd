"""Parse a page's visible text into one line per block, classifying each line by its markup.

Parsing is a single linear-time pass that tolerates unclosed, unmatched and truncated tags.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# HTML elements, grouped by their role in text extraction.
RAW_TEXT_TAGS = set("script style title textarea noscript iframe".split())
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = set("template svg canvas object audio video select button".split())
FURNITURE = set("nav menu aside footer form dialog".split())
PROSE_TAGS = set(
    "article p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th caption figcaption".split()
)
LAYOUT_TAGS = set(
    "body main header section div center figure details summary address fieldset".split()
)
BLOCK_TAGS = (
    FURNITURE | PROSE_TAGS | LAYOUT_TAGS | set("ul ol dl table tr br hr".split())
)

# A class, id or role indicates boilerplate if it contains one of these words...
BOILERPLATE_WORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination banner masthead footer
    contentinfo sidebar complementary related share social cookie cookies consent notice popup
    newsletter subscribe ad ads advert advertisement sponsor sponsored promo comment
    comments""".split()
)
# ...and its remaining words are all generic component or position names.
GENERIC_NAME_WORDS = set(
    """area article articles bar block body bottom box button buttons container content form global
    icons inner item items left link links list main media page panel post posts primary reader
    right secondary section side site slot text top user widget wrap wrapper""".split()
)
# Some sites wrap the whole page in a form, or in an element named after a part of its layout.
WRAPPER_NAMES = {"form", "sidebar", "menu", "nav", "navbar", "header", "footer"}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


class Zone(IntEnum):
    """Page regions, ordered from least to most likely to contain the article."""

    HIDDEN = 0
    FURNITURE = 1
    WRAPPER = 2
    """Treated as boilerplate unless it contains the article."""
    UNMARKED = 3
    WRAPPED_ARTICLE = 4
    ARTICLE = 5
    MAIN = 6
    MAIN_ARTICLE = 7


ARTICLE_ZONE_BY_PARENT = {
    Zone.WRAPPER: Zone.WRAPPED_ARTICLE,
    Zone.UNMARKED: Zone.ARTICLE,
    Zone.MAIN: Zone.MAIN_ARTICLE,
}


class Line(NamedTuple):
    text: bytes
    zone: Zone
    prose: bool
    """Whether the enclosing block is a prose element, such as a paragraph, heading or list item."""


class _Element(NamedTuple):
    tag: str
    block: str
    zone: Zone


def extract_lines(html: str) -> list[Line]:
    """Return the visible lines, with character references decoded and whitespace collapsed."""
    lines, fragments = [], []
    stack = [_Element("", "", Zone.UNMARKED)]
    open_tags = Counter()

    def flush_line() -> None:
        if fragments and (text := b" ".join("".join(fragments).encode().split())):
            lines.append(Line(text, text_parent.zone, text_parent.block in PROSE_TAGS))
        fragments.clear()

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            open_tags[(closed_tag := stack.pop().tag)] -= 1
            if closed_tag == tag:
                break

    for text, closing, tag, attributes in _tokens(html):
        if text and stack[-1].zone:
            text_parent = stack[-1]
            fragments.append(_decode_entities(text))
        if tag in BLOCK_TAGS:
            flush_line()
        if closing:
            close_tag(tag)
        elif (
            tag
            and tag not in VOID_TAGS
            and not (tag in INVISIBLE_TAGS and attributes.endswith("/"))
        ):
            block = stack[-1].block
            if tag in BLOCK_TAGS and (
                block == "p" or block == tag and tag in ("li", "dd", "td")
            ):
                close_tag(block)
            block = tag if tag in BLOCK_TAGS else stack[-1].block
            stack.append(
                _Element(tag, block, _classify_zone(tag, attributes, stack[-1].zone))
            )
            open_tags[tag] += 1
    flush_line()
    return lines


def _tokens(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (preceding text, closing slash, name, attributes) per tag. Comments have an empty name."""
    position = 0
    while match := _MARKUP.search(html, position):
        closing, tag, attributes = match.groups("")
        yield html[position : match.start()], closing, (tag := tag.lower()), attributes
        position = match.end()
        if tag in RAW_TEXT_TAGS and not closing and not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).start()
    yield html[position:], "", "", ""


def _decode_entities(text: str) -> str:
    # Python's int() rejects strings of thousands of digits, and no valid code point needs nine.
    return unescape(re.sub(r"&#[0-9]{9,};?", "\ufffd", text)) if "&" in text else text


def _classify_zone(tag: str, attributes: str, parent_zone: Zone) -> Zone:
    attrs = dict(_ATTRIBUTE.findall(attributes.lower())) if attributes else {}
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if is_hidden or tag in INVISIBLE_TAGS or parent_zone == Zone.HIDDEN:
        return Zone.HIDDEN
    if tag == "main" or attrs.get("role", "").strip("'\"") == "main":
        return (
            parent_zone if parent_zone in ARTICLE_ZONE_BY_PARENT.values() else Zone.MAIN
        )
    if parent_zone == Zone.FURNITURE or tag in ("html", "body"):
        return parent_zone
    names = " ".join(
        attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
    )
    # A page header is boilerplate, but an article's header is part of its text.
    page_header = {"header"} if parent_zone <= Zone.UNMARKED else set()
    boilerplate_hints = {tag} & FURNITURE | {tag} & page_header
    for name in names.split():
        words = set(re.findall("[a-z]+", name)) - GENERIC_NAME_WORDS
        if words - page_header <= BOILERPLATE_WORDS:
            boilerplate_hints |= words
    if boilerplate_hints:
        is_wrapper = boilerplate_hints <= WRAPPER_NAMES and (
            tag == "form" or tag not in FURNITURE
        )
        return (
            Zone.HIDDEN
            if tag not in BLOCK_TAGS
            else Zone.WRAPPER if is_wrapper else Zone.FURNITURE
        )
    return (
        ARTICLE_ZONE_BY_PARENT.get(parent_zone, parent_zone)
        if tag == "article" or "articlebody" in names
        else parent_zone
    )
