"""Split an HTML page into blocks of visible text, each with features of its DOM path.

Each element derives its path features from its parent's in constant time, so any nesting depth is supported.
"""

import re
import zlib
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_TAGS = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul"
).split()

# Section labels, each with the tags and the class, id and role keywords that commonly identify it.
MARKS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal newsletter notice paywall popup subscribe",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination share sharing social toolbar",
    "sidebar": "aside complementary rail recommended related side sidebar widget",
    "footer": "colophon contentinfo copyright foot footer",
    "header": "banner header masthead topbar",
    "form": "form login search signup",
    "main": "main",
    "article": "article",
    "content": "content entry post story",
}

NAME_BUCKETS = 32
PATH_BITS = len(BLOCK_TAGS) + len(MARKS) + NAME_BUCKETS

_TAG_BITS = {tag: 1 << index for index, tag in enumerate(BLOCK_TAGS)}
_MARK_BITS = {label: 1 << index for index, label in enumerate(MARKS, len(BLOCK_TAGS))}
_MARK_BY_WORD = {
    word: label for label, words in MARKS.items() for word in words.split()
}

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": set(BLOCK_TAGS),
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})

# Class names such as has-sidebar or tag-social describe the page, not the element.
_PAGE_MODIFIER_PATTERN = re.compile(r"\S*\b(?:category|has|no|tag|with|without)[-_]\S+")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


class Element:
    """An open HTML element.

    ``path`` is a bitmask of the block tags, section labels and hashed names on the element and its ancestors. ``marks``
    lists the section labels from the root down, keeping only the innermost occurrence of each. ``holder`` is the
    nearest enclosing block element, which may be the element itself.
    """

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "Element | None"
    ):
        self.tag, self.parent = tag, parent
        self.holder = self if tag in _TAG_BITS else parent.holder
        self.depth = parent.depth + 1 if parent else 0
        self.path = (parent.path if parent else 0) | _TAG_BITS.get(tag, 0)
        self.marks = parent.marks if parent else ()
        self.linked = (
            tag == "a" and "href" in attributes or bool(parent and parent.linked)
        )
        self.hidden = tag in _INVISIBLE_TAGS or bool(parent and parent.hidden)

        words = [tag]
        if attributes and tag not in ("html", "body"):
            self.hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
            words += _extract_name_words(attributes)
        for word in words[1:]:
            self.path |= 1 << (PATH_BITS - 1 - zlib.crc32(word.encode()) % NAME_BUCKETS)
        if labels := [_MARK_BY_WORD[word] for word in words if word in _MARK_BY_WORD]:
            label = min(labels, key=_MARK_BITS.get)
            self.path |= _MARK_BITS[label]
            self.marks = (
                *(inherited for inherited in self.marks if inherited != label),
                label,
            )


class Block(NamedTuple):
    """Text between two block tags, with the outermost element that directly contains any of it and its link density."""

    text: str
    element: Element
    link_share: float

    def family(self) -> tuple[Element, Element]:
        """Return the parent and grandparent block elements, falling back to the root where either is missing."""
        parent = (self.element.holder.parent or self.element).holder
        return parent, (parent.parent or parent).holder


def parse_page_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in document order.

    Character references are decoded, and whitespace and ``<br>`` are collapsed to single spaces. Scripts, styles,
    form controls and hidden elements are skipped. Unclosed and misnested tags are tolerated.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    # Any input still buffered is either a truncated tag or comment, or trailing text. Flush only the text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return parser.blocks


def _extract_name_words(attributes: dict[str, str | None]) -> list[str]:
    names = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    ).split()
    return [
        word.lower()
        for name in names
        if not _PAGE_MODIFIER_PATTERN.match(name)
        for word in _NAME_WORD_PATTERN.findall(name)
    ]


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._current = Element("body", {}, None)
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._leaves: list[tuple[str, Element]] = []

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _TAG_BITS and not (
            self._current.hidden and not self._current.holder.hidden
        ):
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.holder.tag, ()):
                self._close(self._current.holder)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._current = Element(tag, dict(attributes), self._current)
            self._open[tag].append(self._current)

    def handle_endtag(self, tag: str) -> None:
        if tag in _TAG_BITS and not self._current.hidden:
            self.end_block()
        if not self._open[tag]:
            return
        element = self._open[tag][-1]
        if (
            tag in _TAG_BITS
            or element.hidden
            or element.linked
            or element.holder is self._current.holder
        ):
            self._close(element)

    def handle_data(self, data: str) -> None:
        if not self._current.hidden:
            self._leaves.append((data, self._current))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...`` as browsers do, since the standard parser rejects unknown keywords."""
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        text_nodes, self._leaves = self._leaves, []
        if text_nodes and (
            text := " ".join("".join(data for data, _ in text_nodes).split())
        ):
            non_blank_nodes = [
                (len(data), element)
                for data, element in text_nodes
                if not data.isspace()
            ]
            outermost = min(
                (element for _, element in non_blank_nodes),
                key=lambda element: element.depth,
            )
            link_chars = sum(
                length for length, element in non_blank_nodes if element.linked
            )
            self.blocks.append(
                Block(
                    text,
                    outermost,
                    link_chars / sum(length for length, _ in non_blank_nodes),
                )
            )

    def _close(self, element: Element) -> None:
        """Close the element and any of its descendants that are still open."""
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent
