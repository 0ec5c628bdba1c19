"""Labelled training pages for the block labeller, produced without manual annotation.

Real pages provide weak labels where their markup is explicit. Synthetic pages, whose article is known by construction,
cover layouts that are missing from the crawl sample. Many of them have no semantic markup at all, which forces the
labeller to learn from text and context features too.
"""

import html
import math
from collections import Counter
from collections.abc import Callable
from random import Random
from string import ascii_lowercase

from coverbook.llm.page_blocks import MARKS, Block

_ARTICLE_MARKS = {"main", "article", "content"}

# Common boilerplate phrases for each kind of page section.
_STOCK_PHRASES = {
    "advert": ("Advertisement", "Sponsored", "Buy now and save"),
    "comments": ("Comments", "Reply", "wrote", "says", "Leave a comment"),
    "footer": (
        "All rights reserved",
        "Copyright",
        "©",
        "© Inc.",
        "Privacy policy",
        "Terms of use",
        "Contact",
    ),
    "form": ("Subscribe to our newsletter", "Your email", "Search", "Sign in"),
    "notice": ("We use cookies", "Accept", "Please enable JavaScript"),
    "sidebar": ("Related articles", "Most read", "Popular", "Archive"),
}
_SEMANTIC_TAG_BY_MARK = {"menu": "nav", "sidebar": "aside"} | {
    tag: tag for tag in ("article", "footer", "form", "header", "main")
}


def labels_from_markup(blocks: list[Block]) -> list[float]:
    """Label each block from the page's markup: 1 for article content, 0 for boilerplate and NaN if unknown."""
    article_flags = [_marked_as_article(block) for block in blocks]
    article_blocks = [
        block for block, is_article in zip(blocks, article_flags) if is_article
    ]
    has_article = any("article" in block.element.marks for block in article_blocks)
    chars_by_container = Counter()
    for block in article_blocks:
        chars_by_container[block.family()[0]] += len(block.text)
    main_container = max(chars_by_container, key=chars_by_container.get, default=None)

    def label_block(block: Block, is_article: bool | None) -> float:
        if is_article is None:
            return (
                0.0 if article_blocks and block.element.holder.tag != "h1" else math.nan
            )
        # Anything but an article element may be just a wrapper, so trust only the container with the most text.
        is_trusted = (
            "article" in block.element.marks
            if has_article
            else main_container in block.family()
        )
        return (
            math.nan
            if is_article and (block.link_share > 0.8 or not is_trusted)
            else float(is_article)
        )

    return list(map(label_block, blocks, article_flags))


def _marked_as_article(block: Block) -> bool | None:
    is_article = None
    for index, mark in enumerate(block.element.marks):
        is_title = (
            mark == "header" and is_article and block.element.holder.tag in ("h1", "h2")
        )
        if mark not in _ARTICLE_MARKS:
            is_article = bool(is_title)
        elif is_article is None or block.element.marks[:index] == ("form",):
            is_article = True
    return is_article


class SyntheticPageGenerator:
    """Generates HTML pages with random layouts from the given vocabulary."""

    def __init__(self, words: list[str], seed: int):
        self._random = Random(seed)
        self._words = words or [self._name() for _ in range(500)]
        self._article: list[str] = []
        self._candour, self._boxes = 1.0, ["div"]

    def compose(self) -> tuple[str, list[str]]:
        """Generate a page and return its HTML and the text of each article block."""
        self._article, self._candour = [], self._random.choice(
            [1.0, 1.0, 1.0, 0.7, 0.0, 0.0]
        )
        self._boxes = ["td"] if self._chance(0.1) else ["div", "div", "section"]
        top = self._some(
            self._notice,
            self._header,
            self._menu,
            self._menu,
            self._advert,
            self._sidebar,
        )
        after_article = self._some(
            self._menu, self._advert, self._sidebar
        ) + self._some(self._comments)
        after_article += self._some(self._form)
        bottom = self._some(self._sidebar, self._advert) + self._some(
            self._footer, self._footer, self._notice
        )
        if self._candour == 1 and self._chance(0.3):
            middle = self._story(after_article)
        else:
            middle = self._story("") + after_article
        if self._chance(0.4):
            middle = self._part(
                self._random.choice(["main", "content"]),
                middle,
                candid=self._chance(0.6),
            )
        page = top + middle + bottom
        for tag in self._random.choices(["div", "form", ""], [5, 1, 10], k=2):
            page = f'<{tag} id="{self._name()}">{page}</{tag}>' if tag else page
        return f"<html><body>{page}</body></html>", self._article

    def _story(self, trailing_html: str) -> str:
        title = self._own("h1", 1, 12) if self._chance(0.85) else ""
        if self._candour == 1 and self._chance(0.2):
            title = f"<header>{title}</header>"
        paragraph_tag = self._random.choices(["p", "div"], [6, 1])[0]
        passages = [self._passage(paragraph_tag) for _ in range(self._count(1, 24) - 1)]
        body = self._own(paragraph_tag, 1 if self._candour == 1 else 15, 200) + "".join(
            passages
        )
        if self._chance(0.3):
            body = self._part("content", body)
        if self._candour < 1 and self._chance(0.15):
            return title + body
        return self._part(
            self._random.choice(["article", "article", "main", "content"]),
            title + body + trailing_html,
        )

    def _passage(self, paragraph_tag: str) -> str:
        kind = self._random.choices(
            ["text", "heading", "list", "table", "quote", "intruder"],
            [14, 2, 1, 1, 2, 2],
        )[0]
        if kind == "heading":
            section = self._own(
                self._random.choice(["h2", "h3", "h4", "h5"]), 1, 9
            ) + self._own(paragraph_tag, 10, 150)
            return f"<section>{section}</section>" if self._chance(0.3) else section
        if kind in ("list", "table"):
            list_tags = [
                ("ul", "li"),
                ("ol", "li"),
                ("dl", "dt"),
                ("dl", "dd"),
                ("figure", "figcaption"),
            ]
            outer, inner = self._random.choice(
                list_tags if kind == "list" else [("tr", "td"), ("tr", "th")]
            )
            items = f"<{outer}>{''.join(self._own(inner, 1, 20) for _ in range(self._count(1, 6)))}</{outer}>"
            return items if kind == "list" else f"<table>{items}</table>"
        if kind == "quote":
            inner = self._random.choice(["blockquote", "pre", "p"])
            quote = self._own(inner, 4, 60)
            return f"<blockquote>{quote}</blockquote>" if inner == "p" else quote
        if kind == "intruder" and self._candour == 1:
            boilerplate_builders = [
                self._advert,
                self._notice,
                self._sidebar,
                self._menu,
                self._form,
                self._footer,
            ]
            return self._random.choice(boilerplate_builders)()
        return self._own(paragraph_tag, 1 if self._chance(0.3) else 15, 200)

    def _own(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate an article block, sometimes containing a link, and record its text as ground truth."""
        text = self._text(min_words, max_words) + (
            "." if tag[0] != "h" and self._chance(0.8) else ""
        )
        self._article.append(text)
        words = html.escape(text).split()
        n_link_words = (
            min(len(words) // 2, self._count(1, 6)) if self._chance(0.3) else 0
        )
        return f'<{tag}><a href="/">{" ".join(words[:n_link_words])}</a> {" ".join(words[n_link_words:])}</{tag}>'

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "p"])
        site_title = self._link(4) if self._chance(0.6) else self._name()
        return self._part("header", f"<{tag}>{site_title}</{tag}>{self._menu()}")

    def _advert(self) -> str:
        return self._part(
            "advert", self._link(12) if self._chance(0.4) else self._blurb("advert", 25)
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._blurb("notice", 40) + self._link(2) * self._chance(0.5)
        )

    def _form(self) -> str:
        return self._part(
            "form", f"{self._blurb('form', 15)}<label>{self._name()}</label><input>"
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._links(3) * self._chance(0.5) + self._blurb("footer", 30)
        )

    def _sidebar(self) -> str:
        teaser = f"<h4>{self._link(8)}</h4>{self._blurb('sidebar', 80)}"
        teaser = (
            f"<article>{teaser}</article>"
            if self._candour == 1 and self._chance(0.3)
            else teaser
        )
        heading = (
            f"<h3>{self._random.choice(_STOCK_PHRASES['sidebar'])}</h3>"
            * self._chance(0.6)
        )
        body = self._random.choice([teaser, self._links(9), self._blurb("sidebar", 80)])
        return self._part("sidebar", heading + body)

    def _comments(self) -> str:
        def build_comment(tag: str) -> str:
            author = f"<div>{self._link(2)} {self._random.choice(_STOCK_PHRASES['comments'])}</div>"
            body = (
                author * (self._candour < 1 or self._chance(0.5))
                + f"<p>{html.escape(self._text(4, 150))}.</p>"
            )
            return f"<{tag}>{body}</{tag}>" if tag else self._part("comments", body)

        tag = self._random.choice(
            ["", "", "li", "article" if self._candour == 1 else "div"]
        )
        heading = (
            f"<h{self._count(2, 5)}>{self._random.choice(_STOCK_PHRASES['comments'])}"
        )
        comments = "".join(build_comment(tag) for _ in range(self._count(1, 8)))
        return self._part(
            "comments", f"{heading}</{heading[1:3]}>" * self._chance(0.7) + comments
        )

    def _part(self, mark: str, contents: str, candid: bool = False) -> str:
        """Wrap the contents in an element with a semantic tag or class, or in a generic one on non-semantic pages."""
        tag = self._random.choice(self._boxes)
        class_name = self._name() * self._chance(0.6)
        if candid or self._chance(self._candour):
            if mark in _SEMANTIC_TAG_BY_MARK and self._chance(0.6):
                tag = _SEMANTIC_TAG_BY_MARK[mark]
            else:
                class_name += " " + self._random.choice(MARKS[mark].split())
        element = f'<{tag} class="{class_name}">{contents}</{tag}>'
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _blurb(self, mark: str, max_words: int) -> str:
        text = f"{self._random.choice(_STOCK_PHRASES[mark]) * self._chance(0.6)} {html.escape(self._text(2, max_words))}"
        text += "." * self._chance(0.5)
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._count(2, 9))]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{html.escape(self._text(1, max_words))}</a>'

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(
            builder()
            for builder in self._random.sample(
                builders, self._random.randint(0, len(builders))
            )
        )

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(self._words, k=self._count(min_words, max_words))
        )

    def _name(self) -> str:
        return "".join(
            self._random.choices(ascii_lowercase, k=self._random.randint(4, 8))
        )

    def _count(self, low: int, high: int) -> int:
        return int(low * ((high + 1) / low) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
