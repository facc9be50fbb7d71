"""Synthetic training pages for users who have no labelled data of their own.

Each page is generated at random from common site layouts, so its main text is known. The words are
placeholders: the extractor uses structure, lengths and links, and is language-independent.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator

# Common opening tags for each page section. A plain <div> carries no semantic signal.
_OPENING_TAGS = {
    "page": ["div", 'div class="wrapper"', 'div id="page"', 'div class="site-content"'],
    "column": ["div", "main", 'div id="main"', 'div class="content"', "section"],
    "article": ["article"] * 4
    + ['div class="post"', 'div id="content"', "main", "div", "div"],
    "body": ["div", "section", 'div class="entry-content"'],
    "menu": ["nav", "nav", 'div class="menu"', 'div role="navigation"', "div"],
    "header": ["header", "header", 'div id="header"', 'div class="masthead"'],
    "footer": ["footer", "footer", 'div class="footer"', 'p class="copyright"'],
    "sidebar": [
        "aside",
        "aside",
        'div class="sidebar"',
        'section class="related-posts"',
    ],
    "notice": ['div class="cookie-notice"', 'div role="dialog"', 'p class="notice"'],
    "advert": [
        'div class="ad"',
        'div class="sponsored"',
        'aside class="promo"',
        'p class="ad"',
    ],
    "form": ["form", "form", 'div class="newsletter"'],
    "comments": [
        'section id="comments"',
        'div class="comments"',
        'div class="discussion"',
    ],
    "comment": ["article", 'div class="comment"', "div", "li", 'div class="text"'],
    "extras": ['div class="share"', 'div class="tags"', 'p class="byline"'],
}
_PASSAGE_TAGS = ["p"] * 12 + "h2 h3 h4 ul table blockquote pre div section".split()


def generate_synthetic_pages(
    count: int = 1000, seed: int = 0, nameless_share: float = 0.2
) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs. About ``nameless_share`` of pages use bare div sections."""
    for page_index in range(count):
        page = _SyntheticPage(random.Random(f"{seed} {page_index}"), nameless_share)
        yield page.html(), "\n".join(page.main_blocks)


class _SyntheticPage:
    def __init__(self, rng: random.Random, nameless_share: float):
        self.main_blocks: list[str] = []
        self._dice = rng
        self._is_nameless = self._by_chance(nameless_share)

    def html(self) -> str:
        top = self._some(
            self._header, self._menu, self._notice, self._advert, self._stray
        )
        bottom = self._some(
            self._sidebar, self._form, self._advert, self._notice, self._stray
        )
        middle = self._article() + self._some(
            self._comments, self._sidebar, self._extras, odds=0.3
        )
        if self._by_chance(0.5):
            middle = self._part(
                "column", self._some(self._menu, self._advert, odds=0.3) + middle
            )
        body = top + middle + bottom
        if self._by_chance(0.4 if self._is_nameless else 0.05):
            rows = [[top], [self._links(), middle], [self._stray_line() + bottom]]
            body = _render_element(
                "table", "".join("<tr><td>" + "<td>".join(cells) for cells in rows)
            )
        body += self._some(self._footer, odds=0.8)
        return f"<html><body>{self._part('page', body) if self._by_chance(0.3) else body}</body>"

    def _article(self) -> str:
        title = self._main("h1", 1, 12) if self._by_chance(0.85) else ""
        opening_tag = (
            "div" if self._is_nameless else self._dice.choice(_OPENING_TAGS["article"])
        )
        if opening_tag == "article" and self._by_chance(0.3):
            title = f"<header>{title}{self._some(self._extras)}</header>"
        boilerplate_builders = (
            self._advert,
            self._sidebar,
            self._form,
            self._extras,
            self._notice,
            self._menu,
        )
        passages = range(self._dice.choice([1, 1, 2, 4, 8, 16]))
        body = "".join(
            self._passage() + self._some(*boilerplate_builders, odds=0.03)
            for _ in passages
        )
        if self._by_chance(0.25):
            body = self._part("body", body)
        ending = self._some(self._comments, self._footer, self._extras, odds=0.15)
        inner_html = title + body + ending
        return (
            inner_html
            if opening_tag == "div" and self._by_chance(0.1)
            else _render_element(opening_tag, inner_html)
        )

    def _passage(self) -> str:
        tag = self._dice.choice(_PASSAGE_TAGS)
        if tag == "ul":
            return _render_element(
                tag, "".join(self._main("li", 1, 15) for _ in range(3))
            )
        if tag == "table":
            return f"<table><tr>{self._main('th', 1, 3)}{self._main('td', 1, 8)}</tr></table>"
        if tag in ("blockquote", "section"):
            return _render_element(tag, self._main("p", 3, 60))
        if tag.startswith("h"):
            return self._main(tag, 1, 8) + self._main("p", 5, 80)
        return self._main(tag, 1, self._dice.choice([4, 40, 100]))

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        self.main_blocks.append(text)
        first, space, rest = text.partition(" ")
        if space and self._by_chance(0.2):
            text = f'<a href="/">{first}</a> {rest}'
        return _render_element(tag, text)

    def _header(self) -> str:
        site_name = _render_element(
            self._dice.choice(["h1", "div", "p", "a"]), self._words(1, 8)
        )
        return self._part(
            "header", site_name + self._some(self._menu, self._form, odds=0.3)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _footer(self) -> str:
        return self._part("footer", self._dice.choice(["© ", ""]) + self._filler())

    def _sidebar(self) -> str:
        teaser = _render_element(self._dice.choice(["div", "article"]), self._filler())
        heading = _render_element(
            self._dice.choice(["h2", "h3", "h4"]), self._words(1, 3)
        )
        return self._part("sidebar", heading + teaser + self._some(self._links))

    def _notice(self) -> str:
        return self._part("notice", self._filler())

    def _advert(self) -> str:
        return self._part("advert", self._filler())

    def _extras(self) -> str:
        return self._part("extras", self._words(1, 8))

    def _form(self) -> str:
        return self._part(
            "form", f"{self._filler()}<input><button>{self._words(1, 2)}</button>"
        )

    def _comments(self) -> str:
        comments = (
            self._part("comment", self._filler())
            for _ in range(self._dice.randint(1, 6))
        )
        heading = _render_element(self._dice.choice(["h2", "h3"]), self._words(1, 2))
        return self._part("comments", heading + "".join(comments))

    def _stray(self) -> str:
        """Render a line of boilerplate in an element with no landmark tag or attributes."""
        return _render_element(
            "div", self._dice.choice(["{}", "<p>{}</p>"]).format(self._stray_line())
        )

    def _stray_line(self) -> str:
        return self._dice.choice(["© ", ""]) + self._words(1, 12)

    def _filler(self) -> str:
        text = self._words(2, self._dice.choice([10, 60]))
        return self._dice.choice(
            [text, text, _render_element("p", text), _render_element("div", text)]
        )

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._words(1, 5)}</a>'
            for _ in range(self._dice.randint(2, 6))
        ]
        if self._by_chance(0.3):
            return " | ".join(links)
        return _render_element(
            "ul", "".join(_render_element("li", link) for link in links)
        )

    def _part(self, section: str, inner_html: str) -> str:
        valid_tags = [
            tag
            for tag in _OPENING_TAGS[section]
            if not (tag.startswith("p ") and "<" in inner_html)
        ]
        return _render_element(
            "div" if self._is_nameless else self._dice.choice(valid_tags), inner_html
        )

    def _some(self, *builders: Callable[[], str], odds: float = 0.5) -> str:
        shuffled = self._dice.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._by_chance(odds))

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._dice.choices(
            range(1, 10), k=self._dice.randint(min_words, max_words)
        )
        words = " ".join(string.ascii_lowercase[:length] for length in lengths)
        return words + self._dice.choice(["", ".", "."])

    def _by_chance(self, odds: float) -> bool:
        return self._dice.random() < odds


def _render_element(opening_tag: str, inner_html: str) -> str:
    return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"
