"""Synthetic labelled pages with common layouts and random words, to bootstrap the content model.

They supply training examples without semantic markup, which cannot be auto-labelled from a crawl.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random
from string import ascii_lowercase

# Maps each page section to its semantic element and common CSS class names.
_PAGE_SECTIONS = {
    "advert": ("div class='ad'", ["ad", "advert", "sponsored", "promo"]),
    "article": ("article", ["post", "article", "story", "entry"]),
    "body": ("div", ["entry-content", "post-body", "text"]),
    "byline": ("div class='byline'", ["byline"]),
    "comments": ("section id='comments'", ["comments", "discussion", "replies"]),
    "footer": ("footer", ["footer", "site-footer"]),
    "header": ("header", ["header", "page-head"]),
    "main": ("main", ["main", "content"]),
    "menu": ("nav", ["nav", "menu", "breadcrumb"]),
    "notice": ("div role='dialog'", ["cookie-banner", "notice", "consent"]),
    "related": ("aside", ["related", "share", "tags"]),
    "sidebar": ("aside", ["sidebar", "widget"]),
}


def generate_starter_pages(count: int = 1000, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` synthetic (HTML, main text) pairs."""
    return [
        _PageGenerator(Random(f"{seed}:{index}")).render() for index in range(count)
    ]


class _PageGenerator:
    """Generates one page. Semantic tags or class names mark all, some or none of its sections."""

    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._style = rng.choice(["semantic", "named", "mixed", "sparse", "unmarked"])
        self._main_text: list[str] = []

    def render(self) -> tuple[str, str]:
        maybe, choice = self._maybe, self._random.choice
        if self._random.random() < 0.04:
            paragraphs = self._several(2, lambda: self._content("p", choice([5, 60])))
            return paragraphs, "\n\n".join(self._main_text)
        top = (
            maybe(0.3, self._notice) + maybe(0.6, self._header) + maybe(0.7, self._menu)
        )
        column = maybe(0.3, self._advert) + maybe(0.94, self._article)
        column += (
            maybe(0.2, self._related)
            + maybe(0.45, self._comments)
            + maybe(0.2, self._form)
        )
        column = choice(
            [column, column, self._part("main", column), _render_element("div", column)]
        )
        columns = self._random.sample([column, maybe(0.55, self._sidebar)], 2)
        columns_html = "".join(columns)
        middle = choice([columns_html, _render_element("div", columns_html)])
        bottom = maybe(0.85, self._footer) + maybe(0.1, self._notice)
        page = top + middle + bottom
        table_layouts = top + _render_table(columns) + bottom, _render_table(
            [top], columns, [bottom]
        )
        page = choice(
            [page] * 6 + [_render_element("div", page)] * 3 + [*table_layouts]
        )
        return _render_element("html", _render_element("body", page)), "\n\n".join(
            self._main_text
        )

    def _article(self) -> str:
        choice = self._random.choice
        if self._random.random() < 0.08:
            self._main_text.append(f"{self._words(1) * 60} {self._words(200)}")
            return choice([self._part("main", self._main_text[0]), self._main_text[0]])
        header = self._maybe(
            0.85, lambda: self._content(choice(["h1"] * 5 + ["h2"]), 10)
        )
        outer_header, header = choice([("", header)] * 7 + [(header, "")])
        if self._style in ("semantic", "named"):
            header += self._maybe(0.3, lambda: self._part("byline", self._words(6)))
            header = choice([header, header, self._part("header", header)])
        paragraph_tag = choice(["p"] * 5 + ["div"])
        body = self._several(
            choice([1, 3, 8, 14]), lambda: self._article_block(paragraph_tag)
        )
        body = choice([body] * 3 + [self._part("body", body)])
        body += self._maybe(0.15, self._related)
        if self._style in ("semantic", "named"):
            body += self._maybe(0.15, self._footer) + self._maybe(0.15, self._comments)
        return outer_header + self._part(
            choice(["article"] * 4 + ["main"]), header + body
        )

    def _article_block(self, paragraph_tag: str) -> str:
        content = self._content
        repeat = self._several
        choice = self._random.choice
        rare_blocks = [
            lambda: content(choice(["h2", "h3", "h4"]), 6) + content(paragraph_tag, 60),
            lambda: _render_element(
                choice(["ul", "ol"]), repeat(5, lambda: content("li", 9))
            ),
            lambda: _render_element("blockquote", content("p", 30)),
            lambda: _render_element("figure", content("figcaption", 10)),
            lambda: _render_element("dl", content("dt", 3) + content("dd", 15)),
            lambda: _render_element(
                "table", repeat(3, lambda: _render_element("tr", self._cells()))
            ),
            lambda: _render_element(
                "section", content("h2", 6) + repeat(3, lambda: content("p", 80))
            ),
            lambda: _render_element("div", repeat(3, lambda: content("p", 80))),
            lambda: content("pre", 20),
            lambda: content(paragraph_tag, 40) + self._interruption(),
            lambda: content(paragraph_tag, 40) + self._interruption(),
        ]
        if self._random.random() < 0.3:
            return choice(rare_blocks)()
        return content(paragraph_tag, choice([3, 20, 80, 150]))

    def _interruption(self) -> str:
        if self._style in ("semantic", "named"):
            return self._random.choice(
                [self._advert, self._notice, self._sidebar, self._form]
            )()
        return self._form()

    def _content(self, tag: str, max_words: int) -> str:
        words = self._words(max_words).split()
        self._main_text.append(" ".join(words))
        if tag != "h1" and self._random.random() < 0.2:
            words[:3] = [_render_element("a href='/more'", " ".join(words[:3]))]
        return _render_element(tag, " ".join(words))

    def _cells(self) -> str:
        return self._content("th", 2) + self._several(2, lambda: self._content("td", 3))

    def _header(self) -> str:
        choice = self._random.choice
        site_name = _render_element(
            choice(["h1", "div"]), choice([self._link(), self._words(3)])
        )
        tagline = self._maybe(0.4, lambda: self._prose(8))
        return self._part("header", site_name + tagline + self._maybe(0.5, self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _related(self) -> str:
        return self._part("related", self._maybe(0.5, self._heading) + self._links(8))

    def _sidebar(self) -> str:
        about = self._maybe(0.5, lambda: self._prose(60))
        return self._part(
            "sidebar", self._heading() + about + self._maybe(0.85, self._links)
        )

    def _notice(self) -> str:
        return self._part("notice", self._prose(40) + self._maybe(0.5, self._link))

    def _advert(self) -> str:
        return self._part("advert", self._prose(25) + self._maybe(0.4, self._link))

    def _footer(self) -> str:
        footer_text = self._prose(self._random.choice([5, 30]))
        return self._part("footer", self._maybe(0.5, self._links) + footer_text)

    def _form(self) -> str:
        return _render_element(
            "form",
            self._prose(20) + "<input>" + _render_element("label", self._words(3)),
        )

    def _comments(self) -> str:
        def render_comment() -> str:
            return _render_element("div", author + self._prose(80))

        author = self._random.choice(
            [_render_element("div", self._link()), _render_element("b", self._words(2))]
        )
        return self._part(
            "comments", self._heading() + self._several(6, render_comment)
        )

    def _links(self, max_words: int = 2) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 6))]
        list_html = _render_element(
            "ul", "".join(_render_element("li", link) for link in links)
        )
        return self._random.choice([list_html, " | ".join(links)])

    def _link(self, max_words: int = 2) -> str:
        return _render_element("a href='/other'", self._words(max_words))

    def _heading(self) -> str:
        return _render_element(self._random.choice(["h2", "h3", "h4"]), self._words(3))

    def _prose(self, max_words: int) -> str:
        words = self._words(max_words)
        return self._random.choice([words, _render_element("p", words)])

    def _part(self, section: str, inner_html: str) -> str:
        element, class_names = _PAGE_SECTIONS[section]
        tags = {
            "semantic": element,
            "named": f"div class='{self._random.choice(class_names)}'",
            "unmarked": "div",
        }
        tags["sparse"] = element if section in ("article", "main") else "div"
        return _render_element(
            tags.get(self._style) or self._random.choice(list(tags.values())),
            inner_html,
        )

    def _words(self, max_words: int) -> str:
        count = self._random.randint(1, max_words)
        return " ".join(["".join(self._random.choices(ascii_lowercase, k=5))] * count)

    def _maybe(self, probability: float, render_fn: Callable[[], str]) -> str:
        return render_fn() if self._random.random() < probability else ""

    def _several(self, max_count: int, render_fn: Callable[[], str]) -> str:
        return "".join(render_fn() for _ in range(self._random.randint(1, max_count)))


def _render_table(*rows: list[str]) -> str:
    cells = ("".join(_render_element("td", cell) for cell in row) for row in rows)
    return _render_element(
        "table", "".join(_render_element("tr", row) for row in cells)
    )


def _render_element(start_tag: str, inner_html: str) -> str:
    return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
