"""Generate synthetic labelled pages in common web layouts, so a model can be trained without manual labels.

The text is filler, since the model only uses structure and lengths. Each page has one of three styles:
landmark elements, divs with descriptive class names, or divs and tables with few or no class names.
"""

import random

from cardlake.llm.extraction.roles import LABEL_ATTRIBUTE

_LANDMARKS, _NAMED, _BARE = range(3)
# Maps each page part to its landmark element and commonly used class names.
_PARTS = {
    "menu": ("nav", "navbar main-menu breadcrumbs"),
    "header": ("header", "site-header masthead"),
    "footer": ("footer", "footer site-footer copyright"),
    "sidebar": ("aside", "sidebar widget related-posts share-tools"),
    "notice": ("dialog", "cookie-banner notice modal"),
    "advert": ("div class=ad", "ad-slot sponsored promo"),
    "form": ("form", "newsletter search-box"),
    "comments": ("section id=comments", "comments discussion"),
    "comment": ("article", "comment-body post"),
    "headline": ("header", "entry-header title"),
    "article": ("article", "post story article-body entry-content"),
    "main": ("main", "content main"),
}


def generate_starter_pages(count: int, seed: int = 0) -> list[str]:
    return [
        _PageGenerator(random.Random(f"{seed}-{page_idx}")).page()
        for page_idx in range(count)
    ]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._style = rng.choice((_LANDMARKS, _NAMED, _BARE, _BARE))
        self._named_anyway = [
            part for part in _PARTS if rng.random() < (0.5 if part == "main" else 0.1)
        ]
        self._paragraph_tag = rng.choice(("p", "p", "p", "div"))

    def page(self) -> str:
        if self._chance.random() < 0.08:
            self._style = _BARE
            return f"<body {LABEL_ATTRIBUTE}=1>{self._chance.choice((self._story, self._paragraph, self._prose))()}"
        columns = [self._main(), self._maybe(0.6, self._sidebar)]
        self._chance.shuffle(columns)
        middle = "".join(columns)
        if self._style == _BARE and self._chance.random() < 0.3:
            middle = f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</tr></table>"
        top = self._some(0.5, self._notice, self._header, self._menu, self._advert)
        bottom = self._some(
            0.35, self._advert, self._form, self._stray, self._notice
        ) + self._maybe(0.9, self._footer)
        return self._wrapped(top + self._wrapped(middle) + bottom)

    def _main(self) -> str:
        comments = self._maybe(0.5, self._comments)
        if self._chance.random() < 0.2:
            return self._part("main", self._story(), label=1) + comments
        if self._style != _BARE and self._chance.random() < 0.2:
            return self._part("article", self._story() + comments, label=1)
        column = self._part("article", self._story(), label=1) + comments
        return self._part("main", column) if self._chance.random() < 0.7 else column

    def _story(self) -> str:
        title = f"<h1>{self._words(1, 12)}</h1>"
        title = self._chance.choice(
            (title, title, title, self._part("headline", title), "")
        )
        if self._chance.random() < 0.08:
            return title + self._times(3, 8, lambda: f"{self._prose()}<br>")
        weights = {
            self._paragraph: 30,
            self._heading: 3,
            self._list: 2,
            self._inset: 3,
            self._table: 1,
            self._menu: 1,
        }
        if self._style != _BARE:
            weights |= {
                self._advert: 2,
                self._sidebar: 1,
                self._form: 1,
                self._notice: 1,
                self._footer: 1,
            }
        count = self._chance.choice(
            (2, 4, 6, 9, 14, 20) if self._style == _BARE else (0, 1, 2, 4, 8, 20)
        )
        blocks = [
            self._paragraph(),
            *[
                builder()
                for builder in self._chance.choices(
                    [*weights], [*weights.values()], k=count
                )
            ],
        ]
        if self._chance.random() < 0.2:
            tag = self._chance.choice(("section", "div"))
            blocks = [
                f"<{tag}>{''.join(blocks[start : start + 4])}</{tag}>"
                for start in range(0, len(blocks), 4)
            ]
        return title + self._wrapped("".join(blocks))

    def _paragraph(self) -> str:
        return f"<{self._paragraph_tag}>{self._prose()}</{self._paragraph_tag}>"

    def _prose(self) -> str:
        words = self._words(
            *self._chance.choice(((1, 4), (4, 25), (25, 70), (25, 70), (70, 250)))
        )
        return f"{words} {self._maybe(0.2, self._link)}"

    def _heading(self) -> str:
        return "<{0}>{1}</{0}>".format(
            f"h{self._chance.randint(2, 6)}", self._words(1, 8)
        )

    def _list(self) -> str:
        list_tag, item_tag = self._chance.choice(
            (("ul", "li"), ("ol", "li"), ("dl", "dd"), ("dl", "dt"))
        )
        return f"<{list_tag}>{self._times(2, 6, lambda: f'<{item_tag}>{self._words(1, 20)}</{item_tag}>')}</{list_tag}>"

    def _inset(self) -> str:
        tag = self._chance.choice(("blockquote", "pre", "div", "figcaption"))
        return f"<{tag}>{self._chance.choice((self._words(3, 60), self._paragraph()))}</{tag}>"

    def _table(self) -> str:
        cells = self._times(2, 3, lambda: f"<td>{self._words(1, 5)}")
        return f"<table><tr>{cells.replace('<td>', '<th>')}<tbody><tr>{cells}<tr>{cells}</table>"

    def _menu(self) -> str:
        return self._part("menu", self._links(), label=0)

    def _header(self) -> str:
        site_name = "<{0}>{1}</{0}>".format(
            self._chance.choice(("h1", "div")), self._link()
        )
        return self._part(
            "header", site_name + self._some(0.5, self._stray, self._menu)
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._maybe(0.5, self._links) + self._line(), label=0
        )

    def _sidebar(self) -> str:
        builders = self._links, self._links, self._line
        widgets = self._times(
            1, 3, lambda: self._heading() + self._chance.choice(builders)()
        )
        return self._part("sidebar", widgets, label=0)

    def _notice(self) -> str:
        return self._part(
            "notice", self._line() + self._maybe(0.5, self._link), label=0
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._chance.choice((self._line, self._link))(), label=0
        )

    def _form(self) -> str:
        return self._part(
            "form", self._maybe(0.5, self._heading) + self._line(), label=0
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._chance.choice((self._link(), self._words(1, 3)))
            body = self._line() if self._style == _BARE else self._paragraph()
            return self._part("comment", f"<div>{author}</div>{body}")

        thread = self._times(1, 5 if self._style == _BARE else 12, build_comment)
        return self._part("comments", self._maybe(0.7, self._heading) + thread, label=0)

    def _stray(self) -> str:
        return f"<div>{self._words(2, 12)}</div>"

    def _line(self) -> str:
        words = self._words(2, 35 if self._style == _BARE else 80)
        return self._chance.choice((words, f"<p>{words}</p>"))

    def _links(self) -> str:
        if self._chance.random() < 0.3:
            return self._times(2, 8, lambda: f"{self._link()} | ")
        return f"<ul>{self._times(2, 8, lambda: f'<li>{self._link()}</li>')}</ul>"

    def _link(self) -> str:
        return f"<a href=#>{self._words(1, 6)}</a>"

    def _part(self, part: str, inner_html: str, label: int | None = None) -> str:
        landmark, class_names = _PARTS[part]
        style = min(self._style, _NAMED) if part in self._named_anyway else self._style
        start_tag = (
            landmark,
            f"div class={self._chance.choice(class_names.split())}",
            "div",
        )[style]
        label_attribute = "" if label is None else f" {LABEL_ATTRIBUTE}={label}"
        return f"<{start_tag}{label_attribute}>{inner_html}</{start_tag.split()[0]}>"

    def _wrapped(self, inner_html: str) -> str:
        depth = self._chance.choice((0, 0, 1, 2))
        return "<div>" * depth + inner_html + "</div>" * depth

    def _words(self, min_count: int, max_count: int) -> str:
        return " ".join(["lorem"] * self._chance.randint(min_count, max_count))

    def _times(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _maybe(self, probability: float, builder) -> str:
        return builder() if self._chance.random() < probability else ""

    def _some(self, probability: float, *builders) -> str:
        return "".join(self._maybe(probability, builder) for builder in builders)
