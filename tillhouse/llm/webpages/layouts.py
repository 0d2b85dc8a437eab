"""Generate synthetic training pages in common web layouts, with labelled main content.

Crawled pages can be labelled only as far as their markup allows. These cover the remaining cases: layouts of plain
``div`` elements or tables, wrappers with misleading names, inline adverts, and comments longer than the article.
The text is filler, since the model uses only structural features.
"""

import random
from collections.abc import Iterator

from tillhouse.llm.webpages.dom import ROLES

# The filler letter encodes the label: one for main content, the other for boilerplate.
MAIN_LETTER, _OTHER_LETTER = "m", "o"

# Probabilities that a site marks an element's role with a semantic tag and with attributes, respectively.
_MARKUP_STYLES = [(1, 0.9), (1, 0.5), (0, 1), (0, 0.7), (0.5, 0.5), (0, 0)]
# Templates with slots for a left sidebar, the main column and a right sidebar.
_PAGE_TEMPLATES = (
    ["{}{}{}"] * 3
    + ["<div>{}<div>{}</div>{}</div>"] * 2
    + ["<table><tr><td>{}<td>{}<td>{}</table>"]
)


class _PageGenerator:
    """Generates one random page, marking element roles with semantic tags, attributes, both or neither."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._by_tag, self._by_attribute = self._random.choice(_MARKUP_STYLES)

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _text(
        self,
        min_len: int,
        max_len: int,
        letter: str = _OTHER_LETTER,
        sentence: float = 0.0,
    ) -> str:
        return letter * round(
            min_len * (max_len / min_len) ** self._random.random()
        ) + "." * self._maybe(sentence)

    def _link(self, max_len: int = 14, letter: str = _OTHER_LETTER) -> str:
        return f"<a>{self._text(3, max_len, letter)}</a>"

    def _box(self, role: str, inner: str) -> str:
        tags, keywords = (names.split() for names in ROLES[role])
        generic_tag = self._random.choice(["div", "div", "div", "section"])
        tag = (
            self._random.choice(tags)
            if tags and self._maybe(self._by_tag)
            else generic_tag
        )
        class_name = (
            self._random.choice(keywords) if self._maybe(self._by_attribute) else "box"
        )
        return f'<{tag} class="{class_name}">{f"<div>{inner}</div>" if self._maybe(0.2) else inner}</{tag}>'

    def _links(self, max_len: int) -> str:
        if self._maybe(0.3):
            return self._several(lambda: self._link(max_len) + " | ", 2, 8)
        return (
            f"<ul>{self._several(lambda: f'<li>{self._link(max_len)}</li>', 1, 7)}</ul>"
        )

    def _remark(self, max_len: int = 250) -> str:
        text = self._text(12, max_len, sentence=0.7) + f" {self._link()}" * self._maybe(
            0.4
        )
        return f"<p>{text}</p>" if self._maybe(0.5) else text

    def _menu(self) -> str:
        return self._box("menu", self._links(14))

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h1", "h2"])
        brand = f"<{tag}>{self._link(25) if self._maybe(0.6) else self._text(5, 25)}</{tag}>"
        return self._box(
            "header",
            brand
            + self._remark(80) * self._maybe(0.3)
            + self._menu() * self._maybe(0.6),
        )

    def _advert(self) -> str:
        return self._box("advert", self._several(self._remark, 1, 2))

    def _notice(self) -> str:
        return self._box("notice", self._several(self._remark, 1, 2))

    def _form(self) -> str:
        return self._box("form", self._several(lambda: self._remark(90), 1, 3))

    def _sidebar(self) -> str:
        def make_teaser() -> str:
            return f"<div><h4>{self._link(60)}</h4>{self._remark()}</div>"

        def make_snippets() -> str:
            return self._several(self._random.choice([make_teaser, self._remark]), 1, 3)

        def make_widget() -> str:
            inner = self._links(70) if self._maybe(0.5) else make_snippets()
            return f"<h3>{self._text(6, 20)}</h3>" * self._maybe(0.7) + inner

        return self._box("sidebar", self._several(make_widget, 1, 2))

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._by_tag else "div"]
        )
        opening_tag = (
            f'<{tag} class="comment">'
            if self._maybe(self._by_attribute)
            else f"<{tag}>"
        )
        byline_template = self._random.choice(
            ["", "{0}", "<div>{0}</div>", "<div>{0} {1}</div>", "<div>{1}</div>"]
        )

        def make_comment() -> str:
            byline = byline_template.format(self._link(), self._text(6, 25))
            body = self._several(
                lambda: f"<p>{self._text(15, 600, sentence=0.8)}</p>", 1, 2
            )
            return f"{opening_tag}{byline}{body}</{tag}>"

        return self._box(
            "comments",
            f"<h3>{self._text(8, 20)}</h3>" * self._maybe(0.7)
            + self._several(make_comment, 1, 6),
        )

    def _footer(self) -> str:
        return self._box(
            "footer",
            self._links(16) * self._maybe(0.5) + self._several(self._remark, 1, 2),
        )

    def _article(self) -> str:
        tag = "p" if self._maybe(0.9) else "div"

        def make_text(min_len: int, max_len: int, sentence: float = 0.9) -> str:
            return self._text(min_len, max_len, MAIN_LETTER, sentence)

        def make_paragraph() -> str:
            link = f" {self._link(40, MAIN_LETTER)} {make_text(1, 200)}" * self._maybe(
                0.2
            )
            return f"<{tag}>{make_text(2, 80) if self._maybe(0.2) else make_text(60, 1200)}{link}</{tag}>"

        def make_row() -> str:
            return f"<tr>{self._several(lambda: f'<td>{make_text(2, 40, 0.1)}</td>', 2, 3)}</tr>"

        content_builders = (
            lambda: f"<h2>{make_text(8, 70, 0.2)}</h2>",
            lambda: f"<section><h2>{make_text(8, 70, 0.2)}</h2>{self._several(make_paragraph, 1, 3)}</section>",
            lambda: f"<ul>{self._several(lambda: f'<li>{make_text(6, 160, 0.5)}</li>', 2, 5)}</ul>",
            lambda: f"<div>{self._several(make_paragraph, 1, 2)}</div>",
            lambda: f"<blockquote>{make_paragraph()}</blockquote>",
            lambda: f"<pre>{make_text(20, 400, 0.1)}</pre>",
            lambda: f"<figure><figcaption>{make_text(15, 120)}</figcaption></figure>",
            lambda: f"<table>{self._several(make_row, 1, 3)}</table>",
        )
        # Embed boilerplate only if attributes usually mark it; unmarked, even a reader would take it for main content.
        noise_builders = (
            self._advert,
            self._advert,
            self._sidebar,
            self._form,
            self._notice,
        ) * (self._by_attribute > 0.8)
        insert_prob = self._random.choice([0, 0.2, 0.5])

        def make_block() -> str:
            return (
                self._random.choice(content_builders + noise_builders)()
                if self._maybe(insert_prob)
                else make_paragraph()
            )

        body = make_paragraph() + self._several(
            make_block, 0, self._random.choice([2, 8, 20])
        )
        headline = self._random.choice(
            ["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>", ""]
        ).format(make_text(8, 90, 0.2))
        if headline and self._maybe(0.2):
            headline = self._box("header", headline)
        if self._maybe(0.4):
            body = f'<div class="{"text" if self._maybe(self._by_attribute) else "box"}">{body}</div>'
        if self._maybe(0.1):
            return headline + self._box("content", body)
        return self._box(
            "content",
            headline
            + body
            + self._some(0.12, self._footer, self._sidebar, self._comments),
        )

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._maybe(probability))

    def page(self) -> str:
        column = self._some(0.2, self._menu, self._advert) + self._article()
        column += self._some(0.2, self._advert, self._sidebar) + self._some(
            0.4, self._comments, self._form
        )
        if self._maybe(0.4):
            column = (
                f"<main>{column}</main>"
                if self._maybe(self._by_tag)
                else f'<div id="content">{column}</div>'
            )
        cells = [
            self._some(0.25, self._sidebar),
            column,
            self._some(0.5, self._sidebar),
        ]
        template = self._random.choice(_PAGE_TEMPLATES)
        page = self._some(
            0.5, self._notice, self._header, self._menu
        ) + template.format(*cells)
        page += self._some(0.85, self._footer) + self._some(0.2, self._notice)
        if self._maybe(0.15):
            page = self._box(
                self._random.choice(["sidebar", "form", "header", "content"]), page
            )
        return f"<html><body>{page}</body></html>" if self._maybe(0.9) else page

    def fragment(self) -> str:
        """Generate a page containing either only main content or no main content."""
        if self._maybe(0.4):
            self._by_tag = self._by_attribute = 1
            inner = self._some(
                0.5,
                self._notice,
                self._header,
                self._menu,
                self._advert,
                self._sidebar,
                self._footer,
            )
        else:
            template = self._random.choice(
                ["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
            )
            inner = self._several(
                lambda: template.format(self._text(2, 900, MAIN_LETTER, 0.7)), 1, 3
            )
        return f"<html><body>{inner}</body></html>" if self._maybe(0.5) else inner


def generate_example_pages(count: int) -> Iterator[str]:
    """Yield ``count`` full pages and half as many fragments. The output is deterministic."""
    yield from (_PageGenerator(seed).page() for seed in range(count))
    yield from (_PageGenerator(count + seed).fragment() for seed in range(count // 2))
