"""Tests for lenient HTML parsing, tree-consistent score decoding and article extraction on held-out pages."""

import html
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_tuples
from tests.llm.rows import table
from tests.rows import read_rows
from tillhouse.llm.tables import read_corpus
from tillhouse.llm.webpages.dom import Forest
from tillhouse.llm.webpages.extract import decode, train_extractor

FIRST_PARAGRAPH = "The council met on Tuesday to decide on the new bridge, which has been planned for more than a decade."
SECOND_PARAGRAPH = "Work is to start in spring & should be finished within two years, according to the engineers' report."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><h2>What next</h2><p>{html.escape(SECOND_PARAGRAPH).replace('report', '<a href=r>report</a>')}</p>"
ARTICLE_TEXT = (
    f"Bridge approved\n\n{FIRST_PARAGRAPH}\n\nWhat next\n\n{SECOND_PARAGRAPH}"
)
NAV_LINKS_HTML = "<ul>" + "<li><a href=x>Section</a>" * 6 + "</ul>"
COMMENT_HTML = (
    "<p>"
    + "I have lived here for thirty years and I do not believe a word of this. " * 4
    + "</p>"
)
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>The Daily</a></h1><nav>{NAV_LINKS_HTML}</nav></header>
        <div class="cookie-banner"><p>We use cookies to improve your experience on this site.</p></div>
        <main><article><header><h1>Bridge approved</h1></header>{BODY_HTML}
        <div class="ad-slot">Buy shoes today.</div></article>
        <section id=comments><h3>Comments</h3>{f"<article class=comment>{COMMENT_HTML}</article>" * 4}</section></main>
        <aside><p>About us: we are a small paper that has covered the valley since 1901.</p>{NAV_LINKS_HTML}</aside>
        <form><label>Get our newsletter every morning.</label><input></form><footer>© The Daily</footer>""",
    "classes": f"""<body class="has-sidebar"><div id=masthead>The Daily</div><div class=mainMenu>{NAV_LINKS_HTML}</div>
        <div class=wrap><div class=post><h1>Bridge approved</h1><div class=entry-content>{BODY_HTML}</div></div>
        <div class=replies>{f"<div><b>Reader</b>{COMMENT_HTML}</div>" * 3}</div><div class=sidebar>{NAV_LINKS_HTML}</div></div>
        <div id=footer><p>All rights reserved. No part of this page may be copied.</p></div>""",
    "bare": f"""<div class=a1>{NAV_LINKS_HTML}</div><div class=b2><div class=c3><h1>Bridge approved</h1>{BODY_HTML}</div>
        <div class=d4><h3>Most read</h3>{NAV_LINKS_HTML}</div></div><div class=e5>© The Daily <a href=p>Privacy</a></div>""",
    "table": f"<TABLE><TR><TD>{NAV_LINKS_HTML}<TD><H1>Bridge approved</H1>{BODY_HTML}</TABLE><DIV><A>Home</A> | <A>Contact</A></DIV>",
}


@pytest.fixture(scope="module")
def extractor(spark, shop_dir):
    return train_extractor(
        read_corpus(spark, shop_dir, "pages").filter("page_id % 2 = 0")
    )


# Most of this markup is intentionally malformed.
@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a\n  <b>b</b>c<br>d<p>e</p>f", ["a bc d", "e", "f"]),
        (
            "<title>no</title><script>'</p>'</script><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "&lt;b&gt; &amp;amp; &#x1F45F; &copy 1 < 2 &#" + "9" * 5000 + ";",
            ["<b> &amp; 👟 © 1 < 2 �"],
        ),
        ('<p title="a>b">x<span hidden>no<span>no</span>no</span>y', ["xy"]),
        ('x<div style="display: none"><p>no</div>z', ["x", "z"]),
        (
            "</div><![ endif]-->a<select><option>no</select><svg/>b<p class='open",
            ["ab"],
        ),
    ],
    ids=range(6),
)
def test_parses_text_blocks(page, blocks):
    assert list(filter(None, Forest([page]).texts)) == blocks


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_finds_highest_scoring_consistent_selection(nodes):
    parents = [raw_parent % max(node, 1) for node, (raw_parent, _) in enumerate(nodes)]
    scores = [score for _, score in nodes]

    def is_consistent(selected) -> bool:
        required_parents = {
            parents[node] for node in range(1, len(nodes)) if selected[node]
        }
        return all(selected[node] == (node in required_parents) for node in parents[1:])

    candidates = filter(
        is_consistent, itertools.product([False, True], repeat=len(nodes))
    )
    selected = decode(parents, scores)
    assert is_consistent(selected)
    assert sum(itertools.compress(scores, selected)) == max(
        sum(itertools.compress(scores, mask)) for mask in candidates
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(extractor, layout):
    assert extractor.extract([LAYOUTS[layout]]) == [ARTICLE_TEXT]


@pytest.mark.parametrize("disguised", [False, True])
def test_extracts_held_out_articles_with_and_without_semantic_tags(
    extractor, shop_dir, disguised
):
    pages = [row["html"] for row in read_rows(shop_dir, "pages") if row["page_id"] % 2]
    articles = [
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages
    ]
    if disguised:
        pages = [
            re.sub(r"<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page)
            for page in pages
        ]
    expected = [
        html.unescape(re.sub("<[^>]*>", " ", article)).split() for article in articles
    ]
    n_correct = sum(
        text.split() == words for text, words in zip(extractor.extract(pages), expected)
    )
    assert n_correct >= (0.95 if disguised else 1) * len(pages)


def test_handles_null_empty_duplicate_long_and_deeply_nested_pages(spark, extractor):
    expected = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>© The Daily</footer>": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{FIRST_PARAGRAPH}' * 10_000}": "\n\n".join(
            [FIRST_PARAGRAPH] * 10_000
        ),
        f"<article>{'<div>' * 20_000}<h1>Bridge approved</h1>{BODY_HTML}": ARTICLE_TEXT,
    }
    pages = table(spark, "html string", zip([*expected] * 2))
    assert (
        collect_tuples(pages.select("html", extractor.main_text("html")))
        == [*expected.items()] * 2
    )
