"""Test main text extraction: exact inference, malformed markup, and layouts not seen in training."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cardlake.llm.extraction.dom import TEXT, Tree
from cardlake.llm.extraction.forest import CONTENT, Forest
from cardlake.llm.extraction.main_text import extract_main_text, train_extractor
from cardlake.llm.extraction.starter_pages import generate_starter_pages
from cardlake.llm.extraction.tree_model import N_STATES, sum_product
from cardlake.sources.literals import create_local_df
from tests.llm.corpus import sorted_rows, generate_text

# All pages, comments and notices are synthetic test data.
BLOCKS = [
    "A title",
    generate_text(1, 60),
    "No.",
    generate_text(2, 90),
    "All rights reserved.",
    generate_text(3, 40),
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(6))
    + "</ul>"
)
THREAD_HTML = "".join(
    f'<article class="post"><p>{generate_text(n, 120)}</p></article>'
    for n in range(200)
)
LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{generate_text(4, 70)}"
    f"</aside><footer>{generate_text(5, 30)}</footer>",
    "long thread": f'<main><article>{ARTICLE_HTML}</article><section id="comments"><h2>Replies</h2>{THREAD_HTML}</section></main>',
    "thread inside": f'<article>{ARTICLE_HTML}<div class="comments">{THREAD_HTML}</div></article>',
    "names": f'<div id="cookieBanner"><p>{generate_text(6, 40)}</p></div><div class="page has-sidebar"><div class="post-body">'
    f'{ARTICLE_HTML}</div><div class="side-col"><p>{generate_text(7, 80)}</p></div></div><div class="foot">{generate_text(8, 9)}</div>',
    "clutter inside": "<article>"
    + ARTICLE_HTML.replace(
        "<p>No.",
        f'<div class="ad">{generate_text(9, 20)}</div><span class="share">Share</span><p>No.',
    )
    + f"<form><p>{generate_text(10, 15)}</p><button>Send</button></form></article>",
    "no names": f"<div><div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{LINKS_HTML}</div></div>"
    f"<div>{generate_text(11, 8)}</div></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>{generate_text(12, 7)}</table>",
    "form around all": f'<form id="page"><div class="menu">{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>',
    "text beside": f"<div>{generate_text(13, 25)}</div><article>{ARTICLE_HTML}</article><div><p>{generate_text(14, 30)}</p></div>",
    "telling heading": "<main>"
    + ARTICLE_HTML.replace("<h1>", '<h1 id="legal-notice" class="page-header">')
    + "</main>",
    "nothing else": ARTICLE_HTML,
}


def make_pages(spark, rows):
    pages_df = create_local_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)
    return pages_df.withColumns({name: lit(0) for name in ("text", "extracted", "lot")})


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(make_pages(spark, []))


def test_sum_product_matches_brute_force_enumeration():
    forest = Forest([Tree("<div><p>a<p>b</div>c")])
    rng = np.random.default_rng(0)
    n_nodes = len(forest.kind)
    unary = rng.normal(size=(n_nodes, N_STATES))
    pairwise = rng.normal(size=(N_STATES, N_STATES))
    marginals = np.zeros_like(unary)
    edges = np.zeros_like(pairwise)
    for states in map(np.array, product(range(N_STATES), repeat=n_nodes)):
        pairs = states[forest.parent[1:]], states[1:]
        weight = np.exp(unary[np.arange(n_nodes), states].sum() + pairwise[pairs].sum())
        marginals[np.arange(n_nodes), states] += weight
        np.add.at(edges, pairs, weight)
    actual_marginals, actual_edges = sum_product(forest, unary, pairwise)
    assert actual_marginals == pytest.approx(marginals / marginals[0].sum())
    assert actual_edges == pytest.approx(edges / marginals[0].sum())


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a \n b&nbsp;c<br>d </p><P>e<b>f</b> <i>g", ["a b c d", "ef g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9; &copy &am 1 < 2",
            ["<p> &amp; éé © &am 1 < 2"],
        ),
        ("&#" + "9" * 5000 + "; &#000000000065;", ["\ufffd A"]),
        (
            '<script>var t="</p><!--";</script>a<style>p{}</style><!-- <p>x --><title>t</title>b',
            ["ab"],
        ),
        (
            '<a title="1 > 0" href=x>a</a><p hidden>b</p><span style="display: none">c<span>d</span>e</span>f',
            ["af"],
        ),
        (
            "<div>a<p>b</div>c</span></div><svg/>d<button>x</button><hr>e",
            ["a", "b", "cd", "e"],
        ),
        ("a<p class='never closed", ["a"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("<pre><span class=comment># kept</span>\ncode</pre>", ["# kept code"]),
    ],
    ids="spacing references huge-reference scripts hidden stray-tags open-tag open-comment code".split(),
)
def test_parses_blocks_from_malformed_and_edge_case_markup(html, blocks):
    assert Tree(html).texts == blocks


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    extracted_df = extract_main_text(
        make_pages(spark, [(0, name, html) for name, html in LAYOUTS.items()]), model
    )
    assert {
        row.url: row.text.split("\n\n") for row in extracted_df.collect()
    } == dict.fromkeys(LAYOUTS, BLOCKS)


def test_accuracy_on_held_out_starter_pages(model):
    forest = Forest([Tree(page) for page in generate_starter_pages(300, seed=1)])
    is_correct = (model.content_marginals(forest) > 0.5) == (forest.states() == CONTENT)
    assert is_correct[forest.kind == TEXT].mean() > 0.97


def test_handles_edge_case_pages(spark, model):
    paragraphs = [generate_text(i, 30) for i in range(8000)]
    cases = [
        (1, "u", None, ""),
        (1, "u", None, ""),
        (None, None, "", ""),
        (2, "u", f"<nav>{LINKS_HTML}</nav><footer>{generate_text(1, 20)}</footer>", ""),
        (3, "u", generate_text(1, 50), generate_text(1, 50)),
        (4, "u", "<div>" * 5000 + ARTICLE_HTML, "\n\n".join(BLOCKS)),
        (5, "u", "<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        (6, "u", f"<nav>{LINKS_HTML}</nav><article><p>Hi.</p></article>", "Hi."),
    ]
    extracted_df = extract_main_text(
        make_pages(spark, [case[:3] for case in cases]), model
    )
    assert sorted_rows(extracted_df.select("page_id", "text").collect()) == sorted_rows(
        case[::3] for case in cases
    )
    assert extract_main_text(make_pages(spark, []), model).collect() == []


def test_learns_site_specific_layout_from_labelled_pages(spark):
    def make_html(seed, label_attr=""):
        return f"<div><p>{generate_text(seed, 90)}</p></div><blockquote{label_attr}>{generate_text(-seed, 12)}</blockquote>"

    labelled_df = make_pages(
        spark, [(i, None, make_html(i, " data-content=1")) for i in range(1, 30)]
    )
    extracted_df = extract_main_text(
        make_pages(spark, [(0, None, make_html(99))]),
        train_extractor(labelled_df, n_starter_pages=0),
    )
    assert extracted_df.first().text == generate_text(-99, 12)
