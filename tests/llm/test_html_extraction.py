"""Tests for main-text extraction: HTML flattening, the decision tree and accuracy on held-out pages."""

import re
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbflow.llm.decision_tree import Split, fit_tree
from curbflow.llm.html_blocks import extract_text_blocks
from curbflow.llm.html_extraction import (
    blocks_to_label,
    extract_main_text,
    load_starter_labels,
    train_block_tree,
)
from curbflow.llm.queries import html_main_text, read_corpus_table
from tests.llm.samples import (
    check_and_collect,
    to_multiset,
    random_text,
    with_colliding_columns,
)

# Synthetic pages, the first with semantic markup and the second without.
ANNOTATED_HTML = f"""<html><head><title>Tab</title><style>p > a {{}}</style></head><body class="sidebar">
<div id="cookie-notice">{random_text(1, 25)}</div><header><h1>Site</h1></header>
<nav><a href="/">Home</a></nav><div class="page has-sidebar"><article>
<header><h1>Fish &amp; chips</h1></header><p>{random_text(2, 40)} <a href="/x">a link</a>.
<div class="ad-slot">{random_text(3, 30)}</div><P>Short.<script>let end = "</p>";</script>
<ul><li>one<li>two</ul><form><label>Your name</label><input></form>
<section id="comments"><article><p>{random_text(4, 60)}</p></article></section></article>
<aside><p>{random_text(5, 50)}</p></aside></div><div>{random_text(6, 30)}</div><footer>&copy; Site</footer>"""
PLAIN_HTML = f"""<div><a href="/">Home</a></div><div><a href="/a">About us</a></div>
<h2>A plain title here</h2>
<div>{random_text(7, 70)}</div><div>{random_text(8, 45)}</div><div>{random_text(9, 60)}</div>
<div><a href="/t">Terms</a> <a href="/p">Privacy</a></div><div>All rights reserved</div>"""


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(load_starter_labels(spark))


def extract_article_text(html):
    article = re.search("<article>(.*)</article>", html, re.S)[1]
    blocks = re.split("</?(?:h1|p)>", re.sub("<br?>", " ", article))
    return "\n".join(
        filter(None, (" ".join(unescape(block).split()) for block in blocks))
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("a<b>b</b>\n c<br>d<p>e<hr>f", ["ab c d", "e", "f"]),
        (
            "<p title='1 > 0'>x &lt;p&gt; &amp;amp; &#233;&#x754c; 1 < 2",
            ["x <p> &amp; é界 1 < 2"],
        ),
        (
            "a<!-- <p>b --><SCRIPT>c</p></Script>d<svg/>e<svg><text>f</text></svg>",
            ["ade"],
        ),
        ("<div hidden>a</div><p style='display: none'>b</p></span></div>c<p", ["c"]),
        ("a<!-- never closed <p>b", ["a"]),
        (f"&#{'9' * 5000};", ["�"]),
        ("<div><i>" * 20_000 + "deep" + "<a b='" * 20_000, ["deep"]),
    ],
    ids=range(7),
)
def test_flattens_html_into_text_blocks(html, texts):
    assert [block[0] for block in extract_text_blocks(html)] == texts


def test_block_features():
    blocks = extract_text_blocks(
        "<nav>ab <a href=x>cd ef</a> gh</nav><main><h2>Title</h2></main>"
    )
    assert blocks == [
        ("ab cd ef gh", 4, 0.5, False, "furniture"),
        ("Title", 1, 0, True, "article"),
    ]


def test_tree_selects_split_with_lowest_impurity():
    features = np.array([[5, 1], [1, 2], [4, 3], [2, 6], [3, 8]], float)
    assert fit_tree(features, features[:, 1] > 4, 3, 1) == Split(1, 4.5, False, True)


def test_unseen_layouts_and_edge_cases(spark, tree):
    expected = [
        (
            1,
            ANNOTATED_HTML,
            f"Fish & chips\n{random_text(2, 40)} a link.\nShort.\none\ntwo",
        ),
        (
            1,
            PLAIN_HTML,
            f"A plain title here\n{random_text(7, 70)}\n{random_text(8, 45)}\n{random_text(9, 60)}",
        ),
        (
            None,
            f"<main>{f'<p>{random_text(1, 30)}' * 5000}",
            "\n".join([random_text(1, 30)] * 5000),
        ),
        (2, "", ""),
        *[(3, None, "")] * 2,
    ]
    pages_df = spark.createDataFrame(
        [row[:2] for row in expected], "page_id bigint, html string"
    )
    result_df = extract_main_text(
        with_colliding_columns(pages_df, "text", "blocks"), tree
    )
    assert check_and_collect(result_df, "page_id", "html", "text") == to_multiset(
        expected
    )
    assert extract_main_text(pages_df.filter("page_id < 0"), tree).isEmpty()


def test_tree_trained_without_labels_keeps_all_blocks(spark):
    assert train_block_tree(load_starter_labels(spark).limit(0)) is True


def test_word_counts_and_link_densities_alone_classify_held_out_pages(
    spark, corpus_dir
):
    pages_df = read_corpus_table(spark, corpus_dir, "pages")
    train_blocks_df = blocks_to_label(pages_df.filter("page_id % 2 = 0"))
    label_columns = {
        "is_content": F.expr("zone = 'article'"),
        "zone": F.lit("unmarked"),
    }
    model = train_block_tree(train_blocks_df.withColumns(label_columns))
    stripped_html_expr = (
        "regexp_replace(html, '(</?)(nav|article|footer|div)[^>]*', '$1div') AS html"
    )
    held_out_df = pages_df.filter("page_id % 2 = 1").selectExpr(
        "html AS original", stripped_html_expr
    )
    actual = extract_main_text(held_out_df, model).collect()
    assert (
        np.mean([row.text == extract_article_text(row.original) for row in actual])
        > 0.95
    )


def test_report(spark, corpus_dir):
    pages = read_corpus_table(spark, corpus_dir, "pages").collect()
    expected = [
        (page.page_id, page.url, text := extract_article_text(page.html), len(text))
        for page in pages
    ]
    assert sorted(html_main_text(spark, corpus_dir).collect()) == sorted(expected)
