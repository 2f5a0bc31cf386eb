"""HTML extraction tests. The pages are synthetic, and some have deliberately malformed markup."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bestiary.llm import queries
from bestiary.llm.html_extraction import (
    ContentModel,
    max_sum_subarray,
    extract_main_text,
    fit_content_model,
    label_by_markup,
    extract_page_text,
)
from tests.helpers import row_multiset, make_df, collect_tuples
from tests.llm.corpus import pages, generate_text

FIRST = generate_text(40, 1)
SECOND = generate_text(30, 2)
CHATTER = generate_text(300, 3)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "<ul>" + '<li><a href="/x">Some link</a></li>' * 6 + "</ul>"
LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><main><article>{BODY}</article><aside>{CHATTER}</aside>",
    "classes": f'<div id="topMenu">{LINKS}</div><div class="post">{BODY}</div><div class="comments">{CHATTER}</div>',
    "no marks": f"<div><div>{LINKS}</div></div><div>{BODY}</div><div>{LINKS}</div><div>Copyright by us</div>",
    "tables": f"<table><tr><td><div>{LINKS}</div><td><div>{BODY}</div></table><div><div>All rights reserved",
    "interrupted": (
        f'<article><p>{FIRST}<p class="ad-slot">Buy now<form><label>Mail</label><input></form>'
        f'<script>x = "</p><p>no"</script><!-- <p>no --><div hidden>no</div><p>{SECOND}</article>'
    ),
    "comments as articles": f'<article>{BODY}<article>Nice</article></article><div id="comments"><article>{CHATTER}',
    "wrapped": f'<form><div class="has-sidebar"><main>{BODY}</main><div class="cookie-notice">Accept</div></form>',
    "topics": f'<article><p id="social-life">{FIRST}<pre><span class="comment">{SECOND}</pre><p id="ad-slot-1">Buy',
    "unnamed menu": f"<article><p>{FIRST}</p>{LINKS}<p>{SECOND}</p></article>",
    "unnamed chatter": f"<article>{BODY}</article><div><p>{CHATTER}</p></div>",
}


@pytest.fixture(scope="module")
def model(spark, data_root):
    pages_df = queries.read_table(spark, str(data_root / "sf0.01"), "pages")
    return fit_content_model(label_by_markup(pages_df, max_pages=80))


@settings(max_examples=300)
@given(st.lists(st.integers(-5, 5)))
def test_max_sum_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[max_sum_subarray(scores)]) == max(sums)


def test_max_sum_subarray_returns_first_on_tie():
    assert max_sum_subarray([2, -5, 2]) == slice(0, 1)


def test_page_texts_extracts_full_articles(spark, data_root):
    def build_expected_row(page_id, url, html):
        text = " ".join(
            unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("<article>(.*)</article>", html, re.S)[1]
                )
            ).split()
        )
        return page_id, url, text, len(text)

    data_dir = str(data_root / "sf0.01")
    rows = collect_tuples(queries.read_table(spark, data_dir, "pages"))
    assert row_multiset(queries.page_texts(spark, data_dir)) == row_multiset(
        [build_expected_row(*row) for row in rows]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_text_from_unseen_layouts(model, layout):
    for content_model in (model, ContentModel()):
        assert (
            extract_page_text(
                f"<html><head><title>Title</title></head><body>{LAYOUTS[layout]}",
                content_model,
            )
            == f"{FIRST} {SECOND}"
        )


def test_handles_entities_whitespace_and_inline_tags(model):
    html = "<article><h1> A &lt;b&gt;\n\t&#x41;&#00066; </h1><p title='a>b'>un<b>bro</b>ken 1 < 2<br>&eacute;<li>end"
    assert extract_page_text(html, model) == "A <b> AB unbroken 1 < 2 é end"


def test_model_learns_article_boundary_tags_from_labels(spark):
    def make_labelled_page(seed):
        return (
            f"<p>{generate_text(30, seed)}</p><dl><dt><i>{generate_text(5, seed + 100)}</i></dt></dl>",
            generate_text(30, seed),
        )

    labelled_df = make_df(
        spark,
        "html string, article string",
        [*map(make_labelled_page, range(20)), (None, "x"), ("<p>a", "absent")],
    )
    html, article = make_labelled_page(50)
    assert (
        extract_page_text(html, ContentModel())
        != article
        == extract_page_text(html, fit_content_model(labelled_df))
    )


def test_handles_edge_case_pages(spark, model):
    long_text = generate_text(100_000, 0)
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><script>never closed": "",
        "bare text": "bare text",
        "<article>&#" + "9" * 5_000 + ";": "�",
        "<div>" * 20_000 + "deep" + '<a b="' * 20_000: "deep",
        f"<article><p>{long_text}</p><p>End.</p></article>": f"{long_text} End.",
    }
    extracted_df = extract_main_text(
        pages(spark, [(None, None, html) for html in expected] * 2), model
    )
    assert row_multiset(extracted_df.select("html", "text")) == row_multiset(
        [*expected.items()] * 2
    )


def test_empty_input_returns_empty_result(spark):
    empty_df = pages(spark, [])
    assert extract_main_text(
        empty_df, fit_content_model(label_by_markup(empty_df))
    ).isEmpty()
