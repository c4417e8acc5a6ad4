"""Tests for main-text extraction on synthetic pages with different layouts."""

import html
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislerank.llm import queries
from aislerank.llm.main_text import (
    TokenWeights,
    max_sum_span,
    extract_main_text,
    fit_token_weights,
    self_labelled_pages,
)
from tests.comparing import assert_rows_equal
from tests.llm import plain

PAGES_SCHEMA = "page_id bigint, url string, html string"
PROSE = " ".join(["Many plain words make up this paragraph."] * 4)
BODY_HTML = f"<h1>The title</h1><p>{PROSE}</p><p>A <a href='/x'>linked</a> and <b>bo</b>ld &amp; \n short one.<p>End."
EXPECTED_TEXT = f"The title\n{PROSE}\nA linked and bold & short one.\nEnd."
MENU_HTML = "<ul>" + "<li><a href='/'>Some section</a></li>" * 5 + "</ul>"
COMMENTS_HTML = f"<section id='comments'><h2>Replies</h2><article><p>{PROSE} {PROSE}</p></article></section>"
FRAGMENTS = [
    *"<>/='\" &x",
    "<p",
    "<article>",
    "</div>",
    "<nav>",
    "<!--",
    "<h1>",
    "&#0;",
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{BODY_HTML}</article>{COMMENTS_HTML}</main>",
    "classes": f"<div class=cookieBar>We use cookies.</div><div id='post'>{BODY_HTML}</div><div class=sidebar>{PROSE}</div>",
    "no hints": f"<div>{MENU_HTML}</div><div>{BODY_HTML}</div><div>All of this belongs to its authors.</div>",
    "title apart": f"<div>{MENU_HTML}</div><div>{BODY_HTML.replace('</h1>', '</h1><div>')}</div></div><div>Small print.</div>",
    "title beside": f"<div class=post-title>{BODY_HTML.replace('</h1>', '</h1></div><div class=post-body>')}</div>",
    "plain title beside": f"<div>{BODY_HTML.replace('</h1>', '</h1></div><div>')}</div><div><p>Small print.</p></div>",
    "links within": f"<main><div class=post>{BODY_HTML}<p><a>A</a> | <a>B</a> | <a>C</a></div><p>More</main>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td><a href='/'>Elsewhere</a></table>",
    "wrapped in a form": f"<form><div class='has-sidebar'><article>{BODY_HTML}</article></div><input></form>",
    "teasers": f"<article><p>Another story</p></article><article>{BODY_HTML}</article><div>{PROSE} {PROSE}</div>",
    "scripts": f"<TITLE>a<b</TITLE><script>x='</p><p>'</script><!-- <p>old</p> --><ARTICLE data-x='a>b'>{BODY_HTML}<styl",
}


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_span_matches_brute_force(scores):
    sums = [
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[max_sum_span(scores)]) == max([0, *sums])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert TokenWeights().main_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_removes_nested_boilerplate_without_truncating_article():
    page = (
        "<article><header><h1>A <i>b</i></h1><p>By someone</p></header>"
        "<p>One</p><div class='ad-slot'><div>Buy</div></div>"
        f"<aside>{MENU_HTML}</aside><p hidden>No</p><p class=promo>Sale<p>Two&#33;<br>Three<footer>Tags</footer></article>"
    )
    assert TokenWeights().main_text(page) == "A b\nOne\nTwo!\nThree"


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
@settings(deadline=None)
def test_malformed_html_returns_trimmed_lines(page):
    text = TokenWeights().main_text(page)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize("piece", ["<div>", "<", "<a b='", "</p>", "<script", "<!--"])
def test_parses_long_malformed_pages_in_linear_time(piece):
    assert TokenWeights().main_text("<p>Text</p>" + piece * 50_000).startswith("Text")


def test_out_of_range_character_reference_decodes_to_replacement_character():
    assert (
        TokenWeights().main_text("a&#" + "9" * 5000 + ";b &#" + "0" * 5000 + "65;")
        == "a�b A"
    )


def test_training_on_labelled_pages_changes_extracted_text(table):
    page = f"<div><p>{PROSE}</p></div><p>{'Some small print. ' * 8}</p>"
    labelled_df = table(
        "html string, main_text string",
        [(page, PROSE)] * 300 + [(None, None), (page, "?")],
    )
    weights = fit_token_weights(labelled_df)
    assert TokenWeights().main_text(page) != PROSE == weights.main_text(page)
    assert weights.of("word inside densest") > 0 > weights.of("tag p outside densest")


def test_handles_edge_case_rows_and_empty_tables(table, with_clashes):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU_HTML}</nav>"),
        (None, "u", "😀 x"),
    ] + [(4, "u", BODY_HTML)] * 2
    pages_df = with_clashes(table(PAGES_SCHEMA, rows)).withColumnRenamed("new", "text")
    empty_df = table(PAGES_SCHEMA, [])
    weights = fit_token_weights(self_labelled_pages(pages_df))
    texts = ["", "", "", "😀 x", EXPECTED_TEXT, EXPECTED_TEXT]
    assert_rows_equal(
        extract_main_text(pages_df, weights),
        [(*row[:2], text, len(text)) for row, text in zip(rows, texts)],
    )
    assert (
        extract_main_text(
            empty_df, fit_token_weights(self_labelled_pages(empty_df))
        ).count()
        == 0
    )


def test_main_texts_query_returns_exact_article_text(spark, shop):
    expected = []
    for page_id, url, page in plain.read_rows(shop, "pages", "page_id", "url", "html"):
        parts = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.main_texts(spark, shop), expected)


def test_extracts_full_article_split_across_sibling_containers(spark, shop):
    page = (
        f"<div>{MENU_HTML}</div><div><h1>The title</h1><p>{PROSE}</p></div><div class=ad>Buy</div>"
        f"<div><p>{PROSE}</p><p>{PROSE}</p></div><div><p>{PROSE}</p></div><div><p>Small print.</p></div>"
    )
    weights = fit_token_weights(
        self_labelled_pages(spark.read.parquet(f"{shop}/pages.parquet"))
    )
    assert (
        weights.main_text(page)
        == TokenWeights().main_text(page)
        == "\n".join(["The title", *[PROSE] * 4])
    )


def test_weights_fitted_on_one_layout_generalize_to_others(spark, shop):
    weights = fit_token_weights(
        self_labelled_pages(spark.read.parquet(f"{shop}/pages.parquet"))
    )
    assert weights.counts and {
        weights.main_text(page) for page in LAYOUTS.values()
    } == {EXPECTED_TEXT}
    unmarked_comments_page = f"<div>{BODY_HTML}</div><div><div><p>{PROSE}</p></div><div><p>{PROSE}</p></div></div>"
    assert (
        weights.main_text(unmarked_comments_page)
        == EXPECTED_TEXT
        != TokenWeights().main_text(unmarked_comments_page)
    )
