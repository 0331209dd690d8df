"""Tests that extraction returns the full article without boilerplate. All pages are synthetic."""

from __future__ import annotations

import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from keelwatch.llm import queries
from keelwatch.llm.html_blocks import extract_blocks
from keelwatch.llm.html_extraction import extract_main_text
from tests.llm.support import (
    collect_and_check_passthrough,
    read_column_by_id,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan

NEAR_GOOD_TEXT = (
    "It was one of the days on which the river is too high for the ferry to cross."
)
GOOD_TEXT = " ".join([NEAR_GOOD_TEXT] * 3)
KEYWORDS = "cheap ferry tickets river crossing timetable discount offers best prices book today"
NAV_LINKS_HTML = '<p><a href="/">Home</a> | <a href="/news">All the news</a></p>'
HTML_FRAGMENTS = [*"<>/!-[&#;=\"' x1", "<p", "</p>", "<a>", "<li>", "<svg>", "<br>"]

# Each case maps a page's HTML to its expected main-text blocks.
NON_SEMANTIC_HTML_CASES = {
    f"<p>{GOOD_TEXT}</p><p>Short.</p><p>{GOOD_TEXT}</p>": [
        GOOD_TEXT,
        "Short.",
        GOOD_TEXT,
    ],
    f"{NAV_LINKS_HTML}<p>Log in<h1>Title</h1><p>By Ann<p>{GOOD_TEXT}<p>Top": [
        "Title",
        "By Ann",
        GOOD_TEXT,
    ],
    f"<p>{GOOD_TEXT}</p><p>So.</p><p>{NEAR_GOOD_TEXT}</p><p>Print</p>{NAV_LINKS_HTML}<p>{NEAR_GOOD_TEXT}</p>": [
        GOOD_TEXT,
        "So.",
        NEAR_GOOD_TEXT,
    ],
    f"<p>{GOOD_TEXT}</p><p>{KEYWORDS}</p><p>{GOOD_TEXT}</p>": [GOOD_TEXT, GOOD_TEXT],
    f'<p>{GOOD_TEXT}</p><div id="readerComments"><article>{GOOD_TEXT}</article></div>': [
        GOOD_TEXT
    ],
    f'<p class="cookie-notice">{GOOD_TEXT}<p>{GOOD_TEXT}<form><p>{GOOD_TEXT}</p></form>': [
        GOOD_TEXT
    ],
    f'<div class="page has-sidebar">{GOOD_TEXT}<br><br>{NEAR_GOOD_TEXT}</div><aside>{GOOD_TEXT}</aside>': [
        GOOD_TEXT,
        NEAR_GOOD_TEXT,
    ],
    f"{NAV_LINKS_HTML}<p>{NEAR_GOOD_TEXT}</p>": [NEAR_GOOD_TEXT],
    f"<p>{GOOD_TEXT}</p>{NAV_LINKS_HTML}<article>Read next: floods</article>": [
        GOOD_TEXT
    ],
    NAV_LINKS_HTML: [],
}
SEMANTIC_HTML_CASES = {
    f"<p>{GOOD_TEXT}</p><article><p>Tiny.</p><p>{KEYWORDS}</p></article>": [
        "Tiny.",
        KEYWORDS,
    ],
    f'<main><p>One<div class="ad">{GOOD_TEXT}</div><p>Two</p><footer>{GOOD_TEXT}</footer>': [
        "One",
        "Two",
    ],
    f"<article><header><h1>Title</h1><p>Today</p></header>{GOOD_TEXT}{NAV_LINKS_HTML}</article>": [
        "Title",
        GOOD_TEXT,
    ],
    "<form><article>a<b>b</b>\n c<br>d &amp;lt; &#233;&nbsp;e</article>": [
        "ab c d &lt; é e"
    ],
    '<article>a<script>"</p>"</script><!-- <p> --><span hidden>x</span>b<![odd]>c': [
        "abc"
    ],
    '<article><ul><li class="share">Send<li>One<li>Two</ul><p>Cut <a href="': [
        "One",
        "Two",
        "Cut",
    ],
    '<ul class="main menu"><li>Menu</ul><div class="postBody sidebar-left">Text</div>': [
        "Text"
    ],
    "<article>" + "<div><b>deep " * 5000: ["deep"] * 5000,
}


def extract_texts(spark, pages) -> list[str]:
    pages_df = table(
        spark,
        "page_id long, html string, text string",
        [(None, p, "old") for p in pages],
    )
    rows = collect_and_check_passthrough(
        extract_main_text(with_conflicting_columns(pages_df))
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


def test_extracts_sample_articles_without_shuffle(spark, sample_data):
    def extract_article(page: str) -> str:
        inner_html = re.sub(
            "<[^>]*$", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1|br)>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    result = queries.main_texts(spark, sample_data)
    assert "Exchange" not in physical_plan(result)
    pages = read_column_by_id(sample_data, "pages", "page_id", "html")
    assert {r.page_id: r.text for r in result.collect()} == {
        k: extract_article(pages[k]) for k in pages
    }


def test_classifies_short_blocks_by_neighbouring_blocks(spark):
    assert extract_texts(spark, NON_SEMANTIC_HTML_CASES) == list(
        map("\n".join, NON_SEMANTIC_HTML_CASES.values())
    )


def test_extracts_semantic_article_without_boilerplate(spark):
    assert extract_texts(spark, SEMANTIC_HTML_CASES) == list(
        map("\n".join, SEMANTIC_HTML_CASES.values())
    )


def test_null_empty_and_duplicate_pages(spark):
    assert extract_texts(spark, [None, "", "<", GOOD_TEXT, GOOD_TEXT]) == [
        "",
        "",
        "",
        GOOD_TEXT,
        GOOD_TEXT,
    ]
    assert extract_texts(spark, []) == []


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_non_empty_normalized_blocks(fragments):
    for block in extract_blocks("".join(fragments)):
        assert block["text"] and block["text"] == " ".join(block["text"].split())
