"""Tests for main text extraction across page layouts. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changequay.llm import queries
from changequay.llm.extraction import extract_main_text, main_text
from tests.helpers import bag, make_df
from tests.llm.texts import generate_prose, with_colliding_columns

PARAGRAPHS = [" ".join(generate_prose(seed, 60).split()) for seed in range(3)] + [
    "Short."
]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
EXPECTED_TEXT = "\n".join(["Title", *PARAGRAPHS])
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Another page, number {n}.</a>' for n in range(30))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div class="c"><b>reader</b><p>{generate_prose(50 + n, 70)}</p></div>'
    for n in range(9)
)
CONSENT_NOTICE = "We use things, and by reading on you agree to them."

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{CONSENT_NOTICE}</p></header><nav>{LINKS_HTML}</nav><main><article>
        <header><h1>Title</h1></header>{ARTICLE_HTML}<aside>{CONSENT_NOTICE}</aside><div class="ad-slot">{CONSENT_NOTICE}</div>
        <footer>{CONSENT_NOTICE}</footer><section id="comments">{COMMENTS_HTML}</section></article></main>
        <form><p>{CONSENT_NOTICE}</p><button>Send</button></form><footer>{CONSENT_NOTICE}</footer>""",
    "named divisions": f"""<div class="page sidebar-layout"><div id="cookieBanner">{CONSENT_NOTICE}</div>
        <div class="post"><h1>Title</h1><div class="entry has-ads tag-menu x3ad9">{ARTICLE_HTML}</div></div>
        <div class="commentList">{COMMENTS_HTML}</div><div class="sidebar"><p>{generate_prose(9, 200)}</p></div></div>""",
    "meaningless names": f"""<div class="a">{LINKS_HTML}</div><div class="b">{CONSENT_NOTICE}</div>
        <div class="d"><div class="e"><h1>Title</h1>{ARTICLE_HTML}{LINKS_HTML}</div>
        <div class="f"><h3>More</h3>{COMMENTS_HTML}</div></div>
        <div class="g"><p>{CONSENT_NOTICE}</p></div><p>{CONSENT_NOTICE}</p>""",
    "no names": f"""<div>{LINKS_HTML}</div><div><p>{CONSENT_NOTICE}</p></div><div><h1>Title</h1>{ARTICLE_HTML}</div>
        <div><p>{CONSENT_NOTICE}</p></div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td><h1>Title</h1>{ARTICLE_HTML}<td>{CONSENT_NOTICE}<tr><td>{CONSENT_NOTICE}</table>",
    "line breaks": f"""<div>{LINKS_HTML}</div><div class=x><h1>Title</h1>{"<br><br>".join(PARAGRAPHS)}</div>
        <div>{CONSENT_NOTICE}</div>""",
    "divisions as paragraphs": f"<div>{CONSENT_NOTICE}</div><div><h1>Title</h1>{ARTICLE_HTML.replace('p>', 'div>')}</div>",
    "one form": f"<form><div>{LINKS_HTML}</div><div><h1>Title</h1>{ARTICLE_HTML}</div></form>",
    "comments as articles": f"""<article><h1>Title</h1>{ARTICLE_HTML}
        <section>{COMMENTS_HTML.replace("div", "article")}</section></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><title>x</title><body class=has-nav>{LAYOUTS[layout]}"
        )
        == EXPECTED_TEXT
    )


def test_prefers_short_article_with_headline_over_longer_comments():
    text = " ".join(generate_prose(4, 40).split())
    assert (
        main_text(
            f"<div class=a><h1>Title</h1><p>{text}</div><div class=b>{COMMENTS_HTML}</div>"
        )
        == f"Title\n{text}"
    )


def test_preserves_headings_lists_quotes_and_tables_within_article():
    inner_html = "<h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>said</blockquote>"
    inner_html += "<table><tr><td>1<td>2</table><pre>a\n b</pre>"
    expected = [*PARAGRAPHS, "Part", "one", "two", "said", "1", "2", "a b", *PARAGRAPHS]
    assert (
        main_text(
            f"<div>{CONSENT_NOTICE}</div><div class=s>{ARTICLE_HTML}{inner_html}{ARTICLE_HTML}</div>"
        ).split("\n")
        == expected
    )
    sections_html = f"<div><section>{ARTICLE_HTML}</section><section>{inner_html}{ARTICLE_HTML}</section></div>"
    assert main_text(sections_html).split("\n") == expected


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a<b>b</b> <a href='x>y'>link</a>,\n\t more text here.",
            "ab link, more text here.",
        ),
        (
            "<P>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy &bogus; 1 < 2",
            "<p> &amp; é😀 © &bogus; 1 < 2",
        ),
        (
            "<p>a<script>'</p><p>'</SCRIPT >b<!-- <p>c --><style>p{}</style>d<span hidden>e</span>",
            "abd",
        ),
        ("</div></p>bare text<p class='cut", "bare text"),
        ("<p>text<!-- never closed <p>more", "text"),
        ("<p>&#" + "9" * 5_000 + ";", "\ufffd"),
        (f"<div class=ad>{CONSENT_NOTICE}</div><article><p>word</article>", "word"),
        (
            f"<nav>{LINKS_HTML}</nav><div class=ad>{CONSENT_NOTICE}</div><article></article>",
            "",
        ),
    ],
    ids=range(8),
)
def test_html_parsing_matches_browser_behaviour(markup, text):
    assert main_text(markup) == text


@pytest.mark.parametrize(
    "unit",
    ["<div>x.", "<b>", "</i>", "<a x='", "<p><li>", "<script ", "<", "&", "<td><b>x"],
)
def test_parses_pathological_markup_in_linear_time(unit):
    main_text(unit * 50_000)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <h1> <nav> <main> <article> <br> x, <".split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_lines(tokens):
    text = main_text(" ".join(tokens))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_null_duplicate_and_very_long_pages(spark):
    pages_df = make_df(
        spark,
        [(None,), ("",), (ARTICLE_HTML,), (ARTICLE_HTML,), (ARTICLE_HTML * 2_000,)],
        "html string",
    )
    expected = ["", "", *("\n".join(PARAGRAPHS * n) for n in (1, 1, 2_000))]
    assert bag(
        extract_main_text(with_colliding_columns(pages_df, "text")).select("text")
    ) == bag(zip(expected))
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, medium_tables):
    def build_expected_row(page):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        return page.page_id, page.url, text, len(text)

    pages = spark.read.parquet(f"{medium_tables}/pages.parquet").collect()
    assert bag(queries.extract_page_texts(spark, medium_tables)) == bag(
        map(build_expected_row, pages)
    )
