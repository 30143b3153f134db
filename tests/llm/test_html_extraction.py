"""Main texts of small pages. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from promoscope.llm.html_extraction import main_text, text_runs, with_main_text

LONG = "The river rose again in spring and the town moved its market up the hill. "

MARKED = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><article>";</script></head><body class="has-sidebar">
<header><a href="/">Home</a> Daily News</header><nav><ul><li>Start<li>About</ul></nav>
<main><article><header><h1>High &amp; dry</h1><div>By A. Writer</div></header><p>First <b>para</b>graph.
<p>Short.<div class="ad">Buy now and save a lot of money today with this offer.</div><ul><li>one<li>two</ul><p>a&nbsp;b &lt;c&gt;</p>
<form>Your mail <input></form></article><section id="comments"><article>Great read, thank you all so much for this.</article></section></main>
<aside>More stories</aside><footer>&copy; Daily News</footer>"""

PLAIN = f"""<body><div class="top"><a href="/">Home</a> <a href="/x">Sports</a></div><h1>Market moves</h1>
<div id="text"><p>{LONG * 3}</p><p>{LONG}</p><p>Yes.</p></div><div>Imprint</div><div>&copy; 2020 Daily News</div></body>"""


@pytest.mark.parametrize(("page", "expected"), [
    (MARKED, "High & dry First paragraph. Short. one two a b <c>"),
    (PLAIN, f"Market moves {LONG * 4}Yes."),
    (None, ""), ("", ""), ("<nav>only a menu</nav>", ""), ("<article></article>", ""), ("plain words", "plain words"),
    ("<article>a<!-- b --> c<br>d<img alt='>'>e</article", "a c de"), ("<article>cut &am</article>", "cut &am"),
    ("<article>" + "<div>" * 3000 + "deep", "deep"),
])
def test_main_text(page, expected):
    assert main_text(page) == expected


def test_runs_begin_at_surges_and_end_at_dives():
    assert text_runs([0, 5, 100, 90, 0, 0, 3, 0, 120], 50, 2) == [(1, 4), (8, 9)]
    assert text_runs([], 0) == []


def test_pages_keep_rows_and_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<article>x  é</article>", None), (2, "<article>x  é</article>", None)],
                                  "page_id long, html string, text string")
    rows = sorted((row.page_id, row.text, row.n_chars) for row in with_main_text(pages).collect())
    assert rows == [(1, "", 0), (2, "x é", 3), (2, "x é", 3)]
    assert with_main_text(pages.limit(0)).count() == 0
