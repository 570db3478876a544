"""Main texts of real and made-up pages."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from quarry.llm import maintext, queries
from quarry.llm.boosting import BoostedTrees


@pytest.fixture(scope="module")
def model(spark, sf):
    return maintext.fit_page_model(spark.read.parquet(f"{sf}/pages.parquet"))


def test_pages(spark, sf):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf}/pages.parquet").collect()}
    for row in queries.page_text(spark, sf).collect():
        article = re.search("<article>(.*)</article>", pages[row["page_id"]], re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " " if "<br>" in b else "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert row["text"] == "\n".join(b for b in blocks if b) and row["n_chars"] == len(row["text"])


def test_what_surrounds_an_article_goes(model):
    # A made-up page with everything that is not part of an article.
    line = "The river rose in the night, and by noon the lower fields were under water. "
    page = f"""<html><head><title>Title</title><style>p{{}}</style></head><body class="page"><header><a href="/">Home</a></header>
    <div class="cookie-notice">We use cookies &amp; more.</div><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
    <main><article class="post"><h1>High&nbsp;water</h1><script>var x = "<p>no</p>";</script><p>{line * 2}<b>Bold</b>  text</p><div class="ad">Buy now.</div><p>{line}&eacute;
    </p><form><label>Mail</label><input></form></article><section class="comments"><p>{line}</p></section></main>
    <aside class="sidebar"><p>{line}</p></aside><footer>&copy; 2024</footer>"""
    wanted = ["High water", (line * 2) + "Bold text", line + "é"]
    assert maintext.main_text([page], model) == ["\n".join(wanted)]


def test_odd_pages(spark, model):
    odd = [None, "", "plain words", "<", "<p", "<!-- open", "<p>a</div></p><b", "<script>x", "<article>" * 3000 + "deep", "&#0;&bogus;", "<p title=\"a>b'>x</p>"]
    found = maintext.main_text(odd, model)
    assert len(found) == len(odd) and found[0] == found[1] == found[7] == ""
    rows = spark.createDataFrame([(k, h, "x") for k, h in enumerate(odd)], "page_id long, html string, text string")
    assert maintext.with_main_text(rows, maintext.fit_page_model(rows)).count() == len(odd)
    assert maintext.with_main_text(rows.limit(0), maintext.fit_page_model(rows.limit(0))).count() == 0


def test_no_text_is_kept_below_a_dropped_node():
    page = maintext.parse("<div><p>a</p><p>b</p></div><div><p>c</p></div>")
    odds = {"a": 3.0, "b": -1.0, "c": 1.0, "div": -2.0}
    scores = np.array([odds.get(text or tag, 0.0) for tag, text in zip(page.tags, page.texts)])
    assert maintext.choose(page, scores) == ["a"]


def test_boosted_trees_learn_an_interaction():
    rows = np.random.default_rng(0).random((2000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    model = BoostedTrees.fit(rows[:1500], labels[:1500])
    assert ((model.log_odds(rows[1500:]) > 0) == labels[1500:]).mean() > 0.95
