import os
import time
from random import Random

import numpy as np
import pytest

from cinelytics.llm import main_text as m
from cinelytics.llm.boosting import Trees, fit_trees
from cinelytics.llm.page_layouts import labelled_page
from cinelytics.llm.page_nodes import node_features, read_page

# An invented page with the parts that surround an article.
PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style><script>"<p>no</p>"</script></head><body>
<header><a href=/>Site</a></header><ul class="menu"><li><a href=/a>News</a><li><a href=/b>Sport</a></ul>
<div id="cookie-notice">We use cookies. <button>Fine</button></div>
<div class="content"><h1>A   story &amp; more</h1><p>The first paragraph goes on for a while,<br>over <b>two</b> lines.
<p>The second one is not closed &lt;here&gt;, and mentions a <a href=/c>link</a>.<!-- <p>hidden</p> --></div>
<div class="comments"><p>What a story, I did not expect that.</p></div><form><label>Mail</label></form>
<footer>&copy; Site. All rights reserved.</footer></body></html>"""


@pytest.fixture(scope="module")
def pages(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))


@pytest.fixture(scope="module")
def model(pages):
    return m.fit(pages)


def test_parser_reads_blocks():
    page = read_page("a &amp; <i>b</i><p>c\n d<p>e<ul><li>f<li>g</ul>h<script>i</script></div>j<!-- k")
    assert page.texts == ["a & b", "c d", "e", "f", "g", "hj"]
    assert [page.parent[k] for k in page.text_of] == [-1, 0, 0, 3, 3, -1]


def test_invented_page(model):
    assert m.main_text([PAGE], model) == [
        "A story & more\nThe first paragraph goes on for a while, over two lines.\n"
        "The second one is not closed <here>, and mentions a link."]


# Invented pages that hold one article in different ways; STORY stands for it.
STORY = """<h1>Bridge plan approved</h1><p>The council met on Tuesday to discuss the new bridge. Several members asked
for a delay, but the mayor refused.</p><p>Work will start in spring, and it should take about two years.</p>"""
SHAPES = {
    "main and aside": "<header><a href=/>News</a><nav><a href=/a>Home</a></nav></header><main>STORY</main><aside><h3>Related"
                      "</h3><p>Ten things you did not know about bridges, and why they matter.</p></aside>",
    "no names": "<div><a href=/>Home</a> | <a href=/>News</a></div><div>STORY</div><div>Copyright 2020</div>",
    "no container": "STORY",
    "comments inside": "<nav><ul><li><a href=/>Home</a></li></ul></nav><article>STORY<section class='comments'><p>First! This "
                       "is a reader comment, with some words in it.</p></section></article>",
    "newsletter inside": "<div class='page'><div class='header'>Site</div><div class='content'>STORY<div class='newsletter'>"
                         "<p>Subscribe, and never miss a story again.</p></div></div></div>",
}


@pytest.mark.parametrize("shape", SHAPES)
def test_invented_shapes(model, shape):
    want = "\n".join(read_page(STORY).texts)
    assert m.main_text([f"<html><body>{SHAPES[shape].replace('STORY', STORY)}</body></html>"], model) == [want]


def test_held_out_layouts(pages, model):
    rng = Random(99)
    texts = [read_page(r.html).texts for r in pages.collect()]
    right = total = 0
    for own in texts[:150]:
        page = read_page(labelled_page(rng, own[-4:], " ".join(rng.choice(texts)).split()))
        kept = m.choose(page, model.log_odds(node_features(page)))
        assert all(kept[page.parent[k]] or not kept[k] for k in range(1, len(kept)))
        right += (np.array(kept) == m._labels(page)).sum()
        total += len(kept)
    assert right / total > 0.98


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(1).normal(size=(3000, 5))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(int)
    trees: Trees = fit_trees(rows[:2000], labels[:2000])
    assert ((trees.log_odds(rows[2000:]) > 0) == labels[2000:]).mean() > 0.95


def test_odd_rows(spark, pages, model):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<"), (4, "u", "<p" * 5000), (5, "u", "</p></div>" * 50), (5, "u", PAGE),
            (None, "u", PAGE), (7, "u", "<div>" * 3000 + "deep"), (8, "u", PAGE.replace("goes on", "goes on " * 100_000))]
    odd = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' text", "1 n_chars")
    got = m.extract(odd, model).toPandas()
    assert len(got) == len(rows) and (got.text.str.len() == got.n_chars).all()
    assert got.text[0] == "" and got.text[1] == "" and got.text[5].startswith("A story")
    assert m.extract(odd.limit(0), model).count() == 0
    assert m.extract(odd.limit(1), m.fit(odd.limit(0))).count() == 1


@pytest.mark.parametrize("broken", ["<title", "<link ", '<a x="', "<a x='", "<!", '<a "<a" ', '<div class="', "<p ", "<td>",
                                    "<div>", "</div"])
def test_broken_pages_take_no_longer_than_others(broken):
    """A megabyte of a tag that never ends, made up for the test."""
    began = time.process_time()
    page = read_page("<p>Hello there</p>" + broken * (1_000_000 // len(broken)))
    assert page.texts[0] == "Hello there" and time.process_time() - began < 8
