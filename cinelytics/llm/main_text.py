"""The article of a web page, without menus, notices, adverts, comments and the like.

Gradient-boosted trees give every block element the probability that it holds
main text, from its names, those around it, its text density, depth and
siblings.  Decoding then picks the most likely set of elements in which every
chosen element's parent is chosen too, so a dropped part cannot contain a kept
one.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.boosting import Trees, fit_trees
from cinelytics.llm.page_layouts import MAIN, REST, labelled_page
from cinelytics.llm.page_nodes import Page, node_features, read_page
from cinelytics.runtime import ensure_package

TRAIN_PAGES = 200
_LAYOUTS = 10  # training layouts per page


def _labels(page: Page) -> np.ndarray:
    """1 for elements of the article and those around it."""
    keep = np.zeros(len(page.parent), dtype=np.int64)
    for k, attributes in enumerate(page.attributes):
        inside = keep[page.parent[k]] if k else 0
        keep[k] = 1 if MAIN in attributes else 0 if REST in attributes else inside
    for k in range(len(keep) - 1, 0, -1):
        keep[page.parent[k]] |= keep[k]
    return keep


def fit(pages: DataFrame, train_pages: int = TRAIN_PAGES) -> Trees:
    """Fit on layouts filled with the texts of at most ``train_pages`` pages, chosen by a hash of their id.

    Without any text the model is fitted on a placeholder, and names decide.
    """
    # Only a few times as many pages as wanted are sorted, so the rest stays in its tasks at any table size.
    place = F.pmod(F.xxhash64("page_id"), F.lit(max(pages.count(), 1)))
    sample = (pages.filter(F.col("html").isNotNull() & (place < 4 * train_pages)).select("page_id", "html")
              .orderBy(place, "page_id", "html").limit(train_pages).collect())
    texts = [t for t in (read_page(r.html).texts for r in sample) if t] or [["No text."]]
    rng = Random(11)
    made = []
    for k in range(_LAYOUTS * len(texts)):
        own, other = texts[k % len(texts)], rng.choice(texts)
        paragraphs = rng.sample(own, min(len(own), rng.choice([1, 3, 8, 30])))
        made.append(read_page(labelled_page(rng, paragraphs, " ".join(other).split())))
    return fit_trees(np.concatenate([node_features(p) for p in made]), np.concatenate([_labels(p) for p in made]))


def choose(page: Page, log_odds: np.ndarray) -> list[bool]:
    """The most likely choice of elements in which no chosen element lies in a dropped one."""
    n = len(page.parent)
    gain = np.clip(log_odds, -20, 20).tolist()  # of keeping an element and the best of its inner ones
    for k in range(n - 1, 0, -1):
        if gain[k] > 0:
            gain[page.parent[k]] += gain[k]
    kept = [gain[0] > 0] * n
    for k in range(1, n):
        kept[k] = kept[page.parent[k]] and gain[k] > 0
    return kept


def main_text(html: list[str], model: Trees) -> list[str]:
    """The main text of each page, its blocks joined by line feeds."""
    pages = [read_page(h) for h in html]
    if not pages:
        return []
    odds = model.log_odds(np.concatenate([node_features(p) for p in pages]))
    out, at = [], 0
    for page in pages:
        kept = choose(page, odds[at:at + len(page.parent)])
        at += len(page.parent)
        out.append("\n".join(t for k, t in zip(page.text_of, page.texts) if kept[k]))
    return out


def extract(pages: DataFrame, model: Trees) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row; the text is empty for a null html or a page without one."""
    ensure_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 200):
                part = batch.slice(lo, 200)
                texts = main_text([h or "" for h in part.column("html").to_pylist()], model)
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                       pa.array(map(len, texts), pa.int64())],
                                      names=["page_id", "url", "text", "n_chars"])

    kind = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kind}, url string, text string, n_chars long")
