import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from cinelytics.llm import line_quality as q


def test_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    per_text, ties = np.array([4, 1, 3]), rng.normal(size=(2, 2))
    pull = rng.normal(size=8)
    good, pairs = q._chain(pull, per_text, ties)
    at, expected, seen = 0, [], np.zeros((2, 2))
    for n in per_text:
        weights = {labels: np.exp(sum(pull[at + k] for k in range(n) if labels[k])
                                  + sum(ties[a, b] for a, b in zip(labels, labels[1:])))
                   for labels in itertools.product((0, 1), repeat=int(n))}
        total = sum(weights.values())
        expected += [sum(w for labels, w in weights.items() if labels[k]) / total for k in range(n)]
        for labels, w in weights.items():
            for a, b in zip(labels, labels[1:]):
                seen[a, b] += w / total
        at += n
    assert np.allclose(good, expected) and np.allclose(pairs, seen)


def test_features_do_not_depend_on_neighbouring_texts():
    texts = [b"Some words here, and here.\nSecond SECOND line 12", b"", b"\n\n", "é é é".encode(), b"xx xx xx", b"a"]
    starts = np.cumsum([0, *map(len, texts)])
    together, _, per_text = q.line_features(np.frombuffer(b"".join(texts), np.uint8), starts)
    assert per_text.tolist() == [2, 1, 3, 1, 1, 1]
    alone = [q.line_features(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in texts]
    assert np.allclose(together, np.concatenate(alone))


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.xxhash64("doc_id") % 4 == 0
    scored = q.score(docs, q.fit(docs, labels.filter(~held_out))).join(labels.filter(held_out), "doc_id").toPandas()
    good, bad = (scored[scored.quality == k].score.to_numpy() for k in (1, 0))
    assert (good[:, None] > bad).mean() > 0.97
    assert (good >= q.THRESHOLD).mean() > 0.97


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1), (6, 0), (8, None), (None, 1), (999, 0)], "doc_id long, quality int")
    model = q.fit(odd_docs, labels)
    scores = q.score(odd_docs, model).toPandas()
    assert len(scores) == odd_docs.count() and scores.score.between(0, 1).all()
    kept = q.keep_good(odd_docs, model, 0.0)
    assert kept.schema == odd_docs.schema and kept.count() == odd_docs.count()
    assert q.score(no_docs, model).count() == 0
    assert q.score(odd_docs, q.fit(odd_docs, labels.limit(0))).filter("score = 0.5").count() == odd_docs.count()
