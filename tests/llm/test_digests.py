import numpy as np

from cinelytics.llm import digests as d
from tests.llm.conftest import documents

RANKS = np.arange(d.LEVELS)[::-1].copy()


def made(texts):
    return d.filters(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), RANKS)


def random_text(seed, n):
    return bytes(np.random.default_rng(seed).choice(np.frombuffer(b"etaoin shrdlu cmfwyp", np.uint8), n))


def test_entropy_levels_match_counting():
    data = np.frombuffer(random_text(1, 300) + b"a" * 80, np.uint8)
    for k, level in enumerate(d.entropy_levels(data)):
        counts = np.unique(data[k:k + d.WINDOW], return_counts=True)[1]
        assert level == d._COUNT_TERM[counts].sum() * 255 // d._COUNT_TERM[d.WINDOW]


def test_digests_do_not_depend_on_the_batch():
    texts = [random_text(2, 900), b"", b"short", random_text(3, 40), random_text(4, 32), random_text(5, 9000), b"z" * 500]
    assert made(texts) == [made([t])[0] for t in texts]
    assert made(texts[::-1]) == made(texts)[::-1]
    assert [bool(x) for x in made(texts)] == [True, False, True, True, True, True, True]


def test_likeness_follows_shared_text():
    a, b = random_text(6, 6000), random_text(7, 6000)
    same, most, half, other = made([a, a[:4500] + b[:1500], a[:3000] + b[:3000], b])
    one = d.likeness(same, most), d.likeness(same, half), d.likeness(same, other)
    assert one[0] > one[1] > one[2] and abs(one[0] - 0.75) < 0.15 and one[2] < 0.1
    assert d.likeness(same, same) == 1 and d.likeness(b"", b"") == 1 and d.likeness(b"", same) == 0
    assert d.likeness(most, half) == d.likeness(half, most)


def test_odd_rows_and_following_rows(spark, odd_docs, no_docs):
    ranks = d.level_ranks(odd_docs)
    assert sorted(ranks) == list(range(d.LEVELS)) and len(d.level_ranks(no_docs)) == d.LEVELS
    prints = d.fingerprints(odd_docs, ranks).toPandas()
    assert len(prints) == odd_docs.count()
    assert prints[prints.doc_id.isin([1, 2])].fingerprint.tolist() == ["", ""]
    assert prints[prints.doc_id.isin([4, 5])].fingerprint.nunique() == 1
    texts = [random_text(8, 700).decode(), random_text(8, 700).decode(), random_text(9, 700).decode()]
    rows = documents(spark, texts).selectExpr("doc_id", "text", "text as edited_text", "'old' as fingerprint").coalesce(1)
    got = d.compare_versions(rows, ranks).orderBy("doc_id").collect()
    assert [r.near_edited for r in got] == [1, 1, 1]
    assert got[0].near_next == 1 and got[1].near_next < 0.3 and got[2].near_next is None
