import random

from cinelytics.llm import decontaminate as d
from tests.llm.conftest import documents

RNG = random.Random(4)
WORDS = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("ano", "eri", "olu", "ita")]


def passage(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def brute(text, item):
    """The best similarity over all windows of the item's length."""
    words, target = d.words_of(text or ""), d.words_of(item or "")
    if len(target) < d.SHINGLE or len(words) < d.SHINGLE:
        return 0
    return max(d.similarity(d._shingles(words[k:k + len(target)]), d._shingles(target))
               for k in range(max(1, len(words) - len(target) + 1)))


def test_finds_what_brute_force_finds(spark):
    items = [passage(n) for n in (12, 30, 30, 45, 60)] + ["too short item", "", None]
    texts = [passage(80) for _ in range(10)]
    for item in items[:5]:
        words = item.split()
        texts += [f"{passage(20)} {item.upper()}! {passage(9)}", item, " ".join(words[:-1]), " ".join(words[3:]),
                  f"{passage(5)} {' '.join(words[:len(words) // 2])} extra {' '.join(words[len(words) // 2:])}"]
        for moved in (2, 8, len(words) // 2):  # the first words stand after the others
            texts.append(f"{passage(15)} {' '.join(words[moved:] + words[:moved])} {passage(15)}")
    texts += [None, "", "too short item"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in d.find_leaks(documents(spark, texts), benchmark).collect()}
    wanted = {(k + 1, j): s for k, t in enumerate(texts) for j, i in enumerate(items) if (s := brute(t, i)) >= 0.8}
    assert found == wanted and len(wanted) >= 10


def test_finds_a_passage_whose_first_sentence_has_moved():
    item = [f"w{k}" for k in range(50)]
    text = " ".join([*map(str, range(70)), *item[8:], *item[:8], *map(str, range(70, 140))])
    assert d.ItemIndex([(1, " ".join(item))]).leaks(text) == [(1, 42 / 50, 70, 50)]


def test_radius_covers_blocks():
    index = d.ItemIndex([(k, passage(40)) for k in range(30)])
    for item in range(30):
        code = index.prints[item].copy()
        for bit in RNG.sample(range(64), d.RADIUS):
            code[bit // 8] ^= 1 << bit % 8
        assert item in index.within_radius(code)


def test_blocks_of_the_benchmark_and_odd_rows(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(d, "BLOCK_BYTES", 60)
    items = [passage(10), passage(11), "the quick brown fox jumps over the lazy dog"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = odd_docs.union(documents(spark, [items[0], items[1]], first_id=50))
    hits = sorted((r.doc_id, r.item_id) for r in d.find_leaks(docs, benchmark).collect())
    assert hits == [(4, 2), (4, 2), (5, 2), (50, 0), (51, 1)]
    kept = d.drop_leaking(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 5
    assert d.find_leaks(no_docs, benchmark).count() == 0 and d.drop_leaking(no_docs, benchmark).count() == 0
    assert d.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert d.drop_leaking(docs, benchmark.limit(0)).count() == docs.count()
