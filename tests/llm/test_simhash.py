import random

import numpy as np
import xxhash

from cinelytics.llm import simhash
from tests.llm.conftest import documents


def slow_fingerprint(text, length):
    """Bit by bit, straight from the definition."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    runs = [words[k:k + length] for k in range(len(words) - length + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, max_bits):
    home = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and home[a] != home[b]:
                home = [home[b] if h == home[a] else h for h in home]
    return home


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [f"w{k}" for k in range(40)]
    bases = [[rng.choice(vocabulary) for _ in range(120)] for _ in range(12)]
    texts = []
    for k in range(150):  # near copies: a few words of a base text changed
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [None, "", "one two", "One  TWO"]
    for max_bits in (4, 7):
        rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts), 4, max_bits).collect()}
        prints = [slow_fingerprint(t or "", 4) for t in texts]
        assert [int(rows[k + 1].fingerprint, 16) for k in range(len(texts))] == prints
        home = brute_groups(prints, max_bits)
        smallest = {h: min(k + 1 for k, g in enumerate(home) if g == h) for h in home}
        assert [rows[k + 1].component_id for k in range(len(texts))] == [smallest[h] for h in home]


def test_odd_rows_and_removal(spark, odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).toPandas()
    assert len(found) == odd_docs.count()
    assert found.set_index("doc_id").component_id[5] == 4
    assert set(found[found.fingerprint == "0" * 16].component_id) == {1}
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.schema == odd_docs.schema
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == sorted(set(found.component_id))
    assert 5 not in ids and 3 not in ids and ids.count(4) == 1 and None not in ids
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_removal_keeps_one_row_per_group_when_ids_repeat(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(40)) for name in ("ash", "elm", "oak"))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, two), (None, "no id, text of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[3], rows[6]], key=str)


def test_fingerprint_in_blocks(monkeypatch):
    text = " ".join(map(str, range(500))).encode()
    whole = simhash.fingerprint(text, 4)
    monkeypatch.setattr(simhash, "_HASHES_AT_ONCE", 7)
    assert simhash.fingerprint(text, 4) == whole
    assert np.int64(whole) == whole
