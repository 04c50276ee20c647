import numpy as np
import pytest

from cinelytics.llm import periodic_runs as p
from tests.llm.conftest import documents


def brute_force(x):
    """All runs by trying every period on every stretch."""
    found = {}
    for q in range(1, len(x) // 3 + 1):
        start = 0
        for i in range(len(x) - q + 1):
            if i == len(x) - q or x[i] != x[i + q]:
                if i - start + q >= max(p.SHORTEST, 3 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    # A stretch with a multiple of its smallest period is the same stretch, so the first period found stays.
    return sorted((start, length, q) for (start, length), q in found.items())


def made(rng, letters):
    """An array with repeated stretches, some inside others, and noise between them."""
    parts = []
    for _ in range(rng.integers(1, 5)):
        unit = rng.integers(0, letters, rng.integers(1, 60))
        if rng.random() < 0.4:
            unit = np.concatenate([np.tile(unit[:5], rng.integers(1, 9)), unit])
        size = int(len(unit) * rng.uniform(1.5, 5))
        parts += [np.resize(unit, size), rng.integers(0, letters, rng.integers(0, 20))]
    return np.concatenate(parts).astype(np.int64)


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_runs_match_brute_force(letters):
    rng = np.random.default_rng(letters)
    for _ in range(120):
        x = made(rng, letters)
        assert p.find_runs(x) == brute_force(x.tolist())


def test_exactly_three_periods_of_every_length():
    for q in range(8, 300):
        for unit in (np.arange(q), np.r_[np.zeros(q - 1), 1]):
            x = np.r_[-1, np.tile(unit, 3), -2].astype(np.int64)
            assert (1, 3 * q, q) in p.find_runs(x)
            assert not any(run[2] == q for run in p.find_runs(x[:-2]))


def test_long_arrays_stay_fast():
    unit = np.random.default_rng(1).integers(0, 10**9, 300_000)
    assert p.find_runs(np.tile(unit, 3)) == [(0, 900_000, 300_000)]
    assert p.find_runs(np.zeros(1_000_000, np.int64)) == [(0, 1_000_000, 1)]


def test_texts_of_a_batch_do_not_mix(spark, odd_docs, no_docs):
    line = "all work and no play makes jack a dull boy"
    texts = [line, " ".join([line] * 4) + " end", " ".join([line] * 2), " ".join([line] * 2), "so " * 30, None]
    rows = p.collapse(documents(spark, texts).coalesce(1)).orderBy("doc_id").collect()
    assert [[tuple(r) for r in row.runs] for row in rows] == [[], [(0, 40, 10)], [], [], [(0, 30, 1)], []]
    assert [row.collapsed for row in rows] == [line, line + " end", texts[2], texts[3], "so", ""]
    odd = p.collapse(odd_docs).toPandas()
    assert len(odd) == odd_docs.count() and odd[odd.doc_id.isin([1, 2, 3])].collapsed.tolist() == ["", "", ""]
    assert p.collapse(no_docs).count() == 0
