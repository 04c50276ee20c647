"""Finding benchmark items inside documents.

A document leaks an item when some window with as many words as the item has a
weighted Jaccard similarity of at least 0.8 to it, over five-word shingles
weighted by how often they occur.

Such a window shares most of its shingles with the item, in whatever order they
stand.  So the shingles that occur in items of a length are counted in every
window of that length, and only windows with enough of them are looked at; no
other can reach the similarity.  The SimHash of each window is looked up in
tables over blocks of the fingerprint: two fingerprints within the radius
differ by no more than the radius divided by the number of blocks in at least
one block, so the tables return every item within the radius.  The items found
are then compared with the window exactly.

The benchmark is handed to the tasks in blocks of bounded size; a benchmark
larger than one block costs one more pass over the documents per block.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.runtime import ensure_package

SHINGLE = 5
SIMILARITY = 0.8
BLOCK_BYTES = 16_000_000

# At a Jaccard similarity of 0.8 about 10 of the 64 bits differ, with a standard deviation of 3.
RADIUS = 23
_PARTS = 8
_BYTE_RADIUS = RADIUS // _PARTS

# ASCII characters other than letters and digits separate words.
_SEPARATE = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_RUN = re.compile(b"\x01{%d,}" % SHINGLE)


def words_of(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and non-ASCII characters, in lower case."""
    return text.lower().encode().translate(_SEPARATE).split()


def _shingles(words: list[bytes]) -> Counter:
    return Counter(b" ".join(words[k:k + SHINGLE]) for k in range(len(words) - SHINGLE + 1))


def simhash(shingles: Counter) -> np.ndarray:
    """The eight bytes of the SimHash of weighted shingles."""
    hashes = np.array([xxhash.xxh64_intdigest(s) for s in shingles], dtype="<u8").view(np.uint8).reshape(-1, 8)
    weights = np.fromiter(shingles.values(), dtype=np.int64)
    ones = weights @ np.unpackbits(hashes, axis=1).astype(np.int64)
    return np.packbits(2 * ones > weights.sum())


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared weight over the weight of either."""
    shared = sum(min(n, b[s]) for s, n in a.items() if s in b)
    return shared / (a.total() + b.total() - shared)


class ItemIndex:
    """Benchmark items by shingle and by blocks of their fingerprints."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids, self.lengths, self.shingles = [], [], []
        self.lengths_with = defaultdict(set)
        self.vocabulary = set()
        for item_id, text in items:
            words = words_of(text)
            if len(words) < SHINGLE:
                continue
            self.vocabulary.update(words)
            self.ids.append(item_id)
            self.lengths.append(len(words))
            self.shingles.append(_shingles(words))
            for shingle in self.shingles[-1]:
                self.lengths_with[shingle].add(len(words))
        self.prints = np.array([simhash(s) for s in self.shingles], dtype=np.uint8).reshape(-1, _PARTS)
        # Bit p of near[value, p] lists the items whose block p is close to the value.
        values = np.arange(256, dtype=np.uint8)
        self.near = [[np.flatnonzero(np.bitwise_count(self.prints[:, p] ^ v) <= _BYTE_RADIUS) for v in values]
                     for p in range(_PARTS)]

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Positions of all items whose fingerprint is within the radius of ``code``."""
        found = np.unique(np.concatenate([self.near[p][code[p]] for p in range(_PARTS)]))
        return found[np.bitwise_count(self.prints[found] ^ code).sum(axis=1) <= RADIUS]

    def windows(self, words: list[bytes]) -> set[tuple[int, int]]:
        """Start and length of every window with enough shingles of items to reach the similarity."""
        known = bytes(map(self.vocabulary.__contains__, words))
        places = defaultdict(list)
        for run in _RUN.finditer(known):
            for at in range(run.start(), run.end() - SHINGLE + 1):
                for length in self.lengths_with.get(b" ".join(words[at:at + SHINGLE]), ()):
                    places[length].append(at)
        out = set()
        for length, found in places.items():
            whole = length - SHINGLE + 1
            held = min(whole, len(words) - SHINGLE + 1)
            # From shared / (whole + held - shared) >= SIMILARITY, with room for rounding.
            needed = math.ceil(SIMILARITY * (whole + held) / (1 + SIMILARITY) - 1e-6)
            after = 0  # the windows before this start are done
            for first, last in zip(found, found[needed - 1:]):
                starts = range(max(after, last - held + 1), min(first, max(0, len(words) - length)) + 1)
                out.update((start, length) for start in starts)
                after = max(after, starts.stop)
        return out

    def leaks(self, text: str) -> list[tuple[object, float, int, int]]:
        """The items a text leaks: id, similarity, and first word and length of the best window.

        Of equally similar windows, the first that opens with words of the item is best.
        """
        words = words_of(text)
        best = {}
        for start, length in sorted(self.windows(words)):
            shingles = _shingles(words[start:start + length])
            opening = b" ".join(words[start:start + SHINGLE])
            for item in self.within_radius(simhash(shingles)).tolist():
                if self.lengths[item] == length:
                    alike = similarity(shingles, self.shingles[item])
                    rank = alike, opening in self.shingles[item]
                    if alike >= SIMILARITY and rank > best.get(item, ((0,),))[0]:
                        best[item] = (rank, start, length)
        return [(self.ids[item], rank[0], *window) for item, (rank, *window) in sorted(best.items())]


def _indexes(benchmark: DataFrame) -> Iterator:
    """Broadcast indexes over blocks of the benchmark, each of bounded size."""
    items = benchmark.filter(F.col("text").isNotNull()).select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = sorted((tuple(r) for r in part.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        yield benchmark.sparkSession.sparkContext.broadcast(ItemIndex(rows))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a document and a benchmark item that it leaks.

    Returns ``doc_id, item_id, similarity, first_word, n_words``, the last two
    for the most similar window, words counted from 0.  Documents without a
    leak have no row.  Null and empty texts, and items of fewer than five
    words, take no part; repeated rows of either table give repeated pairs.
    """
    ensure_package(docs.sparkSession)
    kinds = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, first_word long, n_words long"
    rows = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark):
        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(row, *hit) for row, text in enumerate(batch.column("text"))
                        for hit in index.value.leaks(text.as_py() or "")]
                if hits:
                    row, *values = zip(*hits)
                    yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), *map(pa.array, values)],
                                          names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        found = found.union(rows.mapInArrow(run, schema))
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, with all their columns."""
    ensure_package(docs.sparkSession)
    schema = docs.schema
    for index in _indexes(benchmark):
        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("text")
                yield batch.filter(pa.array([not index.value.leaks(t.as_py() or "") for t in texts],
                                            pa.bool_()))

        docs = docs.mapInArrow(run, schema)
    return docs
