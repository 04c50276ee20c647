"""Similarity digests of whole texts.

A digest keeps the improbable parts of a text.  Every window of 32 bytes has an
entropy level; the fewer windows of the whole corpus share a level, the rarer
the window.  A window that is the rarest of its surroundings often enough is a
feature.  Features are inserted, in text order, into a chain of Bloom filters
of fixed size.  Two digests are as alike as their filters share bits beyond
what chance would give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.batches import in_pieces, octets
from cinelytics.runtime import ensure_package

WINDOW = 32
LEVELS = 256
_SPAN = 32  # neighbouring windows among which the rarest one scores
_SCORE = 8  # spans a window has to win to be a feature
_FILTER_BITS = 2048
_FILTER_FEATURES = 160
_HASHES = 5

# c * log2(c) in whole numbers, so that sums do not depend on where a text lies in a batch.
_COUNT_TERM = np.round(1000 * np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1))).astype(np.int64)
_STEP = np.diff(_COUNT_TERM)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], dtype=np.uint64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of every window of ``data``, as a level from 0 (even mix) to 255 (one byte repeated).

    When the window moves on by one byte, the entropy changes only by the
    counts of the byte that enters and the byte that leaves.
    """
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint8)
    behind, ahead = np.zeros((2, len(data)), dtype=np.uint8)
    for k in range(1, WINDOW):
        same = data[k:] == data[:-k]
        behind[k:] += same
        ahead[:-k] += same
    change = _STEP[behind[WINDOW:]] - _STEP[ahead[:n - 1]]
    first = _COUNT_TERM[np.bincount(data[:WINDOW])].sum()
    total = first + np.concatenate([[0], np.cumsum(change)])
    return (total * (LEVELS - 1) // _COUNT_TERM[WINDOW]).astype(np.uint8)


def _windows_of(starts: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows lie within one text, and the number of windows per text."""
    per_text = np.maximum(np.diff(starts) - WINDOW + 1, 0)
    step = np.zeros(total + 1, dtype=np.int8)
    some = per_text > 0
    np.add.at(step, starts[:-1][some], 1)
    np.add.at(step, starts[:-1][some] + per_text[some], -1)
    return np.cumsum(step[:-1], dtype=np.int8).astype(bool), per_text


def level_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level over all windows of all texts, rarest first."""
    ensure_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, dtype=np.int64)
        for batch in in_pieces(batches, "text"):
            data, starts = octets(batch.column("text"))
            levels = entropy_levels(data)
            counts += np.bincount(levels[_windows_of(starts, len(levels))[0]], minlength=LEVELS)
        yield pa.record_batch([pa.array(np.arange(LEVELS)), pa.array(counts)], names=["level", "n"])

    seen = docs.select("text").mapInArrow(run, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    counts = np.zeros(LEVELS)
    for r in seen.collect():  # one row per level
        counts[r.level] = r.n
    return np.argsort(np.argsort(counts, kind="stable"), kind="stable")


def _features(data: np.ndarray, starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Positions of the selected windows of all texts, ascending."""
    levels = entropy_levels(data)
    inside, per_text = _windows_of(starts, len(levels))
    if not inside.any():
        return np.zeros(0, dtype=np.int64)
    bits = max(1, int(len(levels)).bit_length())
    kind = np.uint32 if bits <= 23 else np.uint64
    key = (ranks.astype(kind)[levels] << kind(bits)) | np.arange(len(levels), dtype=kind)
    place = kind((1 << bits) - 1)
    # The rarest window of each text is always a feature, so every text with a window has one.
    long = per_text > 0
    edges = np.stack([starts[:-1][long], starts[:-1][long] + per_text[long]], axis=1).ravel()
    best = np.minimum.reduceat(np.append(key, key[-1:]), edges)[::2] & place
    rarest, width = key, 1
    while width < _SPAN and len(rarest) > width:
        rarest = np.minimum(rarest[:-width], rarest[width:])
        width *= 2
    if width == _SPAN:
        text = np.repeat(np.arange(len(per_text)), np.diff(starts))[:len(levels)]
        whole = inside[:len(rarest)] & inside[_SPAN - 1:] & (text[:len(rarest)] == text[_SPAN - 1:])
        won = np.bincount((rarest[whole] & place).astype(np.int64), minlength=len(levels))
        return np.union1d(np.flatnonzero(won >= _SCORE), best.astype(np.int64))
    return np.unique(best).astype(np.int64)


def filters(data: np.ndarray, starts: np.ndarray, ranks: np.ndarray) -> list[bytes]:
    """The chained Bloom filters of every text; none for an empty text.

    A text shorter than a window has itself as its only feature.
    """
    at = _features(data, starts, ranks)
    text = np.searchsorted(starts, at, side="right") - 1
    words = data[at[:, None] + np.arange(WINDOW)].view("<u8") if len(at) else np.zeros((0, 4), dtype=np.uint64)
    name = np.zeros(len(at), dtype=np.uint64)
    for k in range(WINDOW // 8):
        name = (name ^ words[:, k]) * _MIX[k]
        name ^= name >> np.uint64(29)
    size = np.diff(starts)
    short = np.flatnonzero((size > 0) & (size < WINDOW))
    names = [xxhash.xxh64_intdigest(data[starts[k]:starts[k + 1]].tobytes()) for k in short]
    text, name = np.concatenate([text, short]), np.concatenate([name, np.array(names, dtype=np.uint64)])

    # Repeated features count once, where they first stand.
    order = np.lexsort((np.arange(len(text)), name, text))
    fresh = np.ones(len(text), dtype=bool)
    fresh[1:] = (text[order][1:] != text[order][:-1]) | (name[order][1:] != name[order][:-1])
    chosen = np.sort(order[fresh])
    chosen = chosen[np.argsort(text[chosen], kind="stable")]
    text, name = text[chosen], name[chosen]
    n = np.bincount(text, minlength=len(size))
    chain = -(-n // _FILTER_FEATURES)
    number = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    row = np.repeat(np.cumsum(chain) - chain, n) + number // _FILTER_FEATURES
    bits = np.zeros((chain.sum(), _FILTER_BITS), dtype=bool)
    for k in range(_HASHES):
        bits[row, (name >> np.uint64(11 * k)) % np.uint64(_FILTER_BITS)] = True
    packed = np.packbits(bits, axis=1)
    return [part.tobytes() for part in np.split(packed, np.cumsum(chain)[:-1])]


def likeness(a: bytes, b: bytes) -> float:
    """How alike two digests are, 0 to 1; 1 for equal ones, 0 when only one is empty.

    Each filter counts with its best partner in the other chain; the lower of
    both directions holds, so a text is not alike to a far longer one around it.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    one, two = (np.frombuffer(x, dtype="<u8").reshape(-1, _FILTER_BITS // 64) for x in (a, b))
    ones, twos = (np.bitwise_count(x).sum(axis=1, dtype=np.float64) for x in (one, two))
    best_one, best_two = np.zeros(len(one)), np.zeros(len(two))
    for k, part in enumerate(one):
        chance = ones[k] * twos / _FILTER_BITS
        shared = np.bitwise_count(part & two).sum(axis=1) - chance
        alike = np.clip(shared / np.maximum(np.minimum(ones[k], twos) - chance, 1e-9), 0, 1)
        best_one[k] = alike.max()
        np.maximum(best_two, alike, out=best_two)
    return float(min(best_one @ ones / ones.sum(), best_two @ twos / twos.sum()))


def fingerprints(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``doc_id, fingerprint`` (base64) of every row; empty for null and empty texts.

    Digests can be compared when they were made with the same ``ranks``.
    """
    ensure_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            made = filters(*octets(batch.column("text")), ranks)
            yield pa.record_batch([batch.column("doc_id"), pa.array([base64.b64encode(x).decode() for x in made])],
                                  names=["doc_id", "fingerprint"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint string")


def compare_versions(rows: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Digests of two versions of every text, compared with each other and with the next row.

    Takes ``text`` and ``edited_text`` and returns all other columns with
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``: the
    likeness of the text to its edited version and to the text of the row that
    follows in the same partition, null for a partition's last row.  Comparing
    along the order that the rows already have takes no further shuffle.  Null
    texts count as empty; input columns with the names of results are replaced.
    """
    ensure_package(rows.sparkSession)
    made_here = ("fingerprint", "edited_fingerprint", "near_edited", "near_next")
    kept = [f for f in rows.schema.fields if f.name not in ("text", "edited_text", *made_here)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "fingerprint string",
                        "edited_fingerprint string", "near_edited double", "near_next double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(held: tuple, following: list[bytes]) -> pa.RecordBatch:
            columns, own, edited = held
            text = lambda made: pa.array([base64.b64encode(x).decode() for x in made], pa.string())
            nexts = [likeness(a, b) for a, b in zip(own, own[1:] + following)]
            return pa.record_batch(
                [*columns, text(own), text(edited), pa.array([likeness(a, b) for a, b in zip(own, edited)], pa.float64()),
                 pa.array(nexts + [None] * (len(own) - len(nexts)), pa.float64())],
                names=[*(f.name for f in kept), "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

        held = None
        for batch in in_pieces(batches, "text"):
            made = filters(*octets(batch.column("text")), ranks)
            if held:
                yield finished(held, made[:1])
            held = ([batch.column(f.name) for f in kept], made, filters(*octets(batch.column("edited_text")), ranks))
        if held:
            yield finished(held, [])

    return rows.mapInArrow(run, schema)
