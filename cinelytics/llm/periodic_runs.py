"""Passages that repeat themselves, found in time close to linear in the text.

A run is a longest stretch of words with smallest period q (words q apart are
equal) that holds at least three periods and ``SHORTEST`` words.

Long periods are found with string synchronising sets.  At scale t a position
belongs to the set when the smallest hash of the t-word windows at it and the t
positions after it stands at one of the two ends.  Membership depends on 2t
words only, so positions one period apart are chosen alike, and any t
neighbouring positions hold one of the set.  Each pair of nearest positions
with equal words behind them proposes its distance as a period, which counting
equal words then confirms or rejects.  Scales double; scale t supplies the
periods from 4t up to 8t.  Why none is missed: a run of three periods q has a
chosen position among its first t; one period later the same position is chosen
and is followed by the same words, as far as they are compared (``q`` words or
more, but few enough to end within the run); and a nearer equal position would
give the run a smaller period.

Periods below ``SMALL`` have no scale.  Regions with so short a period are
detected separately, by comparing all words with those a few places on.

The texts of a batch are searched together, with a different number between
each two so that no period reaches across.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.batches import in_pieces
from cinelytics.runtime import ensure_package

SHORTEST = 24
SMALL = 16
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _small_periods(x: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``start, length, period`` of each longest stretch with a period below ``SMALL``."""
    for q in range(1, min(SMALL, len(x))):
        breaks = np.flatnonzero(x[q:] != x[:-q])
        starts = np.concatenate([[0], breaks + 1])
        lengths = np.append(breaks, len(x) - q) - starts + q
        for k in np.flatnonzero(lengths >= max(SHORTEST, 3 * q)).tolist():
            yield int(starts[k]), int(lengths[k]), q


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair."""
    h = (a ^ (b * np.uint64(0x9E3779B97F4A7C15) + (a << np.uint64(7)))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _synchronising(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Positions where the smallest of ``scale + 1`` neighbouring hashes is the first or the last."""
    lowest, width = hashes, 1
    while width < scale:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:-1], lowest[1:])
    return np.flatnonzero((lowest == hashes[:len(lowest)]) | (lowest == hashes[scale:]))


def _proposed(x: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Periods from ``SMALL`` on, each with the positions that propose it, in order.

    ``longest`` is the number of words of the longest text.
    """
    def doubled(h: np.ndarray, width: int) -> np.ndarray:
        return _mixed(h[:-width], h[width:])

    scale = SMALL // 4
    one = _mixed(x.view(np.uint64), np.full(len(x), 7, np.uint64))
    width = 1
    while width < scale and 3 * SMALL <= longest:
        one, width = doubled(one, width), 2 * width
    while 12 * scale <= longest:
        four = doubled(doubled(one, scale), 2 * scale)
        chosen = _synchronising(one, scale)
        found = []
        for words, nearest, farthest in ((6 * scale, 4 * scale, 6 * scale), (8 * scale, 6 * scale + 1, 8 * scale - 1)):
            at = chosen[:np.searchsorted(chosen, len(x) - words, side="right")]
            behind = _mixed(four[at], four[at + words - 4 * scale])
            order = np.argsort(behind, kind="stable")
            at, behind = at[order], behind[order]
            apart = np.diff(at)
            hit = (behind[1:] == behind[:-1]) & (apart >= nearest) & (apart <= farthest)
            found.append(np.stack([apart[hit], at[:-1][hit]]))
        periods, places = np.concatenate(found, axis=1)
        order = np.lexsort((places, periods))
        periods, places = periods[order], places[order]
        edges = np.flatnonzero(np.diff(periods, prepend=-1, append=-1)).tolist()
        for lo, hi in zip(edges, edges[1:]):
            yield int(periods[lo]), places[lo:hi]
        one, scale = doubled(one, scale), 2 * scale


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b``, equally long, have in common from the start on."""
    at, step = 0, 64
    while at < len(a):
        differs = a[at:at + step] != b[at:at + step]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, 2 * step
    return len(a)


def _around(x: np.ndarray, q: int, places: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The longest stretches with period ``q`` at the given places, each once."""
    end = 0
    for at in places.tolist():
        if at + q < end:
            continue  # inside the stretch before
        ahead = _equal_words(x[at:-q], x[at + q:])
        back = _equal_words(x[:at][::-1], x[q:at + q][::-1])
        end = at + ahead + q
        if ahead and ahead + back + q >= max(SHORTEST, 3 * q):
            yield at - back, ahead + back + q, q


def _is_smallest(x: np.ndarray, start: int, q: int) -> bool:
    """Whether a run with period ``q`` has no smaller one; with three periods, that would divide ``q``."""
    rest, factor = q, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            p = q // factor
            if np.array_equal(x[start:start + q], x[start + p:start + p + q]):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def find_runs(x: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of an int64 array, by start and period."""
    found = list(_small_periods(x))
    for q, places in _proposed(x, len(x) if longest is None else longest):
        found.extend(_around(x, q, places))
    return sorted({run for run in found if _is_smallest(x, run[0], run[2])})


def _searched(texts: list[bytes]) -> Iterator[tuple[list[dict], bytes]]:
    """The runs of each text, and the text without their repetitions."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes + 1)
    x = -1 - np.arange(ends[-1])  # what stays between two texts
    inside = np.ones(len(x), dtype=bool)
    inside[ends - 1] = False
    flat = pa.array([w for row in words for w in row], pa.large_binary())
    x[inside] = flat.dictionary_encode().indices.to_numpy()
    runs = [[] for _ in texts]
    again = np.zeros(len(x), dtype=bool)
    for start, length, period in find_runs(x, int(sizes.max())):
        text = int(np.searchsorted(ends, start, side="right"))
        runs[text].append({"start": start - int(ends[text] - 1 - sizes[text]), "length": length, "period": period})
        again[start + period:start + length] = True
    for row, found, end in zip(words, runs, ends.tolist()):
        if found:
            row = [w for w, drop in zip(row, again[end - 1 - len(row):end - 1].tolist()) if not drop]
        yield found, b" ".join(row)


def collapse(docs: DataFrame) -> DataFrame:
    """The runs of every text, and the text with each run cut to its first period.

    Returns one row per row of ``docs``: ``doc_id``, ``runs`` (places counted in
    words from 0, by start and period) and ``collapsed``, the words that stay,
    joined by single spaces.  Words are separated by ASCII white space.  A word
    goes if any run holds it after that run's first period.  Null, empty and
    blank texts have no runs and an empty ``collapsed``; repeated rows are kept.
    """
    ensure_package(docs.sparkSession)
    rows = docs.selectExpr("doc_id", "cast(text as binary) as text")
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            runs, texts = zip(*_searched([text or b"" for text in batch.column("text").to_pylist()]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(runs, _RUNS),
                                   pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return rows.mapInArrow(run, f"doc_id {kind}, runs {RUNS}, collapsed string")


def summary(collapsed: DataFrame) -> DataFrame:
    """One line about each row of :func:`collapse`: how many runs, the strongest one, and digests of the result.

    The strongest run has the most periods; the first one wins a tie, then the
    shorter period.  ``exponent_milli`` is its number of periods in thousandths,
    rounded down.  Without runs the four columns about it are null.
    """
    def stronger(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return (F.when(more != 0, F.signum(more)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
                .otherwise(F.signum(a["period"] - b["period"])).cast("int"))

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapsed.withColumn("best", F.get(F.array_sort("runs", stronger), F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
