"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is labelled good or bad.  A line's features, and
those of the lines before and after it, give a preference for either label;
transition weights tie neighbouring labels together.  The forward-backward
algorithm turns both into the probability that a line is good, and the mean of
these probabilities, weighted by line length, is the document's quality.

The weights are fitted on labelled documents whose lines all take the
document's label.  Features describe only the shape of a line: kinds of
characters, word lengths and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.batches import in_pieces, octets
from cinelytics.runtime import ensure_package

TRAIN_ROWS = 6000
THRESHOLD = 0.3
_BINS = 8
_STEPS = 150
_RATE = 0.1
_PENALTY = 1e-4

# Kinds of bytes: 0 other symbols, 1 A-Z, 2 a-z, 3 digits, 4 white space, 5 punctuation of prose,
# 6 bytes of non-ASCII characters.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = 1, 2, 3, 6
_KIND[[9, 10, 11, 12, 13, 32]] = 4
_KIND[list(b".,;:'\"()?-")] = 5
_MARKS = np.random.default_rng(7).integers(1, 1 << 63, size=(16, 256), dtype=np.uint64)


def line_features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of a run of texts.

    Returns the features (lines x kinds), each line's weight (its bytes and
    line end) and the number of lines per text.  An empty text has one empty
    line.
    """
    breaks = np.flatnonzero(data == 10)
    per_text = np.searchsorted(breaks, starts[1:]) - np.searchsorted(breaks, starts[:-1]) + 1
    # A line starts at each text's start and after each line feed; line ends are exclusive.
    first = np.concatenate([[0], np.cumsum(per_text)[:-1]])
    begin = np.empty(per_text.sum(), dtype=np.int64)
    inner = np.ones(len(begin), dtype=bool)
    inner[first] = False
    begin[first], begin[inner] = starts[:-1], breaks + 1
    end = np.empty_like(begin)
    last = first + per_text - 1
    outer = np.ones(len(begin), dtype=bool)
    outer[last] = False
    end[last], end[outer] = starts[1:], breaks
    size = end - begin
    n = len(begin)

    line_of = np.repeat(np.arange(n), np.append(begin[1:], len(data)) - begin)
    kinds = np.bincount(line_of * 7 + _KIND[data], minlength=7 * n).reshape(n, 7).astype(float)
    kinds[outer, 4] -= 1  # the line feed itself

    inside = _KIND[data] != 4
    edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    word, stop = edge[::2], edge[1::2]
    features = np.zeros((n, 11))
    features[:, 0] = np.log1p(size)
    features[:, 1:8] = kinds / np.maximum(size, 1)[:, None]
    if len(word):
        # Words that run over the end of a text into the next are cut there.
        cuts = starts[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]]) if len(cuts) else cuts
        word, stop = np.sort(np.concatenate([word, cuts])), np.sort(np.concatenate([stop, cuts]))
        place = np.arange(len(data)) - np.repeat(np.append(0, word), np.diff(np.concatenate([[0], word, [len(data)]])))
        marks = np.where(inside, _MARKS[place & 15, data], np.uint64(0))
        name = np.add.reduceat(marks, word) * np.uint64(0x9E3779B97F4A7C15)
        at = line_of[word]
        words = np.bincount(at, minlength=n)
        again = np.bincount(at[1:][(name[1:] == name[:-1]) & (at[1:] == at[:-1])], minlength=n)
        order = np.lexsort((name, at))
        fresh = np.ones(len(word), dtype=bool)
        fresh[1:] = (name[order][1:] != name[order][:-1]) | (at[order][1:] != at[order][:-1])
        distinct = np.bincount(at[order][fresh], minlength=n)
        some = np.maximum(words, 1)
        features[:, 8] = np.bincount(at, weights=stop - word, minlength=n) / some
        features[:, 9] = again / some
        features[:, 10] = distinct / some
    return features, size + 1, per_text


def _chain(pull: np.ndarray, per_text: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of 'good' per line, and the expected label pairs of neighbouring lines (2 x 2).

    ``pull`` is each line's log-odds for good, ``ties`` the log-weight of each
    pair of neighbouring labels.  All texts advance together, one line a step.
    """
    order = np.argsort(-per_text, kind="stable")
    start = (np.cumsum(per_text) - per_text)[order]
    lengths = per_text[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    own = np.stack([1 / (1 + np.exp(np.clip(pull, -30, 30))), 1 / (1 + np.exp(-np.clip(pull, -30, 30)))], axis=1)
    move = np.exp(ties)
    ahead = np.empty_like(own)
    state = np.ones((len(start), 2))
    for t, k in enumerate(active):
        at = start[:k] + t
        state = own[at] * (state[:k] @ move if t else state[:k])
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    behind = np.ones_like(own)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = start[:active[t]] + t
        rest = own[at] * behind[at]
        joint = ahead[at - 1][:, :, None] * move * rest[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = rest @ move.T
        behind[at - 1] = back / back.sum(axis=1, keepdims=True)
    good = ahead * behind
    return good[:, 1] / good.sum(axis=1), pairs


@dataclass
class LineModel:
    """Bin edges per feature, weights per bin for a line and its neighbours, and label ties."""

    edges: np.ndarray
    weights: np.ndarray
    ties: np.ndarray

    def cells(self, features: np.ndarray) -> np.ndarray:
        """The bin of each feature, as a column number of the indicator matrix."""
        n = self.edges.shape[1] + 1
        return np.stack([np.searchsorted(e, features[:, k], side="left") + k * n
                         for k, e in enumerate(self.edges)], axis=1)

    def probabilities(self, features: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """Probability that each line is good."""
        return _chain(_pull(self.weights, self.cells(features), per_text), per_text, self.ties)[0]


def _neighbours(per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each line has a line before it, and after it, in its text."""
    stops = np.cumsum(per_text)
    before, after = np.ones((2, stops[-1]), dtype=bool)
    before[stops - per_text], after[stops - 1] = False, False
    return before, after


def _pull(weights: np.ndarray, cells: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Log-odds for good from a line's own cells and those of its neighbours."""
    own, previous, following = (w[cells].sum(axis=1) for w in weights)
    before, after = _neighbours(per_text)
    out = own.copy()
    out[before] += previous[np.flatnonzero(before) - 1]
    out[after] += following[np.flatnonzero(after) + 1]
    return out


def fit_lines(features: np.ndarray, per_text: np.ndarray, labels: np.ndarray) -> LineModel:
    """Maximum-likelihood weights by Adam, all lines at once; ``labels`` has one 0 or 1 per text."""
    edges = np.quantile(features, np.arange(1, _BINS) / _BINS, axis=0).T
    model = LineModel(edges, np.zeros((3, features.shape[1] * _BINS)), np.zeros((2, 2)))
    cells = model.cells(features)
    truth = np.repeat(labels, per_text)
    before, after = _neighbours(per_text)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[np.flatnonzero(before) - 1], truth[before]), 1)
    flat, width = cells.ravel(), model.weights.shape[1]
    count = lambda err: np.bincount(flat, weights=np.repeat(err, cells.shape[1]), minlength=width)
    packed = np.zeros(3 * width + 4)
    mean, square = np.zeros_like(packed), np.zeros_like(packed)
    for step in range(1, _STEPS + 1):
        model.weights, model.ties = packed[:-4].reshape(3, width), packed[-4:].reshape(2, 2)
        good, pairs = _chain(_pull(model.weights, cells, per_text), per_text, model.ties)
        err = truth - good
        earlier, later = np.zeros_like(err), np.zeros_like(err)
        earlier[np.flatnonzero(before) - 1], later[np.flatnonzero(after) + 1] = err[before], err[after]
        slope = np.concatenate([count(err), count(earlier), count(later), (seen - pairs).ravel()]) / len(err)
        slope -= _PENALTY * packed
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        packed = packed + _RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> LineModel:
    """Fit on at most ``train_rows`` of the labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other rows are
    ignored).  Without any labelled document every line is as likely good as
    bad.
    """
    ensure_package(docs.sparkSession)
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("long").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(train_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            features, _, per_text = line_features(*octets(batch.column("text")))
            rows = np.split(features, np.cumsum(per_text)[:-1])
            yield pa.record_batch([batch.column("doc_id"), batch.column("quality"),
                                   pa.array([r.astype("<f4").tobytes() for r in rows], pa.binary())],
                                  names=["doc_id", "quality", "lines"])

    kind = dict(docs.dtypes)["doc_id"]
    got = sorted((r.doc_id, r.quality, bytes(r.lines)) for r in
                 texts.mapInArrow(run, f"doc_id {kind}, quality long, lines binary").collect())
    if not got:
        return LineModel(np.zeros((11, _BINS - 1)), np.zeros((3, 11 * _BINS)), np.zeros((2, 2)))
    lines = [np.frombuffer(r[2], dtype="<f4").reshape(-1, 11) for r in got]
    return fit_lines(np.concatenate(lines).astype(float), np.array([len(x) for x in lines]),
                     np.array([r[1] for r in got]))


def _scores(texts: pa.Array, model: LineModel) -> np.ndarray:
    features, weight, per_text = line_features(*octets(texts))
    good = model.probabilities(features.astype("<f4").astype(float), per_text)
    first = np.cumsum(per_text) - per_text
    return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id, score`` of every row: 0 to 1, higher for better; null and empty texts too."""
    ensure_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            yield pa.record_batch([batch.column("doc_id"), pa.array(_scores(batch.column("text"), model))],
                                  names=["doc_id", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: LineModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    ensure_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            yield batch.filter(pa.array(_scores(batch.column("text"), model) >= threshold))

    return docs.mapInArrow(run, docs.schema)
