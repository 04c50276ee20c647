"""Packing tokenised documents into as few fixed-size sequences as possible.

Only the number of pieces of each length decides how pieces share sequences,
so the plan is made from that histogram, which has at most one entry per
length however many documents there are:

1. The long pieces, sorted by length, are cut into groups of equal size, and
   every length is rounded up to the longest of its group.
2. For the few rounded sizes a linear program, solved by column generation,
   finds the combinations of sizes that need the fewest sequences.
3. The actual pieces take the places of their group's size, which leaves the
   room that rounding up had added.
4. The remaining long pieces and then the short ones, in falling order, each go
   to the fullest sequence that still has room for them.

Where long ends and short begins decides how much of that room gets filled, so
the plan is made for a few bounds and the one with the fewest sequences is kept.

The plan speaks of the n-th piece of a length.  Spark numbers the pieces of
each length, joins the plan and adds up the offsets within each sequence.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.scratch import stored
from cinelytics.llm.tokens import ID_BYTES, token_ids
from cinelytics.runtime import ensure_package

CAPACITY = 2048
GROUPS = 24
_LONG_SHARES = (2, 3, 4, 8)  # pieces of more than this part of the capacity can count as long
_END = bytes(ID_BYTES)  # id 0 ends every document


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's ids, ended by id 0, as pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``.  Only longer documents
    are cut; all pieces but the first are full.  A null text counts as empty
    and gives a piece with id 0 alone.
    """
    ensure_package(docs.sparkSession)

    def cut(text: str) -> list[tuple[int, int, int, int]]:
        ids = token_ids(tokenizer).encode(text) + _END
        n = len(ids) // ID_BYTES
        edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
        return [(k, lo, hi - lo, zlib.crc32(ids[lo * ID_BYTES:hi * ID_BYTES]))
                for k, (lo, hi) in enumerate(zip(edges, edges[1:]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row, *piece) for row, text in enumerate(batch.column(1)) for piece in cut(text.as_py() or "")]
            if rows:
                row, piece, *rest = zip(*rows)
                yield pa.record_batch([batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()),
                                       *(pa.array(x, pa.int64()) for x in rest)],
                                      names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _best_combination(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to combine within ``capacity`` for the greatest worth."""
    value = np.zeros(capacity + 1)
    picks = []
    room = np.arange(capacity + 1)[None, :] - sizes[:, None]
    for _ in range(capacity // int(sizes.min())):
        gain = np.where(room >= 0, value[np.maximum(room, 0)] + worth[:, None], 0)
        pick = gain.argmax(axis=0)
        better = gain[pick, np.arange(capacity + 1)] > value + 1e-12
        picks.append(np.where(better, pick, -1))
        if not better.any():
            break
        value = np.where(better, gain[pick, np.arange(capacity + 1)], value)
    counts = np.zeros(len(sizes), dtype=np.int64)
    left = capacity
    for pick in reversed(picks):
        if pick[left] >= 0:
            counts[pick[left]] += 1
            left -= sizes[pick[left]]
    return counts


def combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Combinations of sizes and how often to use each, in whole numbers, at most ``demand`` in all."""
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        inverse = np.linalg.inv(basis)
        worth = inverse.sum(axis=0)
        column = _best_combination(sizes, worth, capacity)
        if worth @ column <= 1 + 1e-6:
            break
        use, change = inverse @ demand, inverse @ column
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratio.argmin()] = column
    use = np.floor(np.linalg.solve(basis, demand) + 1e-9).astype(np.int64)
    return [(basis[:, k].astype(np.int64), int(n)) for k, n in enumerate(use) if n > 0]


class _Plan:
    """Sequences in runs of equal room, and where the pieces of each length go."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.used = defaultdict(int)
        self.rows: list[tuple[int, int, int, int, int, int]] = []
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.rooms: list[int] = []
        self.sequences = 0

    def take(self, length: int, sequence: int, n: int, each: int, slot: int) -> None:
        """Put the next ``n`` pieces of ``length`` into sequences from ``sequence`` on, ``each`` in one."""
        at = self.used[length]
        self.rows.append((length, at, at + n, sequence, each, slot))
        self.used[length] += n
        self.left[length] -= n

    def add_run(self, sequence: int, n: int, room: int) -> None:
        """Make ``n`` sequences with ``room`` tokens free available."""
        if not self.runs[room]:
            bisect.insort(self.rooms, room)
        self.runs[room].append((sequence, n))

    def open(self, n: int) -> int:
        """Number of the first of ``n`` new sequences."""
        self.sequences += n
        return self.sequences - n

    def combine(self, groups: int, share: int) -> None:
        """Place the pieces longer than capacity / ``share`` by combinations of a few rounded sizes."""
        lengths = sorted((x for x, n in self.left.items() if n and self.capacity // share < x < self.capacity),
                         reverse=True)
        total = sum(self.left[x] for x in lengths)
        if not total:
            return
        groups = min(groups, total)
        ends = [total * (k + 1) // groups for k in range(groups)]
        members: list[list[list[int]]] = [[] for _ in range(groups)]  # per group: [length, pieces left]
        at = group = 0
        for length in lengths:
            rest = self.left[length]
            while rest:
                n = min(rest, ends[group] - at)
                members[group].append([length, n])
                at, rest = at + n, rest - n
                group += at == ends[group]
        sizes = np.array([m[0][0] for m in members])
        demand = np.array([sum(n for _, n in m) for m in members])
        # Groups that round up to the same size are one size of the program.
        size, first = np.unique(-sizes, return_index=True)
        size, demand = -size, np.add.reduceat(demand, first)
        pools = [sum(members[a:b], []) for a, b in zip(first, [*first[1:], groups])]
        for column, uses in combinations(size, demand, self.capacity):
            counts = column.tolist()
            slots = [k for k, c in enumerate(counts) for _ in range(c)]
            while uses:
                # As many sequences as every slot can fill with pieces of a single length, or one.
                n = max(1, min(uses, *(pools[k][-1][1] // counts[k] for k in slots)))
                start, room = self.open(n), self.capacity
                for slot, k in enumerate(slots):
                    length = pools[k][-1][0]
                    self.take(length, start, n, 1, slot)
                    room -= length
                    pools[k][-1][1] -= n
                    if not pools[k][-1][1]:
                        pools[k].pop()
                self.add_run(start, n, room)
                uses -= n

    def best_fit(self) -> None:
        """Place all other pieces, longest first, each in the fullest sequence with room for it."""
        slot = self.capacity
        for length in sorted((x for x, n in self.left.items() if n), reverse=True):
            while n := self.left[length]:
                slot += 1
                at = bisect.bisect_left(self.rooms, length)
                room = self.rooms[at] if at < len(self.rooms) else self.capacity
                each = min(room // length, n)
                if at == len(self.rooms):
                    start, there = self.open(n // each), n // each
                else:
                    start, there = self.runs[room].pop()
                    if not self.runs[room]:
                        self.rooms.pop(at)
                filled = min(there, n // each)
                self.take(length, start, filled * each, each, slot)
                if filled < there:
                    self.add_run(start + filled, there - filled, room)
                if room - each * length:
                    self.add_run(start, filled, room - each * length)


def plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[tuple]:
    """Where the pieces of each length go, from the number of pieces of each length.

    Rows are ``length, first, end, sequence, each, slot``: the pieces numbered
    from ``first`` to before ``end`` fill the sequences from ``sequence`` on with
    ``each`` pieces per sequence; slots order the pieces within a sequence.
    """
    made = []
    for share in _LONG_SHARES:
        made.append(_Plan(counts, capacity))
        made[-1].combine(groups, share)
        made[-1].best_fit()
    return min(made, key=lambda m: m.sequences).rows


def _numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``number``, from 0 for each length.

    Lengths are split into hashed parts, so one length with a third of all
    pieces is numbered by many tasks.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (split.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (split.withColumn("row", F.row_number().over(within)).join(starts, ["length", "part"])
            .withColumn("number", F.col("before") + F.col("row") - 1).drop("part", "row", "before"))


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """All documents packed into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32`` as
    in :func:`token_pieces`, ``sequence_id`` and ``offset``, the piece's place in
    its sequence.  The pieces of a sequence follow one another without gaps.
    Repeated rows are packed once each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, capacity), "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most one per length
    columns = "of_length long, first long, end long, sequence long, each long, slot long"
    places = F.broadcast(spark.createDataFrame(plan(counts, capacity, groups), columns))  # a few rows per length
    inside = ((F.col("length") == F.col("of_length"))
              & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end")))
    placed = _numbered(pieces).join(places, inside)
    earlier = (Window.partitionBy("sequence_id").orderBy("slot", "number")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("sequence_id", F.col("sequence") + F.floor((F.col("number") - F.col("first")) / F.col("each")))
            .withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
