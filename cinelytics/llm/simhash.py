"""Near-duplicate documents by the distance of their SimHash fingerprints.

A fingerprint has a bit set where more than half of the document's word
shingles have it set in their hash.  Documents are linked when their
fingerprints differ in few bits, and grouped over chains of links.

Close fingerprints are found by multi-index hashing.  The 64 bits are cut
into segments, few enough that two fingerprints within the distance differ by
at most two bits in one of them.  Each fingerprint is entered into the table
of every segment under its own segment value and all values one bit away; two
segment values at most two bits apart then share an entry.  A shared entry
only proposes a pair: the whole distance decides.

Documents with equal fingerprints count once in the search.  Before it, every
fingerprint is linked to the smallest one with an equal segment value where
the distance allows, and the search leaves out pairs already joined that way,
so a large group of near copies does not turn into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.components import components
from cinelytics.llm.scratch import stored
from cinelytics.runtime import ensure_package

HASH_SEED = 42
_LOWER_AZ = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_HASHES_AT_ONCE = 65_536


def shingle_hashes(text: bytes, length: int) -> list[int]:
    """XXH64 of each run of ``length`` words, repeats included.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer words gives one hash, of all its words; one without words, none.
    """
    words = text.translate(_LOWER_AZ).split()
    if not words:
        return []
    runs = zip(*(words[k:] for k in range(length))) if len(words) > length else [words]
    return [xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs]


def fingerprint(text: bytes, length: int) -> int:
    """The 64-bit SimHash of a text; 0 without words."""
    hashes = np.array(shingle_hashes(text, length), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        octets = hashes[at:at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, *others: str) -> DataFrame:
    """``doc_id``, any ``others`` and ``fingerprint`` (as a signed long) of every row; a null text counts as empty."""
    ensure_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, texts = batch.columns
            prints = [fingerprint(text.as_py() or b"", shingle) for text in texts]
            yield pa.record_batch([*kept, pa.array(prints, pa.int64())], names=names)

    rows = docs.select(F.col("doc_id").cast("long"), *others, F.col("text").cast("binary"))
    schema = rows.drop("text").schema.add("fingerprint", "long")
    names = schema.names
    return rows.mapInArrow(run, schema)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    edges = np.linspace(0, 64, max_bits // 3 + 2).astype(int).tolist()
    return [(lo, hi - lo) for lo, hi in zip(edges, edges[1:])]


def _bits_apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _entries(prints: DataFrame, max_bits: int, ball: bool) -> DataFrame:
    """Table entries of each fingerprint: ``segment, value, flip``.

    ``flip`` is 0 for the segment's own value and, with ``ball``, k + 1 for the
    value with bit k of the segment turned.
    """
    parts = [F.struct(F.lit(n).alias("segment"),
                      F.shiftrightunsigned("print", lo).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
                      .alias("own"),
                      F.array([F.lit(0).cast("long")] +
                              ([F.lit(1 << k if k < 63 else -1 << 63).cast("long") for k in range(width)] if ball else []))
                      .alias("turns"))
             for n, (lo, width) in enumerate(_segments(max_bits))]
    keep = [c for c in prints.columns]
    cut = prints.select(*keep, F.explode(F.array(parts)).alias("s")).select(*keep, "s.*")
    return (cut.select(*keep, "segment", "own", F.posexplode("turns").alias("flip", "turn"))
            .select(*keep, "segment", F.col("own").bitwiseXOR(F.col("turn")).alias("value"), "flip"))


def _links_to_smallest(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links from each fingerprint to the smallest one that equals it in a segment."""
    entries = _entries(prints, max_bits, ball=False)
    first = (entries.groupBy("segment", "value").agg(F.min("print").alias("b"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").drop("n"))
    return (entries.withColumnRenamed("print", "a").join(first, ["segment", "value"])
            .filter((F.col("a") != F.col("b")) & (_bits_apart("a", "b") <= max_bits))
            .select("a", "b"))


def _links_between_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """The pairs of different roots that a link between fingerprints (print, root) joins, complete."""
    entries = _entries(prints, max_bits, ball=True)
    left, right = (entries.toDF(f"{s}_print", f"{s}_root", "segment", "value", f"{s}_flip") for s in "ab")
    once = (F.col("a_flip") < F.col("b_flip")) | ((F.col("a_flip") == 0) & (F.col("b_flip") == 0))
    near = ((left.segment == right.segment) & (left.value == right.value) & once
            & (F.col("a_print") < F.col("b_print")) & (F.col("a_root") != F.col("b_root"))
            & (_bits_apart("a_print", "b_print") <= max_bits))
    return left.join(right, near).select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))


def _grouped(hashed: DataFrame, key: Column, max_bits: int) -> DataFrame:
    """``print, first, root`` of each distinct fingerprint: its smallest ``key``, and what its group shares."""
    distinct = stored(hashed.groupBy(F.col("fingerprint").alias("print")).agg(F.min(key).alias("first")),
                      "distinct-fingerprints")
    prints = distinct.select("print")
    stars = components(_links_to_smallest(prints, max_bits))
    grouped = stored(distinct.join(stars.withColumnRenamed("node", "print"), "print", "left")
                     .select("print", "first", F.coalesce("root", "print").alias("star")), "stars")
    # Only whole groups are left to be joined, so each takes part as one node.
    joined = components(_links_between_groups(grouped.select("print", F.col("star").alias("root")), max_bits))
    return (grouped.join(joined.withColumnRenamed("node", "star"), "star", "left")
            .select("print", "first", F.coalesce("root", "star").alias("root")))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints form chains of at most ``max_bits`` differing bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest doc_id of the group.
    A null text counts as empty; texts without words have fingerprint zero and
    are linked like any other.  Repeated rows are kept.  A row without a doc_id
    gets the id of its group, null when no member has one.
    """
    hashed = stored(fingerprints(docs, shingle), "fingerprints")
    roots = _grouped(hashed, F.col("doc_id"), max_bits)
    smallest = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.join(smallest, "root").select(F.col("print").alias("fingerprint"), "component_id")
    return (hashed.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group: one with the smallest doc_id.

    All columns are kept.  Rows are told apart by a number of their own, so a
    repeated row goes, and rows that share a doc_id but not their text are
    judged each by its text.  A row without a doc_id stays only when no row of
    its group has one.
    """
    # Written down with the rows, as numbers given anew could fall on other rows.
    numbered = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    hashed = stored(fingerprints(numbered.select("doc.doc_id", "doc.text", "row"), shingle, "row"), "fingerprints")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    firsts = _grouped(hashed, key, max_bits).groupBy("root").agg(F.min("first").alias("first"))
    return numbered.join(firsts.select("first.row"), "row", "left_semi").select("doc.*")
