"""A manifest that proves, row by row, that a copy of a dataset is unchanged.

Every row has a digest, a leaf.  Each group of rows (by default a language) is a
tree: ``FAN`` neighbouring nodes have a digest together, up to one node.  The
groups' top nodes form one more tree in the same way.  Whoever trusts its top,
the root, can check a single row with the digests of its siblings on the way up.

Trees are built by many builders at once.  A builder takes an aligned block of
``FAN ** LEVELS`` nodes and appends every node to its part of the log as soon as
it is complete: children first, then their parent.  The size of the subtrees
before a node then gives its place in the log, so siblings are read from their
places without an index.  The top nodes of the blocks are the leaves of the next
tier of builders.  Neither a large group nor the whole tree passes through one
task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cinelytics.llm.scratch import stored
from cinelytics.runtime import ensure_package

FAN = 8
LEVELS = 4
BLOCK = FAN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_HEX = 64


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of the values, each preceded by its length in bytes and a colon; a null is a hyphen."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _parent(children: str) -> str:
    return sha256(children.encode()).hexdigest()


def write_log(leaves: list[str], levels: int) -> str:
    """All nodes over ``leaves``, up to ``levels`` levels above them, in the order in which they are complete."""
    log, open_runs = [], [[] for _ in range(levels + 1)]
    for n, node in enumerate(leaves, 1):
        log.append(node)
        open_runs[0].append(node)
        for level in range(levels):
            if len(open_runs[level]) < FAN and n < len(leaves):
                break
            node = _parent("".join(open_runs[level]))
            open_runs[level].clear()
            log.append(node)
            open_runs[level + 1].append(node)
    return "".join(log)


def log_place(level: int, index: int, leaves: int) -> int:
    """Where node ``index`` of a level stands in the log over ``leaves`` leaves.

    A node is complete right after its last leaf and the nodes below it.  Before
    leaf n stand n leaves, n // 8 nodes of the next level, and so on.
    """
    last = min((index + 1) * FAN ** level, leaves) - 1
    place = last + level
    while last:
        last //= FAN
        place += last
    return place


def siblings(log: str, leaf: int, leaves: int, levels: int) -> list[tuple[str, str]]:
    """The digests before and after the node in its run, for each level from ``leaf`` up."""
    path = []
    for level in range(levels):
        nodes = -(-leaves // FAN ** level)
        own = leaf // FAN ** level
        first = own - own % FAN
        run = [log[_HEX * at:_HEX * at + _HEX]
               for at in (log_place(level, k, leaves) for k in range(first, min(first + FAN, nodes)))]
        path.append(("".join(run[:own - first]), "".join(run[own - first + 1:])))
    return path


def fold(node: str, path: list[tuple[str, str]]) -> str:
    """The top that follows from a node and its siblings."""
    for before, after in path:
        node = _parent(before + node + after)
    return node


def levels_above(leaves: int) -> int:
    """How many levels a tree has above its leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number``, their place within their ``tree`` by ``order``, and ``leaves``, the tree's size.

    Rows are sorted in ranges, each numbered on its own; only the sizes of the
    ranges are summed up.  The ranges are written down once, as sorting them anew
    could cut them at other places.
    """
    ranges = stored(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "ranges")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (ranges.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
             .select("tree", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
                     F.sum("n").over(Window.partitionBy("tree")).alias("leaves")))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return (ranges.withColumn("within", within).join(sizes, ["tree", "part"])
            .withColumn("number", F.col("offset") + F.col("within") - 1).drop("part", "within", "offset"))


_SEGMENT = "tree string, number long, leaves long, log string, size int, levels int, node string"


def _segments(nodes: DataFrame) -> DataFrame:
    """The log of each aligned block of ``nodes`` (tree, number, leaves, node).

    Returns one row per block: its number, how many blocks its tree has, its log
    with the number of leaves and levels in it, and its top node.
    """
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        tree, number, leaves = (table.column(c)[0].as_py() for c in ("tree", "number", "leaves"))
        levels = min(LEVELS, levels_above(leaves))
        log = write_log(table.column("node").to_pylist(), levels)
        row = [tree, number // BLOCK, -(-leaves // BLOCK), log, len(table), levels, log[-_HEX:]]
        return pa.table([[v] for v in row], schema=schema)

    schema = pa.schema([("tree", pa.string()), ("number", pa.int64()), ("leaves", pa.int64()), ("log", pa.string()),
                        ("size", pa.int32()), ("levels", pa.int32()), ("node", pa.string())])
    rows = nodes.select("tree", "number", "leaves", "node", F.floor(F.col("number") / BLOCK).alias("block"))
    return rows.groupBy("tree", "block").applyInArrow(build, _SEGMENT)


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The logs of all tiers of builders over ``nodes``; in the last one, each tree is a single block."""
    tiers = [stored(_segments(nodes), "log")]
    while tiers[-1].filter("leaves > 1").limit(1).count():
        tiers.append(stored(_segments(tiers[-1]), "log"))
    return tiers


_PATH = "array<struct<before:string,after:string>>"
_ARROW_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def _as_rows(path: list[tuple[str, str]]) -> list[dict]:
    return [{"before": before, "after": after} for before, after in path]


def _paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, number, path`` of the leaves of ``tiers``, given the same for the trees' top nodes."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["number"] * BLOCK
                paths = [_as_rows(siblings(row["log"], k, row["size"], row["levels"])) + row["path"]
                         for k in range(row["size"])]
                yield pa.record_batch(
                    [pa.array([row["tree"]] * len(paths)), pa.array(range(first, first + len(paths)), pa.int64()),
                     pa.array(paths, _ARROW_PATH)], names=["tree", "number", "path"])

    for tier in reversed(tiers):
        above = tier.join(above, ["tree", "number"]).mapInArrow(extend, f"tree string, number long, path {_PATH}")
    return above


def audit(docs: DataFrame, received: str | None = None, fields: tuple[str, ...] = FIELDS, group: str = "lang",
          order: str = "doc_id") -> DataFrame:
    """The manifest of ``docs`` and, for every row, its proof and whether a received copy passes it.

    ``received`` names a column with the text that a copy of the dataset has in
    place of ``text``; without it, the copy is the dataset itself.

    Returns one row per row of ``docs``: ``order``, ``leaf`` (digest of the row's
    ``fields``), ``subroot`` (top of its group), ``root``, ``proof_sha256``
    (digest of all siblings from the leaf up to the root), ``folded_root`` (what
    the received row and those siblings give) and ``verified``, whether that is
    the root.  Within a group rows ascend by ``order``, nulls first, and by leaf
    where it repeats; groups ascend bytewise, the null group first.  An empty
    table has no root and gives an empty result.
    """
    ensure_package(docs.sparkSession)
    column = {f: F.col(f"`{f}`") for f in {*fields, group, order, "text"}}
    copy = F.lit(None).cast("string")
    if received:
        changed = row_digest([F.col(f"`{received}`") if f == "text" else column[f] for f in fields])
        copy = F.when(~F.col(f"`{received}`").eqNullSafe(column["text"]), changed)
    # A null group comes before the empty string.
    tree = F.coalesce(F.concat(F.lit("="), column[group].cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), column[order].alias("key"),
                                row_digest([column[f] for f in fields]).alias("node"), copy.alias("copy")), "leaves")
    rows = stored(_numbered(leaves, "key", "node"), "numbered")

    tiers = _tiers(rows)
    tops = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("node"))
    groups = stored(_numbered(tops, "group"), "groups")
    top_tiers = _tiers(groups)
    root = top_tiers[-1].select(F.col("node").alias("root"))
    top = top_tiers[-1].select("tree", "number", F.array().cast(_PATH).alias("path"))
    above = (groups.join(_paths(top_tiers, top), ["tree", "number"])
             .select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("number"), "path"))
    # One row per block of rows, so the group's top and the root travel with it.
    blocks = (tiers[0].join(_paths(tiers[1:], above), ["tree", "number"])
              .join(groups.select(F.col("group").alias("tree"), F.col("node").alias("subroot")), "tree")
              .crossJoin(root)
              .select("tree", F.col("number").alias("block"), "log", "size", "levels", "path", "subroot", "root"))

    def prove(part: pa.Table, block: pa.Table) -> pa.Table:
        if not len(part):
            return schema.empty_table()
        log, size, levels, path, subroot, top_node = (
            block.column(c)[0].as_py() for c in ("log", "size", "levels", "path", "subroot", "root"))
        upper = [(step["before"], step["after"]) for step in path]
        proofs, folded = [], []
        for number, node, other in zip(*(part.column(c).to_pylist() for c in ("number", "node", "copy"))):
            way = siblings(log, number % BLOCK, size, levels) + upper
            proofs.append(_parent("".join(before + after for before, after in way)))
            folded.append(fold(other or node, way))
        return pa.table([part.column("key"), part.column("node"), pa.array([subroot] * len(part)),
                         pa.array([top_node] * len(part)), pa.array(proofs), pa.array(folded)], schema=schema)

    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    result = T.StructType([T.StructField(order, docs.schema[order].dataType)] +
                          [T.StructField(n, T.StringType()) for n in names])
    schema = to_arrow_schema(result)
    block = F.floor(F.col("number") / BLOCK).alias("block")
    return (rows.select("tree", "key", "number", "node", "copy", block).groupBy("tree", "block")
            .cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, result)
            .withColumn("verified", F.col("folded_root") == F.col("root")))
