"""Connected components of a graph held as a table of links.

The graph is contracted in rounds.  In each round every node moves to the
smallest node of its neighbourhood, under an order that a hash of the node
and the round gives; links whose ends moved to the same node disappear and
repeated links merge.  Hashing makes about half of the nodes of even a long
chain disappear per round.  The neighbourhood minimum is an aggregate with a
partial step in every task, so a node with a third of all links costs one row
per task.  The moves of all rounds are put together once, at the end: every
table written costs the driver a plan and its memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.scratch import stored


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, smaller end first, without links from a node to itself."""
    return (links.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct())


def components(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links`` (columns a, b).

    Returns ``node, root``: one row per node with a link to another node;
    nodes of one component, and no others, share a root.  Links with a null
    end, and links from a node to itself, are ignored; an empty table gives an
    empty result.
    """
    links = stored(_tidy(links), "links")
    moves = []
    while not moves or not links.isEmpty():
        ends = links.union(links.select("b", "a")).toDF("node", "other")
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(moves))).alias("h"), F.col(c).alias("v"))
        moved = stored(ends.groupBy("node").agg(F.min(order("other")).alias("best"))
                       .select("node", F.least(F.col("best"), order("node"))["v"].alias("root")),
                       "moved")
        to_a = moved.toDF("a", "new_a")
        to_b = moved.toDF("b", "new_b")
        links = stored(_tidy(links.join(to_a, "a").join(to_b, "b")
                             .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))), "links")
        moves.append(moved)
    home = moves[0]
    for moved in moves[1:]:
        home = (home.join(moved.toDF("root", "next"), "root", "left")
                .select("node", F.coalesce("next", "root").alias("root")))
    return stored(home, "home") if len(moves) > 1 else home
