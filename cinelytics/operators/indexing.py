"""Dense 0-based positions of ids in ascending order.

Model code needs ids numbered ``0..n-1`` with no gaps.  A global
``row_number`` would pull every id into one task, and
``monotonically_increasing_id`` leaves gaps, so the numbering is built in
three distributed steps:

1. sample the distinct ids once for range boundaries, and give every id the
   range it falls in by binary search, so the ranges
   are contiguous and the same on every re-execution;
2. count the ids per range (one small row per range) and turn the counts
   into starting offsets with a running sum over those few rows;
3. number the ids inside each range with a window per range and add the
   range's offset.

The only data that meets in one place is one count per range.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranges(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def _bucket_of(col: Column, bounds: list) -> Column:
    """Number of boundaries ``<=`` the value, by binary search.

    The boundaries are one constant, so the expression does not grow with their number.
    """
    if not bounds:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    edges = F.lit(bounds)
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(edges, at + step - 1) <= col, at + step)
                       .otherwise(at))


def dense_index(df: DataFrame, col: str, out_col: str, ranges: int | None = None) -> DataFrame:
    """Distinct values of ``col`` with their 0-based ascending position in ``out_col``.

    Null values are left out.
    """
    ranges = ranges or _ranges(df)
    ids = df.select(col).filter(F.col(col).isNotNull()).distinct()
    probs = [i / ranges for i in range(1, ranges)]
    sample = ids.approxQuantile(col, probs, 0.001) if probs else []
    integral = dict(ids.dtypes)[col] in ("bigint", "int", "smallint", "tinyint")
    bounds = sorted({int(b) if integral else b for b in sample})
    bucketed = ids.withColumn("_range", _bucket_of(F.col(col), bounds))
    counts = {r["_range"]: r["n"] for r in bucketed.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets = [0, *accumulate(counts.get(k, 0) for k in range(len(bounds)))]
    within = Window.partitionBy("_range").orderBy(col)
    return bucketed.select(
        col, (F.get(F.lit(offsets), F.col("_range")) + F.row_number().over(within) - 1).cast("bigint").alias(out_col))


def movie_index(ratings: DataFrame) -> DataFrame:
    """Dense position of every film id that occurs in the ratings."""
    return dense_index(ratings, "movie_id", "movie_idx")


def user_index(ratings: DataFrame) -> DataFrame:
    """Dense position of every user id that occurs in the ratings."""
    return dense_index(ratings, "user_id", "user_idx")


def attach_indices(ratings: DataFrame, users: DataFrame | None = None,
                   films: DataFrame | None = None) -> DataFrame:
    """Every rating row with its user and film positions; original ids kept."""
    users = users if users is not None else user_index(ratings)
    films = films if films is not None else movie_index(ratings)
    return (ratings.join(users, "user_id").join(films, "movie_id")
            .select("user_id", "movie_id", "rating", "rated_at", "user_idx", "movie_idx"))


def encode_ids(ratings: DataFrame) -> DataFrame:
    """Model-ready (user_idx, movie_idx, rating) for rows with a rating.

    Positions are computed over all ratings rows before nulls are dropped,
    so they match ``user_index`` and ``movie_index``.
    """
    return (attach_indices(ratings)
            .filter(F.col("rating").isNotNull())
            .select("user_idx", "movie_idx", "rating"))
