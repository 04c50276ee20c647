"""Approximate aggregates with stated error bounds, for one-pass profiling at scale.

Distinct counts use HyperLogLog sketches and percentiles Spark's quantile
sketch (``percentile_approx``); both merge partial sketches per task, so a hot
film or user costs one small sketch per task instead of a shuffle of its rows.
Counts per film use the sketch that starts small and grows with its content,
since most films have few raters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the whole-table distinct counts.
PROFILE_RSD = 0.004
# Binary logarithm of the sketch's registers; the relative standard deviation is below 0.01.
RATERS_LOG_SIZE = 14
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# Films whose estimated audience is at most this many users are counted exactly.
EXACT_BELOW = 150


def approx_support_percentile(stats: DataFrame, q: float = 0.7) -> DataFrame:
    """Approximate ``q`` percentile of the per-film rating counts; one of the counts."""
    return stats.agg(F.percentile_approx(F.col("n_ratings"), q, QUANTILE_ACCURACY)
                     .cast("double").alias("percentile"))


def approx_ratings_profile(ratings: DataFrame) -> DataFrame:
    """Rows, estimated distinct users and films, and the largest rating, in one pass."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", PROFILE_RSD).alias("n_users_est"),
        F.approx_count_distinct("movie_id", PROFILE_RSD).alias("n_movies_est"),
        F.max("rating").alias("max_rating"))


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Estimated distinct users per film, exact for films with small audiences.

    The sketch gives every film's estimate in one pass.  Films whose
    estimate is at most ``EXACT_BELOW`` are then counted exactly over their
    own rows only, which are few by construction; rows with a null rating
    count as rated.
    """
    est = ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", RATERS_LOG_SIZE)).alias("_est"))
    small = est.filter(F.col("_est") <= EXACT_BELOW).select("movie_id")
    exact = (ratings.join(small, "movie_id", "left_semi")
             .groupBy("movie_id", "user_id").agg(F.lit(1).alias("_one"))
             .groupBy("movie_id").agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, "movie_id", "left")
            .select("movie_id", F.coalesce("_exact", "_est").cast("bigint").alias("n_users_est")))


def approx_movie_median(ratings: DataFrame, m: int = 30) -> DataFrame:
    """Approximate median rating of every film with more than ``m`` non-null ratings."""
    return (ratings.filter(F.col("rating").isNotNull())
            .groupBy("movie_id").agg(
                F.count(F.lit(1)).alias("n_ratings"),
                F.percentile_approx("rating", 0.5, QUANTILE_ACCURACY).alias("median_est"))
            .filter(F.col("n_ratings") > m))
