"""Profiles of the ratings log: per-film, per-user and whole-table statistics.

Every statistic counts every row, so exact copies and re-rated pairs weigh
in; ``dedupe_ratings`` is a separate step a caller may apply first.  All
aggregates are plain ``groupBy``/``agg`` plans, which Spark pre-aggregates in
each task before the shuffle, so a hot film or a very active user costs one
partial row per task rather than one shuffled row per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions import percent


def movie_stats(ratings: DataFrame, item_col: str = "movie_id") -> DataFrame:
    """Number and mean of non-null ratings for every rated film.

    Films whose rows all have a null rating get ``n_ratings`` 0 and a null
    mean.  Films missing from the catalogue are included.
    """
    return ratings.groupBy(item_col).agg(
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
    )


def global_mean(ratings: DataFrame) -> DataFrame:
    """One row: the number of non-null ratings and their mean.

    It is the mean of rows, not of film means, and includes films missing
    from the catalogue; it serves as the prior of the weighted score.
    """
    return ratings.agg(
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("global_mean"),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per rating value and each value's share of all non-null rows."""
    counts = (ratings.filter(F.col("rating").isNotNull())
              .groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows")))
    total = counts.agg(F.sum("n_rows").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("rating", "n_rows", percent("n_rows", "_total").alias("perc_total")))


def ratings_profile(ratings: DataFrame, by: str | None = None,
                    item_col: str = "movie_id") -> DataFrame:
    """Rows, distinct users, distinct films and largest rating, overall or per ``by``."""
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct(item_col).alias("n_movies"),
        F.max("rating").alias("max_rating"),
    ]
    if by is None:
        return ratings.agg(*aggs)
    return ratings.groupBy(by).agg(*aggs)


def user_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rows, non-null ratings, mean, distinct films, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def support_percentile(stats: DataFrame, q: float = 0.7) -> DataFrame:
    """Linearly interpolated ``q`` percentile of the per-film rating counts.

    Spark's exact ``percentile`` keeps one counter per distinct count value,
    so its memory follows the number of distinct counts, not of films.
    """
    return stats.agg(F.percentile(F.col("n_ratings").cast("double"), q).alias("percentile"))


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, film): the largest non-null rating, null if all are null."""
    return ratings.groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating"))


def duplicate_ratings_report(ratings: DataFrame) -> DataFrame:
    """Every (user, film) pair rated more than once, with the spread of values and times.

    Rows are first counted per distinct full row (nulls group together), so
    the exact copies of a reload collapse before the per-pair aggregate.
    """
    full_rows = ratings.groupBy("user_id", "movie_id", "rating", "rated_at", "loaded_at") \
        .agg(F.count(F.lit(1)).alias("_copies"))
    per_pair = full_rows.groupBy("user_id", "movie_id").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return (per_pair.filter(F.col("n_rows") >= 2)
            .select("user_id", "movie_id", "n_rows",
                    (F.col("n_rows") - F.col("_distinct_rows")).alias("n_exact_copies"),
                    "min_rating", "max_rating", "first_rated_at", "last_rated_at"))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated films missing from the catalogue, with their rows and distinct users.

    Catalogued films are dropped first, so only the few rows left are shuffled
    by film and user.
    """
    orphans = ratings.select("movie_id", "user_id").join(movies.select("movie_id"), "movie_id", "left_anti")
    return orphans.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.countDistinct("user_id").alias("n_users"))


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalogued films with no ratings row at all (a null rating counts as a row)."""
    rated = ratings.select("movie_id").distinct()
    return movies.join(rated, "movie_id", "left_anti").select("movie_id", "title", "genres")


def shared_titles(movies: DataFrame) -> DataFrame:
    """Exact titles carried by two or more catalogued films, with their sorted ids."""
    return (movies.filter(F.col("title").isNotNull())
            .groupBy("title").agg(F.count(F.lit(1)).alias("n_movies"),
                                  F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
            .filter(F.col("n_movies") >= 2))
