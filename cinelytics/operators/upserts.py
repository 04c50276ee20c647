"""Merges of uploaded rows into the ratings log and the catalogue.

Both merges are single aggregates keyed by the table's key, so Spark
combines versions inside each task before the shuffle; no window sorts a
hot key's rows in one task.  Both are idempotent: merging the same uploads
again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_ratings(ratings: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per (user, film) over the log and the uploaded rows.

    ``rating`` is the largest non-null rating of the pair (null when all are
    null), ``rated_at`` and ``loaded_at`` the latest of the pair.  An upload
    row's ``loaded_at`` is its delivery time.
    """
    cols = ["user_id", "movie_id", "rating", "rated_at", "loaded_at"]
    both = ratings.select(*cols).unionByName(uploads.select(*cols))
    return both.groupBy("user_id", "movie_id").agg(
        F.max("rating").alias("rating"),
        F.max("rated_at").alias("rated_at"),
        F.max("loaded_at").alias("loaded_at"),
    )


def merge_catalogue(movies: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per film id, title and genres from its newest version.

    Catalogue rows are older than any upload; among uploads the later
    delivery wins, then the larger line number within that delivery.
    Films only in the catalogue keep their row, nulls included.
    """
    base = movies.select(
        "movie_id", "title", "genres",
        F.struct(F.lit(0).alias("origin"), F.lit(None).cast("timestamp").alias("received_at"),
                 F.lit(0).alias("line_no")).alias("_version"))
    newer = uploads.select(
        "movie_id", "title", "genres",
        F.struct(F.lit(1).alias("origin"), F.col("received_at"),
                 F.col("line_no")).alias("_version"))
    merged = base.unionByName(newer).groupBy("movie_id").agg(
        F.max_by(F.struct("title", "genres"), F.col("_version")).alias("_newest"))
    return merged.select("movie_id", "_newest.title", "_newest.genres")
