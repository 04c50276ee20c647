"""Denormalised ratings and "also watched" lookups by title.

The also-watched count of title ``t`` for seed ``s`` is the number of rows of
the join of the seed's audience entries with all catalogued ratings on the
user id, grouped by title: ``sum over users u of a_u * j_u(t)``, where
``a_u`` is how many rows ``u`` gave to films titled ``s`` and ``j_u(t)`` how
many to films titled ``t``.  Films sharing a title merge, and the seed is
included.

Plan: the audience is reduced to one row per user with its multiplicity
``a_u`` before it meets the ratings, so a user who re-rated the seed many
times costs one row, and the expanded join is never materialised; each
rating row of an audience user contributes ``a_u`` to its title's sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions import percent


LARGE_CATALOGUE = 200_000  # films; smaller catalogues may be sent to every task


def ratings_with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row of a catalogued film with its title and genres.

    Tasks hold their share of a large catalogue and let the ratings pass by;
    sorting both sides would take memory for the ratings, too.
    """
    films = movies.select("movie_id", "title", "genres")
    if movies.limit(LARGE_CATALOGUE + 1).count() > LARGE_CATALOGUE:
        films = films.hint("shuffle_hash")
    return (ratings.join(films, "movie_id")
            .select("user_id", "movie_id", "rating", "rated_at", "loaded_at", "title", "genres"))


def user_history(ratings: DataFrame, movies: DataFrame, user_id: int) -> DataFrame:
    """One user's catalogued rating rows with titles, and how many there are.

    The user filter reaches the Parquet scan; the row count comes from a
    one-row aggregate rather than a window, so it never needs one task to
    hold the user's rows.
    """
    rows = (ratings.filter(F.col("user_id") == F.lit(user_id))
            .join(movies.select("movie_id", "title", "genres"), "movie_id")
            .select("user_id", "movie_id", "rating", "rated_at", "title", "genres"))
    count = rows.agg(F.count(F.lit(1)).alias("n_rated"))
    return rows.crossJoin(F.broadcast(count))


def _seed_films(movies: DataFrame, title: str) -> DataFrame:
    return movies.filter(F.col("title") == F.lit(title)).select("movie_id")


def title_audience(ratings: DataFrame, movies: DataFrame, title: str) -> DataFrame:
    """The user of every rating row given to a film carrying exactly ``title``."""
    return ratings.join(_seed_films(movies, title), "movie_id").select("user_id")


def _audience_weights(ratings: DataFrame, movies: DataFrame, title: str) -> DataFrame:
    """One row per audience user with the number of its audience entries."""
    return (ratings.join(_seed_films(movies, title), "movie_id")
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("_entries")))


def audience_ratings(ratings: DataFrame, movies: DataFrame, title: str) -> DataFrame:
    """Every catalogued rating row of the seed's audience, once per audience entry.

    A user with ``k`` audience entries contributes each of their rows ``k``
    times, as the join of entries with rows does.  The join itself runs on
    one row per user, and the repetition is generated afterwards.
    """
    joined = (ratings.join(movies.select("movie_id", "title"), "movie_id")
              .join(_audience_weights(ratings, movies, title), "user_id"))
    return (joined.select("user_id", "movie_id", "rating", "title",
                          F.explode(F.array_repeat(F.lit(0), F.col("_entries").cast("int")))
                          .alias("_copy"))
            .drop("_copy"))


def cowatch_counts(ratings: DataFrame, movies: DataFrame, title: str) -> DataFrame:
    """Joined-row count of every title rated by the seed's audience, and its share of the top."""
    titled = ratings.join(movies.filter(F.col("title").isNotNull())
                          .select("movie_id", "title"), "movie_id")
    counts = (titled.join(_audience_weights(ratings, movies, title), "user_id")
              .groupBy("title").agg(F.sum("_entries").alias("n_rows")))
    top = counts.agg(F.max("n_rows").alias("_top"))
    return (counts.crossJoin(F.broadcast(top))
            .select("title", "n_rows", percent("n_rows", "_top").alias("perc_who_watched")))


def also_watched(ratings: DataFrame, movies: DataFrame, title: str, n: int = 10) -> DataFrame:
    """The ``n`` titles most often rated by the seed's audience, ties by title."""
    top = cowatch_counts(ratings, movies, title) \
        .orderBy(F.desc("n_rows"), F.asc("title")).limit(n)
    order = Window.orderBy(F.desc("n_rows"), F.asc("title"))
    return top.select(F.row_number().over(order).alias("rank"),
                      "title", "n_rows", "perc_who_watched")
