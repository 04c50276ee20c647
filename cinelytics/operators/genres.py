"""Genre vocabulary, membership and per-genre statistics.

A film's genres are one pipe-separated text.  Two membership rules exist:
``substring`` (the genre name occurs anywhere in the text, so 'Music' also
matches 'Musical') and ``token`` (an element of the list equals the name).
Text is never trimmed or case-folded, so ' Drama' and 'drama' are genres of
their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions import STANDARD_GENRES, genre_flag_name, genre_tokens, has_genre


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """Distinct non-empty genre names used in the catalogue."""
    return (movies.select(F.explode(genre_tokens("genres")).alias("genre"))
            .distinct())


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per film and each distinct genre element it lists."""
    return movies.select("movie_id",
                         F.explode(F.array_distinct(genre_tokens("genres"))).alias("genre"))


def genre_flags(movies: DataFrame, genres: Sequence[str] = STANDARD_GENRES, match: str = "substring") -> DataFrame:
    """Catalogue with one 0/1 column per genre, set by the substring or the whole-element rule.

    The genre list is explicit, so the schema does not depend on the data.
    """
    flags = [has_genre("genres", g, match).cast("int").alias(genre_flag_name(g)) for g in genres]
    return movies.select("movie_id", "title", "genres", *flags)


def genre_match_audit(movies: DataFrame, genres: Sequence[str] = STANDARD_GENRES) -> DataFrame:
    """Films whose genre text contains a genre name that is no whole element of their list."""
    doubtful = F.array_compact(F.array(*(
        F.when(has_genre("genres", g) & ~has_genre("genres", g, "token"), F.lit(g)) for g in genres)))
    return movies.select("movie_id", F.explode(doubtful).alias("genre"), "title", "genres")


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre element: ratings, their mean and their share of the user's ratings.

    Rows are summed per user and genre list before the list is expanded.
    """
    per_list = (ratings.filter(F.col("rating").isNotNull()).join(movies.select("movie_id", "genres"), "movie_id")
                .groupBy("user_id", "genres").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")))
    totals = per_list.groupBy("user_id").agg(F.sum("_n").alias("_all"))
    return (per_list.select("user_id", "_n", "_sum", F.explode(F.array_distinct(genre_tokens("genres"))).alias("genre"))
            .groupBy("user_id", "genre").agg(F.sum("_n").alias("n_ratings"), F.sum("_sum").alias("_sum"))
            .join(totals, "user_id")
            .select("user_id", "genre", "n_ratings", (F.col("_sum") / F.col("n_ratings")).alias("mean_rating"),
                    (F.col("n_ratings") / F.col("_all")).alias("share")))


def filter_genre(movies: DataFrame, genre: str, match: str = "substring") -> DataFrame:
    """Catalogued films that belong to ``genre``; null genres never match."""
    return movies.filter(has_genre("genres", genre, match))


def _substrings(text: str, lengths: str) -> F.Column:
    """Every substring of a text column whose length is in the array column ``lengths``."""
    t = F.col(text)
    fitting = F.filter(lengths, lambda n: n <= F.length(t))
    return F.flatten(F.transform(fitting, lambda n: F.transform(
        F.sequence(F.lit(1), F.length(t) - n + 1), lambda at: F.substring(t, at, n))))


def genre_members(movies: DataFrame, match: str = "substring") -> DataFrame:
    """(genre, movie_id) for every vocabulary genre and every film belonging to it.

    With ``token`` this is ``movie_genres``.  With ``substring`` a genre name
    never holds a pipe, so it can only occur inside one element of a film's
    list.  Each distinct element is expanded into its substrings of the lengths
    that genre names have, and these are matched to the vocabulary by an
    equi-join, which keeps the plan free of nested-loop joins.
    """
    members = movie_genres(movies)
    if match == "token":
        return members
    if match != "substring":
        raise ValueError(f"match must be 'substring' or 'token', not {match!r}")
    vocab = members.select("genre").distinct()
    lengths = vocab.agg(F.collect_set(F.length("genre")).alias("lengths"))
    contains = (vocab.crossJoin(F.broadcast(lengths))
                .select(F.col("genre").alias("element"),
                        F.explode(F.array_distinct(_substrings("genre", "lengths"))).alias("genre"))
                .join(vocab, "genre"))
    return (members.withColumnRenamed("genre", "element")
            .join(contains, "element")
            .select("genre", "movie_id")
            .distinct())


def genre_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre element: member films, their non-null ratings and the mean.

    Ratings are reduced to one row per film before they meet the genres, so
    the join carries films, not rating rows.
    """
    per_film = ratings.groupBy("movie_id").agg(F.count("rating").alias("_n"),
                                               F.sum("rating").alias("_sum"))
    members = movie_genres(movies)
    joined = members.join(per_film, "movie_id", "left")
    return (joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.sum("_sum").alias("_sum"))
        .select("genre", "n_movies", "n_ratings",
                F.try_divide(F.col("_sum"), F.col("n_ratings")).alias("mean_rating")))
