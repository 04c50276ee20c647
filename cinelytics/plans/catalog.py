"""Jobs over the ratings log and the catalogue: profiles, charts and lookups.

Each job takes a Spark session and the folder that holds the service's
tables, reads what it needs with declared schemas, and returns a lazy
DataFrame.  Parameters default to the service's standard settings: support
threshold 30, charts of 10, genre 'Musical' (substring) or 'Music' (whole
element), seed title 'The Long Harbor (1994)' and user 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelytics.operators import charts, cowatch, genres, indexing, metrics, splits, stats, tags
from cinelytics.sources import tables

SEED_TITLE = "The Long Harbor (1994)"


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings log reduced to user, film and rating."""
    return tables.read_ratings(spark, data_dir)


def read_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags table exactly as stored."""
    return tables.read_tags(spark, data_dir)


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest rating per (user, film)."""
    return stats.dedupe_ratings(tables.read_ratings(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value and share of the total."""
    return stats.rating_distribution(tables.read_ratings(spark, data_dir))


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of ratings per rated film."""
    return stats.movie_stats(tables.read_ratings(spark, data_dir))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of all non-null ratings."""
    return stats.global_mean(tables.read_ratings(spark, data_dir))


def support_percentile(spark: SparkSession, data_dir: str, q: float = 0.7) -> DataFrame:
    """70th percentile of ratings per film."""
    return stats.support_percentile(stats.movie_stats(tables.read_ratings(spark, data_dir)), q)


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and films, largest rating."""
    return stats.ratings_profile(tables.read_ratings(spark, data_dir))


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity profile."""
    return stats.user_stats(tables.ratings_log(spark, data_dir))


def min_support(spark: SparkSession, data_dir: str, m: int = 30) -> DataFrame:
    """Films with more than ``m`` ratings."""
    return charts.min_support(stats.movie_stats(tables.read_ratings(spark, data_dir)), m)


def weighted_scores(spark: SparkSession, data_dir: str, m: int = 30) -> DataFrame:
    """Weighted score of every film with enough support, catalogued or not."""
    return charts.weighted_scores(tables.read_ratings(spark, data_dir), m)


def scored_catalog(spark: SparkSession, data_dir: str, m: int = 30) -> DataFrame:
    """Catalogued films with enough support, scored, uncut."""
    return charts.scored_catalog(tables.read_ratings(spark, data_dir),
                                 tables.movies(spark, data_dir), m)


def popularity_chart(spark: SparkSession, data_dir: str, n: int = 10, m: int = 30) -> DataFrame:
    """Top films by weighted score."""
    return charts.popularity_chart(tables.read_ratings(spark, data_dir),
                                   tables.movies(spark, data_dir), n, m)


def genre_chart(spark: SparkSession, data_dir: str, genre: str = "Musical",
                n: int = 10, m: int = 30) -> DataFrame:
    """Top films of a genre matched as a substring."""
    return charts.genre_chart(tables.read_ratings(spark, data_dir),
                              tables.movies(spark, data_dir), genre, n, m, "substring")


def genre_chart_token(spark: SparkSession, data_dir: str, genre: str = "Music",
                      n: int = 10, m: int = 30) -> DataFrame:
    """Top films of a genre matched as a whole list element."""
    return charts.genre_chart(tables.read_ratings(spark, data_dir),
                              tables.movies(spark, data_dir), genre, n, m, "token")


def genre_charts_all(spark: SparkSession, data_dir: str, n: int = 10, m: int = 30) -> DataFrame:
    """Genre chart of every vocabulary genre."""
    return charts.genre_charts_all(tables.read_ratings(spark, data_dir),
                                   tables.movies(spark, data_dir), n, m)


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genre names of the catalogue."""
    return genres.genre_vocabulary(tables.movies(spark, data_dir))


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per film and genre element."""
    return genres.movie_genres(tables.movies(spark, data_dir))


def genre_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue with standard genre flags."""
    return genres.genre_flags(tables.movies(spark, data_dir))


def filter_genre(spark: SparkSession, data_dir: str, genre: str = "Musical") -> DataFrame:
    """Films of one genre by substring."""
    return genres.filter_genre(tables.movies(spark, data_dir), genre)


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films, ratings and mean per genre element."""
    return genres.genre_stats(tables.read_ratings(spark, data_dir), tables.movies(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated films missing from the catalogue."""
    return stats.orphan_ratings(tables.read_ratings(spark, data_dir), tables.movies(spark, data_dir))


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued films with no ratings row."""
    return stats.unrated_movies(tables.read_ratings(spark, data_dir), tables.movies(spark, data_dir))


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by more than one film."""
    return stats.shared_titles(tables.movies(spark, data_dir))


def duplicate_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs rated more than once."""
    return stats.duplicate_ratings_report(tables.ratings_log(spark, data_dir))


def ratings_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with titles and genres."""
    return cowatch.ratings_with_movies(tables.ratings_log(spark, data_dir),
                                       tables.movies(spark, data_dir))


def user_history(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """One user's catalogued ratings."""
    return cowatch.user_history(tables.ratings_log(spark, data_dir),
                                tables.movies(spark, data_dir), user_id)


def title_audience(spark: SparkSession, data_dir: str, title: str = SEED_TITLE) -> DataFrame:
    """Users of every rating row of a title."""
    return cowatch.title_audience(tables.read_ratings(spark, data_dir),
                                  tables.movies(spark, data_dir), title)


def audience_ratings(spark: SparkSession, data_dir: str, title: str = SEED_TITLE) -> DataFrame:
    """All catalogued rows of a title's audience."""
    return cowatch.audience_ratings(tables.read_ratings(spark, data_dir),
                                    tables.movies(spark, data_dir), title)


def cowatch_counts(spark: SparkSession, data_dir: str, title: str = SEED_TITLE) -> DataFrame:
    """Joined-row count of every title rated by a title's audience."""
    return cowatch.cowatch_counts(tables.read_ratings(spark, data_dir),
                                  tables.movies(spark, data_dir), title)


def also_watched(spark: SparkSession, data_dir: str, title: str = SEED_TITLE,
                 n: int = 10) -> DataFrame:
    """Top titles rated by a title's audience."""
    return cowatch.also_watched(tables.read_ratings(spark, data_dir),
                                tables.movies(spark, data_dir), title, n)


def movie_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense positions of film ids."""
    return indexing.movie_index(tables.read_ratings(spark, data_dir))


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense positions of user ids."""
    return indexing.user_index(tables.read_ratings(spark, data_dir))


def attach_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with dense user and film positions."""
    return indexing.attach_indices(tables.ratings_log(spark, data_dir))


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready position triples."""
    return indexing.encode_ids(tables.ratings_log(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded hash split into train and test."""
    return splits.train_test_split(tables.ratings_log(spark, data_dir))


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded hash split into train, validation and test."""
    return splits.validation_split(tables.ratings_log(spark, data_dir))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each split."""
    return splits.split_profile(tables.ratings_log(spark, data_dir))


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse train and test rating matrices."""
    return splits.interaction_matrix(tables.ratings_log(spark, data_dir))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of mean-based predictors on the test rows."""
    return metrics.baseline_metrics(tables.ratings_log(spark, data_dir))


def approx_support_percentile(spark: SparkSession, data_dir: str, q: float = 0.7) -> DataFrame:
    """Approximate 70th percentile of ratings per film."""
    from cinelytics.operators import approx

    return approx.approx_support_percentile(stats.movie_stats(tables.read_ratings(spark, data_dir)), q)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per film."""
    from cinelytics.operators import approx

    return approx.approx_distinct_raters(tables.read_ratings(spark, data_dir))


def approx_ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass profile with estimated distinct counts."""
    from cinelytics.operators import approx

    return approx.approx_ratings_profile(tables.read_ratings(spark, data_dir))


def approx_movie_median(spark: SparkSession, data_dir: str, m: int = 30) -> DataFrame:
    """Approximate median rating of films with enough support."""
    from cinelytics.operators import approx

    return approx.approx_movie_median(tables.read_ratings(spark, data_dir), m)


def cowatch_top_all(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every catalogued film, the films rated by most of the same users."""
    from cinelytics.operators import cooccurrence

    return cooccurrence.cowatch_top_all(tables.read_ratings(spark, data_dir),
                                        tables.movies(spark, data_dir), n)


def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film, its tags from most to least used."""
    return tags.tag_profile(tables.read_tags(spark, data_dir))


def tag_similar_films(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every tagged film, the films with the most similar tags."""
    from cinelytics.operators import cooccurrence

    return cooccurrence.tag_similar_films(tables.read_tags(spark, data_dir), tables.movies(spark, data_dir), n)


def genre_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films that genre charts may misplace, since a genre name is only part of a list element."""
    return genres.genre_match_audit(tables.movies(spark, data_dir))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre, the mean rating and the share of the user's ratings."""
    return genres.user_genre_affinity(tables.ratings_log(spark, data_dir), tables.movies(spark, data_dir))


def cold_start_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top films among those first rated in the last 90 days, release feed included."""
    ratings = tables.ratings_log(spark, data_dir).unionByName(tables.read_table(spark, data_dir, "new_ratings"))
    new = tables.read_table(spark, data_dir, "new_movies")
    movies = tables.movies(spark, data_dir).join(new.select("movie_id"), "movie_id", "left_anti").unionByName(new)
    return charts.cold_start_chart(ratings, movies)
