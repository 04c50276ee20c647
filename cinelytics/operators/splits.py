"""Reproducible train, validation and test labels and the rating matrices.

Labels come from a hash of the row's content (user id, film id and whole
Unix seconds of ``rated_at``), never from ``rand`` or ``randomSplit``, so a
row gets the same label under any partitioning, after any retry and in any
engine with MD5.  Exact copies share a label.  Labelling is a narrow
projection: it adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions import hash_bucket, rating_key
from cinelytics.operators.indexing import movie_index, user_index
from cinelytics.operators.stats import ratings_profile

TEST_SEED = 42
VALIDATION_SEED = 43


def _label(ratings: DataFrame, seed: int, percent: int) -> F.Column:
    return hash_bucket(rating_key("user_id", "movie_id", "rated_at"), seed) < F.lit(percent)


def train_test_split(ratings: DataFrame, test_percent: int = 20, seed: int = TEST_SEED) -> DataFrame:
    """Label each row 'test' (bucket below ``test_percent``) or 'train'."""
    split = F.when(_label(ratings, seed, test_percent), "test").otherwise("train")
    return ratings.select("user_id", "movie_id", "rating", "rated_at", split.alias("split"))


def validation_split(ratings: DataFrame, test_percent: int = 20, validation_percent: int = 20,
                     seed: int = TEST_SEED, validation_seed: int = VALIDATION_SEED) -> DataFrame:
    """Move a fifth of the 'train' rows to 'validation' with a second seeded hash."""
    test = _label(ratings, seed, test_percent)
    validation = _label(ratings, validation_seed, validation_percent)
    split = (F.when(test, "test").when(validation, "validation").otherwise("train"))
    return ratings.select("user_id", "movie_id", "rating", "rated_at", split.alias("split"))


def hash_split(df: DataFrame, key_col: str, test_percent: int = 20,
               seed: int = TEST_SEED) -> DataFrame:
    """Add a 'train'/'test' ``split`` column from the seeded hash of a text key column.

    Rows with equal keys share a split.
    """
    bucket = hash_bucket(F.col(key_col), seed)
    return df.withColumn("split", F.when(bucket < test_percent, "test").otherwise("train"))


def split_profile(ratings: DataFrame) -> DataFrame:
    """Rows, distinct users, distinct films and largest rating per split label."""
    return ratings_profile(validation_split(ratings), by="split")


def interaction_matrix(ratings: DataFrame, users: DataFrame | None = None,
                       films: DataFrame | None = None) -> DataFrame:
    """Sparse train and test user-by-film matrices, one cell per rated pair.

    A cell holds the largest rating of the pair within its split.  Positions
    are dense over every id of the whole table, so both matrices share
    dimensions; unlisted cells are 0.
    """
    users = users if users is not None else user_index(ratings)
    films = films if films is not None else movie_index(ratings)
    cells = (train_test_split(ratings)
             .filter(F.col("rating").isNotNull())
             .groupBy("split", "user_id", "movie_id").agg(F.max("rating").alias("rating")))
    return (cells.join(users, "user_id").join(films, "movie_id")
            .select("split", "user_id", "movie_id", "user_idx", "movie_idx", "rating"))
