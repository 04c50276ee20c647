"""Readers for ratings, catalogue and tags exported as CSV files with a header.

The exports use the public column names (``userId``, ``movieId``, ``rating``,
``timestamp``; ``movieId``, ``title``, ``genres``).  Each reader declares its
schema, so no type inference pass runs, and maps the columns to the
service's names and types.  Catalogue fields follow CSV quoting: a title may
hold commas inside double quotes, with inner quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_CSV = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

MOVIES_CSV = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

TAGS_CSV = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])


# What the parser gives for an unquoted empty field, to tell it from quoted empty text.
_MISSING = "\0"


def _reader(spark: SparkSession, schema: T.StructType, line_breaks: bool = True):
    """A reader for files with a header; one file is read by many tasks only without line breaks in its fields."""
    return (spark.read.schema(schema).option("header", True)
            .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").option("multiLine", line_breaks)
            .option("nullValue", _MISSING).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings export as (user_id, movie_id, rating, rated_at); a missing timestamp stays null."""
    df = _reader(spark, RATINGS_CSV, line_breaks=False).csv(path)
    return df.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"),
                     "rating", F.timestamp_seconds("timestamp").alias("rated_at"))


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue export as (movie_id, title, genres), quoted fields unquoted."""
    df = _reader(spark, MOVIES_CSV).csv(path)
    return df.select(F.col("movieId").alias("movie_id"), "title", "genres")


def read_tags_csv(spark: SparkSession, path: str) -> DataFrame:
    """Tags export as (user_id, movie_id, tag, tagged_at), tag text unchanged."""
    df = _reader(spark, TAGS_CSV).csv(path)
    return df.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"),
                     "tag", F.timestamp_seconds("timestamp").alias("tagged_at"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a folder of headed CSV files with the same quoting rules.

    Null is an empty field, empty text a quoted one.
    """
    (df.write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
