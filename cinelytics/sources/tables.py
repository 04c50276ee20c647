"""Declared schemas and readers for the service's tables.

Every reader passes its schema to the Parquet scan, so only the declared
columns are read and later projections prune further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

TAGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("tagged_at", T.TimestampType()),
])

UPLOAD_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "tags": TAGS_SCHEMA,
    "new_ratings": RATINGS_SCHEMA,
    "new_movies": MOVIES_SCHEMA,
    "rating_files": UPLOAD_LINES_SCHEMA,
    "movie_files": UPLOAD_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def ratings_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings log with all five columns."""
    return read_table(spark, data_dir, "ratings")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings log reduced to user, film and rating.

    Copies, repeated pairs and null ratings are kept; only the two time
    columns are dropped, and the scan reads just these three columns.
    """
    return ratings_log(spark, data_dir).select("user_id", "movie_id", "rating")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film catalogue."""
    return read_table(spark, data_dir, "movies")


def read_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tags table exactly as stored: no trimming, folding or dedupe."""
    return read_table(spark, data_dir, "tags")


def rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing table of raw ratings CSV upload lines."""
    return read_table(spark, data_dir, "rating_files")


def movie_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing table of raw catalogue CSV upload lines."""
    return read_table(spark, data_dir, "movie_files")
