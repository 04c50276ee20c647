"""Batch ingest of uploads, merges into the log and catalogue, and the nightly refresh.

Ingest is incremental and safe to rerun.  Each run works in a target folder:

``<out>/loaded_files``  ledger of the deliveries already loaded
``<out>/rows``          valid rows, one ``batch=<id>`` partition per run
``<out>/quarantine``    rejected lines with the reason, same batches

A run takes the landing lines that the ledger does not cover yet, parses them,
publishes the valid and rejected rows, and only then adds the deliveries to the
ledger.  The batch id is a hash of the run's deliveries, so a run that stopped
before its ledger write redoes the same batch and finds its data already
published; readers only see batches the ledger names.  A ratings file counts
once, from its earliest delivery; a catalogue file delivered again brings newer
versions of its films, so every delivery counts.

Merged tables carry the state of their inputs in their location.  New uploads or
a changed log give a new version; a rerun on the same inputs finds the old one.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import charts, upserts
from cinelytics.sources import csv_files, storage, tables, uploads


def _batch_id(deliveries: DataFrame) -> str | None:
    """Content hash of a set of (file_name, received_at) deliveries; None when empty."""
    row = deliveries.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("file_name", "received_at") % F.lit(1 << 40)).alias("h"),
        F.min("file_name").alias("first")).first()
    if row is None or row["n"] == 0:
        return None
    return f"{row['n']:d}-{row['h'] & ((1 << 63) - 1):x}"


LEDGER = "file_name string, received_at timestamp, batch string"


def _ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Loaded deliveries and their batch; empty before the first run ends."""
    path = f"{out_dir}/loaded_files"
    if not storage.exists(spark, path):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(path)


def _committed(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """The rows of ``table`` whose batch the ledger names."""
    path = f"{out_dir}/{table}"
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    batches = _ledger(spark, out_dir).select("batch").distinct()
    rows = spark.read.schema(f"{schema}, batch string").parquet(path)
    return rows.join(batches, "batch", "left_semi").drop("batch")


def _ingest(spark: SparkSession, lines: DataFrame, out_dir: str, parse, keep, first_only: bool) -> None:
    """Load the lines of new deliveries; with ``first_only``, of files whose name is new."""
    known = ["file_name"] if first_only else ["file_name", "received_at"]
    lines = lines.join(_ledger(spark, out_dir).select(*known).distinct(), known, "left_anti")
    if first_only:
        lines = uploads.first_deliveries(lines)
    deliveries = lines.select("file_name", "received_at").distinct()
    batch = _batch_id(deliveries)
    if batch is not None:
        parsed = parse(lines)
        storage.publish(spark, keep(parsed), f"{out_dir}/rows/batch={batch}")
        storage.publish(spark, uploads.quarantine(parsed), f"{out_dir}/quarantine/batch={batch}")
        storage.publish(spark, deliveries, f"{out_dir}/loaded_files/batch={batch}")


def ingest_rating_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load new ratings uploads into ``out_dir`` and return every committed valid row."""
    _ingest(spark, lines, out_dir, uploads.parse_rating_lines, uploads.valid_ratings, True)
    return _committed(spark, out_dir, "rows", uploads.RATING_ROWS)


def ingest_movie_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load new catalogue uploads into ``out_dir`` and return every committed valid row."""
    _ingest(spark, lines, out_dir, uploads.parse_movie_lines, uploads.valid_movies, False)
    return _committed(spark, out_dir, "rows", uploads.MOVIE_ROWS)


def committed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines of every committed batch in ``out_dir``."""
    return _committed(spark, out_dir, "quarantine", uploads.REJECTED)


def _default_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or storage.fresh_dir(spark, name)


def ratings_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the ratings upload lines of ``data_dir``; valid rows of first deliveries."""
    out = _default_dir(spark, out_dir, "ratings-ingest")
    return ingest_rating_files(spark, tables.rating_files(spark, data_dir), out).select(
        "user_id", "movie_id", "rating", "rated_at", "loaded_at", "file_name", "line_no")


def catalogue_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the catalogue upload lines of ``data_dir``; valid film rows."""
    out = _default_dir(spark, out_dir, "catalogue-ingest")
    return ingest_movie_files(spark, tables.movie_files(spark, data_dir), out).select(
        "movie_id", "title", "genres", "received_at", "file_name", "line_no")


def _published(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    storage.publish(spark, df, path)
    return spark.read.schema(df.schema).parquet(path)


def _state(spark: SparkSession, base: DataFrame, uploads_dir: str) -> str:
    """Names the inputs of a merge: the content of ``base`` and the loaded deliveries."""
    rows = base.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*base.columns) % F.lit(1 << 30))).first()
    return hashlib.sha1(f"{tuple(rows)} {_batch_id(_ledger(spark, uploads_dir))}".encode()).hexdigest()[:16]


def refresh_ratings(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, str]:
    """Ingest ratings uploads and publish the merged ratings under ``out_dir``; the table and its version."""
    rows = ingest_rating_files(spark, tables.rating_files(spark, data_dir), f"{out_dir}/rating_uploads")
    log = tables.ratings_log(spark, data_dir)
    version = _state(spark, log, f"{out_dir}/rating_uploads")
    return _published(spark, upserts.merge_ratings(log, rows), f"{out_dir}/ratings/{version}"), version


def refresh_catalogue(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, str]:
    """Ingest catalogue uploads and publish the merged catalogue under ``out_dir``; the table and its version."""
    rows = ingest_movie_files(spark, tables.movie_files(spark, data_dir), f"{out_dir}/movie_uploads")
    films = tables.movies(spark, data_dir)
    version = _state(spark, films, f"{out_dir}/movie_uploads")
    return _published(spark, upserts.merge_catalogue(films, rows), f"{out_dir}/movies/{version}"), version


def ratings_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged ratings: one row per (user, film), highest rating, latest times."""
    out = _default_dir(spark, out_dir, "ratings-upsert")
    return refresh_ratings(spark, data_dir, out)[0].select(
        "user_id", "movie_id", "rating", "rated_at", "loaded_at")


def catalogue_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged catalogue: newest version of every film."""
    out = _default_dir(spark, out_dir, "catalogue-upsert")
    return refresh_catalogue(spark, data_dir, out)[0].select("movie_id", "title", "genres")


def nightly_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    n: int = 10, m: int = 30) -> DataFrame:
    """Ingest uploads, merge ratings and catalogue, and publish the popularity chart.

    Every step publishes its table all at once under ``out_dir``.  A rerun with
    the same ``out_dir`` and inputs reuses the steps that finished; new uploads
    give new tables and a new chart.
    """
    out = _default_dir(spark, out_dir, "nightly-refresh")
    ratings, log_version = refresh_ratings(spark, data_dir, out)
    catalogue, film_version = refresh_catalogue(spark, data_dir, out)
    chart = charts.popularity_chart(ratings, catalogue, n, m)
    return _published(spark, chart, f"{out}/popularity_chart/{log_version}-{film_version}-{n}-{m}").orderBy("rank")


def csv_dataset_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export ratings, films and tags as CSV, load typed tables from the files alone, and summarise every film."""
    out = _default_dir(spark, out_dir, "csv-import")
    user_film = [F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId")]
    exports = {
        "ratings": tables.ratings_log(spark, data_dir).select(
            *user_film, "rating", F.unix_seconds("rated_at").alias("timestamp")),
        "movies": tables.movies(spark, data_dir).withColumnRenamed("movie_id", "movieId"),
        "tags": tables.read_tags(spark, data_dir).select(
            *user_film, "tag", F.unix_seconds("tagged_at").alias("timestamp")),
    }
    readers = {"ratings": csv_files.read_ratings_csv, "movies": csv_files.read_movies_csv, "tags": csv_files.read_tags_csv}
    typed = {}
    for name, table in exports.items():
        storage.publish_folder(spark, f"{out}/csv/{name}", partial(csv_files.write_csv, table))
        typed[name] = _published(spark, readers[name](spark, f"{out}/csv/{name}"), f"{out}/tables/{name}")
    rated = typed["ratings"].groupBy("movie_id").agg(F.count("rating").alias("n_ratings"),
                                                     F.avg("rating").alias("mean_rating"))
    tagged = typed["tags"].groupBy("movie_id").agg(F.count("tag").alias("n_tags"))
    return (typed["movies"].join(rated, "movie_id", "left").join(tagged, "movie_id", "left")
            .select("movie_id", "title", "genres", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_rating",
                    F.coalesce("n_tags", F.lit(0)).alias("n_tags")))
