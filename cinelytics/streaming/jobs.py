"""Structured Streaming jobs over the ratings log and the upload landing table.

Each job reads its table as a stream (``readStream`` with the declared
schema), keeps its progress and state in a checkpoint folder, and writes to
tables that survive a restart:

* aggregates run in complete mode, and every micro-batch publishes a full
  snapshot version of the result (``<out>/result/v=<batch>``), all at once;
  a restarted query resumes from its checkpointed state and replays at most
  the last batch, whose snapshot version it simply rewrites;
* the copy filter compares each micro-batch with the rows written before it and
  publishes what is new under the batch's id, so no row is too late;
* the upload ingest publishes each micro-batch's valid and rejected rows
  under that batch's id, then the deliveries it accepted, then a commit
  marker; readers only see batches with a marker, and a replayed batch
  finds its tables already published.

Aggregate state is keyed by film, rating value or day, so it is bounded by
the catalogue, the rating scale and the calendar, not by the number of rows.

The ``run_*`` functions start a query and wait for it to drain what is
available (``Trigger.AvailableNow``); the ``streaming_*`` jobs run one of
them over a data folder and return the current result table.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.functions import percent
from cinelytics.operators import charts
from cinelytics.sources import storage, tables, uploads


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema.

    ``path`` is a landing folder whose new files become new micro-batches,
    or a single Parquet file, read as a stream of that one file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if not _is_dir(spark, path):
        # The file source reads folders or glob patterns; a pattern whose last
        # character is a one-letter class matches exactly this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _version_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/result/v={batch_id:012d}"


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The newest completely written snapshot version under ``out_dir``, or None."""
    root = f"{out_dir}/result"
    if not storage.exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(st.getPath().getName() for st in fs.listStatus(path)
                      if st.getPath().getName().startswith("v="))
    for name in reversed(versions):
        if storage.is_complete(spark, f"{root}/{name}"):
            return spark.read.parquet(f"{root}/{name}")
    return None


def _snapshot_writer(out_dir: str, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        result = finish(batch)
        storage.publish(result.sparkSession, result, _version_path(out_dir, batch_id))
        batch.unpersist()
    return write


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_movie_stats(stream: DataFrame, out_dir: str):
    """Keep per-film rating count and mean current; snapshots under ``out_dir``."""
    agg = stream.groupBy("movie_id").agg(F.count("rating").alias("n_ratings"),
                                         F.avg("rating").alias("mean_rating"))
    writer = agg.writeStream.outputMode("complete").foreachBatch(
        _snapshot_writer(out_dir, lambda b: b.select("movie_id", "n_ratings", "mean_rating")))
    return _run(writer, f"{out_dir}/checkpoint")


def run_rating_distribution(stream: DataFrame, out_dir: str):
    """Keep rows per rating value and their share current."""
    agg = (stream.filter(F.col("rating").isNotNull())
           .groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows")))

    def finish(batch: DataFrame) -> DataFrame:
        total = batch.agg(F.sum("n_rows").alias("_total"))
        return (batch.crossJoin(F.broadcast(total))
                .select("rating", "n_rows", percent("n_rows", "_total").alias("perc_total")))

    writer = agg.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(out_dir, finish))
    return _run(writer, f"{out_dir}/checkpoint")


def run_popularity_chart(stream: DataFrame, movies: DataFrame, out_dir: str,
                         n: int = 10, m: int = 30):
    """Keep the weighted-score chart current as ratings arrive.

    The state is one (count, sum) pair per film; each micro-batch derives the
    global mean from it and republishes the chart.
    """
    agg = stream.groupBy("movie_id").agg(F.count("rating").alias("_n"),
                                         F.sum("rating").alias("_sum"))

    def finish(batch: DataFrame) -> DataFrame:
        films = batch.select("movie_id", F.col("_n").alias("n_ratings"),
                             F.try_divide(F.col("_sum"), F.col("_n")).alias("mean_rating"),
                             F.col("_sum"))
        prior = films.agg(F.try_divide(F.sum("_sum"), F.sum("n_ratings")).alias("_prior"))
        scored = (films.filter(F.col("n_ratings") > m).crossJoin(F.broadcast(prior))
                  .select("movie_id", "n_ratings", "mean_rating",
                          charts.weighted_score("n_ratings", "mean_rating", m, "_prior")
                          .alias("weighted_score"))
                  .join(movies.select("movie_id", "title", "genres"), "movie_id"))
        return charts.ranked_top(scored, n, "movie_id",
                                  ["movie_id", "title", "n_ratings", "mean_rating",
                                   "weighted_score", "genres"])

    writer = agg.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(out_dir, finish))
    return _run(writer, f"{out_dir}/checkpoint")


COPY_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "loaded_at"]


def run_drop_copies(stream: DataFrame, out_dir: str):
    """Pass the ratings stream on without exact copies, into ``<out>/rows``.

    Copies share every column.  Each micro-batch is compared with the written
    rows of its own ``loaded_at`` range, which the scan prunes by file
    statistics, so files may arrive in any order and at any delay.
    """
    schema = T.StructType([*tables.RATINGS_SCHEMA.fields, T.StructField("batch", T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*COPY_COLUMNS).persist()
        fresh = batch.dropDuplicates()
        if storage.exists(spark, f"{out_dir}/rows"):
            first, last = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
            written = (spark.read.schema(schema).parquet(f"{out_dir}/rows")
                       .filter(F.col("batch") < batch_id)
                       .filter(F.col("loaded_at").between(F.lit(first), F.lit(last))))
            same = reduce(and_, (fresh[c].eqNullSafe(written[c]) for c in COPY_COLUMNS))
            fresh = fresh.join(written, same, "left_anti")
        storage.publish(spark, fresh, f"{out_dir}/rows/batch={batch_id}")
        batch.unpersist()

    return _run(stream.writeStream.foreachBatch(write), f"{out_dir}/checkpoint")


def daily_columns(stream: DataFrame, grace_hours: int = 48) -> DataFrame:
    """UTC rating day and whether the row arrived before the day's end plus the grace period.

    Days are counted in Unix time, so the session's time zone does not matter.
    """
    number = F.floor(F.unix_micros("rated_at") / 86_400_000_000).cast("int")
    deadline = F.timestamp_seconds((number.cast("long") + 1) * 86_400 + grace_hours * 3_600)
    return stream.select("rating", "loaded_at", F.date_add(F.lit("1970-01-01").cast("date"), number).alias("day"),
                         (F.col("loaded_at") >= deadline).alias("late"),
                         deadline.alias("deadline"))


def run_daily_ratings(stream: DataFrame, out_dir: str, grace_hours: int = 48):
    """Daily counts and means of on-time rows, late rows counted apart.

    A day is final once the stream's arrival time (``loaded_at``) passes the
    day's end plus ``grace_hours``; its row is then appended once to
    ``<out>/final``.  Each snapshot carries every day seen, final or not.
    """
    rows = daily_columns(stream, grace_hours)
    on_time = ~F.col("late")
    agg = rows.groupBy("day").agg(
        F.count(F.when(on_time, F.lit(1))).alias("n_rows"),
        F.count(F.when(on_time, F.col("rating"))).alias("n_ratings"),
        F.avg(F.when(on_time, F.col("rating"))).alias("mean_rating"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("n_late"),
        F.max("loaded_at").alias("_seen"),
        F.max("deadline").alias("_deadline"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        clock = batch.agg(F.max("_seen").alias("_now"))
        marked = batch.crossJoin(F.broadcast(clock)).withColumn(
            "final", F.col("_now") >= F.col("_deadline"))
        result = marked.select("day", "n_rows", "n_ratings", "mean_rating", "n_late", "final")
        storage.publish(spark, result, _version_path(out_dir, batch_id))
        final_root = f"{out_dir}/final"
        done = result.filter("final").select("day", "n_rows", "n_ratings", "mean_rating", "n_late")
        if storage.exists(spark, final_root):
            earlier = spark.read.schema("day date").parquet(final_root)
            done = done.join(earlier, "day", "left_anti")
        storage.publish(spark, done, f"{final_root}/batch={batch_id:012d}")
        batch.unpersist()

    writer = agg.writeStream.outputMode("complete").foreachBatch(write)
    return _run(writer, f"{out_dir}/checkpoint")


def run_ratings_ingest(lines: DataFrame, out_dir: str):
    """Continuously ingest ratings upload lines into ``<out>/rows`` and ``<out>/quarantine``.

    Each file is loaded from its earliest delivery only: the ledger
    ``<out>/accepted`` maps every file name to the delivery that was taken,
    so later lines of that delivery are still accepted in later
    micro-batches while a re-delivery under the same name is ignored.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        ledger_root = f"{out_dir}/accepted"
        deliveries = batch.select("file_name", "received_at").distinct()
        if storage.exists(spark, ledger_root):
            known = (spark.read.schema("file_name string, received_at timestamp").parquet(ledger_root)
                     .select("file_name", "received_at"))
            fresh = deliveries.join(known.select("file_name"), "file_name", "left_anti")
        else:
            known, fresh = None, deliveries
        fresh = fresh.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
        accepted = fresh if known is None else fresh.unionByName(known)
        taken = batch.join(accepted, ["file_name", "received_at"], "left_semi")
        parsed = uploads.parse_rating_lines(taken)
        tag = f"batch={batch_id:012d}"
        storage.publish(spark, uploads.valid_ratings(parsed), f"{out_dir}/rows/{tag}")
        storage.publish(spark, uploads.quarantine(parsed), f"{out_dir}/quarantine/{tag}")
        storage.publish(spark, fresh, f"{ledger_root}/{tag}")
        marker = spark.createDataFrame([(batch_id,)], "batch_id bigint")
        storage.publish(spark, marker, f"{out_dir}/commits/{tag}")
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(write)
    return _run(writer, f"{out_dir}/checkpoint")


def _committed(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """The rows of ``table`` from micro-batches that have a commit marker."""
    if not storage.exists(spark, f"{out_dir}/commits"):
        return spark.createDataFrame([], schema)
    commits = spark.read.schema("batch_id bigint, batch string").parquet(f"{out_dir}/commits").select("batch")
    rows = spark.read.schema(f"{schema}, batch string").parquet(f"{out_dir}/{table}")
    return rows.join(commits, "batch", "left_semi").drop("batch")


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid rows of every micro-batch that finished writing."""
    return _committed(spark, out_dir, "rows", uploads.RATING_ROWS)


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines of every micro-batch that finished writing."""
    return _committed(spark, out_dir, "quarantine", uploads.REJECTED)


# Jobs over a data folder -----------------------------------------------------

def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or storage.fresh_dir(spark, name)


def _ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, tables.table_path(data_dir, "ratings"), tables.RATINGS_SCHEMA)


def _snapshot_or_empty(spark: SparkSession, out: str, schema: str) -> DataFrame:
    snap = latest_snapshot(spark, out)
    return snap if snap is not None else spark.createDataFrame([], schema)


def streaming_movie_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-film count and mean kept current over the ratings stream."""
    out = _out(spark, out_dir, "stream-movie-stats")
    run_movie_stats(_ratings_stream(spark, data_dir), out)
    return _snapshot_or_empty(spark, out, "movie_id bigint, n_ratings bigint, mean_rating double")


def streaming_rating_distribution(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Count and share per rating value kept current over the ratings stream."""
    out = _out(spark, out_dir, "stream-rating-distribution")
    run_rating_distribution(_ratings_stream(spark, data_dir), out)
    return _snapshot_or_empty(spark, out, "rating double, n_rows bigint, perc_total double")


def streaming_popularity_chart(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Weighted-score chart kept current over the ratings stream."""
    out = _out(spark, out_dir, "stream-popularity-chart")
    run_popularity_chart(_ratings_stream(spark, data_dir), tables.movies(spark, data_dir), out)
    return _snapshot_or_empty(
        spark, out, "rank int, movie_id bigint, title string, n_ratings bigint, "
                    "mean_rating double, weighted_score double, genres string").orderBy("rank")


def streaming_drop_copies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ratings stream without exact copies."""
    out = _out(spark, out_dir, "stream-drop-copies")
    run_drop_copies(_ratings_stream(spark, data_dir), out)
    return spark.read.schema(tables.RATINGS_SCHEMA).parquet(f"{out}/rows").select(*COPY_COLUMNS)


def streaming_daily_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily on-time counts and means with late rows counted apart."""
    out = _out(spark, out_dir, "stream-daily-ratings")
    run_daily_ratings(_ratings_stream(spark, data_dir), out)
    return _snapshot_or_empty(
        spark, out, "day date, n_rows bigint, n_ratings bigint, mean_rating double, "
                    "n_late bigint, final boolean").drop("final")


def streaming_ratings_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings upload lines ingested as a stream; valid rows of first deliveries."""
    out = _out(spark, out_dir, "stream-ratings-ingest")
    lines = read_stream(spark, tables.table_path(data_dir, "rating_files"),
                        tables.UPLOAD_LINES_SCHEMA)
    run_ratings_ingest(lines, out)
    return ingested_rows(spark, out)
