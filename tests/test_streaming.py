"""Streaming jobs: final results equal the batch results, across stops and restarts."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cinelytics.operators import stats
from cinelytics.sources import tables
from cinelytics.streaming import jobs, sql
from tests.compare import assert_same_rows, duckdb_rows


def _landing(spark, df, order_col, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order; return writers per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))

    def add(i):
        (ranked.filter(F.col("_part") == i + 1).drop("_part")
         .coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:03d}"))
    return add


def _restarted(spark, tmp_path, table, schema, order_col, run, parts=3):
    """Land the table in ``parts`` files, restarting the query after each one."""
    source = tables.read_table(spark, _restarted.data_dir, table)
    landing = str(tmp_path / "landing")
    add = _landing(spark, source, order_col, landing, parts)
    out = str(tmp_path / "out")
    for i in range(parts):
        add(i)
        stream = jobs.read_stream(spark, f"{landing}/*/*.parquet", schema, max_files_per_trigger=1)
        run(stream, out)
    return out


@pytest.fixture(autouse=True)
def _data(sf0001):
    _restarted.data_dir = sf0001


def test_movie_stats_survive_restarts(spark, tmp_path, sf0001):
    out = _restarted(spark, tmp_path, "ratings", tables.RATINGS_SCHEMA, "loaded_at", jobs.run_movie_stats)
    expected = stats.movie_stats(tables.read_ratings(spark, sf0001)).toPandas()
    assert_same_rows(jobs.latest_snapshot(spark, out).toPandas(), expected)


def test_drop_copies_emits_each_row_once_across_restarts(spark, tmp_path, sf0001):
    out = _restarted(spark, tmp_path, "ratings", tables.RATINGS_SCHEMA, "loaded_at", jobs.run_drop_copies)
    got = spark.read.schema(tables.RATINGS_SCHEMA).parquet(f"{out}/rows").drop("batch")
    expected = tables.ratings_log(spark, sf0001).distinct()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_rows_that_arrive_late_are_kept(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    times = [datetime(2025, 6, day) for day in (20, 19, 1)]
    for k, when in enumerate(times):
        rows = [(1, 10, None, when, when)] * 2 + [(1, 10, 4.0, times[0], times[0])]
        spark.createDataFrame(rows, tables.RATINGS_SCHEMA).coalesce(1).write.parquet(f"{landing}/{k}")
        jobs.run_drop_copies(jobs.read_stream(spark, f"{landing}/*/*.parquet", tables.RATINGS_SCHEMA), out)
    got = spark.read.schema(tables.RATINGS_SCHEMA).parquet(f"{out}/rows").collect()
    assert sorted((r.rating or 0, r.loaded_at) for r in got) == [(0, times[2]), (0, times[1]), (0, times[0]), (4, times[0])]


def test_rating_day_is_utc_in_any_session(spark):
    rows = spark.sql("select 4.0D rating, timestamp_seconds(1735693200) rated_at, timestamp_seconds(s) loaded_at "
                     "from values (1735948799), (1735948800) t(s)")  # 01:00 UTC on 2025-01-01; two days after its end
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = jobs.daily_columns(rows).selectExpr("string(day)", "late").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in got] == [("2025-01-01", False), ("2025-01-01", True)]


def test_daily_ratings_finalise_days_once(spark, tmp_path, sf0001):
    out = _restarted(spark, tmp_path, "ratings", tables.RATINGS_SCHEMA, "loaded_at", jobs.run_daily_ratings)
    snap = jobs.latest_snapshot(spark, out).drop("final")
    expected = duckdb_rows(sf0001, sql.load("streaming_daily_ratings"))
    assert_same_rows(snap.toPandas()[list(expected.columns)], expected)
    final = spark.read.parquet(f"{out}/final")
    assert final.groupBy("day").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("name", sql.names())
def test_streaming_jobs_match_reference_sql(spark, sf001, name):
    expected = duckdb_rows(sf001, sql.load(name))
    got = getattr(jobs, name)(spark, sf001)
    assert_same_rows(got.select(*expected.columns), expected)
