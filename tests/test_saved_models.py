"""Models saved without a location of their own follow the ratings they were fitted on."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from cinelytics.sources import csv_files, tables


def _rows(spark, users):
    rng = np.random.default_rng(5)
    t0 = dt.datetime(2020, 1, 1)
    rows = [(u, m, float(rng.integers(1, 6)), t0 + dt.timedelta(minutes=50 * u + m), t0)
            for u in users for m in range(40) if rng.random() < 0.5]
    return spark.createDataFrame(rows, tables.RATINGS_SCHEMA)


def test_one_large_ratings_file_is_read_by_several_tasks(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text("userId,movieId,rating,timestamp\n" + "".join(f"{k},{k % 7},3.5,{k}\n" for k in range(60_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        rows = csv_files.read_ratings_csv(spark, str(path))
        assert rows.select(F.spark_partition_id()).distinct().count() > 3
        assert rows.agg(F.count("*"), F.sum("user_id"), F.sum("rating")).first()[:] == (60_000, 1_799_970_000, 210_000.0)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
