"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelytics.sources import storage


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new location in the shared folder, deleted when the application ends."""
    path = storage.fresh_dir(spark, name)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back from there.

    Cuts the lineage, so later jobs neither repeat the work nor depend on an
    executor that may be lost.
    """
    path = f"{scratch_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
