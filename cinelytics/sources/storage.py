"""Shared storage locations and all-or-nothing table writes.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless the caller names a location.  A table is
written to a staging folder first and published by renaming it, so readers
never see a half-written table and a stopped run leaves nothing a later run
would mistake for a finished one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session, then the folder set
    with ``SparkContext.setCheckpointDir``, then the session's warehouse
    folder, which a cluster also keeps on shared storage.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run's outputs."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write finished."""
    fs, p, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def newest_first(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path``, the one changed last first; none when it does not exist."""
    fs, p, _ = _fs(spark, path)
    found = [s for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
    return [s.getPath().toString() for s in sorted(found, key=lambda s: -s.getModificationTime())]


def publish_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder and move it to ``path`` in one step.

    The folder is filled beside ``path`` under a hidden name, which Spark's
    readers skip, so a stopped run leaves nothing that a later run would read.
    What already stands at ``path`` is left as it is.
    """
    fs, target, jvm = _fs(spark, path)
    if fs.exists(target):
        return path
    staging = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".staging-{uuid.uuid4().hex[:12]}")
    write(staging.toString())
    if fs.exists(target) or not fs.rename(staging, target):
        fs.delete(staging, True)  # another run published first
    return path


def publish(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet to ``path`` all at once; a table already there stays as it is."""
    return publish_folder(spark, path, lambda staging: df.write.parquet(staging))


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once below ``shared_root`` and read back from there.

    The plan is computed once, the copy survives the loss of an executor, and
    later joins know its size.  The folder is deleted when the application ends.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, "step")
    df.write.parquet(f"{folder}/rows")
    fs, path, _ = _fs(spark, folder)
    fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")
