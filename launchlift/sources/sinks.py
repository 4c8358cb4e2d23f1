"""Sinks: CSV exports, partitioned Parquet tables and catalog tables.

Weekly outputs (reports, lifts, counterfactuals) are bounded by the number of
calendar weeks, so they may be written as one sorted CSV file.  Row-level
tables are written partitioned and never funnelled through one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlift.sources.tables import read_stored


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite ``path`` with CSV and a header.

    Without ``partition_by`` the result is one file sorted by ``order_by``; use
    it only for outputs bounded by the calendar (one row per week and series).
    With ``partition_by`` every key gets its own folder holding one file.
    """
    if partition_by:
        out = df.repartition(*partition_by)
    else:
        out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    writer = out.write.mode("overwrite").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
) -> None:
    """Overwrite a Parquet table, optionally only the partitions in ``df``.

    ``dynamic=True`` replaces just the partitions present in ``df`` and keeps
    every other partition, which makes a rerun over the same window a no-op.
    """
    if partition_by:  # else every task writes a file into every partition
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_once(spark: SparkSession, path: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
    """The table at ``path``; built and written first, unless an earlier run has finished that.

    A marker beside the data is written last, so a run that was cut short starts the table again.
    """
    marker = read_stored(spark, f"{path}/finished", "id long")
    if marker is None or marker.isEmpty():
        write_partitioned(build(), f"{path}/rows", partition_by)
        spark.range(1).write.mode("overwrite").parquet(f"{path}/finished")
    return spark.read.parquet(f"{path}/rows")


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Drop-and-create a catalog table from ``df``."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def replace_bucketed_table(df: DataFrame, name: str, key: str, buckets: int) -> None:
    """Replace a catalog table by ``df``, dealt to ``buckets`` by ``key`` and sorted within each.

    Joins and groupings on ``key`` then read the table without shuffling it. One key's rows share a bucket,
    so choose a key without a value that holds a large part of the rows, or leave joins on it to a shuffle.
    """
    dealt = df.repartition(buckets, key)
    dealt.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key).saveAsTable(name)


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; required for staging."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or "
            "SparkContext.setCheckpointDir) to a folder shared by the cluster"
        )
    return folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for this run under the shared checkpoint folder."""
    return f"{checkpoint_folder(spark).rstrip('/')}/launchlift/{label}-{uuid.uuid4().hex}"


def partition_key(column: str) -> Column:
    """A folder-safe partition value for any text: its SHA-256. The text stays in its own column."""
    return F.sha2(F.col(column), 256)
