"""Connected components of a distributed graph."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Give the session the checkpoint folder that its settings name.

    Only a session on one machine may do without such a setting; it gets a fresh temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "checkpoint")
    context.setCheckpointDir(folder)


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written to the shared checkpoint folder, so that lost executors lose nothing."""
    ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the edges ``a``, ``b`` (longs) can reach.

    Returns one row per node: ``node`` and ``component``. Nodes without an edge to another node are
    absent. Each round hangs the larger neighbours of a node, then the smaller ones, below its smallest
    neighbour, until every component is a star; the number of rounds grows with the logarithm of the
    longest path. Minima are combined before the shuffle, so a node with very many edges does no harm.
    """
    links = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b <> low").select("b", "low").union(least).toDF("a", "b").distinct()
        links = saved(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = now
