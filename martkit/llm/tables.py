"""Intermediate tables and connected components shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import new_run_dir


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back.

    This cuts the lineage: what follows survives the loss of an executor without
    computing the steps before again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_for_now(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like :func:`stored`, with a function that removes the new folder once nothing reads it."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)

    def remove() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove


def components(links: DataFrame) -> DataFrame:
    """One node of each component as the label of all its nodes: (node, label).

    ``links`` has columns a and b, whose values should be hashes. Each round merges every
    node into the smallest of its neighbours and itself, and keeps the links between
    nodes still apart. With hashes as ids, about half of the nodes vanish per round, so
    long chains take few rounds; a group around one node takes one or two.
    """
    labels = None
    while labels is None or not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        near = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
        if labels is None:
            labels = near
        else:
            further = near.select(F.col("node").alias("label"), F.col("label").alias("next"))
            labels = labels.join(further, "label", "left").select("node", F.coalesce("next", "label").alias("label"))
        for side in "ab":
            merged = near.select(F.col("node").alias(side), F.col("label").alias(f"to_{side}"))
            links = links.join(merged, side)
        links = stored(links.where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    return stored(labels, "components")


SMALL_ROWS = 1_000_000


def small(df: DataFrame) -> DataFrame:
    """Broadcast a stored table of a few short columns if it has at most SMALL_ROWS rows.

    Beyond that, Spark shuffles both sides of the join as usual.
    """
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df
