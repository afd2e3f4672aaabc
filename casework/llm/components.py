"""Connected components of large graphs, and cut lineage on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


ROWS_A_TASK = 500_000


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: `spark.checkpoint.dir`, else one inside the session's warehouse."""
    return spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of df, written to the shared folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def gathered(df: DataFrame) -> DataFrame:
    """The rows of df, written to the shared folder and read by one task for each ROWS_A_TASK of them.

    What follows on a small table then runs within that task and needs no shuffle.
    """
    written = checkpointed(df)
    return written.coalesce(1 + written.count() // ROWS_A_TASK)


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of `links` (columns a, b): columns node, component.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller ones,
    to the smallest node it knows. Both are a grouping with partial aggregation and a join, so a node with very
    many neighbours is no single task's work. Links of a node to itself and null ends are ignored.
    """
    edges = gathered(_larger_first(links.select("a", "b")))
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = _larger_first(larger)
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = gathered(_larger_first(smaller.unionByName(lowest.select("a", F.col("low").alias("b")))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _larger_first(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
