"""Helpers shared by the text operators: table reads, saved intermediate
results and groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.session import work_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there,
    so that neither a later action nor a lost executor computes it again.
    Spark removes the files when the session's cleaner is told to."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def linked_groups(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Groups of rows reachable from each other over ``links`` (a, b: long).

    Returns ``id, group_id`` for every id in a link; ``group_id`` is the
    smallest id of its group.  Links with a null or equal ends are ignored.

    Every round hangs the larger neighbours of each id below its smallest
    neighbour, then the smaller ones, until all links are stars around the
    smallest id.  Only minima are aggregated, never neighbour lists, so a
    much-linked id costs no task more than its share of links.
    """
    edges = saved(links
                  .select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small"))
                  .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct())
    def state(of: DataFrame) -> object:
        return of.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()

    before = state(edges)
    for _ in range(max_rounds):
        both = edges.union(edges.select("small", "big")).toDF("id", "other")
        lowest = both.groupBy("id").agg(F.min("other").alias("low"))
        lowest = lowest.select("id", F.least("id", "low").alias("low"))
        up = (both.where("other > id").join(lowest, "id")
              .select(F.col("other").alias("big"), F.col("low").alias("small"))
              .where("big <> small").distinct())
        down_low = up.groupBy("big").agg(F.min("small").alias("low"))
        edges = saved(up.join(down_low, "big")
                      .select(F.explode(F.array(
                          F.struct(F.col("big"), F.col("low").alias("small")),
                          F.struct(F.col("small").alias("big"), F.col("low").alias("small"))))
                          .alias("e"))
                      .select("e.big", "e.small").where("big <> small").distinct())
        now = state(edges)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"links did not settle in {max_rounds} rounds")
    return (edges.select(F.col("big").alias("id"), F.col("small").alias("group_id"))
            .union(edges.select("small", "small")).distinct())
