"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node in ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger neighbours,
    then its smaller ones, to the smallest id it sees.  Components shrink to stars around
    their smallest node in few rounds.  Nodes only ever send on minima, which Spark
    aggregates before the shuffle, so a node with very many links is no bottleneck.
    """
    down = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down = stored(down, "links")
    state = None
    while True:
        for larger in (True, False):
            both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
            seen = both if larger else down
            least = stored(
                seen.groupBy("a").agg(F.least("a", F.min("b")).alias("least")).withColumnRenamed("a", "node"), "least"
            )
            if larger:  # a node's larger neighbours are those it stands below
                moved = down.join(least, F.col("b") == F.col("node")).select("a", F.col("least").alias("b"))
            else:
                moved = down.join(least, F.col("a") == F.col("node")).select("b", F.col("least").alias("b2"))
                moved = moved.select(F.col("b").alias("a"), F.col("b2").alias("b")).unionByName(
                    least.select(F.col("node").alias("a"), F.col("least").alias("b"))
                )
            down = stored(moved.where("a <> b").distinct(), "links")
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = down.select(F.col("b").alias("a"), "b").distinct()
    return down.unionByName(roots).select(F.col("a").alias("id"), F.col("b").alias("component"))
