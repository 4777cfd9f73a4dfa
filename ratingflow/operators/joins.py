"""Joins in which one key may hold much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001


def join_spread(left: DataFrame, right: DataFrame, key: str, how: str = "inner", hot_share: float = HOT_SHARE) -> DataFrame:
    """``left`` joined with ``right``, which has few rows per ``key``; a hot key's rows are dealt to many tasks.

    A key is hot if it holds more than ``hot_share`` of ``left``, so at most ``1 / hot_share`` keys
    are, and their list is small enough to send to every task.  Rows of a hot key are cut
    into parts of about that share, and ``right`` repeats the key's rows for each part.  ``how`` is
    'inner', 'left', 'left_semi' or 'left_anti'.
    """
    counts = left.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    part_rows = counts.select(F.sum("_n") * hot_share).scalar()
    hot = F.broadcast(
        counts.where(F.col("_n") > part_rows).select(key, F.ceil(F.col("_n") / part_rows).alias("_parts"))
    )
    parts = F.coalesce("_parts", F.lit(1))
    dealt = left.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(*left.columns), parts)).drop("_parts")
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))
    repeated = right.join(hot, key, "left").withColumn("_part", every_part).drop("_parts")
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
