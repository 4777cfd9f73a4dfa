"""The list of erased users beside a stored layer, which keeps them out of every later write."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LIST = "erased_users"


def erased_users(spark: SparkSession, layer: str) -> DataFrame | None:
    """``user_id`` of all users erased from ``layer``, or None if there never were any."""
    try:
        return spark.read.schema("user_id bigint").parquet(os.path.join(layer, LIST))
    except AnalysisException:
        return None


def remember_erased(requests: DataFrame, layer: str) -> DataFrame:
    """Add the users of ``requests`` to the layer's list; the whole list."""
    spark = requests.sparkSession
    new, known = requests.select("user_id").where("user_id is not null").distinct(), erased_users(spark, layer)
    if known is not None:
        new = new.join(known, "user_id", "left_anti")
    new.write.mode("append").parquet(os.path.join(layer, LIST))
    return erased_users(spark, layer)


def without_erased(df: DataFrame, layer: str) -> DataFrame:
    """``df`` without the rows of users erased from ``layer``."""
    gone = erased_users(df.sparkSession, layer)
    return df if gone is None else df.join(gone, "user_id", "left_anti").select(*df.columns)
