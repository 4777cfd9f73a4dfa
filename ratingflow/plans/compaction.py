"""Upkeep of stored tables: merge small files and drop what the current tables no longer use.

Streams and upserts leave many small files.  Each partition that has more files than its
rows need is written anew; the others stay as they are.  Rows never change, and streams go
on from their saved progress, which names their sources and not these files.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.operators import merge
from ratingflow.plans.flows import SILVER_CLUSTER, SILVER_PARTITIONS
from ratingflow.sources.schemas import SILVER_TABLES
from ratingflow.sources.storage import finish_swaps, swap_partitions, swap_table, typed

MAX_ROWS_PER_FILE = 1_000_000


def partition_files(spark: SparkSession, path: str, partition: str, schema: StructType) -> DataFrame:
    """(year, row_count, file_count) of each stored partition."""
    stored = spark.read.schema(schema).parquet(path)
    files = F.count_distinct(F.col("_metadata.file_path"))
    return stored.groupBy(F.col(partition).alias("year")).agg(F.count(F.lit(1)).alias("row_count"), files.alias("file_count"))


def compact_partitions(
    spark: SparkSession, path: str, partition: str, schema: StructType, max_rows: int = MAX_ROWS_PER_FILE
) -> list[int]:
    """Merge the files of each partition of ``path`` to one per ``max_rows`` rows; returns the partitions rewritten."""
    finish_swaps(spark, path)
    # One row per calendar year, so few enough for the driver.
    needed = {r.year: math.ceil(r.row_count / max_rows) for r in partition_files(spark, path, partition, schema).where(
        F.col("file_count") > F.ceil(F.col("row_count") / max_rows)).collect()}
    if needed:
        rows = spark.read.schema(schema).parquet(path).where(F.col(partition).isin(list(needed)))
        files = F.create_map(*(F.lit(v) for pair in needed.items() for v in pair))[F.col(partition)]
        # All rows of a file come together in one task, which then writes them as one.
        file = F.pmod(F.xxhash64(*SILVER_CLUSTER), files)
        swap_partitions(rows, path, [partition], lambda df: df.repartition(F.col(partition), file))
    return sorted(needed)


def compact_catalog(spark: SparkSession, path: str, max_rows: int = MAX_ROWS_PER_FILE) -> bool:
    """Keep only the newest copy of a stored catalog, in one file per ``max_rows`` rows; whether it was rewritten."""
    finish_swaps(spark, path)
    rows = merge.read_catalog(spark, path)
    files = max(1, math.ceil(rows.count() / max_rows))
    stored = spark.read.parquet(path)
    if len(stored.inputFiles()) <= files and stored.select(merge.GENERATION).distinct().count() == 1:
        return False
    current = rows.withColumn(merge.GENERATION, F.lit(merge.current_generation(spark, path)))
    swap_table(current, path, [merge.GENERATION], lambda df: df.repartition(files))
    return True


def compact_silver(spark: SparkSession, silver: str, max_rows: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Compact ``<silver>/ratings``, ``tags`` and ``movies`` (an upserted catalog) and report the files they then have.

    Returns (table_name, year, row_count, file_count), one row per partition and one for the
    catalog.  A stop at any moment loses nothing: the next run, or the next merge into the
    table, first finishes what was begun.
    """
    parts = []
    for name, partition in SILVER_PARTITIONS.items():
        path, schema = os.path.join(silver, name), SILVER_TABLES[name]
        compact_partitions(spark, path, partition, schema, max_rows)
        parts.append(partition_files(spark, path, partition, schema).select(F.lit(name).alias("table_name"), "*"))
    movies = os.path.join(silver, "movies")
    compact_catalog(spark, movies, max_rows)
    files = len(spark.read.parquet(movies).inputFiles())
    catalog = typed(merge.read_catalog(spark, movies), merge.CATALOG_SCHEMA).agg(F.count(F.lit(1)).alias("row_count"))
    catalog = catalog.select(F.lit("movies"), F.lit(None).cast("int"), "row_count", F.lit(files).cast("bigint"))
    return parts[0].union(parts[1]).union(catalog)
