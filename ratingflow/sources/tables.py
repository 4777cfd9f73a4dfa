"""Readers for raw tables and the stored silver layer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.sources.schemas import RAW_TABLES
from ratingflow.sources.storage import CSV_READ_OPTIONS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared column names and types."""


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def check_schema(df: DataFrame, declared: StructType, what: str) -> DataFrame:
    """Fail unless ``df`` has exactly the declared column names and types, in order.

    Nullability is not compared: Parquet writers mark every column nullable.
    """
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{what}: stored schema {got} differs from declared {want}")
    return df


def read_raw(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read raw table ``name`` from ``root`` and check it against its declared schema.

    The check reads only the Parquet footer; a mismatch raises ``SchemaMismatch``
    instead of silently casting.
    """
    declared = schema or RAW_TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    return check_schema(df, declared, name)


def read_csv(spark: SparkSession, path: str, schema: StructType, escape: str = '"') -> DataFrame:
    """Typed CSV scan with a header row, binding columns by position.

    Unparsable or missing fields become null and extra fields are dropped.  The escape
    character defaults to the standard doubled quote; an empty field is null, a quoted
    empty field ("") an empty string, and text keeps its outer spaces and quoted line
    breaks.
    """
    options = dict(CSV_READ_OPTIONS, escape=escape, mode="PERMISSIVE")
    return spark.read.schema(schema).options(**options).csv(path)


def read_raw_csv(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw table ``name`` from ``<root>/<name>.csv`` (a file or a folder of files),
    typed by its declared schema."""
    return read_csv(spark, os.path.join(root, f"{name}.csv"), RAW_TABLES[name])


def read_table(
    spark: SparkSession, path: str, partition: dict[str, object] | None = None, schema: StructType | None = None
) -> DataFrame:
    """Read a stored Parquet table; partition columns come from folder names.

    ``partition`` restricts the scan to matching partition values, which Spark turns
    into ``PartitionFilters`` so that only those folders are listed and read.  With a
    ``schema``, a table stored without any rows reads as an empty one.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    for col, value in (partition or {}).items():
        df = df.where(F.col(col) == F.lit(value))
    return df
