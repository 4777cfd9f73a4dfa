"""Where jobs keep their output, and the writers they use.

Every writing job works below the folder the cluster names in
``spark.checkpoint.dir`` (a shared, fault-tolerant file system on a real cluster),
each run in a fresh sub-folder, so that concurrent or repeated runs never collide.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"
ROWS_PER_TASK = 500_000


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a temporary folder for as long as it lives; a
    cluster has no folder that all machines share, so there it is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set: jobs need a shared folder to write to")
        root = tempfile.mkdtemp(prefix="ratingflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the work root for one run of a job."""
    return os.path.join(work_root(spark), "ratingflow", f"{label}-{uuid.uuid4().hex}")


def tasks_for(rows: int) -> int:
    """How many tasks to deal ``rows`` to, so that one's groups fit into its memory on tables of any size."""
    return max(1, -(-rows // ROWS_PER_TASK))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work area and read it back.

    Cuts the lineage: later readers scan compact Parquet instead of recomputing the
    plan, and the files survive the loss of an executor.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def cluster_for_write(df: DataFrame, partition_by: list[str], cluster_by: list[str] | None) -> DataFrame:
    """Range-partition rows by the partition columns, then ``cluster_by`` columns.

    Each write task then holds one contiguous slice of (partition value, key) space,
    so it writes one or two folders, while a large partition value (a busy year) is
    still split over many tasks by the key columns.  Range bounds come from a sample,
    and the number of ranges follows ``spark.sql.shuffle.partitions`` (coalesced
    adaptively when small).  ``cluster_by=None`` keeps the input's own partitioning
    (no shuffle): right when the rows come from a scan of the same partitioned table,
    whose tasks each hold one partition value already.  Clustering by the partition
    columns alone is refused, since it would send a whole busy year to one task.
    """
    if cluster_by is None:
        return df
    if not cluster_by:
        raise ValueError("partitioned writes need key columns to spread a large partition over tasks")
    return df.repartitionByRange(*partition_by, *cluster_by)


def typed(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` projected onto ``schema``, casting each column.

    Partition columns read back with inferred types, and a session may turn that
    inference off; projecting through the schema keeps results typed either way.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Materialise ``df`` once for several analyses, and release it on exit.

    The scope matters: a cached table left behind would answer later reads of the
    same data from memory and hide partition pruning.
    """
    kept = df.persist()
    try:
        kept.count()
        yield kept
    finally:
        kept.unpersist()


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None
) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned by columns.

    Overwrite is static: every earlier partition is replaced, including years that the
    new data no longer has.
    """
    writer = cluster_for_write(df, partition_by, cluster_by) if partition_by else df
    w = writer.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Add ``df``'s rows to the partitioned table at ``path`` as new files.

    The files become visible when the write job commits, so a failed append leaves
    nothing behind.
    """
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str] | None) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Other partitions are left untouched (dynamic partition overwrite).  New
    partitions become visible only when the write job commits.
    """
    (
        cluster_for_write(df, partition_by, cluster_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# ---------------------------------------------------------------- replacing that survives a stop
#
# When Spark replaces a partition, it deletes the old files before the new ones take their
# place, and a stop in between loses both.  So the new rows are first written in full to a
# folder beside the table, and a marker says that they are complete.  From then on the
# replacement can be repeated, which ``finish_swaps`` does.

COMPLETE, TAKEN = "_complete", "_taken"


def _pending_root(path: str) -> str:
    parent, name = os.path.split(path.rstrip("/"))
    return os.path.join(parent, f"_pending-{name}")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it knows it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def _mark(spark: SparkSession, folder: str, marker: str, text: str = "") -> None:
    # Renaming makes the marker appear with all of its text or not at all.
    fs, draft = _file_system(spark, os.path.join(folder, f"{marker}.draft"))
    out = fs.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    fs.rename(draft, spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, marker)))


def _replace(df: DataFrame, path: str, partition_by: list[str], whole: bool) -> None:
    mode = "static" if whole else "dynamic"
    df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*partition_by).parquet(path)


def _swap(df: DataFrame, path: str, partition_by: list[str], arrange: Callable[[DataFrame], DataFrame], whole: bool) -> None:
    spark, schema = df.sparkSession, df.schema
    pending = os.path.join(_pending_root(path), uuid.uuid4().hex)
    df.write.partitionBy(*partition_by).option("compression", "zstd").parquet(pending)
    _mark(spark, pending, COMPLETE, json.dumps({"schema": schema.json(), "by": partition_by, "whole": whole}))
    _replace(arrange(spark.read.schema(schema).parquet(pending)), path, partition_by, whole)
    fs, folder = _file_system(spark, pending)
    fs.delete(folder, True)


def swap_partitions(
    df: DataFrame, path: str, partition_by: list[str], arrange: Callable[[DataFrame], DataFrame] = lambda df: df
) -> None:
    """Like ``replace_partitions``, but a stop at any moment loses nothing once ``finish_swaps`` has run.

    ``df`` may read the partitions that it replaces.  ``arrange`` deals the rows to the tasks
    that write them.
    """
    _swap(df, path, partition_by, arrange, whole=False)


def swap_table(df: DataFrame, path: str, partition_by: list[str], arrange: Callable[[DataFrame], DataFrame]) -> None:
    """Like ``swap_partitions``, but partitions that ``df`` lacks go."""
    _swap(df, path, partition_by, arrange, whole=True)


def finish_swaps(spark: SparkSession, path: str) -> int:
    """Repeat replacements of ``path`` that a stop cut short; to be called before a job reads what it will change.

    Rows that were never written in full are ignored.  Returns the number of replacements
    repeated.  Their rows beside the table are marked as taken over and stay there, as only
    the run that wrote them removes them.
    """
    fs, root = _file_system(spark, _pending_root(path))
    repeated = 0
    for status in fs.listStatus(root) if fs.exists(root) else []:
        folder = status.getPath().toString()
        there = {f.getPath().getName() for f in fs.listStatus(status.getPath())}
        if COMPLETE in there and TAKEN not in there:
            source = fs.open(spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, COMPLETE)))
            swap = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
            source.close()
            rows = spark.read.schema(StructType.fromJson(json.loads(swap["schema"]))).parquet(folder)
            _replace(rows, path, swap["by"], swap["whole"])
            _mark(spark, folder, TAKEN)
            repeated += 1
    return repeated


# CSV options shared by the report writer and reader: standard quoting with doubled
# quotes, text kept exactly (outer spaces too), null as an empty field and an empty
# string as "".
_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


# Reading back: an unquoted empty field is null and a quoted empty field ("") an empty
# string.  Spark turns every field equal to ``nullValue`` into null, and its default
# (the empty string) would also null the quoted empty strings, so the null token is a
# NUL character that text fields do not contain.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
}


def write_report(df: DataFrame, path: str, order_by: list[Column] | None = None) -> None:
    """Write ``df`` as a single UTF-8 CSV file with a header, its rows in the order of ``order_by``.

    They are sorted inside the one task that writes them, as Spark may hand over sorted
    partitions in another order.  Reports are small ranked results, reduced upstream.
    """
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    one.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by ``write_report`` with the given types.

    An empty field reads as null and a quoted empty field ("") as an empty string;
    quoted line breaks inside a field are read back as part of it.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("mode", "FAILFAST").csv(path)
