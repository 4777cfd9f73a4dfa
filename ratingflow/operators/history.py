"""Every version of each movie's title and genres, with the dates it was valid.

What is stored are a movie's states: its first catalog row and one uploaded row per upload
date.  Versions follow from them, so a file that arrives late takes its place among
the dates, and one that is loaded again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from ratingflow.operators.cleaning import drop_incomplete
from ratingflow.operators.merge import GENERATION, current_generation
from ratingflow.sources.storage import replace_partitions, typed, write_table
from ratingflow.sources.uploads import upload_date

STATE_SCHEMA = StructType([
    StructField("movie_id", LongType()), StructField("uploaded", BooleanType()), StructField("upload_date", DateType()),
    StructField("file", StringType()), StructField("line_no", LongType()), StructField("title", StringType()),
    StructField("genres", StringType()),
])


def init_history(clean_movies: DataFrame, path: str) -> None:
    """Start a history at ``path`` with the rows of a clean catalog."""
    missing = {"upload_date": "date", "file": "string", "line_no": "bigint"}
    states = clean_movies.withColumn("uploaded", F.lit(False)).withColumns(
        {name: F.lit(None).cast(kind) for name, kind in missing.items()}
    )
    write_table(typed(states, STATE_SCHEMA).withColumn(GENERATION, F.lit(0)), path, [GENERATION], ["movie_id"])


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """All states of the history's newest generation."""
    newest = F.col(GENERATION) == current_generation(spark, path)
    return typed(spark.read.parquet(path).where(newest), STATE_SCHEMA)


def record_uploads(spark: SparkSession, path: str, uploaded_movies: DataFrame) -> DataFrame:
    """Add uploaded rows to the history at ``path``, in whatever order their files arrive; all versions.

    Rows need ``movie_id``, ``title`` and ``genres``.  Of a movie's rows of one date, the last line of the last
    file counts.  The new states are written as the next generation, which counts only
    once it is complete.
    """
    rows = drop_incomplete(uploaded_movies, ["movie_id", "title", "genres"])
    new = rows.withColumn("uploaded", F.lit(True)).withColumn("upload_date", upload_date("file"))
    latest = F.max(F.struct("file", "line_no", "title", "genres")).alias("last")
    states = (
        read_states(spark, path)
        .unionByName(typed(new, STATE_SCHEMA))
        .groupBy("movie_id", "uploaded", "upload_date")
        .agg(latest)
        .select("movie_id", "uploaded", "upload_date", "last.*")
    )
    following = F.lit(current_generation(spark, path) + 1)
    replace_partitions(states.withColumn(GENERATION, following), path, [GENERATION], ["movie_id"])
    return versions(read_states(spark, path))


def versions(states: DataFrame) -> DataFrame:
    """The versions of each movie, numbered from 1; a state equal to the one before it is none.

    ``valid_from`` is null for a catalog row, and ``valid_to`` for the current version.
    """
    order = Window.partitionBy("movie_id").orderBy("uploaded", F.col("upload_date").asc_nulls_first())
    text = F.struct("title", "genres")
    changed = states.withColumn("before", F.lag(text).over(order)).where(F.col("before").isNull() | (F.col("before") != text))
    return changed.select(
        "movie_id",
        F.row_number().over(order).alias("version"),
        "title",
        "genres",
        F.col("upload_date").alias("valid_from"),
        F.lead("upload_date").over(order).alias("valid_to"),
        F.lead("movie_id").over(order).isNull().alias("is_current"),
    )
