"""Jobs on tables stored as folders of part files, and on tables that clean to nothing."""

from __future__ import annotations

import os
import random

import pytest
from tests.conftest import rows
from pyspark.sql import functions as F

from ratingflow import jobs
from ratingflow.functions.expressions import lower_full
from ratingflow.plans import flows
from ratingflow.sources.schemas import CORE_TABLES, RAW_TABLES

PAIRS = {
    "stream_ratings_to_silver": "clean_ratings",
    "stream_tags_to_silver": "clean_tags",
    "stream_upload_ratings_parse": "csv_ratings_typed_scan",
    "stream_top_rated_movies": "top_rated_movies",
}


@pytest.fixture(scope="module")
def part_files(spark, sf001, tmp_path_factory):
    """A copy of the small tables in which each is a folder of several files."""
    root = str(tmp_path_factory.mktemp("parts"))
    for name in RAW_TABLES:
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("stream", PAIRS)
def test_streams_read_folders_of_part_files(spark, part_files, stream):
    got = getattr(jobs, stream)(spark, part_files)
    want = getattr(jobs, PAIRS[stream])(spark, part_files)
    assert rows(got.select(want.columns).collect()) == rows(want.collect())
    assert want.count() > 0


def test_flows_accept_tables_that_clean_to_nothing(spark, sf001, tmp_path):
    root = str(tmp_path / "raw")
    for name in CORE_TABLES:
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        table = table.where(F.lit(name not in ("tags", "ratings")))
        table.write.parquet(os.path.join(root, f"{name}.parquet"))
    after = {r.table_name: r.rows_after for r in flows.bronze_to_silver(spark, root, str(tmp_path / "silver")).collect()}
    assert after["tags"] == after["ratings"] == 0 and after["movies"] > 0
    assert flows.silver_year_slice_counts(spark, str(tmp_path / "silver")).first().total_rows == 0


def test_lower_case_matches_the_default_mapping(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ΣσςΑα ʰ'.:İaB1́", k=rng.randint(1, 9))) for _ in range(3000)]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lower_full("t").alias("low")).collect()
    assert [r.low for r in got] == [r.t.lower() for r in got]
