"""Upserts of uploaded rows: reruns converge and untouched partitions stay as they are."""

from __future__ import annotations

import glob
import os

from ratingflow import jobs
from ratingflow.operators import cleaning
from ratingflow.sources.storage import write_table
from tests.conftest import rows


def _files(path: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(os.path.join(path, "*", "*.parquet"))}


def test_read_back_types_do_not_depend_on_partition_type_inference(spark, sf001):
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    spark.conf.set(key, "false")
    try:
        catalog = jobs.movie_catalog_upsert(spark, sf001)
        assert catalog.schema["movie_id"].dataType.simpleString() == "bigint"
        merged = jobs.ratings_upsert_from_uploads(spark, sf001)
        assert merged.schema["rating_year"].dataType.simpleString() == "int"
        streamed = jobs.stream_ratings_to_silver(spark, sf001)
        assert streamed.schema["rating_year"].dataType.simpleString() == "int"
        assert streamed.count() == jobs.clean_ratings(spark, sf001).count()
    finally:
        spark.conf.unset(key)
