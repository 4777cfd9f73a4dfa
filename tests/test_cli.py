"""The command line runs reports, flows and streams on the caller's session."""

from __future__ import annotations

import os

from ratingflow import jobs
from ratingflow.__main__ import main
from ratingflow.sources.storage import fresh_dir
from tests.conftest import rows


def test_report_command_stores_the_report(spark, sf001):
    out = os.path.join(fresh_dir(spark, "test-cli"), "genre")
    assert main(["report", "top_movies_by_genre", "--root", sf001, "--out", out], spark) == 0
    assert rows(spark.read.parquet(out).collect()) == rows(jobs.top_movies_by_genre(spark, sf001).collect())


def test_stream_command_drains_the_source(spark, sf001):
    base = fresh_dir(spark, "test-cli-stream")
    out, ckpt = os.path.join(base, "silver"), os.path.join(base, "ckpt")
    src = os.path.join(base, "incoming")
    os.makedirs(src)
    import shutil

    shutil.copy(os.path.join(sf001, "ratings.parquet"), os.path.join(src, "part-0.parquet"))
    assert main(["stream", "ratings_to_silver", "--source", src, "--out", out, "--checkpoint", ckpt], spark) == 0
    got = spark.read.parquet(out).select("user_id", "movie_id", "rating", "ts", "rating_date", "rating_year")
    assert rows(got.collect()) == rows(jobs.clean_ratings(spark, sf001).collect())


def test_flow_command_writes_silver(spark, sf001):
    out = os.path.join(fresh_dir(spark, "test-cli-flow"), "silver")
    assert main(["flow", "bronze_to_silver", "--root", sf001, "--out", out], spark) == 0
    stored = spark.read.parquet(os.path.join(out, "ratings")).count()
    assert stored == jobs.clean_ratings(spark, sf001).count()
