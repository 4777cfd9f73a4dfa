"""Stored tables: replacing partitions through a stop, compaction, and counts kept from streams."""

from __future__ import annotations

import csv
import math
import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from ratingflow import jobs
from ratingflow.operators import cleaning
from ratingflow.plans import compaction, flows
from ratingflow.sources import storage
from ratingflow.sources.storage import fresh_dir
from tests.conftest import rows


class Stopped(Exception):
    pass


def stop_at(monkeypatch, step: str) -> None:
    """Ends the next replacement before, in the middle of, or after one of its steps."""
    replace = storage._replace

    def fail(*_):
        raise Stopped

    def half_replaced(df, path, by, whole):
        # As when Spark stops after it deleted the old years and before the new files are in place.
        for year in df.select(*by).distinct().collect():
            shutil.rmtree(os.path.join(path, f"{by[0]}={year[0]}"))
        raise Stopped

    def replaced(*args):
        replace(*args)
        raise Stopped

    changed = {"written": ("_mark", fail), "half": ("_replace", half_replaced), "replaced": ("_replace", replaced)}
    monkeypatch.setattr(storage, *changed[step])


@pytest.mark.parametrize("step", ["written", "half", "replaced"])
def test_replacing_survives_a_stop(spark, monkeypatch, step):
    path = os.path.join(fresh_dir(spark, "test-swap"), "table")
    old = spark.range(60).select("id", (F.col("id") % 3).cast("int").alias("year"))
    old.write.partitionBy("year").parquet(path)
    new = spark.read.parquet(path).withColumn("id", F.col("id") + 100)
    with monkeypatch.context() as patch:
        stop_at(patch, step)
        with pytest.raises(Stopped):
            storage.swap_partitions(new, path, ["year"])
    assert storage.finish_swaps(spark, path) == (step != "written")
    assert storage.finish_swaps(spark, path) == 0
    first = 0 if step == "written" else 100
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == list(range(first, first + 60))


def plain_number(text: str, kind=int):
    pattern = r"[+-]?\d+" if kind is int else r"[+-]?(\d+\.?\d*|\.\d+)|NaN"
    return kind(text) if text is not None and re.fullmatch(pattern, text, re.ASCII) else None


def test_raw_csv_drop_equals_plain_parsing(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/bronze_csv.parquet").collect()
    parsed = {name: [] for name in ("movies", "ratings", "tags", "links")}
    for r in lines:
        text = r.text.removesuffix("\r")
        if r.line_no == 1 or not text:
            continue
        # The standard parser loses the quotes, so quoted empty fields are marked first.
        values = next(csv.reader([re.sub(r'(^|,)""(?=,|$)', r"\1<empty>", text)]))
        values = [None if v == "" else "" if v == "<empty>" else v for v in values] + [None] * 4
        number = plain_number
        parsed[r.file.split("/")[-1].removesuffix(".csv")].append({
            "movies.csv": lambda v: (number(v[0]), v[1], v[2]),
            "ratings.csv": lambda v: (number(v[0]), number(v[1]), number(v[2], float), number(v[3])),
            "tags.csv": lambda v: (number(v[0]), number(v[1]), v[2], number(v[3])),
            "links.csv": lambda v: (number(v[0]), number(v[1]), number(v[2])),
        }[r.file.split("/")[-1]](values))
    got = jobs.bronze_to_silver_csv(spark, sf001).collect()
    for name, values in parsed.items():
        table = spark.createDataFrame(values, flows.RAW_TABLES[name])
        want = cleaning.CLEANERS[name](table)
        assert rows([tuple(r[c] for c in want.columns) for r in got if r.table_name == name]) == rows(want.collect())
        assert want.count() > 0
