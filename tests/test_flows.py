"""The batch flows: silver layout, partition pruning, gold reports and the full refresh."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from ratingflow import jobs
from ratingflow.operators import cleaning, ranking
from ratingflow.plans import flows
from ratingflow.sources.storage import fresh_dir, read_report, write_report, write_table
from tests.conftest import rows


def test_bronze_to_silver_and_rerun(spark, sf001):
    out = fresh_dir(spark, "test-silver")
    silver = os.path.join(out, "silver")
    first = rows(flows.bronze_to_silver(spark, sf001, silver).collect())
    second = rows(flows.bronze_to_silver(spark, sf001, silver).collect())
    assert first == second
    audit = {r[0]: (r[1], r[2]) for r in first}
    clean = jobs.clean_ratings(spark, sf001)
    assert audit["ratings"][1] == clean.count()
    stored = spark.read.parquet(os.path.join(silver, "ratings"))
    assert stored.schema["rating_year"].dataType.typeName() == "integer"
    assert rows(stored.select(*clean.columns).collect()) == rows(clean.collect())


def test_write_silver_summary(spark, sf001):
    got = {(r.table_name, r.year): r.row_count for r in jobs.write_silver(spark, sf001).collect()}
    years = {r.rating_year: r["count"] for r in jobs.clean_ratings(spark, sf001).groupBy("rating_year").count().collect()}
    assert {y: n for (t, y), n in got.items() if t == "ratings"} == years
    assert got[("movies", None)] == jobs.clean_movies(spark, sf001).count()
    assert got[("links", None)] == jobs.clean_links(spark, sf001).count()


def test_overwrite_replaces_years_no_longer_produced(spark):
    path = fresh_dir(spark, "test-overwrite")
    two = spark.createDataFrame([(1, 2017), (2, 2018)], "k long, rating_year int")
    write_table(two, path, ["rating_year"], ["k"])
    write_table(two.where("rating_year = 2018"), path, ["rating_year"], ["k"])
    assert [r.rating_year for r in spark.read.parquet(path).collect()] == [2018]
    assert not glob.glob(os.path.join(path, "rating_year=2017"))


def test_year_slice_reads_one_partition(spark, sf001, capsys):
    out = fresh_dir(spark, "test-slice")
    silver = os.path.join(out, "silver")
    flows.write_silver(cleaning.clean_all(flows.read_raw_tables(spark, sf001)), silver)
    clean = jobs.clean_ratings(spark, sf001)
    year = 1998
    r = flows.silver_year_slice_counts(spark, silver, year).first()
    assert (r.year, r.total_rows, r.year_rows) == (year, clean.count(), clean.where(F.col("rating_year") == year).count())
    one = flows.read_silver(spark, silver, "ratings", {"rating_year": year})
    capsys.readouterr()
    one.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(rating_year" in plan and f"(rating_year#" in plan and f"= {year})]" in plan
    assert flows.silver_year_slice_counts(spark, silver, 1700).first().year_rows == 0


def test_gold_reports_round_trip(spark, sf001):
    gold = os.path.join(fresh_dir(spark, "test-gold"), "gold")
    top = ranking.top_rated(jobs.clean_ratings(spark, sf001), 20)
    reports = flows.gold_reports(top, jobs.clean_movies(spark, sf001))
    counts = {r.report: r.row_count for r in flows.write_gold_reports(spark, reports, gold).collect()}
    for name, df in reports.items():
        files = glob.glob(os.path.join(gold, name, "*.csv"))
        assert len(files) == 1
        back = flows.read_gold_report(spark, gold, name)
        assert counts[name] == df.count()
        assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]


def test_report_text_is_exact(spark):
    # Made-up rows with outer spaces, quotes, commas, accents, an empty string and a null.
    path = os.path.join(fresh_dir(spark, "test-csv"), "r")
    df = spark.createDataFrame(
        [(1, " padded ", 4.2), (2, 'say "hi", ok', 4.0), (3, "Ñandú Łódź", None), (4, "", 3.5), (5, None, 1.0)],
        "id long, text string, v double",
    )
    write_report(df.orderBy(F.desc("id")), path, [F.col("id")])
    text = open(glob.glob(os.path.join(path, "*.csv"))[0], encoding="utf-8").read().splitlines()
    assert text[0] == "id,text,v"
    assert text[1:] == ["1, padded ,4.2", '2,"say ""hi"", ok",4.0', "3,Ñandú Łódź,", '4,"",3.5', "5,,1.0"]
    assert [tuple(r) for r in read_report(spark, path, df.schema).collect()] == [tuple(r) for r in df.collect()]


def test_full_refresh_equals_direct_ranking(spark, sf001):
    got = jobs.full_refresh(spark, sf001)
    assert rows(got.collect()) == rows(jobs.top_movies_by_genre(spark, sf001).collect())


def test_silver_to_recommendations(spark, sf001):
    details = jobs.silver_to_recommendations(spark, sf001).collect()
    users = {r.user_id for r in details}
    per_user = {}
    for r in details:
        per_user[r.user_id] = per_user.get(r.user_id, 0) + 1
    assert users and set(per_user.values()) <= {3}


def test_bronze_to_silver_from_csv_files(spark, odd):
    from ratingflow.sources.schemas import CORE_TABLES
    from ratingflow.sources.storage import write_report

    # The odd-rows tables exported as CSV drops, then loaded through the CSV reader.
    drops = fresh_dir(spark, "test-csv-drops")
    for name in CORE_TABLES:
        write_report(spark.read.parquet(f"{odd}/{name}.parquet"), os.path.join(drops, f"{name}.csv"))
    out = fresh_dir(spark, "test-csv-silver")
    from_csv = rows(flows.bronze_to_silver(spark, drops, os.path.join(out, "a"), fmt="csv").collect())
    from_parquet = rows(flows.bronze_to_silver(spark, odd, os.path.join(out, "b")).collect())
    assert from_csv == from_parquet
    a = spark.read.parquet(os.path.join(out, "a", "movies")).collect()
    b = spark.read.parquet(os.path.join(out, "b", "movies")).collect()
    assert rows(a) == rows(b)


def test_written_recommendations_are_searched_once(spark, tmp_path, monkeypatch):
    searched = spark.sparkContext.accumulator(0)

    def search(batches):
        for batch in batches:
            searched.add(batch.num_rows)
            yield batch

    lists = spark.range(100).selectExpr("id AS user_id", "array(named_struct('movie_id', 1L, 'rating', 4.0f)) AS recommendations")
    found = lists.mapInArrow(search, "user_id bigint, recommendations array<struct<movie_id: bigint, rating: float>>")
    monkeypatch.setattr(flows, "train_and_evaluate", lambda ratings: flows.Evaluation(None, 1, 1, 1, 0.5))
    monkeypatch.setattr(flows.recommender, "recommend", lambda model, k: found)
    silver = str(tmp_path / "silver")
    ratings = spark.createDataFrame([(1, 1, 3.0, 5)], "user_id long, movie_id long, rating double, ts long")
    movies = spark.createDataFrame([(1, "t", "Drama")], "movie_id long, title string, genres string")
    flows.write_silver({"ratings": flows.cleaning.clean_ratings(ratings), "movies": movies}, silver)
    run = flows.silver_to_recommendations(spark, silver, str(tmp_path / "out"))
    assert run.details.count() == 100 and searched.value == 100
