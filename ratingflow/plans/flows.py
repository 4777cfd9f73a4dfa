"""The three batch flows and the entry point that runs them in order.

1. ``bronze_to_silver``: read the raw tables with their declared schemas, clean them
   and write the silver Parquet layer (ratings by ``rating_year``, tags by
   ``tag_year``).
2. ``silver_to_gold``: read silver back from storage, compute the three rankings and
   publish them as single-file CSV reports.
3. ``silver_to_recommendations``: read silver back, split, train and evaluate ALS and
   write per-user recommendations with titles.

Each flow hands over data through storage, never through memory, and every write is
an overwrite of the flow's own folders, so a rerun after a failure at any point
replaces partial output instead of adding to it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ratingflow.operators import cleaning, duplicates, ranking, recommender
from ratingflow.sources import uploads
from ratingflow.sources.erasures import without_erased
from ratingflow.sources.schemas import CORE_TABLES, RAW_TABLES, SILVER_TABLES
from ratingflow.sources.storage import cached, materialize, read_report, write_report, write_table
from ratingflow.sources.tables import read_raw, read_raw_csv, read_table

SILVER_PARTITIONS = {"ratings": "rating_year", "tags": "tag_year"}
# Key columns that spread one busy year over many write tasks.
SILVER_CLUSTER = ["user_id", "movie_id", "ts"]

REPORT_SCHEMAS = {
    "top_rated_movies": StructType([
        StructField("movie_id", LongType()), StructField("vote_count", LongType()),
        StructField("avg_rating", DoubleType()),
    ]),
    "top_rated_with_titles": StructType([
        StructField("movie_id", LongType()), StructField("title", StringType()), StructField("genres", StringType()),
        StructField("vote_count", LongType()), StructField("avg_rating", DoubleType()),
    ]),
    "top_movies_by_genre": StructType([
        StructField("category", StringType()), StructField("category_rank", IntegerType()),
        StructField("movie_id", LongType()), StructField("title", StringType()),
        StructField("vote_count", LongType()), StructField("avg_rating", DoubleType()),
    ]),
}


def read_raw_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The four raw tables: Parquet checked against the declared schemas, or CSV files
    with a header typed by them (``fmt="csv"``, reading ``<root>/<name>.csv``)."""
    if fmt == "csv":
        return {name: read_raw_csv(spark, root, name) for name in CORE_TABLES}
    return {name: read_raw(spark, root, name) for name in CORE_TABLES}


def write_silver(clean: dict[str, DataFrame], silver: str) -> None:
    """Write cleaned tables as Parquet: movies and links flat, facts by year.

    Each table is overwritten as a whole, so years that the new data lacks disappear.  Users
    once erased from this layer stay out.
    """
    for name, df in clean.items():
        part = SILVER_PARTITIONS.get(name)
        if part:
            df = without_erased(df, silver)
        write_table(df, os.path.join(silver, name), [part] if part else None, SILVER_CLUSTER if part else None)


def read_silver(spark: SparkSession, silver: str, name: str, partition: dict | None = None) -> DataFrame:
    return read_table(spark, os.path.join(silver, name), partition, SILVER_TABLES[name])


def silver_summary(spark: SparkSession, silver: str, tables=CORE_TABLES) -> DataFrame:
    """(table_name, year, row_count) of the stored silver tables, as read back."""
    parts = []
    for name in tables:
        df = read_silver(spark, silver, name)
        part = SILVER_PARTITIONS.get(name)
        year = F.col(part).cast("int") if part else F.lit(None).cast("int")
        parts.append(
            df.groupBy(year.alias("year")).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "year", "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_to_silver(spark: SparkSession, root: str, silver: str, fmt: str = "parquet") -> DataFrame:
    """Read, clean and write the four tables; return the audit as read back.

    Returned rows: (table_name, rows_before, rows_after) where rows_after counts the
    stored silver table.  ``fmt`` is the raw format, 'parquet' or 'csv'.
    """
    raw = read_raw_tables(spark, root, fmt)
    write_silver(cleaning.clean_all(raw), silver)
    stored = {name: read_silver(spark, silver, name) for name in CORE_TABLES}
    return cleaning.cleaning_audit(raw, stored)


def csv_drop_to_silver(lines: DataFrame, silver: str) -> DataFrame:
    """Parse the lines of a raw CSV drop (``file``, ``line_no``, ``text``), clean and write all four tables.

    Returns the audit (table_name, rows_before, rows_after), where rows_before are parsed lines.
    """
    raw = {name: uploads.table_rows(lines, name, RAW_TABLES[name]) for name in CORE_TABLES}
    write_silver(cleaning.clean_all(raw), silver)
    stored = {name: read_silver(lines.sparkSession, silver, name) for name in CORE_TABLES}
    return cleaning.cleaning_audit(raw, stored)


def merge_duplicates(clean: dict[str, DataFrame], silver: str, ids: str) -> DataFrame:
    """Write cleaned tables as silver with one movie id per film, and the ids that were replaced to ``ids``.

    Returns (movie_id, canonical_id, id_count, own_votes, film_votes) of every movie whose film
    has several ids.
    """
    spark = clean["movies"].sparkSession
    write_table(duplicates.film_ids(clean["movies"], clean["links"]), ids)
    films = spark.read.parquet(ids)
    ratings = materialize(clean["ratings"], "clean-ratings")  # read several times below
    merged = {
        "movies": duplicates.merge_movies(clean["movies"], films),
        "ratings": duplicates.merge_ratings(ratings, films),
        "tags": duplicates.merge_tags(clean["tags"], films),
        "links": duplicates.merge_links(clean["links"], films),
    }
    write_silver(merged, silver)
    return duplicates.vote_changes(films, ratings, read_silver(spark, silver, "ratings"))


def silver_rows(spark: SparkSession, silver: str) -> DataFrame:
    """All rows of the four stored tables in one, with ``table_name``; columns that a table lacks are null."""
    fields = {f.name: f.dataType for name in CORE_TABLES for f in SILVER_TABLES[name].fields}
    columns = ["user_id", "movie_id", "title", "genres", "rating", "tag", "ts", "rating_date", "rating_year",
               "tag_clean", "tag_time", "tag_year", "imdb_id", "tmdb_id"]
    parts = []
    for name in CORE_TABLES:
        df, own = read_silver(spark, silver, name), SILVER_TABLES[name].fieldNames()
        values = [(F.col(c) if c in own else F.lit(None)).cast(fields[c]).alias(c) for c in columns]
        parts.append(df.select(F.lit(name).alias("table_name"), *values))
    return reduce(DataFrame.unionByName, parts)


def gold_reports(top: DataFrame, clean_movies: DataFrame, n: int = 3) -> dict[str, DataFrame]:
    """The three rankings built on one top-rated list, each sorted in report order."""
    titled = ranking.with_titles(top, clean_movies)
    return {
        "top_rated_movies": top,
        "top_rated_with_titles": titled,
        "top_movies_by_genre": ranking.top_by_category(titled, n),
    }


def read_gold_report(spark: SparkSession, gold: str, name: str) -> DataFrame:
    return read_report(spark, os.path.join(gold, name), REPORT_SCHEMAS[name])


def write_gold_reports(spark: SparkSession, reports: dict[str, DataFrame], gold: str) -> DataFrame:
    """Write each report to ``<gold>/<name>`` as one CSV file; return row counts read back."""
    for name, df in reports.items():
        order = [F.col("category"), F.col("category_rank")] if "category_rank" in df.columns else ranking.rank_order()
        write_report(df, os.path.join(gold, name), order)
    counts = [
        read_gold_report(spark, gold, name).select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"))
        for name in reports
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def silver_to_gold(spark: SparkSession, silver: str, gold: str, min_votes: int = 50, n: int = 3) -> DataFrame:
    """Read silver movies and ratings from storage and publish the three reports.

    The top-rated list behind all three reports is materialised once (a scoped
    cache), so the ratings table is aggregated once, not once per report.
    """
    ratings = read_silver(spark, silver, "ratings")
    movies = read_silver(spark, silver, "movies")
    with cached(ranking.top_rated(ratings, min_votes)) as top:
        counts = write_gold_reports(spark, gold_reports(top, movies, n), gold).collect()
    return spark.createDataFrame(counts, "report string, row_count bigint")


@dataclass
class RecommenderRun:
    """What the recommendation flow produced."""

    details: DataFrame
    rmse: float | None
    train_rows: int
    test_rows: int
    scored_rows: int


@dataclass
class Evaluation:
    """A model fitted on the training side and its hold-out figures."""

    model: object
    train_rows: int
    test_rows: int
    scored_rows: int
    rmse: float | None


def train_and_evaluate(clean_ratings: DataFrame, params: recommender.AlsParams = recommender.AlsParams()) -> Evaluation:
    """Split by the keyed hash, fit ALS on the training side, score warm test pairs.

    The split is computed once and stored in the shared work area, so training,
    side sizes and scoring all scan it instead of re-cleaning the ratings; count and
    RMSE of the scored pairs come from one aggregate over the predictions.
    """
    split = materialize(recommender.hash_split(clean_ratings), "als-split")
    model = recommender.fit_als(recommender.training_side(split), params, materialized=True)
    sides = {r.side: r.n for r in split.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    predictions = recommender.predict(model, recommender.test_side(split))
    m = recommender.rmse(predictions).first()
    return Evaluation(model, sides.get("train", 0), sides.get("test", 0), m["scored_rows"], m["rmse"])


def silver_to_recommendations(spark: SparkSession, silver: str, out: str, k: int = 3) -> RecommenderRun:
    """Train on silver ratings, report hold-out RMSE, write recommendations with titles.

    Writes ``<out>/recommendations`` (Parquet) and ``<out>/model_metrics`` (one row
    with the side sizes and the RMSE); both are overwritten on a rerun.
    """
    ratings = read_silver(spark, silver, "ratings")
    movies = read_silver(spark, silver, "movies")
    ev = train_and_evaluate(ratings)
    metrics = spark.createDataFrame(
        [(ev.train_rows, ev.test_rows, ev.scored_rows, ev.rmse)],
        "train_rows bigint, test_rows bigint, scored_rows bigint, rmse double",
    )
    write_table(metrics, os.path.join(out, "model_metrics"))
    details = recommender.readable_recommendations(recommender.recommend(ev.model, k), movies)
    write_table(details, os.path.join(out, "recommendations"))
    return RecommenderRun(
        details=spark.read.parquet(os.path.join(out, "recommendations")).orderBy(*recommender.details_order()),
        rmse=ev.rmse,
        train_rows=ev.train_rows,
        test_rows=ev.test_rows,
        scored_rows=ev.scored_rows,
    )


def full_refresh(spark: SparkSession, root: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Run every flow from raw tables to silver, gold and recommendations.

    Returns the genre report as read back from its CSV file.
    """
    silver = os.path.join(out, "silver")
    gold = os.path.join(out, "gold")
    bronze_to_silver(spark, root, silver, fmt).collect()
    silver_to_gold(spark, silver, gold).collect()
    silver_to_recommendations(spark, silver, os.path.join(out, "recommendations"))
    return read_gold_report(spark, gold, "top_movies_by_genre")


def silver_year_slice_counts(spark: SparkSession, silver: str, year: int = 2018) -> DataFrame:
    """One row: year, all stored ratings, and ratings of that year.

    The one-year count reads only that year's partition folder (a partition filter
    on ``rating_year``).
    """
    total = read_silver(spark, silver, "ratings").agg(F.count(F.lit(1)).alias("total_rows"))
    one_year = read_silver(spark, silver, "ratings", {"rating_year": year}).select(F.count(F.lit(1)))
    return total.select(F.lit(year).cast("int").alias("year"), "total_rows", one_year.scalar().alias("year_rows"))


# Check SQL (DuckDB) for what the flows read back.

_CLEAN_RATINGS = cleaning.CLEAN_RATINGS_SQL

_CLEAN_TAG_YEARS = """
  SELECT CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS tag_year FROM (
    SELECT DISTINCT user_id, movie_id, tag, ts FROM tags
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND tag IS NOT NULL AND ts IS NOT NULL
      AND length(trim(tag, ' ')) > 0)"""

SILVER_YEAR_SLICE_COUNTS_SQL = f"""
SELECT 2018 AS year, count(*) AS total_rows, count(*) FILTER (WHERE rating_year = 2018) AS year_rows
FROM ({_CLEAN_RATINGS})
"""

WRITE_SILVER_SQL = f"""
SELECT 'ratings' AS table_name, rating_year AS year, count(*) AS row_count FROM ({_CLEAN_RATINGS}) GROUP BY 2
UNION ALL SELECT 'tags', tag_year, count(*) FROM ({_CLEAN_TAG_YEARS}) GROUP BY 2
UNION ALL SELECT 'movies', CAST(NULL AS INTEGER), count(*) FROM ({cleaning.CLEAN_MOVIES_SQL})
UNION ALL SELECT 'links', CAST(NULL AS INTEGER), count(*) FROM ({cleaning.CLEAN_LINKS_SQL})
"""

GOLD_REPORT_COUNTS_SQL = f"""
WITH clean AS ({_CLEAN_RATINGS}),
cm AS ({cleaning.CLEAN_MOVIES_SQL}),
top AS (SELECT movie_id FROM clean GROUP BY movie_id HAVING count(*) >= 50),
titled AS (SELECT t.movie_id, c.genres FROM top t JOIN cm c USING (movie_id)),
cats AS (SELECT unnest(string_split(genres, '|')) AS category FROM titled)
SELECT 'top_rated_movies' AS report, (SELECT count(*) FROM top) AS row_count
UNION ALL SELECT 'top_rated_with_titles', (SELECT count(*) FROM titled)
UNION ALL SELECT 'top_movies_by_genre', (SELECT sum(least(n, 3)) FROM (SELECT count(*) AS n FROM cats GROUP BY category))
"""
