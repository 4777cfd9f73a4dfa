"""Data-quality audits over raw and clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ratingflow.operators.cleaning import CLEAN_LINKS_SQL, CLEAN_MOVIES_SQL, CLEAN_RATINGS_SQL

DEFAULT_MAX_DELAY_SECONDS = 7 * 24 * 3600

# Rows per block when numbering a table in stored order; a block is the unit that one
# task orders, so it bounds the work of a single task.
ORDER_BLOCK_ROWS = 1 << 20


def rating_key_conflicts(ratings: DataFrame) -> DataFrame:
    """Raw rating keys (user, movie, ts) sent with two or more distinct star values.

    Only rows with all key columns and a rating that is neither null nor NaN count;
    the range is not checked.
    """
    r = F.col("rating")
    rows = ratings.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("ts").isNotNull()
        & r.isNotNull() & ~F.isnan(r)
    )
    per_key = rows.groupBy("user_id", "movie_id", "ts").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("rating").alias("distinct_ratings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return per_key.where(F.col("distinct_ratings") >= 2)


def rerated_pairs(clean_ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs with two or more clean ratings: first and latest rating."""
    per_pair = clean_ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("rating", "ts").alias("first_rating"),
        F.max_by("rating", "ts").alias("last_rating"),
    )
    return per_pair.where(F.col("n_ratings") >= 2)


def ratings_unknown_movies(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Clean ratings whose movie id is not in the clean catalog, summarised per movie.

    Ratings are aggregated per movie first, so the anti-join compares one row per
    movie with the catalog ids.
    """
    per_movie = clean_ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.countDistinct("user_id").alias("user_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_movie.join(clean_movies.select("movie_id"), "movie_id", "left_anti")


def links_coverage(clean_movies: DataFrame, clean_links: DataFrame) -> DataFrame:
    """Movie ids in exactly one of catalog and links: 'no_link' or 'no_movie'."""
    m = clean_movies.select("movie_id", F.lit(True).alias("in_movies"))
    lk = clean_links.select("movie_id", F.lit(True).alias("in_links"))
    both = m.join(lk, "movie_id", "full_outer")
    issue = F.when(F.col("in_links").isNull(), F.lit("no_link")).when(F.col("in_movies").isNull(), F.lit("no_movie"))
    return both.select("movie_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add ``row_position``: the 0-based position of each row in stored order.

    Stored order is file path order, then row order within the file (Parquet's
    ``_metadata.row_index``).  Positions are offsets of per-file counts plus the row
    index, so no task ever has to see the whole table.
    """
    src = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sizes = src.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per input file: a running sum over the (small, ordered) file list gives
    # each file's offset; Spark broadcasts that list if it is small enough.
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return src.join(offsets, "_file").withColumn("row_position", F.col("_offset") + F.col("_row"))


def late_rating_audit(ratings: DataFrame, max_delay_seconds: int = DEFAULT_MAX_DELAY_SECONDS) -> DataFrame:
    """Rating rows that arrived more than ``max_delay_seconds`` after a newer rating.

    For each row with a ts, prior_max_ts is the largest ts among all earlier rows in
    stored order; the row is late when prior_max_ts - ts exceeds the delay.

    The running maximum is computed in two levels: per block of ``ORDER_BLOCK_ROWS``
    consecutive rows (one task orders one block), plus the maximum of all earlier
    blocks, which comes from a small one-row-per-block table.
    """
    pos = with_stored_position(ratings).select("row_position", "user_id", "movie_id", "ts")
    pos = pos.withColumn("_block", F.floor(F.col("row_position") / ORDER_BLOCK_ROWS))
    blocks = pos.groupBy("_block").agg(F.max("ts").alias("_block_max"))
    # One row per block of ORDER_BLOCK_ROWS rows, so this ordered window is small.
    wb = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = blocks.select("_block", F.max("_block_max").over(wb).alias("_before_block"))
    within = Window.partitionBy("_block").orderBy("row_position").rowsBetween(Window.unboundedPreceding, -1)
    scored = pos.withColumn("_before_row", F.max("ts").over(within)).join(before_block, "_block", "left")
    prior = F.greatest(F.col("_before_row"), F.col("_before_block"))
    late = scored.where(F.col("ts").isNotNull() & ((prior - F.col("ts")) > max_delay_seconds))
    return late.select("row_position", "user_id", "movie_id", "ts", (prior - F.col("ts")).alias("lateness_seconds"))


RATING_KEY_CONFLICTS_SQL = """
SELECT user_id, movie_id, ts, count(*) AS row_count, count(DISTINCT rating) AS distinct_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
  AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY user_id, movie_id, ts HAVING count(DISTINCT rating) >= 2
"""


_CLEAN = f"""clean AS ({CLEAN_RATINGS_SQL}),
clean_movies AS (SELECT movie_id FROM ({CLEAN_MOVIES_SQL}))"""

RERATED_PAIRS_SQL = f"""
WITH {_CLEAN}
SELECT user_id, movie_id, count(*) AS n_ratings, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(rating, ts) AS first_rating, arg_max(rating, ts) AS last_rating
FROM clean GROUP BY user_id, movie_id HAVING count(*) >= 2
"""

RATINGS_UNKNOWN_MOVIES_SQL = f"""
WITH {_CLEAN}
SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM clean WHERE movie_id NOT IN (SELECT movie_id FROM clean_movies)
GROUP BY movie_id
"""

LINKS_COVERAGE_SQL = f"""
WITH {_CLEAN},
clean_links AS (SELECT movie_id FROM ({CLEAN_LINKS_SQL}))
SELECT movie_id, 'no_link' AS issue FROM clean_movies WHERE movie_id NOT IN (SELECT movie_id FROM clean_links)
UNION ALL
SELECT movie_id, 'no_movie' FROM clean_links WHERE movie_id NOT IN (SELECT movie_id FROM clean_movies)
"""
