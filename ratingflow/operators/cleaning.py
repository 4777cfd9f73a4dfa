"""Cleaning rules that turn raw tables into the silver layer.

Validation always runs before de-duplication, so an invalid repeat never displaces a
valid row, and the row kept per key is pinned (smallest value) rather than arbitrary.
Every rule is one partial/final aggregation: map-side combining absorbs repeated and
hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.expressions import lower_full, utc_date, utc_timestamp_ntz

RATING_MIN = 0.5
RATING_MAX = 5.0


def drop_incomplete(df: DataFrame, required: list[str]) -> DataFrame:
    """Drop rows with a null (or, for floating columns, NaN) in any required column."""
    return df.na.drop(how="any", subset=required)


def keep_between(df: DataFrame, col: str, lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """Keep rows with lo <= col <= hi (NaN and null fail)."""
    c = F.col(col)
    return df.where(c.between(lo, hi) & ~F.isnan(c))


def keep_non_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop text that is empty after trimming U+0020 spaces (a tab-only value stays)."""
    return df.where(F.length(F.trim(F.col(col))) > 0)


def dedupe(df: DataFrame, keys: list[str] | None = None, order_by: list[str] | None = None) -> DataFrame:
    """Keep one row per key: the smallest by ``order_by`` (then the other columns).

    Without keys this is a whole-row ``distinct``.  The winner is pinned, never
    arbitrary, and is found with one partial/final ``min(struct)`` aggregation, so a
    key repeated many times is combined map-side.  Nulls in ``order_by`` sort last.
    """
    if not keys:
        return df.distinct()
    order = order_by or []
    rest = [c for c in df.columns if c not in keys and c not in order]
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c)]
    parts += [F.col(c) for c in rest]
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def clean_movies(movies: DataFrame) -> DataFrame:
    """One row per movie id; id, title and genres required (empty strings count).

    Among valid rows of an id the smallest title, then smallest genres, by code point
    wins.  Text is copied exactly.
    """
    valid = drop_incomplete(movies, ["movie_id", "title", "genres"])
    return dedupe(valid.select("movie_id", "title", "genres"), ["movie_id"], ["title", "genres"])


def _valid_ratings(ratings: DataFrame, lo: float, hi: float) -> DataFrame:
    return keep_between(drop_incomplete(ratings, ["user_id", "movie_id", "rating", "ts"]), "rating", lo, hi)


def clean_ratings(ratings: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """Valid ratings, one per (user_id, movie_id, ts) with the smallest rating.

    Valid: all four columns present, rating not NaN and within [lo, hi] (off-step
    values allowed).  Adds the UTC ``rating_date`` and its ``rating_year``.  A re-rating
    at another time is a separate row.
    """
    best = _valid_ratings(ratings, lo, hi).groupBy("user_id", "movie_id", "ts").agg(F.min("rating").alias("rating"))
    return best.select(
        "user_id",
        "movie_id",
        "rating",
        "ts",
        utc_date("ts").alias("rating_date"),
        F.year(utc_date("ts")).alias("rating_year"),
    )


def clean_ratings_by_year(ratings: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """The rows of ``clean_ratings``, dealt to the tasks by year and key: ready to be stored by year.

    One shuffle serves both the cleaning and the layout.
    """
    valid = _valid_ratings(ratings, lo, hi).select("user_id", "movie_id", "rating", "ts", F.year(utc_date("ts")).alias("rating_year"))
    key = ["rating_year", "user_id", "movie_id", "ts"]  # the year follows from ts
    best = valid.repartitionByRange(*key).groupBy(*key).agg(F.min("rating").alias("rating"))
    return best.select("user_id", "movie_id", "rating", "ts", utc_date("ts").alias("rating_date"), "rating_year")


def clean_tags(tags: DataFrame) -> DataFrame:
    """Distinct complete, non-blank tags with ``tag_clean``, ``tag_time`` and ``tag_year``.

    tag keeps the raw text; tag_clean is the space-trimmed tag in lower case (Unicode
    default full case mapping), so rows differing only in case stay separate rows.
    """
    valid = keep_non_blank(drop_incomplete(tags, ["user_id", "movie_id", "tag", "ts"]), "tag")
    distinct = valid.select("user_id", "movie_id", "tag", "ts").distinct()
    return distinct.select(
        "user_id",
        "movie_id",
        "tag",
        "ts",
        lower_full(F.trim(F.col("tag"))).alias("tag_clean"),
        utc_timestamp_ntz("ts").alias("tag_time"),
        F.year(utc_timestamp_ntz("ts")).alias("tag_year"),
    )


def clean_links(links: DataFrame) -> DataFrame:
    """One row per movie id (required): smallest imdb_id, then tmdb_id, nulls last.

    External ids may be null; links to movies outside the catalog are kept.
    """
    valid = links.where(F.col("movie_id").isNotNull())
    return dedupe(valid.select("movie_id", "imdb_id", "tmdb_id"), ["movie_id"], ["imdb_id", "tmdb_id"])


CLEANERS = {
    "movies": clean_movies,
    "ratings": clean_ratings,
    "tags": clean_tags,
    "links": clean_links,
}


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean each of the four raw tables with its rule."""
    return {name: CLEANERS[name](df) for name, df in raw.items() if name in CLEANERS}


def row_counts(tables: dict[str, DataFrame], column: str = "row_count") -> DataFrame:
    """(table_name, row_count) for each table, as one DataFrame."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias(column)) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaning_audit(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_before, rows_after) per table: raw and cleaned row counts."""
    before = row_counts(raw, "n").withColumn("side", F.lit("before"))
    after = row_counts(clean, "n").withColumn("side", F.lit("after"))
    both = before.unionByName(after)
    return both.groupBy("table_name").agg(
        F.sum(F.when(F.col("side") == "before", F.col("n"))).cast("long").alias("rows_before"),
        F.sum(F.when(F.col("side") == "after", F.col("n"))).cast("long").alias("rows_after"),
    )


# Check SQL (DuckDB, tables registered as views under their names).

CLEAN_RATINGS_SQL = """
SELECT user_id, movie_id, min(rating) AS rating, ts,
       CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS rating_date,
       CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS rating_year
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
  AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
GROUP BY user_id, movie_id, ts
"""

CLEAN_MOVIES_SQL = """
SELECT movie_id, title, genres FROM (
  SELECT movie_id, title, genres,
         row_number() OVER (PARTITION BY movie_id ORDER BY title, genres) AS rn
  FROM movies
  WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL)
WHERE rn = 1
"""

CLEAN_LINKS_SQL = """
SELECT movie_id, imdb_id, tmdb_id FROM (
  SELECT movie_id, imdb_id, tmdb_id,
         row_number() OVER (PARTITION BY movie_id
                            ORDER BY imdb_id ASC NULLS LAST, tmdb_id ASC NULLS LAST) AS rn
  FROM links WHERE movie_id IS NOT NULL)
WHERE rn = 1
"""

RAW_TABLE_COUNTS_SQL = """
SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'tags', count(*) FROM tags
UNION ALL SELECT 'links', count(*) FROM links
"""

# Counts only: the tag rule is distinct rows, complete, non-blank after trimming spaces.
CLEANING_AUDIT_SQL = f"""
SELECT 'movies' AS table_name, (SELECT count(*) FROM movies) AS rows_before,
       (SELECT count(*) FROM ({CLEAN_MOVIES_SQL})) AS rows_after
UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings), (SELECT count(*) FROM ({CLEAN_RATINGS_SQL}))
UNION ALL SELECT 'tags', (SELECT count(*) FROM tags),
       (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, tag, ts FROM tags
                              WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND tag IS NOT NULL
                                AND ts IS NOT NULL AND length(trim(tag, ' ')) > 0))
UNION ALL SELECT 'links', (SELECT count(*) FROM links), (SELECT count(*) FROM ({CLEAN_LINKS_SQL}))
"""
