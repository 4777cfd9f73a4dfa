"""Declared schemas of the raw tables.

Ids are ``long`` (positive and below 2^31 where present), times are epoch seconds.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


MOVIES = _schema(("movie_id", LongType()), ("title", StringType()), ("genres", StringType()))
RATINGS = _schema(
    ("user_id", LongType()), ("movie_id", LongType()), ("rating", DoubleType()), ("ts", LongType())
)
TAGS = _schema(("user_id", LongType()), ("movie_id", LongType()), ("tag", StringType()), ("ts", LongType()))
LINKS = _schema(("movie_id", LongType()), ("imdb_id", LongType()), ("tmdb_id", LongType()))
CSV_LINES = _schema(("file", StringType()), ("line_no", LongType()), ("text", StringType()))

RAW_TABLES: dict[str, StructType] = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "tags": TAGS,
    "links": LINKS,
    "csv_lines": CSV_LINES,
    "bronze_csv": CSV_LINES,
}

# Cleaned tables as stored; the last column of ratings and tags is their partition.
CLEAN_RATINGS = _schema(*((f.name, f.dataType) for f in RATINGS), ("rating_date", DateType()), ("rating_year", IntegerType()))
CLEAN_TAGS = _schema(
    *((f.name, f.dataType) for f in TAGS),
    ("tag_clean", StringType()),
    ("tag_time", TimestampNTZType()),
    ("tag_year", IntegerType()),
)
SILVER_TABLES: dict[str, StructType] = {"movies": MOVIES, "ratings": CLEAN_RATINGS, "tags": CLEAN_TAGS, "links": LINKS}

# Table order used by the counts and the cleaning audit.
CORE_TABLES = ("movies", "ratings", "tags", "links")
