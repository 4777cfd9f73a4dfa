"""Descriptive statistics over raw and clean ratings and the catalog.

Ratings are always aggregated per movie (or per user and movie) *before* they meet
the catalog, so a join never sees more than one row per movie and a hot movie is
absorbed by map-side partial aggregation instead of landing in one join task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.expressions import (
    decimal_rating,
    distinct_genres,
    rating_bucket,
    rating_bucket_udf,
    release_year,
    rounded_mean,
)
from ratingflow.operators.cleaning import CLEAN_MOVIES_SQL, CLEAN_RATINGS_SQL
from ratingflow.operators.joins import join_spread
from ratingflow.operators.ranking import enrich, rating_stats
from ratingflow.sources.storage import materialize, tasks_for


def summarize(df: DataFrame, col: str) -> DataFrame:
    """One typed row profiling a numeric column: count, mean, sample standard
    deviation, min and max over its non-null, non-NaN values."""
    c = F.col(col)
    value = F.when(~F.isnan(c), c)
    return df.agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )


def raw_rating_profile(ratings: DataFrame) -> DataFrame:
    """One row profiling the raw rating column.

    rows, value_count (neither null nor NaN), null_count, nan_count, and mean, sample
    standard deviation, min and max over the value_count ratings.
    """
    r = F.col("rating")
    value = F.when(~F.isnan(r), r)
    return ratings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(value).alias("value_count"),
        F.count(F.when(r.isNull(), 1)).alias("null_count"),
        F.count(F.when(F.isnan(r), 1)).alias("nan_count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.min(value).alias("min_rating"),
        F.max(value).alias("max_rating"),
    )


def bucket_counts(ratings: DataFrame, threshold: float = 4.0, use_udf: bool = False) -> DataFrame:
    """Label each rating and count rows per label: (rating_bucket, row_count).

    The built-in labelling stays in generated JVM code; ``use_udf=True`` runs the
    row-at-a-time Python variant instead (null -> 'unknown', NaN -> 'other').
    """
    label = rating_bucket_udf(threshold)(F.col("rating")) if use_udf else rating_bucket("rating", threshold)
    return value_counts(ratings.select(label.alias("rating_bucket")), "rating_bucket")


def value_counts(df: DataFrame, col: str, count_col: str = "row_count") -> DataFrame:
    """Rows per value of ``col``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: row_count, null_count and group_count (distinct values, null being one).

    Each column is read and grouped on its own, so a scan holds one column and all three
    counts come from its groups.  An empty table has zeros.
    """
    rows = F.col("row_count")
    profiles = [
        value_counts(df.select(F.col(name).alias("value")), "value").agg(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum(rows), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), rows)), F.lit(0)).alias("null_count"),
            F.count(F.lit(1)).alias("group_count"),
        )
        for table, df in tables.items()
        for name in df.columns
    ]
    return reduce(DataFrame.unionByName, profiles)


def rating_histogram(clean_ratings: DataFrame) -> DataFrame:
    """(rating, row_count, share) for each distinct clean rating value."""
    hist = clean_ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("row_count"))
    total = hist.select(F.sum("row_count")).scalar()
    return hist.withColumn("share", F.col("row_count") / total)


def ratings_per_year(clean_ratings: DataFrame) -> DataFrame:
    """Per rating_year: rating_count, user_count, movie_count and rounded mean."""
    return clean_ratings.groupBy("rating_year").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.countDistinct("user_id").alias("user_count"),
        F.countDistinct("movie_id").alias("movie_count"),
        F.sum(decimal_rating("rating")).alias("rating_sum"),
    ).select(
        "rating_year", "rating_count", "user_count", "movie_count",
        rounded_mean("rating_sum", "rating_count").alias("avg_rating"),
    )


def ratings_per_month(clean_ratings: DataFrame) -> DataFrame:
    """Per UTC month (first day): rating_count, user_count and rounded mean."""
    month = F.trunc(F.col("rating_date"), "month").alias("month")
    return clean_ratings.groupBy(month).agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.countDistinct("user_id").alias("user_count"),
        F.sum(decimal_rating("rating")).alias("rating_sum"),
    ).select("month", "rating_count", "user_count", rounded_mean("rating_sum", "rating_count").alias("avg_rating"))


def user_activity(clean_ratings: DataFrame) -> DataFrame:
    """Per user: rating_count, distinct movie_count, unrounded mean, first/last date."""
    return clean_ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.countDistinct("movie_id").alias("movie_count"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating_date").alias("first_date"),
        F.max("rating_date").alias("last_date"),
    )


def movie_rating_stats(clean_ratings: DataFrame) -> DataFrame:
    """Per movie, no threshold: votes, distinct users, rounded mean, extremes, dates."""
    return clean_ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("vote_count"),
        F.countDistinct("user_id").alias("user_count"),
        F.sum(decimal_rating("rating")).alias("rating_sum"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rating_date").alias("first_date"),
        F.max("rating_date").alias("last_date"),
    ).select(
        "movie_id", "vote_count", "user_count",
        rounded_mean("rating_sum", "vote_count").alias("avg_rating"),
        "min_rating", "max_rating", "first_date", "last_date",
    )


def user_rating_bias(clean_ratings: DataFrame) -> DataFrame:
    """Per user: rating_count and the mean of (rating - the movie's mean rating).

    A user's bias is how much they rate above or below each movie's average, a common
    baseline term in recommenders.  Movie means come from a per-movie aggregate (one
    row per movie) joined back to the ratings, those of a very popular movie in parts.
    """
    means = clean_ratings.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    joined = join_spread(clean_ratings.select("user_id", "movie_id", "rating"), means, "movie_id")
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg(F.col("rating") - F.col("movie_mean")).alias("bias"),
    )


def movie_genres(clean_movies: DataFrame) -> DataFrame:
    """(movie_id, genre): one row per distinct raw genre token of each clean movie."""
    return clean_movies.select("movie_id", F.explode(distinct_genres("genres")).alias("genre"))


def genre_rating_stats(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Per genre of rated catalog movies: movie_count, vote_count and rounded mean.

    A rating counts once for each distinct genre of its movie.
    """
    per_movie = rating_stats(clean_ratings).select("movie_id", "vote_count", "rating_sum")
    joined = enrich(per_movie, movie_genres(clean_movies), "movie_id", "inner")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.sum("vote_count").cast("long").alias("vote_count"),
        F.sum("rating_sum").alias("rating_sum"),
    ).select("genre", "movie_count", "vote_count", rounded_mean("rating_sum", "vote_count").alias("avg_rating"))


def release_decade_stats(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Per release decade (from a final '(YYYY)' in the title; null is its own group)."""
    per_movie = rating_stats(clean_ratings).select("movie_id", "vote_count", "rating_sum")
    decades = clean_movies.select("movie_id", (F.floor(release_year("title") / 10) * 10).cast("int").alias("decade"))
    joined = enrich(per_movie, decades, "movie_id", "inner")
    return joined.groupBy("decade").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.sum("vote_count").cast("long").alias("vote_count"),
        F.sum("rating_sum").alias("rating_sum"),
    ).select("decade", "movie_count", "vote_count", rounded_mean("rating_sum", "vote_count").alias("avg_rating"))


def user_genre_affinity(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Per (user, genre): vote_count (re-ratings count), distinct movies, mean rating.

    Ratings are first reduced to one row per (user, movie) and stored; the join to genres then
    works on pairs, those of a very popular movie in parts.  Users are dealt to as many tasks as
    the pairs need, so a task's groups stay few on tables of any size.
    """
    pairs = clean_ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("s"),
    )
    pairs = materialize(pairs, "rated-pairs")
    joined = join_spread(pairs, movie_genres(clean_movies), "movie_id").select("user_id", "genre", "n", "s")
    return joined.repartition(tasks_for(pairs.count()), "user_id").groupBy("user_id", "genre").agg(
        F.sum("n").cast("long").alias("vote_count"),
        F.count(F.lit(1)).alias("movie_count"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
    )


def genre_trends_per_year(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Per (rating_year, genre) of catalog movies: movie_count, vote_count, rounded mean.

    Follows genre popularity over time; ratings are reduced per (year, movie) first.
    """
    per_movie = rating_stats(clean_ratings, ["rating_year", "movie_id"]).select(
        "rating_year", "movie_id", "vote_count", "rating_sum"
    )
    joined = enrich(per_movie, movie_genres(clean_movies), "movie_id", "inner")
    return joined.groupBy("rating_year", "genre").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.sum("vote_count").cast("long").alias("vote_count"),
        F.sum("rating_sum").alias("rating_sum"),
    ).select(
        "rating_year", "genre", "movie_count", "vote_count",
        rounded_mean("rating_sum", "vote_count").alias("avg_rating"),
    )


def genre_cooccurrence(clean_movies: DataFrame) -> DataFrame:
    """Per unordered pair of different genres on one clean movie: movie_count.

    Pairs come from each movie's own sorted genre list (bounded by its genre count),
    so no join is needed; genre_a < genre_b by code point.
    """
    g = F.array_sort(distinct_genres("genres"))
    pairs = F.flatten(
        F.transform(
            g,
            lambda a, i: F.transform(F.slice(g, i + 2, F.greatest(F.size(g) - i - 1, F.lit(0))), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))),
        )
    )
    exploded = clean_movies.select(F.explode(pairs).alias("p")).select("p.genre_a", "p.genre_b")
    return exploded.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("movie_count"))


# Check SQL (DuckDB).

_CLEAN = f"clean AS ({CLEAN_RATINGS_SQL})"
_CLEAN_MOVIES = f"""clean_movies AS ({CLEAN_MOVIES_SQL}),
movie_genres AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM clean_movies)"""


def _rounded(s: str, n: str) -> str:
    # Half-up rounding to 2 places in exact integer arithmetic (values scaled by 10^9).
    return f"CAST((CAST({s} * 1000000000 AS HUGEINT) * 200 + {n} * 1000000000) // (2 * {n} * 1000000000) AS DOUBLE) / 100"


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}', '{name}', count(*), count(*) - count({name}), "
    f"count(DISTINCT {name}) + (count(*) > count({name}))::int FROM {table}"
    for table, names in {
        "movies": ("movie_id", "title", "genres"),
        "ratings": ("user_id", "movie_id", "rating", "ts"),
        "tags": ("user_id", "movie_id", "tag", "ts"),
        "links": ("movie_id", "imdb_id", "tmdb_id"),
    }.items()
    for name in names
)

RAW_RATING_PROFILE_SQL = """
SELECT count(*) AS rows,
       count(CASE WHEN NOT isnan(rating) THEN rating END) AS value_count,
       count(*) FILTER (WHERE rating IS NULL) AS null_count,
       count(*) FILTER (WHERE isnan(rating)) AS nan_count,
       avg(CASE WHEN NOT isnan(rating) THEN rating END) AS mean,
       stddev_samp(CASE WHEN NOT isnan(rating) THEN rating END) AS stddev,
       min(CASE WHEN NOT isnan(rating) THEN rating END) AS min_rating,
       max(CASE WHEN NOT isnan(rating) THEN rating END) AS max_rating
FROM ratings
"""

RATING_BUCKETS_SQL = """
SELECT CASE WHEN rating >= 4.0 OR isnan(rating) THEN 'positive' ELSE 'other' END AS rating_bucket,
       count(*) AS row_count
FROM ratings GROUP BY 1
"""

RATING_BUCKETS_UDF_SQL = """
SELECT CASE WHEN rating IS NULL THEN 'unknown'
            WHEN NOT isnan(rating) AND rating >= 4.0 THEN 'positive' ELSE 'other' END AS rating_bucket,
       count(*) AS row_count
FROM ratings GROUP BY 1
"""

RATING_HISTOGRAM_SQL = f"""
WITH {_CLEAN}
SELECT rating, count(*) AS row_count, count(*) / (SELECT count(*) FROM clean) AS share
FROM clean GROUP BY rating
"""

RATINGS_PER_YEAR_SQL = f"""
WITH {_CLEAN}
SELECT rating_year, count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT movie_id) AS movie_count,
       {_rounded("sum(CAST(rating AS DECIMAL(18,9)))", "count(*)")} AS avg_rating
FROM clean GROUP BY rating_year
"""

RATINGS_PER_MONTH_SQL = f"""
WITH {_CLEAN}
SELECT CAST(date_trunc('month', rating_date) AS DATE) AS month, count(*) AS rating_count,
       count(DISTINCT user_id) AS user_count,
       {_rounded("sum(CAST(rating AS DECIMAL(18,9)))", "count(*)")} AS avg_rating
FROM clean GROUP BY 1
"""

USER_ACTIVITY_STATS_SQL = f"""
WITH {_CLEAN}
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count,
       avg(rating) AS avg_rating, min(rating_date) AS first_date, max(rating_date) AS last_date
FROM clean GROUP BY user_id
"""

MOVIE_RATING_STATS_SQL = f"""
WITH {_CLEAN}
SELECT movie_id, count(*) AS vote_count, count(DISTINCT user_id) AS user_count,
       {_rounded("sum(CAST(rating AS DECIMAL(18,9)))", "count(*)")} AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min(rating_date) AS first_date, max(rating_date) AS last_date
FROM clean GROUP BY movie_id
"""

GENRE_RATING_STATS_SQL = f"""
WITH {_CLEAN}, {_CLEAN_MOVIES}
SELECT g.genre, count(DISTINCT c.movie_id) AS movie_count, count(*) AS vote_count,
       {_rounded("sum(CAST(c.rating AS DECIMAL(18,9)))", "count(*)")} AS avg_rating
FROM clean c JOIN movie_genres g USING (movie_id) GROUP BY g.genre
"""

RELEASE_DECADE_STATS_SQL = f"""
WITH {_CLEAN}, {_CLEAN_MOVIES},
decades AS (
  SELECT movie_id,
         CAST(floor(CAST(nullif(regexp_extract(trim(title, ' '), '\\((\\d{{4}})\\)$', 1), '') AS INTEGER) / 10) * 10 AS INTEGER) AS decade
  FROM clean_movies)
SELECT d.decade, count(DISTINCT c.movie_id) AS movie_count, count(*) AS vote_count,
       {_rounded("sum(CAST(c.rating AS DECIMAL(18,9)))", "count(*)")} AS avg_rating
FROM clean c JOIN decades d USING (movie_id) GROUP BY d.decade
"""

GENRE_TRENDS_PER_YEAR_SQL = f"""
WITH {_CLEAN}, {_CLEAN_MOVIES}
SELECT c.rating_year, g.genre, count(DISTINCT c.movie_id) AS movie_count, count(*) AS vote_count,
       {_rounded("sum(CAST(c.rating AS DECIMAL(18,9)))", "count(*)")} AS avg_rating
FROM clean c JOIN movie_genres g USING (movie_id) GROUP BY c.rating_year, g.genre
"""

USER_RATING_BIAS_SQL = f"""
WITH {_CLEAN},
means AS (SELECT movie_id, avg(rating) AS movie_mean FROM clean GROUP BY movie_id)
SELECT c.user_id, count(*) AS rating_count, avg(c.rating - m.movie_mean) AS bias
FROM clean c JOIN means m USING (movie_id) GROUP BY c.user_id
"""

USER_GENRE_AFFINITY_SQL = f"""
WITH {_CLEAN}, {_CLEAN_MOVIES}
SELECT c.user_id, g.genre, count(*) AS vote_count, count(DISTINCT c.movie_id) AS movie_count,
       avg(c.rating) AS avg_rating
FROM clean c JOIN movie_genres g USING (movie_id) GROUP BY c.user_id, g.genre
"""

GENRE_COOCCURRENCE_SQL = f"""
WITH {_CLEAN_MOVIES}
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count
FROM movie_genres a JOIN movie_genres b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""
