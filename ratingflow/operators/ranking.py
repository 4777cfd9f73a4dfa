"""Rankings: top-rated movies overall, with catalog attributes, per genre and per year.

The ordering everywhere is the rounded mean descending, then votes descending, then
movie id ascending (the last key makes ties deterministic).  Aggregation happens
before any join, so joins only ever see one row per movie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.expressions import decimal_rating, genre_tokens, rounded_mean
from ratingflow.operators.cleaning import CLEAN_LINKS_SQL, CLEAN_MOVIES_SQL, CLEAN_RATINGS_SQL

DEFAULT_MIN_VOTES = 50
DEFAULT_PER_GROUP = 3
DEFAULT_PREVIEW = 20



def rank_order() -> list[Column]:
    """Ranking order: rounded mean desc, votes desc, movie id asc."""
    return [F.col("avg_rating").desc(), F.col("vote_count").desc(), F.col("movie_id").asc()]


def rating_stats(clean_ratings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group: ``vote_count`` and ``avg_rating`` (exact mean rounded half up to 2).

    Also keeps ``rating_sum``, the exact decimal sum, so that callers can combine
    groups without losing exactness.
    """
    keys = by or ["movie_id"]
    agg = clean_ratings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("vote_count"),
        F.sum(decimal_rating("rating")).alias("rating_sum"),
    )
    return agg.withColumn("avg_rating", rounded_mean("rating_sum", "vote_count"))


def top_rated(clean_ratings: DataFrame, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    """Movies with at least ``min_votes`` clean votes: (movie_id, vote_count, avg_rating).

    No row limit.  Movies missing from the catalog are included.
    """
    stats = rating_stats(clean_ratings).where(F.col("vote_count") >= min_votes)
    return stats.select("movie_id", "vote_count", "avg_rating").orderBy(*rank_order())


def enrich(df: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner", broadcast: bool = False) -> DataFrame:
    """Equi-join ``df`` with a dimension table.

    ``broadcast=True`` forces a broadcast of ``dim``; use it only when the caller knows
    ``dim`` is small.  By default Spark decides: adaptive execution turns the join into
    a broadcast join once the measured size of a side is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and keeps a shuffle join beyond.
    """
    right = F.broadcast(dim) if broadcast else dim
    return df.join(right, on=on, how=how)


def with_titles(top: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Top-rated movies that are in the catalog, with title and genres, same order."""
    joined = enrich(top, clean_movies, "movie_id", "inner")
    return joined.select("movie_id", "title", "genres", "vote_count", "avg_rating").orderBy(*rank_order())


def with_links(titled: DataFrame, clean_links: DataFrame) -> DataFrame:
    """Titled top-rated movies with external ids (null when missing), same order.

    Clean links hold one row per movie id, so the lookup never repeats a row.
    """
    joined = enrich(titled, clean_links, "movie_id", "left")
    return joined.select("movie_id", "title", "vote_count", "avg_rating", "imdb_id", "tmdb_id").orderBy(*rank_order())


def top_n_per_group(df: DataFrame, by: list[str], order_by: list[Column], n: int, rank_col: str) -> DataFrame:
    """Number rows within each group by ``order_by`` and keep numbers <= n.

    ``row_number`` followed by the filter is planned as a partial ``WindowGroupLimit``
    before the shuffle, so a large group ships at most n rows per partition.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_by_category(titled: DataFrame, n: int = DEFAULT_PER_GROUP) -> DataFrame:
    """Best n titled movies per genre token; a movie competes in each genre it lists.

    Tokens are raw: no trimming, case change or de-duplication, so 'Drama|Drama'
    enters Drama twice and 'a|' also enters the empty genre.
    """
    exploded = titled.select(F.explode(genre_tokens("genres")).alias("category"), *titled.columns)
    ranked = top_n_per_group(exploded, ["category"], rank_order(), n, "category_rank")
    return ranked.select(
        "category",
        "category_rank",
        "movie_id",
        "title",
        "vote_count",
        "avg_rating",
    ).orderBy("category", "category_rank")


def top_k(df: DataFrame, order_by: list[Column], k: int = DEFAULT_PREVIEW, position_col: str = "position") -> DataFrame:
    """The first k rows of ``df`` in ``order_by`` order, numbered 1..k.

    ``orderBy().limit()`` is planned as a distributed top-k (``TakeOrderedAndProject``);
    the numbering then runs over at most k rows.
    """
    first = df.orderBy(*order_by).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(*order_by)
    numbered = first.withColumn(position_col, F.row_number().over(w))
    return numbered.select(position_col, *df.columns).orderBy(position_col)


def top_rated_preview(top: DataFrame, k: int = DEFAULT_PREVIEW) -> DataFrame:
    """The first k rows of the top-rated list with their positions 1..k."""
    return top_k(top, rank_order(), k)


def most_rated(clean_ratings: DataFrame, clean_movies: DataFrame, k: int = DEFAULT_PREVIEW) -> DataFrame:
    """The k movies with the most clean votes (ties: smaller id), with their titles."""
    counts = clean_ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("vote_count"))
    first = top_k(counts, [F.col("vote_count").desc(), F.col("movie_id").asc()], k)
    titled = enrich(first, clean_movies.select("movie_id", "title"), "movie_id", "left")
    return titled.select(F.col("position").cast("int"), "movie_id", "title", "vote_count").orderBy("position")


def top_per_year(
    clean_ratings: DataFrame,
    clean_movies: DataFrame,
    min_votes: int = DEFAULT_MIN_VOTES,
    n: int = DEFAULT_PER_GROUP,
) -> DataFrame:
    """Best n movies of each rating year among those with >= min_votes that year."""
    stats = rating_stats(clean_ratings, ["rating_year", "movie_id"]).where(F.col("vote_count") >= min_votes)
    ranked = top_n_per_group(stats, ["rating_year"], rank_order(), n, "year_rank")
    titled = enrich(ranked, clean_movies.select("movie_id", "title"), "movie_id", "left")
    return titled.select("rating_year", "year_rank", "movie_id", "title", "vote_count", "avg_rating").orderBy(
        "rating_year", "year_rank"
    )


# Check SQL (DuckDB).  Means are rounded half up from exact decimal sums.

_CLEAN = f"clean AS ({CLEAN_RATINGS_SQL})"
_CLEAN_MOVIES = f"clean_movies AS ({CLEAN_MOVIES_SQL})"

# Half-up rounding to 2 places in exact integer arithmetic (values scaled by 10^9).
_ROUNDED = (
    "CAST((CAST(sum(CAST(rating AS DECIMAL(18,9))) * 1000000000 AS HUGEINT) * 200 + count(*) * 1000000000)"
    " // (2 * count(*) * 1000000000) AS DOUBLE) / 100"
)

TOP_RATED_MOVIES_SQL = f"""
WITH {_CLEAN}
SELECT movie_id, count(*) AS vote_count, {_ROUNDED} AS avg_rating
FROM clean GROUP BY movie_id HAVING count(*) >= 50
ORDER BY avg_rating DESC, vote_count DESC, movie_id
"""

TOP_RATED_WITH_TITLES_SQL = f"""
WITH {_CLEAN}, {_CLEAN_MOVIES},
top AS (SELECT movie_id, count(*) AS vote_count, {_ROUNDED} AS avg_rating
        FROM clean GROUP BY movie_id HAVING count(*) >= 50)
SELECT t.movie_id, m.title, m.genres, t.vote_count, t.avg_rating
FROM top t JOIN clean_movies m USING (movie_id)
ORDER BY avg_rating DESC, vote_count DESC, movie_id
"""

TOP_MOVIES_BY_GENRE_SQL = f"""
WITH {_CLEAN}, {_CLEAN_MOVIES},
top AS (SELECT movie_id, count(*) AS vote_count, {_ROUNDED} AS avg_rating
        FROM clean GROUP BY movie_id HAVING count(*) >= 50),
titled AS (SELECT t.movie_id, m.title, m.genres, t.vote_count, t.avg_rating
           FROM top t JOIN clean_movies m USING (movie_id)),
exploded AS (SELECT unnest(string_split(genres, '|')) AS category, * FROM titled),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY category
                  ORDER BY avg_rating DESC, vote_count DESC, movie_id) AS INTEGER) AS category_rank
           FROM exploded)
SELECT category, category_rank, movie_id, title, vote_count, avg_rating
FROM ranked WHERE category_rank <= 3 ORDER BY category, category_rank
"""

TOP_RATED_PREVIEW_SQL = f"""
WITH {_CLEAN},
top AS (SELECT movie_id, count(*) AS vote_count, {_ROUNDED} AS avg_rating
        FROM clean GROUP BY movie_id HAVING count(*) >= 50)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, vote_count DESC, movie_id) AS INTEGER) AS position,
         movie_id, vote_count, avg_rating FROM top)
WHERE position <= 20 ORDER BY position
"""

TOP_RATED_WITH_LINKS_SQL = f"""
WITH {_CLEAN}, {_CLEAN_MOVIES},
clean_links AS ({CLEAN_LINKS_SQL}),
top AS (SELECT movie_id, count(*) AS vote_count, {_ROUNDED} AS avg_rating
        FROM clean GROUP BY movie_id HAVING count(*) >= 50)
SELECT t.movie_id, m.title, t.vote_count, t.avg_rating, l.imdb_id, l.tmdb_id
FROM top t JOIN clean_movies m USING (movie_id) LEFT JOIN clean_links l USING (movie_id)
ORDER BY t.avg_rating DESC, t.vote_count DESC, t.movie_id
"""

MOST_RATED_MOVIES_SQL = f"""
WITH {_CLEAN}, {_CLEAN_MOVIES},
counts AS (SELECT movie_id, count(*) AS vote_count FROM clean GROUP BY movie_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY vote_count DESC, movie_id) AS INTEGER) AS position,
                  movie_id, vote_count FROM counts)
SELECT r.position, r.movie_id, m.title, r.vote_count
FROM ranked r LEFT JOIN clean_movies m USING (movie_id)
WHERE r.position <= 20 ORDER BY r.position
"""

TOP_MOVIES_PER_YEAR_SQL = f"""
WITH {_CLEAN}, {_CLEAN_MOVIES},
stats AS (SELECT rating_year, movie_id, count(*) AS vote_count, {_ROUNDED} AS avg_rating
          FROM clean GROUP BY rating_year, movie_id HAVING count(*) >= 50),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY rating_year
                  ORDER BY avg_rating DESC, vote_count DESC, movie_id) AS INTEGER) AS year_rank FROM stats)
SELECT r.rating_year, r.year_rank, r.movie_id, m.title, r.vote_count, r.avg_rating
FROM ranked r LEFT JOIN clean_movies m USING (movie_id)
WHERE r.year_rank <= 3 ORDER BY r.rating_year, r.year_rank
"""
