"""What was known of a rating's user and movie at the moment it was given.

Predictors trained on such features see nothing of the future.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.expressions import decimal_rating
from ratingflow.operators.cleaning import CLEAN_RATINGS_SQL
from ratingflow.sources.storage import materialize

SLICE_SECONDS = 30 * 86400
HOT_SHARE = 0.001


def with_earlier(rows: DataFrame, ratings: DataFrame, key: str, prefix: str, hot_share: float = HOT_SHARE) -> DataFrame:
    """``rows`` with the count and mean of the ratings of the same ``key`` that have a smaller ``ts``.

    The columns are called ``<prefix>_prior_count`` and ``<prefix>_prior_mean``.  ``ratings`` are the
    same ratings, cheap to read.  Rows move once, to running totals over each key.  A key with more than
    ``hot_share`` of all ratings is cut into months, which go to different tasks; the totals of
    its earlier months are added up beforehand.
    """
    counts = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    most = counts.select(F.sum("_n") * hot_share).scalar()
    # At most 1 / hot_share keys.
    hot = F.broadcast(counts.where(F.col("_n") > most).select(key, F.lit(True).alias("_hot")))
    month = F.floor(F.col("ts") / SLICE_SECONDS)
    months = ratings.join(hot, key).groupBy(key, month.alias("_slice")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(decimal_rating("rating")).alias("_s")
    )
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(key, "_slice", F.sum("_n").over(earlier).alias("_n0"), F.sum("_s").over(earlier).alias("_s0"))
    before = Window.partitionBy(key, "_slice").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    sliced = rows.join(hot, key, "left").withColumn("_slice", F.when(F.col("_hot"), month).otherwise(F.lit(0)))
    summed = sliced.select(
        *rows.columns,
        "_slice",
        F.count(F.lit(1)).over(before).alias("_n"),
        F.sum(decimal_rating("rating")).over(before).alias("_s"),
    ).join(months, [key, "_slice"], "left")
    count = F.col("_n") + F.coalesce("_n0", F.lit(0))
    total = F.coalesce("_s", F.lit(0)) + F.coalesce("_s0", F.lit(0))
    return summed.select(
        *rows.columns,
        count.alias(f"{prefix}_prior_count"),
        F.when(count > 0, total.cast("double") / count).alias(f"{prefix}_prior_mean"),
    )


def rating_features_as_of(clean_ratings: DataFrame) -> DataFrame:
    """Each clean rating with the number and mean of earlier ratings by its user and of its movie.

    ``own_prior_rating`` is what the user last gave the same movie.  Only ratings with a
    strictly smaller ``ts`` count, so those of one second don't see each other.  Counts are 0 and
    the others null where nothing is earlier.
    """
    own = Window.partitionBy("user_id", "movie_id").orderBy("ts")
    ratings = materialize(
        clean_ratings.select("user_id", "movie_id", "ts", "rating", F.lag("rating").over(own).alias("own_prior_rating")),
        "rating-features",
    )
    rows = with_earlier(with_earlier(ratings, ratings, "user_id", "user"), ratings, "movie_id", "movie")
    return rows.select(
        "user_id",
        "movie_id",
        "ts",
        "rating",
        "user_prior_count",
        "user_prior_mean",
        "movie_prior_count",
        "movie_prior_mean",
        "own_prior_rating",
    )


RATING_FEATURES_AS_OF_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL})
SELECT user_id, movie_id, ts, rating,
       count(*) OVER by_user AS user_prior_count, avg(rating) OVER by_user AS user_prior_mean,
       count(*) OVER by_movie AS movie_prior_count, avg(rating) OVER by_movie AS movie_prior_mean,
       lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY ts) AS own_prior_rating
FROM clean
WINDOW by_user AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_movie AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
