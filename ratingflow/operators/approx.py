"""Approximate aggregates with bounded error and small, mergeable per-group state.

* distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): a
  group starts as a short list of hashed coupons, which counts small groups exactly,
  and turns into a fixed 2^lg_k-register HLL array (about 2 KB at lg_k = 12, ~1.6%
  relative standard error) once it grows, so per-group state is bounded;
* quantiles are exact weighted quantiles over (genre, rating value) counts: ratings
  take few distinct values, so the per-genre state is a short value histogram;
* frequent tags are counted exactly per tag with map-side combining and filtered by
  their share, which is within every allowed error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.operators.ranking import enrich
from ratingflow.operators.stats import movie_genres

# log2 of the HLL register count of the distinct-count sketches.
DISTINCT_LG_K = 12
DEFAULT_SUPPORT = 0.001


def approx_distinct_users(clean_ratings: DataFrame, by: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per value of ``by``: ``approx_users``, a sketch estimate of its distinct users."""
    sketches = clean_ratings.groupBy(by).agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    return sketches.select(by, F.hll_sketch_estimate("sketch").alias("approx_users"))


def frequent_tags(clean_tags: DataFrame, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """tag_clean values making up at least ``support`` of all clean tag rows.

    Counts are exact per tag (partial aggregation keeps one counter per tag and
    task); the total comes from the same aggregate as a scalar subquery.
    """
    counts = clean_tags.groupBy("tag_clean").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.select(F.sum("approx_rows")).scalar()
    return counts.where(F.col("approx_rows") >= F.lit(support) * total)


def rating_quantiles_per_genre(
    clean_ratings: DataFrame, clean_movies: DataFrame, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)
) -> DataFrame:
    """Per genre of catalog movies: the 25th, 50th and 75th percentile rating.

    A rating counts once per distinct genre of its movie.  Ratings are reduced to
    (movie, rating value, count) before the join, then to (genre, value, count); the
    q-quantile is the smallest value whose cumulative count reaches ceil(q * n), a
    value that occurs among the genre's ratings.
    """
    per_value = clean_ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    joined = enrich(per_value, movie_genres(clean_movies), "movie_id", "inner")
    hist = joined.groupBy("genre", "rating").agg(F.sum("n").cast("long").alias("n"))
    w_cum = Window.partitionBy("genre").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("genre")
    cum = hist.withColumn("cum", F.sum("n").over(w_cum)).withColumn("total", F.sum("n").over(w_all))
    names = {0.25: "p25", 0.5: "p50", 0.75: "p75"}
    aggs = []
    for q in quantiles:
        target = F.greatest(F.ceil(F.col("total") * F.lit(q)), F.lit(1))
        aggs.append(F.min(F.when(F.col("cum") >= target, F.col("rating"))).alias(names.get(q, f"p{int(q * 100)}")))
    return cum.groupBy("genre").agg(*aggs)
