"""Tag analytics over clean tags (``tag_clean`` is the normalised tag)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.ranking import enrich, top_n_per_group


def tag_counts(clean_tags: DataFrame) -> DataFrame:
    """Per tag_clean: tag_rows, distinct users and distinct movies."""
    return clean_tags.groupBy("tag_clean").agg(
        F.count(F.lit(1)).alias("tag_rows"),
        F.countDistinct("user_id").alias("user_count"),
        F.countDistinct("movie_id").alias("movie_count"),
    )


def top_tags_per_movie(clean_tags: DataFrame, n: int = 3) -> DataFrame:
    """The n tags most users applied to each movie (ties: tag_clean by code point)."""
    per_tag = clean_tags.groupBy("movie_id", "tag_clean").agg(F.countDistinct("user_id").alias("user_count"))
    ranked = top_n_per_group(
        per_tag, ["movie_id"], [F.col("user_count").desc(), F.col("tag_clean").asc()], n, "tag_rank"
    )
    return ranked.select("movie_id", "tag_rank", "tag_clean", "user_count")


def tag_variants(clean_tags: DataFrame) -> DataFrame:
    """tag_clean values typed in two or more raw spellings, with the sorted spellings.

    Spellings are de-duplicated per tag first, so the collected list is bounded by
    the number of distinct spellings, not by how often the tag is used.
    """
    spellings = clean_tags.select("tag_clean", "tag").distinct()
    grouped = spellings.groupBy("tag_clean").agg(
        F.count(F.lit(1)).alias("variant_count"),
        F.array_sort(F.collect_list("tag")).alias("variants"),
    )
    return grouped.where(F.col("variant_count") >= 2)


def tags_per_year(clean_tags: DataFrame) -> DataFrame:
    """Per tag_year: tag_rows, distinct tag_clean values and distinct users."""
    return clean_tags.groupBy("tag_year").agg(
        F.count(F.lit(1)).alias("tag_rows"),
        F.countDistinct("tag_clean").alias("distinct_tags"),
        F.countDistinct("user_id").alias("user_count"),
    )


def movie_tag_summary(clean_tags: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Per catalog movie with tags: tag_rows, distinct tags, taggers and the title."""
    per_movie = clean_tags.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("tag_rows"),
        F.countDistinct("tag_clean").alias("distinct_tags"),
        F.countDistinct("user_id").alias("tagger_count"),
    )
    joined = enrich(per_movie, clean_movies.select("movie_id", "title"), "movie_id", "inner")
    return joined.select("movie_id", "title", "tag_rows", "distinct_tags", "tagger_count")


def tags_with_ratings(clean_tags: DataFrame, clean_ratings: DataFrame) -> DataFrame:
    """Per tag_clean: tagged (user, movie) pairs, how many the tagger also rated, and
    the mean of the tagger's latest rating of the movie over rated pairs."""
    pairs = clean_tags.select("tag_clean", "user_id", "movie_id").distinct()
    latest = clean_ratings.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", "ts").alias("latest_rating")
    )
    joined = pairs.join(latest, ["user_id", "movie_id"], "left")
    return joined.groupBy("tag_clean").agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.count("latest_rating").alias("rated_pair_count"),
        F.avg("latest_rating").alias("avg_rating"),
    )
