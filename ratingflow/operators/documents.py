"""One nested document per catalog movie, for a website or a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.expressions import genre_tokens, release_year
from ratingflow.operators.stats import movie_rating_stats
from ratingflow.operators.tags import top_tags_per_movie

TAG_LIST = "array<struct<tag_clean:string,user_count:bigint>>"
DOCUMENT_SCHEMA = (
    "movie_id bigint, title string, release_year int, genres array<string>, imdb_id bigint, tmdb_id bigint, "
    f"vote_count bigint, avg_rating double, tags {TAG_LIST}"
)


def movie_documents(
    clean_movies: DataFrame, clean_ratings: DataFrame, clean_tags: DataFrame, clean_links: DataFrame, n_tags: int = 3
) -> DataFrame:
    """Every catalog movie with its genres, external ids, votes and most used tags.

    Ratings and tags are reduced to one row per movie before they meet the catalog.  A movie
    without ratings has 0 votes and no mean; one without tags has an empty list.
    """
    votes = movie_rating_stats(clean_ratings).select("movie_id", "vote_count", "avg_rating")
    ranked = F.array_sort(F.collect_list(F.struct("tag_rank", "tag_clean", "user_count")))
    tags = top_tags_per_movie(clean_tags, n_tags).groupBy("movie_id").agg(
        F.transform(ranked, lambda t: F.struct(t["tag_clean"].alias("tag_clean"), t["user_count"].alias("user_count"))).alias("tags")
    )
    return (
        clean_movies.join(clean_links, "movie_id", "left")
        .join(votes, "movie_id", "left")
        .join(tags, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            release_year("title").alias("release_year"),
            genre_tokens("genres").alias("genres"),
            "imdb_id",
            "tmdb_id",
            F.coalesce("vote_count", F.lit(0).cast("bigint")).alias("vote_count"),
            "avg_rating",
            F.coalesce("tags", F.array().cast(TAG_LIST)).alias("tags"),
        )
    )


def export_documents(spark: SparkSession, documents: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per line, in place of an earlier export at ``path``; the documents as read back."""
    documents.write.mode("overwrite").json(path)
    return spark.read.schema(DOCUMENT_SCHEMA).json(path)
