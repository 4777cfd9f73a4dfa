"""Named reports over a folder of raw tables.

Every function takes ``(spark, root)``, where ``root`` holds the raw tables as
``<root>/<name>.parquet`` (movies, ratings, tags, links, csv_lines), and returns a
DataFrame.  Jobs that must write (the flows, merges and streams) write below a fresh
folder under ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratingflow.operators import (
    approx, audits, cleaning, cold_start, documents, evaluation, features, history, merge, ranking, recommender, retention,
    similarity, stats, tags,
)
from ratingflow.plans import compaction, daily_load, flows
from ratingflow.sources import uploads
from ratingflow.sources.schemas import CORE_TABLES, RAW_TABLES
from ratingflow.streaming import incremental
from ratingflow.streaming import jobs as streaming
from ratingflow.sources.storage import cached, fresh_dir, materialize, tasks_for, typed, write_table
from ratingflow.sources.tables import read_raw

COMPACTED_BATCHES = 4  # at most, in which the streams store each table that is compacted afterwards

# ---------------------------------------------------------------- inputs

def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_raw(spark, root, name)


def _clean(spark: SparkSession, root: str, name: str) -> DataFrame:
    return cleaning.CLEANERS[name](_raw(spark, root, name))


# ---------------------------------------------------------------- raw tables

def raw_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each raw table read with its declared schema (fails on mismatch)."""
    return cleaning.row_counts({name: _raw(spark, root, name) for name in CORE_TABLES})


def raw_rating_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts, mean, sample deviation and extremes of the raw rating column."""
    return stats.raw_rating_profile(_raw(spark, root, "ratings"))


def raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and distinct values of every raw column, to spot broken keys and labels."""
    return stats.column_profile({name: _raw(spark, root, name) for name in CORE_TABLES})


def csv_ratings_typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows parsed from uploaded ratings CSV lines."""
    return uploads.ratings_typed_scan(_raw(spark, root, "csv_lines"))


def csv_movies_typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalog rows parsed from uploaded movie CSV lines."""
    return uploads.movies_typed_scan(_raw(spark, root, "csv_lines"))


def csv_upload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded lines that cannot become a complete typed row, written beside the
    parsed rows and returned as read back."""
    out = fresh_dir(spark, "csv_upload_quarantine")
    lines = _raw(spark, root, "csv_lines")
    write_table(uploads.ratings_typed_scan(lines), os.path.join(out, "ratings"))
    write_table(uploads.movies_typed_scan(lines), os.path.join(out, "movies"))
    write_table(uploads.quarantine(lines), os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


def rating_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label, 'positive' at 4 stars or more (NaN included), else 'other'."""
    return stats.bucket_counts(_raw(spark, root, "ratings"))


def rating_buckets_udf(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label from the row-at-a-time Python labelling ('unknown' for null)."""
    return stats.bucket_counts(_raw(spark, root, "ratings"), use_udf=True)


def rating_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rating keys sent with different star values."""
    return audits.rating_key_conflicts(_raw(spark, root, "ratings"))


def late_rating_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows that arrived over 7 days after a newer rating, with the delay."""
    return audits.late_rating_audit(_raw(spark, root, "ratings"))


# ---------------------------------------------------------------- cleaning

def clean_movies(spark: SparkSession, root: str) -> DataFrame:
    """One valid catalog row per movie id."""
    return _clean(spark, root, "movies")


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings, one per user, movie and time, with UTC date and year."""
    return _clean(spark, root, "ratings")


def clean_tags(spark: SparkSession, root: str) -> DataFrame:
    """Distinct complete non-blank tags with normalised text, UTC time and year."""
    return _clean(spark, root, "tags")


def clean_links(spark: SparkSession, root: str) -> DataFrame:
    """One external-link row per movie id."""
    return _clean(spark, root, "links")


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts before and after cleaning, per table."""
    raw = {name: _raw(spark, root, name) for name in CORE_TABLES}
    return cleaning.cleaning_audit(raw, cleaning.clean_all(raw))


# ---------------------------------------------------------------- statistics

def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each clean rating value."""
    return stats.rating_histogram(_clean(spark, root, "ratings"))


def ratings_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly clean-rating volume, distinct users and movies, rounded mean."""
    return stats.ratings_per_year(_clean(spark, root, "ratings"))


def ratings_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly clean-rating volume, distinct users, rounded mean."""
    return stats.ratings_per_month(_clean(spark, root, "ratings"))


def user_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-user volume, distinct movies, mean rating and active period."""
    return stats.user_activity(_clean(spark, root, "ratings"))


def user_rating_bias(spark: SparkSession, root: str) -> DataFrame:
    """Per user: how far they rate above or below each movie's mean, on average."""
    return stats.user_rating_bias(_clean(spark, root, "ratings"))


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie votes, users, rounded mean, extremes and first/last dates."""
    return stats.movie_rating_stats(_clean(spark, root, "ratings"))


def genre_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-genre movies, votes and rounded mean over catalog movies."""
    return stats.genre_rating_stats(_clean(spark, root, "ratings"), _clean(spark, root, "movies"))


def release_decade_stats(spark: SparkSession, root: str) -> DataFrame:
    """Volume and rounded mean by release decade taken from the title."""
    return stats.release_decade_stats(_clean(spark, root, "ratings"), _clean(spark, root, "movies"))


def user_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Per user and genre: votes, distinct movies and mean rating."""
    raw = _raw(spark, root, "ratings")
    # All ratings of a user and movie in one task: neither dropping repeats nor counting the pairs moves them again.
    dealt = raw.repartition(tasks_for(raw.count()), "user_id", "movie_id")
    return stats.user_genre_affinity(cleaning.clean_ratings(dealt), _clean(spark, root, "movies"))


def genre_trends_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per rating year and genre: catalog movies rated, votes and rounded mean."""
    return stats.genre_trends_per_year(_clean(spark, root, "ratings"), _clean(spark, root, "movies"))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Catalog movies per unordered pair of genres carried together."""
    return stats.genre_cooccurrence(_clean(spark, root, "movies"))


def rerated_pairs(spark: SparkSession, root: str) -> DataFrame:
    """User and movie pairs rated at more than one time, first and latest rating."""
    return audits.rerated_pairs(_clean(spark, root, "ratings"))


def ratings_unknown_movies(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings of movie ids missing from the clean catalog, per movie."""
    return audits.ratings_unknown_movies(_clean(spark, root, "ratings"), _clean(spark, root, "movies"))


def links_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Catalog movies without links and links without a catalog movie."""
    return audits.links_coverage(_clean(spark, root, "movies"), _clean(spark, root, "links"))


def rater_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month in which users began to rate: how many still rate in each later month."""
    return retention.rater_retention(_clean(spark, root, "ratings"))


def rating_features_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each rating beside what was known of its user and movie at that moment."""
    return features.rating_features_as_of(_clean(spark, root, "ratings"))


# ---------------------------------------------------------------- rankings

def top_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies with at least 50 clean votes, best first."""
    return ranking.top_rated(_clean(spark, root, "ratings"))


def top_rated_with_titles(spark: SparkSession, root: str) -> DataFrame:
    """Top-rated catalog movies with title and genres."""
    top = ranking.top_rated(_clean(spark, root, "ratings"))
    return ranking.with_titles(top, _clean(spark, root, "movies"))


def top_movies_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """The best three titled top-rated movies of each genre."""
    return ranking.top_by_category(top_rated_with_titles(spark, root))


def top_rated_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty rows of the top-rated list with positions."""
    return ranking.top_rated_preview(ranking.top_rated(_clean(spark, root, "ratings")))


def top_rated_with_links(spark: SparkSession, root: str) -> DataFrame:
    """Top-rated catalog movies with their external database ids."""
    return ranking.with_links(top_rated_with_titles(spark, root), _clean(spark, root, "links"))


def most_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """The twenty movies with the most clean votes, with titles."""
    return ranking.most_rated(_clean(spark, root, "ratings"), _clean(spark, root, "movies"))


def top_movies_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The best three movies of each rating year (at least 50 votes that year)."""
    return ranking.top_per_year(_clean(spark, root, "ratings"), _clean(spark, root, "movies"))


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """The ten movies whose ratings agree best with each movie's own, among users who rated both."""
    return similarity.similar_movies(_clean(spark, root, "ratings"), _clean(spark, root, "movies"))


# ---------------------------------------------------------------- tags

def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Uses, users and movies per normalised tag."""
    return tags.tag_counts(_clean(spark, root, "tags"))


def top_tags_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """The three tags most users applied to each movie."""
    return tags.top_tags_per_movie(_clean(spark, root, "tags"))


def tag_variants(spark: SparkSession, root: str) -> DataFrame:
    """Normalised tags typed in more than one raw spelling."""
    return tags.tag_variants(_clean(spark, root, "tags"))


def tags_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly tagging volume, vocabulary and taggers."""
    return tags.tags_per_year(_clean(spark, root, "tags"))


def movie_tag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog movie: tag rows, distinct tags, taggers and title."""
    return tags.movie_tag_summary(_clean(spark, root, "tags"), _clean(spark, root, "movies"))


def tags_with_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: tagged pairs, pairs also rated, mean latest rating of those."""
    return tags.tags_with_ratings(_clean(spark, root, "tags"), _clean(spark, root, "ratings"))


# ---------------------------------------------------------------- approximate

def approx_distinct_raters_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct raters per movie (HLL sketches)."""
    return approx.approx_distinct_users(_clean(spark, root, "ratings"), "movie_id")


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct rating users per UTC day (HLL sketches)."""
    return approx.approx_distinct_users(_clean(spark, root, "ratings"), "rating_date")


def approx_frequent_tags(spark: SparkSession, root: str) -> DataFrame:
    """Normalised tags with at least 0.1% of all clean tag rows."""
    return approx.frequent_tags(_clean(spark, root, "tags"))


def approx_rating_quantiles_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and median of clean ratings per genre."""
    return approx.rating_quantiles_per_genre(_clean(spark, root, "ratings"), _clean(spark, root, "movies"))


# ---------------------------------------------------------------- recommender

def _split(spark: SparkSession, root: str) -> DataFrame:
    return recommender.hash_split(_clean(spark, root, "ratings"))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings with their side of the keyed-hash 80/20 split."""
    return _split(spark, root)


def train_test_random_split(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings with their side of a seeded random 80/20 split."""
    return recommender.random_split(_clean(spark, root, "ratings"))


def als_scored_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Test ratings whose user and movie both appear in training."""
    split = _split(spark, root)
    return recommender.scored_pairs(recommender.training_side(split), recommender.test_side(split))


def rmse_movie_mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out RMSE of the per-movie and global training means."""
    split = materialize(_split(spark, root), "baseline-split")
    train = recommender.training_side(split)
    return recommender.baseline_rmse(train, recommender.scored_pairs(train, recommender.test_side(split)))


def train_als_recommender(spark: SparkSession, root: str) -> DataFrame:
    """Fit ALS on the training side; side sizes and hold-out RMSE."""
    ev = flows.train_and_evaluate(_clean(spark, root, "ratings"))
    return spark.createDataFrame(
        [(ev.train_rows, ev.test_rows, ev.scored_rows, ev.rmse)],
        "train_rows bigint, test_rows bigint, scored_rows bigint, rmse double",
    )


def _model(spark: SparkSession, root: str):
    split = _split(spark, root)
    return recommender.fit_als(recommender.training_side(split))


def als_factor_model(spark: SparkSession, root: str) -> DataFrame:
    """Latent factors of every training user and movie."""
    return recommender.factor_table(_model(spark, root))


def recommend_top3(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-scoring movies for every training user."""
    return recommender.recommend(_model(spark, root), 3)


def recommendation_details(spark: SparkSession, root: str) -> DataFrame:
    """Readable recommendations with title, genres and rounded score."""
    recs = materialize(recommender.recommend(_model(spark, root), 3), "recommendations")
    return recommender.recommendation_details(recs, _clean(spark, root, "movies"))


def evaluate_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """How many movies that users went on to like the top-three lists hold, beside the most popular movies."""
    split = materialize(_split(spark, root), "evaluation-split")
    train = recommender.training_side(split)
    recs = recommender.recommend(recommender.fit_als(train, materialized=True), 3)
    return evaluation.evaluate_recommendations(recs, train, recommender.test_side(split))


def tune_recommender(spark: SparkSession, root: str) -> DataFrame:
    """Validation error of six recommender settings, and the best one's error on the test side."""
    return evaluation.tune_recommender(_split(spark, root))


def predict_cold_start_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Predicted ratings of the test pairs whose user or movie is new, as read back; their errors are stored beside."""
    out = fresh_dir(spark, "predict_cold_start_ratings")
    split = materialize(_split(spark, root), "cold-start-split")
    write_table(cold_start.predict_cold_start(split, _clean(spark, root, "movies")), os.path.join(out, "predictions"))
    predictions = spark.read.parquet(os.path.join(out, "predictions"))
    write_table(cold_start.cold_start_errors(predictions), os.path.join(out, "errors"))
    return predictions


# ---------------------------------------------------------------- flows

def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw tables into a fresh silver layer; the audit as read back."""
    return flows.bronze_to_silver(spark, root, os.path.join(fresh_dir(spark, "bronze_to_silver"), "silver"))


def bronze_to_silver_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV drops of all four tables parsed, cleaned and stored; every stored row as read back."""
    silver = os.path.join(fresh_dir(spark, "bronze_to_silver_csv"), "silver")
    flows.csv_drop_to_silver(_raw(spark, root, "bronze_csv"), silver)
    return flows.silver_rows(spark, silver)


def write_silver(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned tables as silver Parquet; (table, year, rows) read back."""
    silver = os.path.join(fresh_dir(spark, "write_silver"), "silver")
    flows.write_silver(cleaning.clean_all(flows.read_raw_tables(spark, root)), silver)
    return flows.silver_summary(spark, silver)


def _silver(spark: SparkSession, root: str, label: str, names: tuple[str, ...] = ("movies", "ratings")) -> str:
    out = fresh_dir(spark, label)
    flows.write_silver({name: _clean(spark, root, name) for name in names}, os.path.join(out, "silver"))
    return out


def silver_year_slice_counts(spark: SparkSession, root: str) -> DataFrame:
    """All stored ratings and those of 2018, reading only the 2018 partition."""
    out = _silver(spark, root, "silver_year_slice_counts", ("ratings",))
    return flows.silver_year_slice_counts(spark, os.path.join(out, "silver"), 2018)


def write_gold_reports(spark: SparkSession, root: str) -> DataFrame:
    """Publish the three rankings as single-file CSV reports; rows read back."""
    gold = os.path.join(fresh_dir(spark, "write_gold_reports"), "gold")
    with cached(ranking.top_rated(_clean(spark, root, "ratings"))) as top:
        counts = flows.write_gold_reports(spark, flows.gold_reports(top, _clean(spark, root, "movies")), gold).collect()
    return spark.createDataFrame(counts, "report string, row_count bigint")


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Second flow over a silver layer written from the raw tables."""
    out = _silver(spark, root, "silver_to_gold")
    return flows.silver_to_gold(spark, os.path.join(out, "silver"), os.path.join(out, "gold"))


def silver_to_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Third flow over a silver layer written from the raw tables."""
    out = _silver(spark, root, "silver_to_recommendations")
    run = flows.silver_to_recommendations(spark, os.path.join(out, "silver"), os.path.join(out, "recommendations"))
    return run.details


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every flow from raw tables to gold and recommendations; genre report read back."""
    return flows.full_refresh(spark, root, fresh_dir(spark, "full_refresh"))


def export_movie_documents(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per catalog movie with its genres, votes, tags and external ids, as read back."""
    path = os.path.join(fresh_dir(spark, "export_movie_documents"), "documents")
    found = documents.movie_documents(*(_clean(spark, root, name) for name in ("movies", "ratings", "tags", "links")))
    return documents.export_documents(spark, found, path)


# ---------------------------------------------------------------- merges of uploads

def movie_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply uploaded movie rows to a stored clean catalog; the merged catalog."""
    path = os.path.join(fresh_dir(spark, "movie_catalog_upsert"), "catalog")
    merge.init_catalog(_clean(spark, root, "movies"), path)
    return merge.upsert_catalog(spark, path, uploads.movies_typed_scan(_raw(spark, root, "csv_lines")))


def movie_catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each movie's title and genres, from the catalog and its uploads."""
    path = os.path.join(fresh_dir(spark, "movie_catalog_history"), "history")
    history.init_history(_clean(spark, root, "movies"), path)
    return history.record_uploads(spark, path, uploads.movies_typed_scan(_raw(spark, root, "csv_lines")))


def ratings_upsert_from_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Apply uploaded rating lines to stored silver ratings; the merged table."""
    silver = os.path.join(fresh_dir(spark, "ratings_upsert_from_uploads"), "ratings")
    write_table(cleaning.clean_ratings_by_year(_raw(spark, root, "ratings")), silver, ["rating_year"])
    return merge.upsert_ratings(spark, silver, uploads.ratings_typed_scan(_raw(spark, root, "csv_lines")))


def compact_silver(spark: SparkSession, root: str) -> DataFrame:
    """Merge the small files that streams and a catalog upsert leave; rows and files per partition afterwards."""
    out = fresh_dir(spark, "compact_silver")
    silver = os.path.join(out, "silver")
    for name, job in (("ratings", streaming.ratings_to_silver), ("tags", streaming.tags_to_silver)):
        per_batch = math.ceil(len(_raw(spark, root, name).inputFiles()) / COMPACTED_BATCHES)
        job(_stream(spark, root, name, per_batch), os.path.join(silver, name), os.path.join(out, "_progress", name))
    catalog = os.path.join(silver, "movies")
    merge.init_catalog(_clean(spark, root, "movies"), catalog)
    merge.upsert_catalog(spark, catalog, uploads.movies_typed_scan(_raw(spark, root, "csv_lines")))
    return compaction.compact_silver(spark, silver)


def load_daily_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Load all uploaded files into stored silver tables; what each upload day changed."""
    out = fresh_dir(spark, "load_daily_uploads")
    silver = os.path.join(out, "silver")
    ratings = cleaning.clean_ratings_by_year(_raw(spark, root, "ratings"))
    write_table(ratings, os.path.join(silver, "ratings"), ["rating_year"])
    merge.init_catalog(_clean(spark, root, "movies"), os.path.join(silver, "movies"))
    lines = _raw(spark, root, "csv_lines")
    return daily_load.load_uploads(spark, lines, silver, os.path.join(out, "gold"), os.path.join(out, "loads"))


def merge_duplicate_movies(spark: SparkSession, root: str) -> DataFrame:
    """Store the silver tables with one movie id per film; the votes this moved, per id of a film with several."""
    out = fresh_dir(spark, "merge_duplicate_movies")
    clean = {name: _clean(spark, root, name) for name in CORE_TABLES}
    return flows.merge_duplicates(clean, os.path.join(out, "silver"), os.path.join(out, "film_ids"))


# ---------------------------------------------------------------- streams

def _stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    # A pattern for the table's own path: it takes in a single file as well as a folder of part files.
    path = os.path.join(root, f"{name}.parque[t]")
    return streaming.read_stream(spark, path, RAW_TABLES[name], max_files_per_trigger=files_per_batch)


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table a stream maintains, in the given schema (partition columns cast to their
    declared types), or an empty one when no batch has written yet."""
    df = incremental.read_if_exists(spark, path)
    if df is None:
        return spark.createDataFrame([], schema)
    return typed(df, schema)


def stream_ratings_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw ratings into year-partitioned silver; the table once drained."""
    out = fresh_dir(spark, "stream_ratings_to_silver")
    silver = os.path.join(out, "ratings")
    streaming.ratings_to_silver(_stream(spark, root, "ratings"), silver, os.path.join(out, "_checkpoint"))
    return _stored(spark, silver, incremental.RATING_SCHEMA)


def stream_tags_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw tags into year-partitioned silver tags; the table once drained."""
    out = fresh_dir(spark, "stream_tags_to_silver")
    silver = os.path.join(out, "tags")
    streaming.tags_to_silver(_stream(spark, root, "tags"), silver, os.path.join(out, "_checkpoint"))
    return _stored(spark, silver, incremental.TAG_SCHEMA)


def stream_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Uses, users and movies per normalised tag, kept current from streamed tags."""
    out = fresh_dir(spark, "stream_tag_counts")
    streaming.tag_counts(_stream(spark, root, "tags"), out, os.path.join(out, "_checkpoint"))
    return incremental.tag_totals(spark, os.path.join(out, "counts"))


def stream_movie_vote_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie votes and rounded means kept current from streamed ratings."""
    out = fresh_dir(spark, "stream_movie_vote_stats")
    streaming.movie_vote_stats(_stream(spark, root, "ratings"), out, os.path.join(out, "_checkpoint"))
    return _stored(spark, os.path.join(out, "result"), incremental.VOTE_SCHEMA)


def stream_daily_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings and distinct users per UTC day from streamed ratings."""
    out = fresh_dir(spark, "stream_daily_rating_counts")
    streaming.daily_rating_counts(_stream(spark, root, "ratings"), out, os.path.join(out, "_checkpoint"))
    return _stored(spark, os.path.join(out, "result"), incremental.DAILY_SCHEMA)


def stream_top_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """The top-rated list kept current from streamed ratings."""
    out = fresh_dir(spark, "stream_top_rated_movies")
    streaming.top_rated(_stream(spark, root, "ratings"), out, os.path.join(out, "_checkpoint"))
    return _stored(spark, os.path.join(out, "result"), incremental.VOTE_SCHEMA).orderBy(*ranking.rank_order())


def stream_upload_ratings_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows parsed from streamed rating upload lines (bad lines quarantined)."""
    out = fresh_dir(spark, "stream_upload_ratings_parse")
    streaming.upload_ratings_parse(_stream(spark, root, "csv_lines"), out, os.path.join(out, "_checkpoint"))
    schema = uploads.ratings_typed_scan(_raw(spark, root, "csv_lines")).schema
    return _stored(spark, os.path.join(out, "parsed"), schema)
