"""Predicted ratings for pairs that the recommender can't score, as their user or movie is new.

A movie's prediction starts from its genres' means and moves towards its own mean as its
ratings grow in number; a known user's habit of rating higher or lower is added.  All
sums are exact, so the same ratings always give the same predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.expressions import RATING_DECIMAL, decimal_rating, distinct_genres
from ratingflow.operators.cleaning import RATING_MAX, RATING_MIN
from ratingflow.operators.joins import join_spread
from ratingflow.operators.recommender import test_side, training_side
from ratingflow.sources.storage import materialize

# Ratings that an estimate from a wider group counts for.
GENRE_WEIGHT, MOVIE_WEIGHT, USER_WEIGHT = 50, 3, 5


def cold_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test ratings whose user or movie has no training rating, with ``is_new_user`` and ``is_new_movie``."""
    known = F.lit(True)
    users = train.select("user_id").distinct().withColumn("known_user", known)
    movies = train.select("movie_id").distinct().withColumn("known_movie", known)
    marked = join_spread(test.join(users, "user_id", "left"), movies, "movie_id", "left")
    return marked.select(
        "user_id",
        "movie_id",
        "ts",
        "rating",
        F.col("known_user").isNull().alias("is_new_user"),
        F.col("known_movie").isNull().alias("is_new_movie"),
    ).where("is_new_user or is_new_movie")


def _towards(prior: str | Column, total: str, count: str, weight: int) -> Column:
    """The mean of ``count`` values and of ``weight`` more at ``prior``."""
    prior = F.col(prior) if isinstance(prior, str) else prior
    total, count = (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in (total, count))
    return (total + prior * weight) / (count + weight)


def movie_estimates(train: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """(movie_id, estimate) of every movie that has training ratings or is in the catalog."""
    sums = [F.sum("total").alias("total"), F.sum("n").alias("n")]
    movies = materialize(
        train.groupBy("movie_id").agg(F.sum(decimal_rating("rating")).alias("total"), F.count(F.lit(1)).alias("n")),
        "movie-sums",
    )
    overall = movies.agg(*sums).select((F.col("total").cast("double") / F.col("n")).alias("mean")).scalar()
    genres = clean_movies.select("movie_id", F.explode(distinct_genres("genres")).alias("genre"))
    means = genres.join(movies, "movie_id").groupBy("genre").agg(*sums)
    means = means.select("genre", _towards(overall, "total", "n", GENRE_WEIGHT).cast(RATING_DECIMAL).alias("mean"))
    prior = genres.join(means, "genre", "left").groupBy("movie_id").agg(F.avg("mean").cast("double").alias("prior"))
    found = movies.join(prior, "movie_id", "full_outer").withColumn("prior", F.coalesce("prior", overall))
    return found.select("movie_id", _towards("prior", "total", "n", MOVIE_WEIGHT).alias("estimate"))


def predict_cold_start(split: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """The test ratings of ``split`` that the recommender leaves out, each with a ``prediction`` from 0.5 to 5.

    Only training ratings and the catalog are learned from.  Without any training rating, the
    middle of the scale is predicted.
    """
    train = training_side(split)
    cold = materialize(cold_pairs(train, test_side(split)), "cold-pairs")
    estimates = materialize(movie_estimates(train, clean_movies), "movie-estimates")
    # Only users with a new movie to predict need their habits known.
    users = cold.where("not is_new_user").select("user_id").distinct()
    rated = join_spread(train.join(users, "user_id", "left_semi"), estimates, "movie_id")
    above = F.sum((F.col("rating") - F.col("estimate")).cast(RATING_DECIMAL)).alias("above")
    habits = rated.groupBy("user_id").agg(above, F.count(F.lit(1)).alias("n"))
    habits = habits.select("user_id", _towards(F.lit(0.0), "above", "n", USER_WEIGHT).alias("habit"))
    overall = train.select(F.avg(decimal_rating("rating")).cast("double")).scalar()
    scored = join_spread(cold, estimates, "movie_id", "left").join(habits, "user_id", "left")
    start = F.coalesce("estimate", overall, F.lit((RATING_MIN + RATING_MAX) / 2))
    prediction = start + F.coalesce("habit", F.lit(0.0))
    return scored.select(
        *cold.columns, F.least(F.greatest(prediction, F.lit(RATING_MIN)), F.lit(RATING_MAX)).alias("prediction")
    )


def cold_start_errors(predictions: DataFrame) -> DataFrame:
    """(is_new_user, is_new_movie, scored_rows, rmse) of predictions, one row per kind of newcomer."""
    return predictions.groupBy("is_new_user", "is_new_movie").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
    )
