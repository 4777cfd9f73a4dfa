"""Train/test splitting, the ALS recommender, its evaluation and recommendations.

The default split is a keyed hash of (seed, user, movie, ts), so each rating lands
on the same side on any cluster layout and after any task retry; the seeded random
split, which depends on that layout, is ``random_split``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.cleaning import CLEAN_RATINGS_SQL
from ratingflow.operators.joins import join_spread
from ratingflow.operators.ranking import enrich
from ratingflow.sources.storage import materialize

DEFAULT_SEED = 42
DEFAULT_TRAIN_PERCENT = 80
ROWS_PER_BLOCK = 5_000_000  # every block of movies may get its own copy of a user's factors
CHECKPOINT_EVERY = 2  # iterations of the fit; what earlier ones shuffled then leaves the disks
SENT_BYTES = 64 << 20  # of movie factors that may go to every task
SEARCH_BLOCK = 1024  # users, and movies, whose scores are computed at a time


@dataclass(frozen=True)
class AlsParams:
    """Explicit-feedback ALS settings.

    ``blocks`` is how many parts users, and movies, are dealt into: as many tasks share the fit.
    Without it, the number follows the ratings.
    """

    rank: int = 10
    max_iter: int = 5
    reg_param: float = 0.1
    nonnegative: bool = True
    seed: int = DEFAULT_SEED
    blocks: int | None = None


def split_side(seed: int = DEFAULT_SEED, train_percent: int = DEFAULT_TRAIN_PERCENT):
    """'train' or 'test' from the MD5 of 'seed|user_id|movie_id|ts'.

    The first 8 hex digits are read as an unsigned integer h; the row trains when
    h mod 100 < train_percent.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.col("user_id").cast("string"), F.col("movie_id").cast("string"),
                       F.col("ts").cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.when(F.pmod(h, F.lit(100)) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def hash_split(clean_ratings: DataFrame, seed: int = DEFAULT_SEED, train_percent: int = DEFAULT_TRAIN_PERCENT) -> DataFrame:
    """Clean ratings with a ``side`` column from the keyed hash split."""
    return clean_ratings.select("user_id", "movie_id", "ts", "rating", split_side(seed, train_percent).alias("side"))


def random_split(clean_ratings: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded random split (``randomSplit``) with a ``side`` column; sides are disjoint
    and together are the whole input."""
    base = clean_ratings.select("user_id", "movie_id", "ts", "rating")
    train, test = base.randomSplit(list(weights), seed=seed)
    return train.withColumn("side", F.lit("train")).unionByName(test.withColumn("side", F.lit("test")))


def training_side(split: DataFrame) -> DataFrame:
    return split.where(F.col("side") == "train").drop("side")


def test_side(split: DataFrame) -> DataFrame:
    return split.where(F.col("side") == "test").drop("side")


def scored_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test ratings whose user and movie both have training rows (no cold start)."""
    users = train.select("user_id").distinct()
    movies = train.select("movie_id").distinct()
    warm = join_spread(test.join(users, "user_id", "left_semi"), movies, "movie_id", "left_semi")
    return warm.select("user_id", "movie_id", "ts", "rating")


def _narrow(name: str) -> Column:
    # ALS takes 32-bit ids.  A larger one would wrap to another user's, so it stops the job.
    fits = F.col(name).isNull() | F.col(name).between(-(2**31), 2**31 - 1)
    error = F.raise_error(F.lit(f"{name} does not fit into 32 bits, which ALS needs"))
    return F.when(fits, F.col(name)).otherwise(error.cast("long")).cast("int").alias(name)


def _als_input(df: DataFrame) -> DataFrame:
    return df.select(_narrow("user_id"), _narrow("movie_id"), F.col("rating").cast("float").alias("rating"))


def als_blocks(rows: int) -> int:
    """Ten blocks, or one for every five million ratings if those are more."""
    return max(10, -(-rows // ROWS_PER_BLOCK))


def fit_als(train: DataFrame, params: AlsParams = AlsParams(), materialized: bool = False) -> ALSModel:
    """Fit explicit-feedback ALS on the training ratings (an action).

    ALS reads its input several times (once per side when it builds rating blocks),
    so unless the caller says the input is already ``materialized`` (stored, cheap to
    scan) it is first written to the shared work area and read back.
    """
    data = _als_input(train)
    if not materialized:
        data = materialize(data, "als-input")
    blocks = params.blocks or als_blocks(data.count())
    als = ALS(
        userCol="user_id",
        itemCol="movie_id",
        ratingCol="rating",
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        nonnegative=params.nonnegative,
        seed=params.seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        coldStartStrategy="drop",
        checkpointInterval=CHECKPOINT_EVERY,
    )
    return als.fit(data)


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Score (user, movie) pairs with ``prediction``; pairs with a user or movie unseen
    in training are dropped (the model's cold-start strategy), which keeps exactly the
    rows of ``scored_pairs``."""
    ids = pairs.withColumn("user_id", _narrow("user_id")).withColumn("movie_id", _narrow("movie_id"))
    return model.transform(ids)


def rmse(df: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: ``scored_rows`` and ``rmse`` = sqrt(mean((label - prediction)^2))."""
    return df.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"),
    )


def factor_table(model: ALSModel) -> DataFrame:
    """(entity, id, factors) for every training user ('user') and movie ('movie')."""
    users = model.userFactors.select(F.lit("user").alias("entity"), F.col("id").cast("bigint").alias("id"),
                                     F.col("features").alias("factors"))
    movies = model.itemFactors.select(F.lit("movie").alias("entity"), F.col("id").cast("bigint").alias("id"),
                                      F.col("features").alias("factors"))
    return users.unionByName(movies)


def recommend(model: ALSModel, k: int = 3, most_bytes: int = SENT_BYTES) -> DataFrame:
    """Top k movies per training user: (user_id, recommendations array<struct<movie_id, rating>>).

    Every task gets the movies with the longest factors, ``most_bytes`` of them at most, and searches them for
    its users.  Users whose best movies may be among the others meet those block by block.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    movies = model.itemFactors.withColumn("length", length)
    most = max(k, most_bytes // ((model.rank + 1) * 4))
    if movies.count() <= most:
        return _search_movies(model, movies, k).drop("sure")
    longest = movies.orderBy(F.desc("length")).limit(most)
    found = materialize(_search_movies(model, longest, k, partly=True), "found-movies")
    recs = model.recommendForUserSubset(found.where("not sure").select("user_id"), k)
    entries = F.transform(
        F.col("recommendations"),
        lambda r: F.struct(r["movie_id"].cast("bigint").alias("movie_id"), r["rating"].cast("float").alias("rating")),
    )
    rest = recs.select(F.col("user_id").cast("bigint").alias("user_id"), entries.alias("recommendations"))
    return found.where("sure").drop("sure").unionByName(rest)


def lengths_of(factors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(factors.astype(np.float64), axis=1)


def best_movies(
    users: np.ndarray, movies: np.ndarray, k: int, block: int = SEARCH_BLOCK, reach: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Places and scores of each user's k best movies, and the number of products this took.

    ``movies`` are ordered by length, the longest first; ``reach`` are their lengths, if known.  No
    score exceeds the product of both lengths, so a user's search ends once that can't beat the k-th
    best movie found.
    """
    k = min(k, len(movies))
    places, scores = np.zeros((len(users), k), np.int64), np.full((len(users), k), -np.inf, np.float32)
    lengths, reach = lengths_of(users), lengths_of(movies) if reach is None else reach
    searching, products = np.arange(len(users)), 0
    for start in range(0, len(movies), block):
        # The margin covers what single precision rounds off.  An equal score doesn't count: where all factors
        # of a user are zero, so is every score, and the first movies stay.
        searching = searching[lengths[searching] * reach[start] * (1 + 1e-5) > scores[searching, -1]]
        if not searching.size:
            break
        part = users[searching] @ movies[start : start + block].T
        products += part.size
        both = np.hstack([scores[searching], part])
        rows, known = np.arange(len(both)), places[searching]
        for i in range(k):  # the first of equal scores wins
            best = both.argmax(axis=1)
            scores[searching, i] = both[rows, best]
            places[searching, i] = np.where(best < k, known[rows, np.minimum(best, k - 1)], start + best - k)
            both[rows, best] = -np.inf
    return places, scores, products


def _search_movies(model: ALSModel, movies: DataFrame, k: int, partly: bool = False) -> DataFrame:
    """The k best of ``movies`` per user; if they are but the longest, ``sure`` tells whether no other can be better."""
    found = movies.select("id", "features").toArrow()  # its size is checked by the caller
    ids = found["id"].to_numpy().astype(np.int64)
    factors = found["features"].combine_chunks().flatten().to_numpy().astype(np.float32).reshape(len(ids), model.rank)
    order = np.lexsort((ids, -np.linalg.norm(factors, axis=1)))
    ids, factors = ids[order], factors[order]
    sent = movies.sparkSession.sparkContext.broadcast((ids, factors, lengths_of(factors)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, movies, reach = sent.value
        for batch in batches:
            for start in range(0, batch.num_rows, SEARCH_BLOCK):
                part = batch.slice(start, SEARCH_BLOCK)
                users = part["features"].flatten().to_numpy().reshape(part.num_rows, -1)
                places, scores, _ = best_movies(users, movies, k, reach=reach)
                sure = lengths_of(users) * reach[-1] * (1 + 1e-5) <= scores[:, -1] if partly else np.ones(len(users), bool)
                entries = pa.StructArray.from_arrays([ids[places.ravel()], scores.ravel()], ["movie_id", "rating"])
                ends = pa.array(np.arange(len(users) + 1) * places.shape[1], pa.int32())
                lists = pa.ListArray.from_arrays(ends, entries)
                yield pa.RecordBatch.from_arrays([part["id"].cast(pa.int64()), lists, pa.array(sure)], names)

    names = ["user_id", "recommendations", "sure"]
    return model.userFactors.select("id", "features").mapInArrow(
        search, "user_id bigint, recommendations array<struct<movie_id: bigint, rating: float>>, sure boolean"
    )


def readable_recommendations(recs: DataFrame, clean_movies: DataFrame, max_user_id: int | None = None) -> DataFrame:
    """One row per (user, recommended movie) with title, genres and the score rounded
    to 2 places, in no order; movies outside the catalog keep null attributes."""
    if max_user_id is not None:
        recs = recs.where(F.col("user_id") <= max_user_id)
    rows = recs.select("user_id", F.explode("recommendations").alias("rec")).select(
        "user_id",
        F.col("rec.movie_id").alias("movie_id"),
        F.round(F.col("rec.rating"), 2).cast("float").alias("score"),
    )
    titled = enrich(rows, clean_movies.select("movie_id", "title", "genres"), "movie_id", "left")
    return titled.select("user_id", "movie_id", "title", "genres", "score")


def recommendation_details(recs: DataFrame, clean_movies: DataFrame, max_user_id: int | None = None) -> DataFrame:
    """``readable_recommendations`` by user, the highest score first.

    Sorting reads its input twice, so ``recs`` should be stored.
    """
    return readable_recommendations(recs, clean_movies, max_user_id).orderBy(*details_order())


def details_order() -> list[Column]:
    """Order of readable recommendations: by user, the highest score first, then by movie."""
    return [F.col("user_id"), F.col("score").desc(), F.col("movie_id")]


def baseline_rmse(train: DataFrame, scored: DataFrame) -> DataFrame:
    """Hold-out RMSE of the per-movie training mean and of the global training mean.

    One row: scored_count, rmse_movie_mean, rmse_global_mean (null with no pairs).
    The global mean is one scalar; the per-movie means join on movie id.
    """
    global_mean = train.select(F.avg("rating")).scalar()
    movie_mean = train.groupBy("movie_id").agg(F.avg("rating").alias("m"))
    j = join_spread(scored, movie_mean, "movie_id")
    return j.agg(
        F.count(F.lit(1)).alias("scored_count"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("m"), 2))).alias("rmse_movie_mean"),
        F.sqrt(F.avg(F.pow(F.col("rating") - global_mean, 2))).alias("rmse_global_mean"),
    )


TRAIN_TEST_SPLIT_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL})
SELECT user_id, movie_id, ts, rating,
       CASE WHEN ('0x' || substr(md5(concat_ws('|', 42, user_id, movie_id, ts)), 1, 8))::BIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS side
FROM clean
"""

ALS_SCORED_PAIRS_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL}),
split AS (
  SELECT *, ('0x' || substr(md5(concat_ws('|', 42, user_id, movie_id, ts)), 1, 8))::BIGINT % 100 < 80 AS train
  FROM clean)
SELECT user_id, movie_id, ts, rating FROM split t
WHERE NOT train
  AND user_id IN (SELECT user_id FROM split WHERE train)
  AND movie_id IN (SELECT movie_id FROM split WHERE train)
"""

RMSE_MOVIE_MEAN_BASELINE_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL}),
split AS (
  SELECT *, ('0x' || substr(md5(concat_ws('|', 42, user_id, movie_id, ts)), 1, 8))::BIGINT % 100 < 80 AS train
  FROM clean),
scored AS (
  SELECT * FROM split WHERE NOT train
    AND user_id IN (SELECT user_id FROM split WHERE train)
    AND movie_id IN (SELECT movie_id FROM split WHERE train)),
mm AS (SELECT movie_id, avg(rating) AS m FROM split WHERE train GROUP BY movie_id)
SELECT count(*) AS scored_count,
       sqrt(avg((s.rating - mm.m) ^ 2)) AS rmse_movie_mean,
       sqrt(avg((s.rating - (SELECT avg(rating) FROM split WHERE train)) ^ 2)) AS rmse_global_mean
FROM scored s JOIN mm USING (movie_id)
"""
