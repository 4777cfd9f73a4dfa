"""One id per film, predictions for newcomers, exact search for recommendations, erasure and the daily load."""

from __future__ import annotations

import os

import numpy as np
import pytest

from ratingflow.operators import cleaning, cold_start, duplicates, recommender
from ratingflow.plans import  flows
from ratingflow.sources.storage import fresh_dir
from tests.conftest import duck, rows

RATING = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIE = "movie_id bigint, title string, genres string"
LINK = "movie_id bigint, imdb_id bigint, tmdb_id bigint"
TAG = "user_id bigint, movie_id bigint, tag string, ts bigint"


def test_films_under_several_ids(spark):
    titles = {1: "Alpha (1999)", 2: "  ALPHA (1999) ", 3: "Beta", 4: "Beta", 5: "Gamma (2001)", 6: "Delta (2002)", 9: "Eps (1)"}
    movies = spark.createDataFrame([(i, t, "Drama") for i, t in titles.items()], MOVIE)
    # 2 and 5 share one id, 5 and 6 the other; 7 is not in the catalog, so it joins nothing.
    links = spark.createDataFrame([(2, 20, None), (5, 20, 50), (6, None, 50), (7, 90, None), (9, 90, None)], LINK)
    films = duplicates.film_ids(movies, links)
    assert rows(films.collect()) == [(1, 1, 4), (2, 1, 4), (5, 1, 4), (6, 1, 4)]
    ratings = cleaning.clean_ratings(spark.createDataFrame([(1, 1, 4.0, 5), (1, 6, 3.0, 5), (2, 5, 2.0, 5), (2, 3, 1.0, 5)], RATING))
    merged = duplicates.merge_ratings(ratings, films)
    assert rows(merged.select("user_id", "movie_id", "rating").collect()) == [(1, 1, 3.0), (2, 1, 2.0), (2, 3, 1.0)]
    assert rows(duplicates.vote_changes(films, ratings, merged).collect()) == [
        (1, 1, 4, 1, 2), (2, 1, 4, 0, 2), (5, 1, 4, 1, 2), (6, 1, 4, 1, 2)
    ]
    assert rows(duplicates.merge_links(links, films).where("movie_id = 1").collect()) == [(1, 20, 50)]
    assert {r.movie_id for r in duplicates.merge_movies(movies, films).collect()} == {1, 3, 4, 9}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_films_equal_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = fresh_dir(spark, "test-films")
    clean = cleaning.clean_all(flows.read_raw_tables(spark, root))
    got = flows.merge_duplicates(clean, os.path.join(out, "silver"), os.path.join(out, "ids"))
    assert rows(got.collect()) == rows(duck(root).execute(duplicates.MERGE_DUPLICATE_MOVIES_SQL).fetchall())


def test_newcomers_get_predictions(spark):
    train = [(u, m, 5.0 if m == 1 else 2.0, u) for u in range(1, 30) for m in (1, 2)]
    test = [(99, 1, 5.0, 1), (99, 8, 3.0, 1), (1, 8, 3.0, 1), (1, 1, 1.0, 99)]
    split = spark.createDataFrame(
        [(*r, "train") for r in train] + [(*r, "test") for r in test], f"{RATING}, side string"
    )
    movies = spark.createDataFrame([(1, "A", "Drama|War"), (2, "B", "Comedy"), (7, "C", "Comedy")], MOVIE)
    got = {(r.user_id, r.movie_id): r for r in cold_start.predict_cold_start(split, movies).collect()}
    assert {k: (r.is_new_user, r.is_new_movie) for k, r in got.items()} == {
        (99, 1): (True, False), (99, 8): (True, True), (1, 8): (False, True)
    }
    assert got[99, 1].prediction > 4.5 and got[99, 8].prediction == pytest.approx(3.5)
    nothing = cold_start.predict_cold_start(split.where("side = 'test'"), movies).collect()
    assert len(nothing) == 4 and {r.prediction for r in nothing} == {2.75}


@pytest.mark.parametrize("block", [3, 64])
def test_search_finds_the_best_movies(block):
    some = np.random.default_rng(1)
    users = some.random((40, 6), np.float32)
    movies = some.random((500, 6), np.float32) * some.random((500, 1), np.float32) ** 3
    movies = movies[np.argsort(-np.linalg.norm(movies, axis=1))]
    places, scores, products = recommender.best_movies(users, movies, 3, block)
    np.testing.assert_allclose(scores, -np.sort(-(users @ movies.T), axis=1)[:, :3], rtol=1e-5)
    np.testing.assert_allclose(scores, np.take_along_axis(users @ movies.T, places, 1), rtol=1e-5)
    assert products < users.shape[0] * movies.shape[0] / 2


def test_search_reads_no_movie_beyond_its_end():
    """Going through all movies for each batch of users took longer than finding the best."""
    movies = np.array([[4, 4], [3, 3], [2, 2], [np.nan, np.nan]], np.float32)
    places, scores, products = recommender.best_movies(np.ones((1, 2), np.float32), movies, 1, 1, np.array([5.7, 4.3, 2.9, 1.0]))
    assert (places.tolist(), scores.tolist(), products) == ([[0]], [[8.0]], 1)


def test_search_ends_at_once_for_users_without_factors():
    """All their scores are zero, so the first movies are as good as any; others are searched as before."""
    movies = np.linspace(9, 1, 400, dtype=np.float32).reshape(200, 2)
    users = np.array([[0, 0], [1, 1]], np.float32)
    places, scores, products = recommender.best_movies(users, movies, 3, block=10)
    assert products == 2 * 10
    assert places.tolist() == [[0, 1, 2]] * 2
    assert scores[0].tolist() == [0, 0, 0] and np.allclose(scores[1], (movies @ users[1])[:3])


def test_only_users_in_doubt_meet_all_movies(spark):
    ratings = spark.createDataFrame([(u, m, float(1 + (u * m) % 5), 1) for u in range(20) for m in range(15)], RATING)
    model = recommender.fit_als(ratings)
    want, got = (
        {r.user_id: [x.rating for x in r.recommendations] for r in recommender.recommend(model, 3, size).collect()}
        for size in (1 << 20, 8 * 44)
    )
    assert got.keys() == want.keys() == set(range(20))
    assert all(got[u] == pytest.approx(want[u], abs=1e-5) for u in want)


def test_both_searches_agree(spark):
    ratings = spark.createDataFrame([(u, m, float(1 + (u * m) % 5), 1) for u in range(20) for m in range(15)], RATING)
    model = recommender.fit_als(ratings)
    lists = [
        {r.user_id: [x.rating for x in r.recommendations] for r in recommender.recommend(model, 3, size).collect()}
        for size in (0, 1 << 20)
    ]
    assert lists[0].keys() == lists[1].keys() == set(range(20))
    for user, want in lists[0].items():
        assert lists[1][user] == pytest.approx(want, abs=1e-5)


def _upload(day: int, kind: str, *lines: str) -> list[tuple]:
    # Lines made up for the test.
    return [(f"drop/2020-01-0{day}/{kind}-1.csv", n, text) for n, text in enumerate(("header", *lines), 1)]
