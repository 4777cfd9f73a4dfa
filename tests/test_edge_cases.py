"""Hand-written rows for the cleaning, ranking and labelling rules."""

from __future__ import annotations

import datetime as dt

import pytest

from ratingflow.functions.expressions import lower_full
from ratingflow.operators import cleaning, ranking, stats
from ratingflow.sources.schemas import LINKS, MOVIES, RATINGS, TAGS
from ratingflow.sources.tables import SchemaMismatch, check_schema

NAN = float("nan")


def ratings_df(spark, data):
    return spark.createDataFrame(data, RATINGS)


def test_range_null_and_nan(spark):
    data = [(1, i, r, 100) for i, r in enumerate([0.49, 0.5, 3.3, 5.0, 5.01, None, NAN, 3.7])]
    got = sorted(r.rating for r in cleaning.clean_ratings(ratings_df(spark, data)).collect())
    assert got == [0.5, 3.3, 3.7, 5.0]


def test_invalid_repeat_never_displaces_valid_row(spark):
    data = [(1, 1, 9.0, 5), (1, 1, 4.5, 5), (1, 1, 4.0, 5), (1, 1, None, 5)]
    assert [r.rating for r in cleaning.clean_ratings(ratings_df(spark, data)).collect()] == [4.0]


def test_rerating_at_another_time_is_a_second_vote(spark):
    data = [(1, 1, 4.0, 5), (1, 1, 2.0, 9)]
    assert cleaning.clean_ratings(ratings_df(spark, data)).count() == 2


def test_utc_dates_whatever_the_session_zone(spark):
    data = [(1, 1, 4.0, 1514763000), (1, 2, 4.0, 1514764800), (1, 3, 4.0, -1), (1, 4, 4.0, -86400)]
    got = {r.movie_id: (r.rating_date, r.rating_year) for r in cleaning.clean_ratings(ratings_df(spark, data)).collect()}
    assert got == {
        1: (dt.date(2017, 12, 31), 2017),
        2: (dt.date(2018, 1, 1), 2018),
        3: (dt.date(1969, 12, 31), 1969),
        4: (dt.date(1969, 12, 31), 1969),
    }


def test_tags_rules(spark):
    data = [
        (1, 1, "Fun", 10), (1, 1, "Fun", 10), (1, 1, "fun", 10), (1, 1, "   ", 10), (1, 1, "\t", 10),
        (1, 1, None, 10), (None, 1, "x", 10), (1, 1, " Dark Comedy ", 10),
    ]
    got = cleaning.clean_tags(spark.createDataFrame(data, TAGS)).collect()
    assert sorted((r.tag, r.tag_clean) for r in got) == [("\t", "\t"), (" Dark Comedy ", "dark comedy"), ("Fun", "fun"), ("fun", "fun")]
    r = got[0]
    assert r.tag_time == dt.datetime(1970, 1, 1, 0, 0, 10) and r.tag_year == 1970


@pytest.mark.parametrize("text", ["İSTANBUL", "ΟΔΟΣ", "ΣΑΣ ΜΑΣ.", "ǅemal", "ΌΣΟΣ'Σ", "Œuvre ﬁn", "ÁΣ"])
def test_lower_matches_unicode_default_case_mapping(spark, text):
    got = spark.createDataFrame([(text,)], "s string").select(lower_full("s")).first()[0]
    assert got == text.lower()


def test_movies_pick_smallest_valid_row(spark):
    data = [(1, "b", "X"), (1, "a", None), (1, "a", "Z"), (1, "a", "Y"), (2, None, "X"), (3, "", "")]
    got = sorted(tuple(r) for r in cleaning.clean_movies(spark.createDataFrame(data, MOVIES)).collect())
    assert got == [(1, "a", "Y"), (3, "", "")]


def test_links_keep_null_ids_and_drop_null_movie(spark):
    data = [(1, None, 5), (1, 7, None), (1, 7, 3), (2, 9, None), (None, 1, 1)]
    got = sorted(tuple(r) for r in cleaning.clean_links(spark.createDataFrame(data, LINKS)).collect())
    assert got == [(1, 7, 3), (2, 9, None)]


def test_vote_threshold_and_half_up_rounding(spark):
    data = [(u, 1, 4.5 if u < 27 else 4.0, u) for u in range(60)]
    data += [(u, 2, 3.0, u) for u in range(49)]
    data += [(u, 3, 3.0, u) for u in range(50)]
    top = {r.movie_id: (r.vote_count, r.avg_rating) for r in ranking.top_rated(ratings_df(spark, data).transform(cleaning.clean_ratings)).collect()}
    assert top == {1: (60, 4.23), 3: (50, 3.0)}


def test_mean_4_225_rounds_up(spark):
    data = [(u, 1, r, u) for u, r in enumerate([4.5, 4.0, 4.5, 4.0, 4.5, 4.0, 4.5, 3.8])]
    got = ranking.top_rated(cleaning.clean_ratings(ratings_df(spark, data)), 1).first()
    assert got.avg_rating == 4.23


def test_ties_and_short_categories(spark):
    titled = spark.createDataFrame(
        [(4, "d", "A", 10, 4.0), (2, "b", "A", 10, 4.0), (3, "c", "A", 10, 4.0), (1, "a", "A|B", 10, 4.0),
         (5, "e", "a|", 10, 3.0), (6, "f", "", 10, 3.0), (7, "g", "B|B", 10, 2.0), (8, "h", None, 10, 5.0)],
        "movie_id long, title string, genres string, vote_count long, avg_rating double",
    )
    got = [tuple(r)[:3] for r in ranking.top_by_category(titled, 3).collect()]
    assert got == [
        ("", 1, 5), ("", 2, 6), ("A", 1, 1), ("A", 2, 2), ("A", 3, 3), ("B", 1, 1), ("B", 2, 7), ("B", 3, 7),
        ("a", 1, 5),
    ]


def test_unknown_movie_is_ranked_but_not_titled(spark):
    clean = cleaning.clean_ratings(ratings_df(spark, [(u, 42, 5.0, u) for u in range(3)]))
    top = ranking.top_rated(clean, 3)
    assert top.count() == 1
    movies = cleaning.clean_movies(spark.createDataFrame([(1, "x", "A")], MOVIES))
    assert ranking.with_titles(top, movies).count() == 0


def test_bucket_labels_differ_only_on_null_and_nan(spark):
    df = ratings_df(spark, [(1, 1, r, 1) for r in [3.5, 4.0, None, NAN]])
    native = {r.rating_bucket: r.row_count for r in stats.bucket_counts(df).collect()}
    udf = {r.rating_bucket: r.row_count for r in stats.bucket_counts(df, use_udf=True).collect()}
    assert native == {"other": 2, "positive": 2}
    assert udf == {"other": 2, "positive": 1, "unknown": 1}


def test_native_bucketing_stays_in_the_jvm(spark, capsys):
    df = ratings_df(spark, [(1, 1, 4.0, 1)])
    capsys.readouterr()
    stats.bucket_counts(df).explain()
    native = capsys.readouterr().out
    stats.bucket_counts(df, use_udf=True).explain()
    slow = capsys.readouterr().out
    assert "EvalPython" not in native and "ArrowEvalPython" in slow


def test_genre_rank_uses_partial_window_group_limit(spark, capsys):
    titled = spark.createDataFrame([(1, "a", "A|B", 10, 4.0)], "movie_id long, title string, genres string, vote_count long, avg_rating double")
    capsys.readouterr()
    ranking.top_by_category(titled).explain()
    assert "WindowGroupLimit" in capsys.readouterr().out


def test_declared_schema_mismatch_fails(spark):
    df = spark.createDataFrame([(1, "x", "y")], "movie_id int, title string, genres string")
    with pytest.raises(SchemaMismatch):
        check_schema(df, MOVIES, "movies")


def test_results_do_not_depend_on_partitioning(spark, odd):
    raw = spark.read.parquet(f"{odd}/ratings.parquet")
    a = ranking.top_rated(cleaning.clean_ratings(raw), 20).collect()
    b = ranking.top_rated(cleaning.clean_ratings(raw.repartition(13, "ts")), 20).collect()
    assert [tuple(x) for x in a] == [tuple(x) for x in b]


def test_cleaning_is_idempotent(spark, odd):
    once = cleaning.clean_ratings(spark.read.parquet(f"{odd}/ratings.parquet"))
    twice = cleaning.clean_ratings(once.select("user_id", "movie_id", "rating", "ts"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_typed_csv_file_scan(spark):
    import os

    from ratingflow.sources.storage import fresh_dir
    from ratingflow.sources.tables import read_csv

    # Made-up CSV file: quoted commas and quotes, a bad id, a short and a long row.
    folder = fresh_dir(spark, "test-read-csv")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "movies.csv"), "w", encoding="utf-8") as f:
        f.write('movieId,title,genres\n1,"say ""hi"", ok",Drama\nzz,Bad,Comedy\n3,Short\n4,Long,Action,extra\n0114709,Padded,War\n')
    got = sorted((tuple(r) for r in read_csv(spark, folder, MOVIES).collect()), key=repr)
    assert got == sorted(
        [(1, 'say "hi", ok', "Drama"), (None, "Bad", "Comedy"), (3, "Short", None), (4, "Long", "Action"), (114709, "Padded", "War")],
        key=repr,
    )


def test_dedupe_keeps_smallest_with_nulls_last(spark):
    df = spark.createDataFrame([(1, None, "b"), (1, 2, "z"), (1, 2, "a"), (2, None, "x"), (3, 5, "q"), (3, 5, "q")],
                               "k long, v long, s string")
    got = sorted(tuple(r) for r in cleaning.dedupe(df, ["k"], ["v"]).collect())
    assert got == [(1, 2, "a"), (2, None, "x"), (3, 5, "q")]
    assert cleaning.dedupe(df).count() == 5


def test_cached_scope_releases_the_table(spark):
    from ratingflow.sources.storage import cached

    df = spark.range(10)
    with cached(df) as t:
        assert t.is_cached
    assert not df.is_cached


def test_catalog_join_broadcasts_only_under_the_size_limit(spark, odd, capsys):
    from ratingflow import jobs

    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    try:
        small = jobs.top_rated_with_titles(spark, odd)
        capsys.readouterr()
        small.explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        expected = [tuple(r) for r in small.collect()]
        spark.conf.set(key, "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        big = jobs.top_rated_with_titles(spark, odd)
        capsys.readouterr()
        big.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert [tuple(r) for r in big.collect()] == expected
    finally:
        spark.conf.set(key, old)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_filters_and_columns_reach_the_scan(spark, odd, capsys):
    from ratingflow import jobs

    capsys.readouterr()
    jobs.rating_buckets(spark, odd).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<rating:double>" in plan
    jobs.clean_ratings(spark, odd).explain()
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)" in plan


@pytest.mark.parametrize("name", ["top_rated_movies", "top_rated_with_titles", "top_rated_with_links", "top_rated_preview"])
def test_rankings_come_in_ranking_order(spark, odd, name):
    from ratingflow import jobs

    got = [(-r.avg_rating, -r.vote_count, r.movie_id) for r in getattr(jobs, name)(spark, odd).collect()]
    assert got and got == sorted(got)


def test_genre_report_order(spark, odd):
    from ratingflow import jobs

    got = [(r.category, r.category_rank) for r in jobs.top_movies_by_genre(spark, odd).collect()]
    assert got == sorted(got)


def test_summarize_profiles_a_numeric_column(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,), (NAN,)], "x double")
    r = stats.summarize(df, "x").first()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (3, 2.0, 1.0, 3.0)
    assert r["stddev"] == pytest.approx(1.0)
