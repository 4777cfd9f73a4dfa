"""Films that the catalog holds under several ids, brought together under one.

Two movies are one film if they share an external id, or a title that ends in its year.
Matches lead on: if A matches B and B matches C, all three are one film, which is known by
its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.expressions import lower_full, utc_date
from ratingflow.operators.cleaning import CLEAN_LINKS_SQL, CLEAN_MOVIES_SQL, CLEAN_RATINGS_SQL
from ratingflow.operators.joins import join_spread
from ratingflow.sources.storage import materialize


def shared_marks(clean_movies: DataFrame, clean_links: DataFrame) -> DataFrame:
    """(mark, movie_id): what identifies a film, of catalog movies that share it with another one."""
    title = lower_full(F.trim("title"))
    titles = clean_movies.select(F.concat(F.lit("title "), title).alias("mark"), "movie_id").where(
        title.rlike(r"\([0-9]{4}\)\z")
    )
    links = clean_links.join(clean_movies, "movie_id", "left_semi")
    ids = [
        links.where(F.col(c).isNotNull()).select(F.concat(F.lit(f"{c} "), F.col(c)).alias("mark"), "movie_id")
        for c in ("imdb_id", "tmdb_id")
    ]
    marks = titles.unionByName(ids[0]).unionByName(ids[1])
    shared = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")
    return marks.join(shared, "mark")


def film_ids(clean_movies: DataFrame, clean_links: DataFrame) -> DataFrame:
    """(movie_id, canonical_id, id_count) of every catalog movie whose film has several ids.

    Each round, a movie takes the smallest id known to any movie that it shares a mark with, and
    then what that id's own movie knows, so chains halve.  Rounds are stored: none repeats another's work.
    """
    marks = materialize(shared_marks(clean_movies, clean_links), "film-marks")
    known = marks.select("movie_id", F.col("movie_id").alias("canonical_id")).distinct()
    before = None
    while True:
        by_mark = marks.join(known, "movie_id").groupBy("mark").agg(F.min("canonical_id").alias("canonical_id"))
        near = marks.join(by_mark, "mark").groupBy("movie_id").agg(F.min("canonical_id").alias("near"))
        near = materialize(near, "film-ids")
        known = near.join(near.toDF("near", "canonical_id"), "near").select("movie_id", "canonical_id")
        known = materialize(known, "film-ids")
        # Ids only ever fall, so an unchanged sum means that none did.
        total = known.agg(F.sum(F.col("canonical_id").cast("decimal(38,0)"))).first()[0]
        if total == before:
            break
        before = total
    sizes = known.groupBy("canonical_id").agg(F.count(F.lit(1)).alias("id_count"))
    return known.join(sizes, "canonical_id").select("movie_id", "canonical_id", "id_count")


def _renamed(df: DataFrame, films: DataFrame) -> DataFrame:
    """``df`` with each film's canonical id as ``movie_id``."""
    found = join_spread(df, films.select("movie_id", "canonical_id"), "movie_id", "left")
    movie = F.coalesce("canonical_id", "movie_id").alias("movie_id")
    return found.select(*(movie if c == "movie_id" else F.col(c) for c in df.columns))


def merge_ratings(clean_ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Clean ratings under canonical ids; the smallest rating stays where that makes a user, movie and time repeat.

    Only ratings of films with several ids can repeat, so the others are not grouped again.  Date and
    year follow from the time and are not moved along.
    """
    bare, ids = clean_ratings.select("user_id", "movie_id", "ts", "rating"), films.select("movie_id", "canonical_id")
    found = materialize(join_spread(bare, ids, "movie_id", "left"), "film-ratings")
    of_films = found.where("canonical_id is not null").withColumn("movie_id", F.col("canonical_id"))
    merged = of_films.groupBy("user_id", "movie_id", "ts").agg(F.min("rating").alias("rating"))
    every = found.where("canonical_id is null").select(*bare.columns).unionByName(merged)
    dated = every.withColumn("rating_date", utc_date("ts")).withColumn("rating_year", F.year("rating_date"))
    return dated.select(*clean_ratings.columns)


def merge_tags(clean_tags: DataFrame, films: DataFrame) -> DataFrame:
    """Clean tags under canonical ids, without the repeats that this makes."""
    return _renamed(clean_tags, films).distinct()


def merge_movies(clean_movies: DataFrame, films: DataFrame) -> DataFrame:
    """The catalog with one row per film: that of its canonical id."""
    return clean_movies.join(films.where("movie_id <> canonical_id"), "movie_id", "left_anti")


def merge_links(clean_links: DataFrame, films: DataFrame) -> DataFrame:
    """One row of external ids per film: of each id, the one that its smallest movie id with such an id has."""
    own = clean_links.join(films, "movie_id", "left").withColumn("film", F.coalesce("canonical_id", "movie_id"))
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("movie_id"))).alias(c) for c in ("imdb_id", "tmdb_id")]
    return own.groupBy(F.col("film").alias("movie_id")).agg(*first)


def vote_changes(films: DataFrame, clean_ratings: DataFrame, merged_ratings: DataFrame) -> DataFrame:
    """Per movie of a film with several ids: its own votes, and the film's after the merge."""
    own = clean_ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("own"))
    film = merged_ratings.groupBy(F.col("movie_id").alias("canonical_id")).agg(F.count(F.lit(1)).alias("film"))
    return films.join(own, "movie_id", "left").join(film, "canonical_id", "left").select(
        "movie_id",
        "canonical_id",
        "id_count",
        F.coalesce("own", F.lit(0)).cast("bigint").alias("own_votes"),
        F.coalesce("film", F.lit(0)).cast("bigint").alias("film_votes"),
    )


MERGE_DUPLICATE_MOVIES_SQL = f"""
WITH RECURSIVE movie AS ({CLEAN_MOVIES_SQL}),
link AS (SELECT * FROM ({CLEAN_LINKS_SQL}) WHERE movie_id IN (SELECT movie_id FROM movie)),
mark AS (
  SELECT 'imdb ' || imdb_id AS mark, movie_id FROM link WHERE imdb_id IS NOT NULL
  UNION ALL SELECT 'tmdb ' || tmdb_id, movie_id FROM link WHERE tmdb_id IS NOT NULL
  UNION ALL SELECT 'title ' || lower(trim(title, ' ')), movie_id FROM movie
  WHERE regexp_matches(trim(title, ' '), '\\([0-9]{{4}}\\)$')),
pair AS (SELECT DISTINCT a.movie_id AS a, b.movie_id AS b FROM mark a JOIN mark b USING (mark)),
reach AS (SELECT a, b FROM pair UNION SELECT r.a, p.b FROM reach r JOIN pair p ON r.b = p.a),
film AS (SELECT a AS movie_id, min(b) AS canonical_id, count(*) AS id_count FROM reach GROUP BY a HAVING count(*) > 1),
vote AS ({CLEAN_RATINGS_SQL}),
merged AS (
  SELECT DISTINCT v.user_id, f.canonical_id, v.ts FROM vote v JOIN film f USING (movie_id))
SELECT movie_id, canonical_id, id_count,
       (SELECT count(*) FROM vote v WHERE v.movie_id = film.movie_id) AS own_votes,
       (SELECT count(*) FROM merged m WHERE m.canonical_id = film.canonical_id) AS film_votes
FROM film
"""
