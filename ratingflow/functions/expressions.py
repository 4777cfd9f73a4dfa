"""Column expressions used by the operators.

All of them are built-in Spark expressions (JVM side, whole-stage codegen) except
``rating_bucket_udf``, which is the deliberately row-at-a-time Python variant of
``rating_bucket``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SECONDS_PER_DAY = 86400

# Ratings are summed as decimals so that means are exact before rounding;
# nine decimal places hold every value a rating is written with.
RATING_DECIMAL = "decimal(18,9)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date (UTC) of epoch seconds, independent of the session time zone.

    Exact integer arithmetic: floor(ts / 86400) days after 1970-01-01.
    """
    t = _col(ts)
    days = ((t - F.pmod(t, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_timestamp_ntz(ts: str | Column) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz`` (no zone attached)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _col(ts), epoch)


def decimal_rating(rating: str | Column) -> Column:
    """A rating as an exact decimal (3.7 stays 3.7, not its binary approximation)."""
    return _col(rating).cast(RATING_DECIMAL)


def rounded_mean(decimal_sum: str, count: str) -> Column:
    """Mean ``decimal_sum / count`` rounded half up to 2 places, free of binary error.

    Both arguments are column names: the exact decimal sum of the values and their
    count.  round_half_up(s / n, 2) = floor((200 s + n) / (2 n)) / 100 for s >= 0, and
    ``div`` on decimals is an exact integral division.  Null when count is 0.
    """
    s, n = f"`{decimal_sum}`", f"`{count}`"
    return F.expr(f"CASE WHEN {n} > 0 THEN CAST((({s} * 200 + {n}) div ({n} * 2)) AS DOUBLE) / 100 END")


def lower_full(text: str | Column) -> Column:
    """Lower case by the Unicode default full case mapping, without locale.

    This includes the word-final capital sigma, which becomes 'ς'.
    """
    return F.lower(_col(text))


def genre_tokens(genres: str | Column) -> Column:
    """Split a pipe-delimited genre string into its raw tokens.

    No trimming, case change or de-duplication: 'a|' gives ['a', ''], '' gives [''],
    and a null string gives null (no tokens).
    """
    return F.split(_col(genres), r"\|", -1)


def distinct_genres(genres: str | Column) -> Column:
    """The distinct raw tokens of a genre string (case-sensitive, untrimmed)."""
    return F.array_distinct(genre_tokens(genres))


def release_year(title: str | Column) -> Column:
    """Four-digit year of a final ``(YYYY)`` in a title after removing outer spaces."""
    y = F.regexp_extract(F.trim(_col(title)), r"\((\d{4})\)$", 1)
    return F.when(y != "", y.cast("int"))


def rating_bucket(rating: str | Column, threshold: float = 4.0) -> Column:
    """'positive' when rating >= threshold, else 'other' (built-in, stays in the JVM).

    Spark orders NaN above every number, so NaN is 'positive'; null is 'other'.
    """
    r = _col(rating)
    return F.when(r >= F.lit(threshold), F.lit("positive")).otherwise(F.lit("other"))


def rating_bucket_udf(threshold: float = 4.0):
    """Row-at-a-time Python labelling: 'unknown' for null, 'positive' at threshold or
    more, 'other' otherwise (NaN is not >= any number in Python, so it is 'other').

    Kept as the slow path to compare against ``rating_bucket``: the function still
    runs once per row in a Python worker, but rows travel in Arrow batches.  It is
    self-contained, so executors need nothing but the function itself.
    """
    t = float(threshold)

    def label(rating):
        if rating is None:
            return "unknown"
        if rating >= t:
            return "positive"
        return "other"

    return F.udf(label, StringType(), useArrow=True)
