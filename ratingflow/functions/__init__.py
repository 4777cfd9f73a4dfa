"""Column expressions shared across operators."""

from ratingflow.functions.expressions import (
    decimal_rating,
    distinct_genres,
    genre_tokens,
    lower_full,
    rating_bucket,
    rating_bucket_udf,
    release_year,
    rounded_mean,
    utc_date,
    utc_timestamp_ntz,
)

__all__ = [
    "decimal_rating",
    "distinct_genres",
    "genre_tokens",
    "lower_full",
    "rating_bucket",
    "rating_bucket_udf",
    "release_year",
    "rounded_mean",
    "utc_date",
    "utc_timestamp_ntz",
]
