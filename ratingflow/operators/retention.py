"""How long users keep rating after their first month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.cleaning import CLEAN_RATINGS_SQL


def rater_retention(clean_ratings: DataFrame) -> DataFrame:
    """Per cohort and later month: (cohort_month, months_since, cohort_size, active_users, retention).

    A user's cohort is the UTC month of their earliest rating.  Ratings shrink to distinct
    user-months before they meet the cohorts, so a busy user is at most one row a month.
    """
    months = clean_ratings.select("user_id", F.trunc("rating_date", "month").alias("month")).distinct()
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (
        months.join(cohorts, "user_id")
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # In month 0 all of a cohort's users are active.
    sizes = active.where("months_since = 0").select("cohort_month", F.col("active_users").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention")
    )


RATER_RETENTION_SQL = f"""
WITH month AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rating_date) AS DATE) AS month FROM ({CLEAN_RATINGS_SQL})),
cohort AS (SELECT user_id, min(month) AS cohort_month FROM month GROUP BY user_id),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM month JOIN cohort USING (user_id) JOIN size USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""
