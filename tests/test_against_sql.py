"""Each query with check SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from ratingflow import jobs
from ratingflow.operators import cleaning, recommender
from ratingflow.plans import flows
from tests.conftest import duck, rows

FLOW_CASES = {
    "bronze_to_silver": (jobs.bronze_to_silver, cleaning.CLEANING_AUDIT_SQL),
    "silver_year_slice_counts": (jobs.silver_year_slice_counts, flows.SILVER_YEAR_SLICE_COUNTS_SQL),
    "write_silver": (jobs.write_silver, flows.WRITE_SILVER_SQL),
    "write_gold_reports": (jobs.write_gold_reports, flows.GOLD_REPORT_COUNTS_SQL),
    "silver_to_gold": (jobs.silver_to_gold, flows.GOLD_REPORT_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(FLOW_CASES))
def test_flow_read_back_matches_sql(spark, odd, name):
    fn, sql = FLOW_CASES[name]
    assert rows(fn(spark, odd).collect()) == rows(duck(odd).execute(sql).fetchall())
