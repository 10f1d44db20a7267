"""Each job against an independent SQL statement of its result, on clean and dirty tables."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.sql import statements
from tests.sql_compare import assert_same_rows

# Jobs that write tables, stage files or run streams are checked elsewhere.
STAGED = {
    "sales_quarantine",
    "extract_sources",
    "reload_table",
    "load_star",
    "full_refresh",
    "refresh_after_failure",
    "stream_clean_sales",
    "stream_fact_sales",
    "stream_orphan_counts",
    "stream_daily_sales",
}
NAMES = sorted(n for n in statements() if n not in STAGED)


def job(name: str):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, name):
    assert_same_rows(job(name)(spark, odd_dir), statements()[name], odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    assert_same_rows(job(name)(spark, small_dir), statements()[name], small_dir)
