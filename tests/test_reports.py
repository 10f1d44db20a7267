"""Approximate reports against exact answers, and previews, on the dirty test tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from starmart import jobs
from starmart.plans.star import build_star
from starmart.sources.tables import read_sources
from starmart.functions import run_start


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    return build_star(read_sources(spark, odd_dir), run_start(spark)).declared()


def test_preview_has_five_rows_per_table_in_key_order(spark, odd_dir):
    rows = jobs.preview_rows_job(spark, odd_dir).collect()
    by_table = defaultdict(list)
    for r in rows:
        by_table[r.table_name].append(r)
    assert set(by_table) == {"dim_customers", "dim_products", "fact_sales"}
    for name, items in by_table.items():
        assert sorted(r.position for r in items) == [1, 2, 3, 4, 5]
    first_customer = min(by_table["dim_customers"], key=lambda r: r.position)
    assert '"customer_key":1,' in first_customer.row
