"""Reports on customers and products over time, on rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators.ranks import rows_below
from starmart.plans.changes import table_changes
from starmart.plans.cleaning import clean_products, clean_sales
from starmart.plans.customer_reports import customer_retention, customer_rfm_scores
from starmart.plans.product_reports import (
    demand_forecast,
    product_margin_by_year,
    products_bought_together,
    sales_by_product_line_quarter,
)
from starmart.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, columns
from tests.builders import products, sales


def rows_of(spark, ddl: str, *rows: dict):
    """A table of ``ddl`` with the named values, NULL elsewhere."""
    return spark.createDataFrame([tuple(row.get(c) for c in columns(ddl)) for row in rows], ddl)


def fact(spark, *rows: tuple):
    """Lines of (order number, product key, customer key, order date, sales, quantity)."""
    names = ("order_number", "product_key", "customer_key", "order_date", "sales", "quantity")
    made = [dict(zip(names, (*row, *[None] * 6)[:6])) for row in rows]
    for row in made:
        row["order_date"] = row["order_date"] and dt.date.fromisoformat(row["order_date"])
        row["sales"] = None if row["sales"] is None else Decimal(row["sales"])
    return rows_of(spark, FACT_SALES, *made)


def dim_products(spark, *numbers: str, **more):
    return rows_of(
        spark, DIM_PRODUCTS, *({"product_key": n, "product_number": number, **more} for n, number in enumerate(numbers, 1))
    )


def test_margin_uses_the_cost_in_force_on_the_order_date(spark):
    versions = clean_products(
        products(
            spark,
            {"prd_id": 1, "prd_cost": 10, "prd_start_dt": "2020-01-01"},
            {"prd_id": 2, "prd_cost": 20, "prd_start_dt": "2020-07-01"},
            {"prd_id": 3, "prd_cost": 99, "prd_start_dt": None},
        )
    )
    line = {"sls_prd_key": "KT-4410", "sls_sales": 60, "sls_quantity": 2, "sls_price": 30}
    lines = clean_sales(
        sales(
            spark,
            line | {"sls_order_dt": 20200630},  # cost 10
            line | {"sls_order_dt": 20200701},  # followed by an undated version: open, cost 20
            line | {"sls_order_dt": 20191231},  # before the first version
            line | {"sls_order_dt": 20200630, "sls_quantity": None},
            line | {"sls_order_dt": 20200630, "sls_prd_key": None},
        )
    )
    found = {(r.product_number, r.order_year): tuple(r)[2:] for r in product_margin_by_year(lines, versions).collect()}
    assert found == {
        ("KT-4410", 2020): (3, 1, Decimal(120), Decimal(60), Decimal(60)),
        ("KT-4410", 2019): (1, 1, None, None, None),
        (None, 2020): (1, 1, None, None, None),
    }


@pytest.mark.parametrize("order_block", [1, 2, 1000])
def test_products_of_the_same_order(spark, order_block):
    lines = fact(spark, ("1", 1), ("1", 2), ("1", 2), ("1", 4), ("2", 1), ("2", 3), ("3", 1), ("4", None), (None, 1), (None, 2))
    # Products 3 and 4 are two rows of one product number, which sorts before the others.
    found = products_bought_together(lines, dim_products(spark, "b", "c", "B", "B"), order_block)
    assert {tuple(r) for r in found.collect()} == {("B", "b", 2, 2, 3, 1.0), ("B", "c", 1, 2, 1, 1.5), ("b", "c", 1, 3, 1, 1.0)}


def test_scores_count_customers_that_do_worse(spark):
    summary = spark.createDataFrame(
        [(n, min(n, 3), dt.date(2024, 1, n), Decimal(7)) for n in range(1, 11)]
        + [(11, 1, None, Decimal(7)), (12, 1, dt.date(2024, 2, 1), None)],
        "customer_key int, orders long, last_order_date date, total_sales decimal(22,2)",
    )
    found = {r.customer_key: tuple(r)[1:] for r in customer_rfm_scores(summary).collect()}
    assert found[1] == (9, 1, Decimal(7), 1, 1, 1)
    assert found[3] == (7, 3, Decimal(7), 2, 2, 1)
    assert found[10] == (0, 3, Decimal(7), 5, 2, 1)
    assert [found[n][3] for n in range(1, 11)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5] and len(found) == 10
    assert customer_rfm_scores(summary.limit(0)).count() == 0


def test_rows_below_with_shared_values(spark):
    values = [(n, n * 7 % 13, n % 2) for n in range(60)]
    df = spark.createDataFrame(values, "id int, a int, b int").repartition(5)
    found = {r.id: (r.a, r.b) for r in rows_below(df, "id", {"a": F.col("a"), "b": F.col("b")}).collect()}
    assert found == {n: (sum(x < a for _, x, _ in values), sum(x < b for *_, x in values)) for n, a, b in values}


def test_cohorts_by_first_order_month(spark):
    customers = rows_of(
        spark, DIM_CUSTOMERS, *({"customer_key": k, "customer_id": c} for k, c in ((1, 10), (2, 10), (3, 20), (4, 30)))
    )
    lines = fact(
        spark, ("1", 1, 1, "2023-12-31"), ("2", 1, 2, "2024-02-01"), ("2", 1, 2, "2024-02-09"), ("3", 1, 3, "2023-12-01"),
        ("4", 1, 4, "2024-01-05"), ("5", 1, None, "2024-01-05"), ("6", 1, 4, None),
    )
    found = {tuple(r) for r in customer_retention(lines, customers).collect()}
    december, january = dt.date(2023, 12, 1), dt.date(2024, 1, 1)
    assert found == {(december, 0, 2, 1.0), (december, 2, 1, 0.5), (january, 0, 1, 1.0)}


def test_quarters_of_product_lines(spark):
    lines = fact(spark, ("1", 1, 1, "2024-03-31", 5, 1), ("1", 1, 1, "2024-01-01", 6, None), ("2", None, 1, None, None, 2))
    found = {tuple(r) for r in sales_by_product_line_quarter(lines, dim_products(spark, "a", product_line="n/a")).collect()}
    assert found == {("n/a", dt.date(2024, 1, 1), 2, 1, Decimal(11)), (None, None, 1, 2, None)}


def test_forecast_of_steady_rising_and_returned_products(spark):
    cutoff, names = dt.date(2024, 10, 1), ("steady", "risen", "returned")
    lines = []
    for age in range(1, 25):
        month = 202410 - age if age < 10 else 202412 + 10 - age - 100 if age < 22 else 202212 + 22 - age
        for name, quantity in zip(names, (4, 12 if age <= 12 else 0, -3)):
            lines.append({"sls_prd_key": name, "sls_order_dt": month * 100 + 5, "sls_quantity": quantity})
    lines += [{"sls_prd_key": n, "sls_order_dt": 20241001, "sls_quantity": 999} for n in (*names, "new")]
    versions = products(spark, *({"prd_id": n, "prd_key": f"KI-TC-{name}"} for n, name in enumerate((*names, "new"))))
    found = demand_forecast(clean_sales(sales(spark, *lines)), clean_products(versions), cutoff).collect()
    assert {r.month for r in found} == {dt.date(2024, 10, 1), dt.date(2024, 11, 1), dt.date(2024, 12, 1)} and len(found) == 9
    forecast = {r.product_number: r.forecast for r in found}
    assert forecast["steady"] == pytest.approx(4) and forecast["returned"] == 0 and 6 < forecast["risen"] <= 12


def test_changes_compare_all_rows_of_a_key(spark):
    schema = "k int, a string, b int"
    held = spark.createDataFrame([(1, "x", 1), (1, "x", 1), (2, None, 2), (3, "x", 3), (4, "x", 4), (4, "y", 5), (6, "x", 6)], schema)
    new = spark.createDataFrame([(1, "x", 1), (2, None, 2), (4, "x", 5), (4, "y", 4), (5, "x", 5), (6, None, 6), (6, "x", 6)], schema)
    found = {r.business_key: (r.change, r.changed_columns) for r in table_changes(held, new, F.col("k"), ["a", "b"]).collect()}
    assert found == {
        "1": ("changed", ["a", "b"]),
        "3": ("removed", None),
        "4": ("changed", []),
        "5": ("added", None),
        "6": ("changed", ["a", "b"]),
    }
