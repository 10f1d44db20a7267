"""Results stay whole when one key carries a third of all rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.operators import with_end_date
from starmart.operators.lookup import spread_lookup
from starmart.operators.skew import hot_keys
from starmart.plans.cleaning import latest_customers
from starmart.plans.quality import orphan_counts
from starmart.plans.star import customer_rows, resolve_keys
from tests.builders import customers, products, sales, table

AS_OF = dt.datetime(2026, 1, 1)


def test_hot_customer_id_keeps_one_latest_record(spark):
    # Made-up versions: one customer id with a third of all records.
    versions = [{"cst_id": 1, "cst_create_date": f"2020-01-{1 + i % 28:02d}", "cst_lastname": f"V{i}"} for i in range(600)]
    others = [{"cst_id": 2 + i, "cst_key": f"AW{2 + i}"} for i in range(1200)]
    df = customers(spark, *(versions + others)).repartition(9)
    latest = {r.cst_id: r for r in latest_customers(df).collect()}
    assert len(latest) == 1201
    want = min((v for v in versions if v["cst_create_date"] == "2020-01-28"), key=lambda v: v["cst_lastname"])
    assert latest[1].cst_lastname == want["cst_lastname"]


def tasks_holding(df, condition: str) -> int:
    """Number of tasks among which the rows that meet a condition are spread."""
    rows = df.where(condition).select(F.spark_partition_id().alias("task"), F.to_json(F.struct("*")).alias("row"))
    return rows.groupBy("task").agg(F.max("row").alias("row")).where("row is not null").count()


@pytest.fixture()
def many_partitions(spark):
    """Joins and sixteen shuffle partitions as large tables have them."""
    changed = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_versions_of_a_hot_product_are_spread_with_the_same_ends(spark, many_partitions):
    # Made-up versions: one product has a third of them; some share a start or have none.
    rows = [("hot" if n % 3 == 0 else f"p{n % 50}", None if n % 41 == 0 else dt.datetime(2020, 1, 1) + dt.timedelta(days=n * 7 % 500), n) for n in range(900)]
    rows += [(None, dt.datetime(2020, 1, 1), 900 + n) for n in range(30)]
    versions = spark.createDataFrame(rows, "number string, start timestamp_ntz, id long")
    plain = with_end_date(versions, "number", "start", ["id"])
    spread = with_end_date(versions, "number", "start", ["id"], max_group_rows=100)
    assert sorted(map(repr, spread.collect())) == sorted(map(repr, plain.collect()))
    assert tasks_holding(spread, "number = 'hot'") > 3
    assert tasks_holding(plain, "number = 'hot'") == 1


def test_a_customer_number_hot_in_the_erp_is_spread_with_the_same_rows(spark, many_partitions):
    # Made-up ERP rows: number AW1 has a third of the demographics, many of them identical.
    demo = [("NASAW1" if n % 2 else "AW1", f"19{50 + n % 40}-01-01", "F") for n in range(300)]
    demo += [(f"AW{2 + n}", "1980-01-01", "M") for n in range(600)]
    sources = {
        "crm_cust_info": customers(spark, *({"cst_id": n, "cst_key": f"AW{n % 700 or 1}"} for n in range(1, 800))),
        "erp_cust_az12": table(spark, "erp_cust_az12", demo),
        "erp_loc_a101": table(spark, "erp_loc_a101", [("AW-1", "DE"), ("AW-1", "US"), ("AW-5", "DE"), ("AW-699", "DE")]),
    }
    plain = customer_rows(sources, AS_OF)
    spread = customer_rows(sources, AS_OF, max_key_rows=60)
    assert Counter(map(tuple, spread.collect())) == Counter(map(tuple, plain.collect()))
    assert spread.where("customer_number = 'AW1'").count() == 3 * 300 * 2
    joined = spread_lookup(
        customers(spark, {}), sources["erp_cust_az12"], "cst_key", "cid", hot_keys(sources["erp_cust_az12"], "cid", 100), 10
    )
    assert joined.count() == 150 and tasks_holding(joined, "cid = 'AW1'") > 3


def test_lines_are_not_sorted_to_meet_many_keys(spark):
    lines = spark.createDataFrame([("a", 1), ("b", 2), (None, None)], "sls_prd_key string, sls_cust_id bigint")
    products = spark.createDataFrame([(1, "a")], "product_key bigint, product_number string")
    customers = spark.createDataFrame([(7, 1), (8, 1), (9, 3)], "customer_key bigint, customer_id bigint")
    found = resolve_keys(lines, products, customers, product_rows=1, customer_rows=3_000_000)
    rows = {(r.sls_prd_key, r.product_key, r.customer_key) for r in found.collect()}
    assert rows == {("a", 1, 7), ("a", 1, 8), ("b", None, None), (None, None, None)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
