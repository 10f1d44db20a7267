"""The star: lookups, fan-out, unresolved keys, surrogate key order and precedence."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import left_lookup, with_dense_key
from starmart.plans.quality import orphan_counts
from starmart.plans.star import build_star
from tests.builders import customers, products, sales, table

AS_OF = dt.datetime(2026, 1, 1)


def sources(spark, cust=None, demo=None, loc=None, prd=None, cat=None, sls=None):
    return {
        "crm_cust_info": cust if cust is not None else customers(spark, {}),
        "erp_cust_az12": demo if demo is not None else table(spark, "erp_cust_az12", []),
        "erp_loc_a101": loc if loc is not None else table(spark, "erp_loc_a101", []),
        "crm_prd_info": prd if prd is not None else products(spark, {}),
        "erp_px_cat_g1v2": cat if cat is not None else table(spark, "erp_px_cat_g1v2", [("KI_TC", "Kitchen", "Tea", "Yes")]),
        "crm_sales_details": sls if sls is not None else sales(spark, {}),
    }


def test_null_keys_match_nothing_unless_asked(spark):
    left = spark.createDataFrame([(1, None), (2, "A")], "id int, k string")
    right = spark.createDataFrame([(None, "x"), ("A", "y")], "k2 string, v string")
    plain = {r.id: r.v for r in left_lookup(left, right, "k", "k2").collect()}
    assert plain == {1: None, 2: "y"}
    safe = {r.id: r.v for r in left_lookup(left, right, "k", "k2", null_safe=True).collect()}
    assert safe == {1: "x", 2: "y"}


def test_two_erp_spellings_give_two_customer_rows_and_double_sales(spark):
    demo = table(spark, "erp_cust_az12", [("NASAW1", "1990-01-01", "F"), ("AW1", "1991-01-01", "F")])
    star = build_star(sources(spark, demo=demo), AS_OF).declared()
    assert star.dim_customers.count() == 2
    assert star.fact_sales.count() == 2
    assert sorted(r.customer_key for r in star.fact_sales.collect()) == [1, 2]


def test_country_is_null_without_location_row_and_na_when_blank(spark):
    cust = customers(spark, {"cst_id": 1, "cst_key": "AW1"}, {"cst_id": 2, "cst_key": "AW2"}, {"cst_id": 3, "cst_key": "AW3"})
    loc = table(spark, "erp_loc_a101", [("AW-1", "de"), ("AW-2", "  ")])
    star = build_star(sources(spark, cust=cust, loc=loc), AS_OF).declared()
    got = {r.customer_id: r.country for r in star.dim_customers.collect()}
    assert got == {1: "de", 2: "n/a", 3: None}


def test_unknown_product_and_customer_are_kept_with_null_keys(spark):
    sls = sales(spark, {}, {"sls_prd_key": "NOPE", "sls_cust_id": 99}, {"sls_prd_key": "hl-u509 "})
    star = build_star(sources(spark, sls=sls), AS_OF).declared()
    rows = star.fact_sales.collect()
    assert len(rows) == 3
    counts = orphan_counts(star.fact_sales).first()
    assert (counts.products_unmatched, counts.customers_unmatched) == (2, 1)


def test_customer_keys_follow_customer_id(spark):
    cust = customers(
        spark,
        {"cst_id": 30, "cst_key": "AW30"},
        {"cst_id": 10, "cst_key": "AW10"},
        {"cst_id": 20, "cst_key": "AW20"},
    )
    star = build_star(sources(spark, cust=cust), AS_OF).declared()
    got = {r.customer_id: r.customer_key for r in star.dim_customers.collect()}
    assert got == {10: 1, 20: 2, 30: 3}


def test_undated_product_gets_the_last_key(spark):
    prd = products(
        spark,
        {"prd_id": 1, "prd_key": "KI-TC-P1", "prd_start_dt": None},
        {"prd_id": 2, "prd_key": "KI-TC-P2", "prd_start_dt": "2020-01-01"},
        {"prd_id": 3, "prd_key": "KI-TC-P3", "prd_start_dt": "2019-01-01"},
    )
    star = build_star(sources(spark, prd=prd), AS_OF).declared()
    got = {r.product_id: r.product_key for r in star.dim_products.collect()}
    assert got == {3: 1, 2: 2, 1: 3}


def test_gender_precedence(spark):
    cust = customers(
        spark,
        {"cst_id": 1, "cst_key": "AW1", "cst_gndr": "M"},
        {"cst_id": 2, "cst_key": "AW2", "cst_gndr": "X"},
        {"cst_id": 3, "cst_key": "AW3", "cst_gndr": None},
    )
    demo = table(spark, "erp_cust_az12", [("AW1", None, "Female"), ("AW2", None, "Female")])
    star = build_star(sources(spark, cust=cust, demo=demo), AS_OF).declared()
    got = {r.customer_id: r.gender for r in star.dim_customers.collect()}
    assert got == {1: "Male", 2: "Female", 3: "n/a"}


def test_sales_bind_to_current_version_whatever_the_date(spark):
    prd = products(
        spark,
        {"prd_id": 1, "prd_key": "KI-TC-KT-4410", "prd_start_dt": "2010-01-01"},
        {"prd_id": 2, "prd_key": "KI-TC-KT-4410", "prd_start_dt": "2030-01-01"},
    )
    sls = sales(spark, {"sls_order_dt": 20110101})
    star = build_star(sources(spark, prd=prd, sls=sls), AS_OF).declared()
    dim = {r.product_key: r.product_id for r in star.dim_products.collect()}
    fact_key = star.fact_sales.first().product_key
    assert dim[fact_key] == 2


def test_dense_keys_equal_row_number_at_any_partitioning(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 300), rnd.choice(["a", "b", None, "c"]), rnd.randint(0, 3)) for _ in range(2000)]
    rows += [(5, "a", 1)] * 3000 + [(None, None, None)] * 5
    df = spark.createDataFrame(rows, "x int, y string, z int")
    order = [F.col("x").asc_nulls_last(), F.col("y").asc_nulls_last(), F.col("z").asc_nulls_last()]
    expected = df.select(F.row_number().over(Window.orderBy(*order)).alias("k"), "x", "y", "z")
    want = sorted(tuple(r) for r in expected.collect())
    for parts in (None, 1, 3, 7, 16):
        shuffled = df.repartition(parts or 5)
        got = with_dense_key(shuffled, "k", order, num_partitions=parts)
        assert sorted(tuple(r) for r in got.collect()) == want


def test_empty_sources_build_an_empty_star(spark):
    empty = {
        name: table(spark, name, [])
        for name in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_prd_info", "erp_px_cat_g1v2", "crm_sales_details")
    }
    star = build_star(empty, AS_OF).declared()
    assert (star.dim_customers.count(), star.dim_products.count(), star.fact_sales.count()) == (0, 0, 0)
    counts = orphan_counts(star.fact_sales).first()
    assert (counts.products_unmatched, counts.customers_unmatched) == (0, 0)
