"""Checks and measures of the star on small cases with answers worked out by hand."""

from __future__ import annotations

from starmart.operators.checks import check_foreign_key
from starmart.operators.surrogate import with_dense_key
from starmart.plans.quality import lookup_fanout
from tests.builders import customers, products, sales, table


def test_a_key_without_a_dimension_row_is_reported(spark):
    fact = spark.createDataFrame([(1,), (3,), (3,), (None,)], "product_key bigint")
    dim = spark.createDataFrame([(1,), (2,)], "product_key bigint")
    found = check_foreign_key(fact, "product_key", dim, "product_key").collect()
    assert len(found) == 1
    assert 3 in found[0].asDict().values() or "3" in found[0].asDict().values()


def test_lookup_fanout_counts_copies_made_by_earlier_lookups(spark):
    # Customer 1 has two demographics and three locations, customer 2 one location, customer 3 nothing.
    sources = {
        "crm_cust_info": customers(spark, *[{"cst_id": i, "cst_key": f"K{i}"} for i in (1, 2, 3)]),
        "erp_cust_az12": table(spark, "erp_cust_az12", [("K1", None, "F"), ("NASK1", None, "M"), (None, None, "M")]),
        "erp_loc_a101": table(spark, "erp_loc_a101", [("K-1", "US"), ("K1", "DE"), ("K1", "DE"), ("K-2", "US")]),
        "crm_prd_info": products(spark, {}),
        "erp_px_cat_g1v2": table(spark, "erp_px_cat_g1v2", []),
        "crm_sales_details": sales(spark, {"sls_prd_key": "P", "sls_cust_id": 1}, {"sls_prd_key": "Q", "sls_cust_id": 9}),
    }
    dim_products = spark.createDataFrame([(1, "P"), (2, "P")], "product_key int, product_number string")
    dim_customers = spark.createDataFrame([(1, 1)], "customer_key int, customer_id bigint")
    got = {r[0]: tuple(r)[1:] for r in lookup_fanout(sources, "2026-01-01", dim_products, dim_customers).collect()}
    # Rows in, rows out, unmatched rows, rows with several matches.
    assert got == {
        "demographics": (3, 4, 2, 1),
        "location": (4, 8, 1, 2),
        "category": (1, 1, 1, 0),
        "product_key": (2, 3, 1, 1),
        "customer_key": (3, 3, 1, 0),
    }


def test_identical_rows_get_keys_of_their_own(spark):
    rows = spark.range(20_000).selectExpr("if(id < 12000, 7, id) as n", "'a' as t")
    keyed = with_dense_key(rows, "k", [rows["n"].asc()], num_partitions=6)
    assert keyed.selectExpr("count(distinct k)", "min(k)", "max(k)", "count_if(n = 7)").first() == (20_000, 1, 20_000, 12_000)
