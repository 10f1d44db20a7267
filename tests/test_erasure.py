"""Erasing customers, on rows with answers worked out by hand."""

from __future__ import annotations

import uuid

from starmart.plans.deliveries import refresh_incremental
from starmart.plans.erasure import erase_customers, without_customers
from starmart.plans.refresh import full_refresh
from tests.builders import customers, products, sales, table


def test_all_spellings_go_and_sales_stay(spark):
    sources = {
        "crm_cust_info": customers(
            spark,
            {"cst_id": 1, "cst_key": "AW17"},
            {"cst_id": 1, "cst_key": "AW17"},
            {"cst_id": None, "cst_key": " aw-17\t"},
            {"cst_id": 2, "cst_key": "NASNAS5"},
            {"cst_id": 3, "cst_key": "AW27"},
            {"cst_id": 1, "cst_key": "AW27"},
            {"cst_id": 1, "cst_key": "AW3"},  # shares an erased id, and stays
            {"cst_id": 4, "cst_key": None},
        ),
        "erp_cust_az12": table(spark, "erp_cust_az12", [("NASAW17", None, "M"), ("nasaw17", None, None), ("AW3", None, "F"), (None, None, None)]),
        "erp_loc_a101": table(spark, "erp_loc_a101", [("AW-17", "DE"), ("A W-3", "US")]),
        "crm_sales_details": sales(
            spark, {"sls_cust_id": 1}, {"sls_cust_id": 1}, {"sls_cust_id": 3}, {"sls_cust_id": 4}, {"sls_cust_id": None}
        ),
    }
    requested = spark.createDataFrame([("aw-17",), ("AW17",), ("AW27",), ("AW99",), (None,)], "customer_number string")
    kept, report = without_customers(sources, requested)
    assert {tuple(r) for r in report.collect()} == {("AW17", 3, 2, 1, 2), ("AW27", 2, 0, 0, 3), ("AW99", 0, 0, 0, 0)}
    assert sorted(r.cst_key or "" for r in kept["crm_cust_info"].collect()) == ["", "AW3", "NASNAS5"]
    assert sorted(r.cid or "" for r in kept["erp_cust_az12"].collect()) == ["", "AW3"]
    assert [r.cid for r in kept["erp_loc_a101"].collect()] == ["A W-3"]
    lines = kept["crm_sales_details"]
    assert lines.schema == sources["crm_sales_details"].schema
    assert [r.sls_cust_id for r in lines.collect() if r.sls_cust_id] == [4] and lines.count() == 5


def test_nothing_kept_in_the_warehouse_names_an_erased_customer(spark, tmp_path):
    database, as_of = f"erasure_{uuid.uuid4().hex[:8]}", "2025-01-01 00:00:00"
    sources = {
        "crm_cust_info": customers(spark, {"cst_id": 1, "cst_key": "AW1"}, {"cst_id": 2, "cst_key": "AW2"}),
        "crm_prd_info": products(spark, {}),
        "crm_sales_details": sales(spark, {"sls_cust_id": 1}, {"sls_cust_id": 2}),
        "erp_cust_az12": table(spark, "erp_cust_az12", [("NASAW1", None, "M")]),
        "erp_loc_a101": table(spark, "erp_loc_a101", [("AW-1", "DE")]),
        "erp_px_cat_g1v2": table(spark, "erp_px_cat_g1v2", []),
    }
    for name, rows in sources.items():
        rows.write.parquet(f"{tmp_path}/sources/{name}.parquet")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/{database}'")
    full_refresh(spark, f"{tmp_path}/sources", database, as_of=as_of, delivery="first")
    requested = spark.createDataFrame([("aw1",)], "customer_number string")
    report = erase_customers(spark, f"{tmp_path}/sources", f"{tmp_path}/erased", database, requested, as_of)
    assert [tuple(r) for r in report.collect()] == [("AW1", 1, 1, 1, 1)]
    for name in [t.name for t in spark.catalog.listTables(database)]:
        assert "AW1" not in repr(spark.table(f"{database}.{name}").collect()).replace("-", ""), name
    assert [r.customer_number for r in spark.table(f"{database}.dim_customers").collect()] == ["AW2"]
    refresh_incremental(spark, database, {"crm_sales_details": sales(spark, {"sls_cust_id": 1})}, "second", as_of)
    assert sorted(r.customer_key or 0 for r in spark.table(f"{database}.fact_sales").collect()) == [0, 0, 1]
