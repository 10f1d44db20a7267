"""Data-quality reports and summaries on rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from starmart.plans import quality
from starmart.plans.cleaning import clean_products, clean_sales
from starmart.schemas import DIM_CUSTOMERS
from tests.builders import customers, products, sales, table
from tests.test_time_reports import dim_products, rows_of


def found(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def people(spark, *rows: tuple):
    names = ("customer_key", "customer_id", "country")
    return rows_of(spark, DIM_CUSTOMERS, *(dict(zip(names, row)) for row in rows))


def test_business_keys_with_several_rows(spark):
    lines = sales(spark, {"sls_cust_id": 7, "sls_prd_key": "b"}, {"sls_cust_id": 7, "sls_prd_key": "B"}, {"sls_cust_id": 8})
    twice = people(spark, (1, 7), (2, 7), (3, 8), (4, 9), (5, 9))
    assert found(quality.business_key_duplicates(twice, dim_products(spark, "b", "b", "c"), lines)) == {
        ("dim_customers", "7", 2, 2),
        ("dim_customers", "9", 2, 0),
        ("dim_products", "b", 2, 1),
    }


def test_kinds_of_integer_dates(spark):
    dates = [20240102, 0, 2024011, 20240230, None]
    lines = sales(spark, *({"sls_order_dt": d, "sls_ship_dt": 20240101, "sls_due_dt": None} for d in dates))
    rows = {r.column_name: r.asDict() for r in quality.date_quality_profile(lines).collect()}
    kinds = ("rows", "nulls", "zeros", "wrong_length", "impossible", "valid", "ship_before_order")
    assert [rows["sls_order_dt"][k] for k in kinds] == [5, 1, 1, 1, 1, 1, 0]
    assert [rows["sls_ship_dt"][k] for k in kinds] == [5, 0, 0, 0, 0, 5, 1]
    assert [rows["sls_due_dt"][k] for k in kinds] == [5, 5, 0, 0, 0, 0, 0]


def test_codes_and_countries_as_typed(spark):
    sources = {
        "crm_cust_info": customers(spark, {"cst_gndr": "Male"}, {"cst_gndr": " f"}, {"cst_marital_status": None}),
        "erp_cust_az12": table(spark, "erp_cust_az12", [("1", None, "Male"), ("2", None, "?"), ("3", None, "?")]),
        "crm_prd_info": products(spark, {"prd_line": "Z"}, {"prd_line": "r "}),
    }
    assert found(quality.unmapped_codes(sources)) == {
        ("crm_cust_info.cst_gndr", "Male", 1),
        ("crm_cust_info.cst_marital_status", None, 1),
        ("erp_cust_az12.gen", "?", 2),
        ("crm_prd_info.prd_line", "Z", 1),
    }
    places = table(spark, "erp_loc_a101", [("1", "DE"), ("2", "DE"), ("3", " USA "), ("4", None), ("5", "de")])
    countries = {(r.cntry, r.country): r.rows for r in quality.country_spellings(places).collect()}
    assert countries == {("DE", "Germany"): 2, (" USA ", "United States"): 1, (None, "n/a"): 1, ("de", "de"): 1}


def test_conflicting_genders(spark):
    joined = spark.createDataFrame(
        [(1, "a", "Male", "Female"), (2, "b", "Male", "Male"), (3, "c", "n/a", "Male"), (4, "d", "Male", "n/a"), (5, "e", "Male", None)],
        "cst_id bigint, cst_key string, cst_gndr string, gen string",
    )
    assert found(quality.customer_source_conflicts(joined)) == {(1, "a", "Male", "Female")}


def test_days_until_shipping_and_due(spark):
    lines = clean_sales(
        sales(
            spark,
            {"sls_order_dt": 20231231, "sls_ship_dt": 20240102, "sls_due_dt": 20240102},
            {"sls_order_dt": 20231230, "sls_ship_dt": 20240101, "sls_due_dt": 0},
            {"sls_order_dt": 20240103, "sls_ship_dt": 20240102, "sls_due_dt": 20240103},
            {"sls_order_dt": None},
        )
    )
    assert found(quality.shipping_lead_times(lines)) == {
        ("shipping", 2023, 2, 2), ("shipping", 2024, -1, 1), ("due", 2023, 2, 1), ("due", 2024, 0, 1),
    }


def test_validity_of_product_versions(spark):
    versions = products(spark, {"prd_id": 1, "prd_start_dt": "2020-01-01"}, {"prd_id": 2, "prd_start_dt": "2021-03-01"})
    assert found(quality.product_version_history(clean_products(versions))) == {
        (1, "KT-4410", "KI_TC", dt.date(2020, 1, 1), dt.date(2021, 2, 28), False),
        (2, "KT-4410", "KI_TC", dt.date(2021, 3, 1), None, True),
    }


def test_products_without_a_category(spark):
    goods = dim_products(spark, "a", "b", category_id="X").unionByName(dim_products(spark, "c", category_id="Y", category="Known"))
    assert found(quality.uncategorized_products(goods)) == {("X", 2)}


def test_missing_blank_and_repeated_values(spark):
    sources = {"erp_loc_a101": table(spark, "erp_loc_a101", [("1", "DE"), ("1", "DE"), ("1", None), ("1", None), ("2", "\t"), ("3", "")])}
    profile = {r.column_name: (r.rows, r.nulls, r.blanks) for r in quality.source_null_profile(sources).collect()}
    assert profile == {"cid": (6, 0, 0), "cntry": (6, 2, 2)}
    assert found(quality.duplicate_source_rows(sources)) == {("erp_loc_a101", 6, 4, 2)}


def test_what_cleaning_does_to_amounts_and_prices(spark):
    lines = sales(
        spark,
        {"sls_sales": 96, "sls_quantity": 4, "sls_price": 24},
        {"sls_sales": 95, "sls_quantity": 4, "sls_price": 24},
        {"sls_sales": 95, "sls_quantity": 4, "sls_price": None},
        {"sls_sales": None, "sls_quantity": None, "sls_price": -1},
    )
    assert found(quality.sales_repair_audit(lines)) == {
        ("kept", "kept", 1), ("repaired", "kept", 1), ("lost", "repaired", 1), ("lost", "lost", 1),
    }
