"""Cleaning rules of each source, on rows made up for each rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.plans.cleaning import (
    clean_customers,
    clean_demographics,
    clean_locations,
    clean_products,
    clean_sales,
    clean_sales_wide,
    latest_customers,
)
from starmart.operators.checks import type_violation
from tests.builders import customers, products, sales, table

AS_OF = dt.datetime(2026, 1, 1)


def test_rows_without_customer_id_are_dropped(spark):
    out = clean_customers(customers(spark, {"cst_id": 1}, {"cst_id": None, "cst_key": "AW2"}))
    assert [r.cst_id for r in out.collect()] == [1]


def test_latest_record_per_customer_wins(spark):
    df = customers(spark, {"cst_create_date": "2022-11-30", "cst_lastname": "New"}, {"cst_create_date": "2022-11-03"})
    rows = clean_customers(df).collect()
    assert len(rows) == 1
    assert rows[0].cst_create_date == dt.datetime(2022, 11, 30)
    assert rows[0].cst_lastname == "New"


def test_marital_status_codes(spark):
    df = customers(
        spark,
        {"cst_id": 1, "cst_marital_status": "s"},
        {"cst_id": 2, "cst_marital_status": "M"},
        {"cst_id": 3, "cst_marital_status": "Divorced"},
        {"cst_id": 4, "cst_marital_status": " m\t"},
        {"cst_id": 5, "cst_marital_status": None},
    )
    got = {r.cst_id: r.cst_marital_status for r in clean_customers(df).collect()}
    assert got == {1: "Single", 2: "Married", 3: "n/a", 4: "Married", 5: "n/a"}


def test_crm_gender_codes_but_not_words(spark):
    df = customers(
        spark,
        {"cst_id": 1, "cst_gndr": "f"},
        {"cst_id": 2, "cst_gndr": " M"},
        {"cst_id": 3, "cst_gndr": "Male"},
        {"cst_id": 4, "cst_gndr": ""},
    )
    got = {r.cst_id: r.cst_gndr for r in clean_customers(df).collect()}
    assert got == {1: "Female", 2: "Male", 3: "n/a", 4: "n/a"}


def test_names_lose_spaces_tabs_and_unicode_spaces(spark):
    # Made-up names padded with tabs and an ideographic space.
    df = customers(
        spark,
        {"cst_id": 1, "cst_firstname": "  Ann  ", "cst_lastname": "\tLee\t"},
        {"cst_id": 2, "cst_firstname": "　Zoë ", "cst_lastname": "van  der Berg "},
        {"cst_id": 3, "cst_firstname": " \t ", "cst_lastname": None},
    )
    got = {r.cst_id: (r.cst_firstname, r.cst_lastname) for r in clean_customers(df).collect()}
    assert got == {1: ("Ann", "Lee"), 2: ("Zoë", "van  der Berg"), 3: ("", None)}


def test_dated_record_beats_undated_and_ties_do_not_depend_on_order(spark):
    rows = [
        {"cst_id": 7, "cst_create_date": None, "cst_lastname": "Undated"},
        {"cst_id": 7, "cst_create_date": "2024-01-01", "cst_lastname": "Dated"},
        {"cst_id": 8, "cst_create_date": "2024-01-01", "cst_lastname": "Bravo"},
        {"cst_id": 8, "cst_create_date": "2024-01-01", "cst_lastname": "Alpha"},
        {"cst_id": 8, "cst_create_date": "2024-01-01", "cst_lastname": "Alpha"},
    ]
    for ordering in (rows, list(reversed(rows))):
        df = customers(spark, *ordering).repartition(3)
        got = {r.cst_id: r.cst_lastname for r in latest_customers(df).collect()}
        assert got == {7: "Dated", 8: "Alpha"}


def test_date_text_is_parsed_row_by_row(spark):
    # Made-up date texts, several deliberately malformed.
    df = customers(
        spark,
        {"cst_id": 1, "cst_create_date": "31/12/2020"},
        {"cst_id": 2, "cst_create_date": "2021-03-04"},
        {"cst_id": 3, "cst_create_date": "2021-03-04 10:11:12"},
        {"cst_id": 4, "cst_create_date": "2021-13-45"},
        {"cst_id": 5, "cst_create_date": "bad"},
        {"cst_id": 6, "cst_create_date": "2021-3-4"},
        {"cst_id": 7, "cst_create_date": " 2021-03-04T10:11 "},
    )
    got = {r.cst_id: r.cst_create_date for r in clean_customers(df).collect()}
    assert got == {
        1: None,
        2: dt.datetime(2021, 3, 4),
        3: dt.datetime(2021, 3, 4, 10, 11, 12),
        4: None,
        5: None,
        6: None,
        7: dt.datetime(2021, 3, 4, 10, 11),
    }


def test_demographics_prefix_future_dates_and_gender(spark):
    df = table(
        spark,
        "erp_cust_az12",
        [
            ("NASK-70", "1961-04-17", "feMale"),
            ("K-71", "2026-01-02", " M "),
            ("nasK-72", "1850-06-01", "W"),
            ("NASNASK-73", None, None),
        ],
    )
    got = [tuple(r) for r in clean_demographics(df, AS_OF).collect()]
    assert got == [
        ("K-70", dt.datetime(1961, 4, 17), "Female"),
        ("K-71", None, "Male"),
        ("nasK-72", dt.datetime(1850, 6, 1), "n/a"),
        ("NASK-73", None, "n/a"),
    ]


def test_locations_countries_and_dashes(spark):
    df = table(
        spark,
        "erp_loc_a101",
        [
            ("K-7-0", " USA "),
            ("K71", "de"),
            ("-K72", "\tCanada"),
            ("K-73", None),
            ("K-74", " \t"),
            ("K75-", "DE\n"),
            ("K--76", "N/A"),
            ("K-77", "US"),
        ],
    )
    got = [tuple(r) for r in clean_locations(df).collect()]
    assert got == [
        ("K70", "United States"),
        ("K71", "de"),
        ("K72", "Canada"),
        ("K73", "n/a"),
        ("K74", "n/a"),
        ("K75", "Germany"),
        ("K76", "N/A"),
        ("K77", "United States"),
    ]


def test_product_key_split_cost_and_line(spark):
    df = products(
        spark,
        {"prd_id": 1, "prd_key": "KI-TC-KT-4410", "prd_cost": None, "prd_line": "r"},
        {"prd_id": 2, "prd_key": "AB-CD", "prd_cost": -1, "prd_line": "Road"},
        {"prd_id": 3, "prd_key": "CO-PE-X", "prd_cost": 5, "prd_line": None},
    )
    got = {r.prd_id: (r.category_id, r.product_number, r.cost, r.product_line) for r in clean_products(df).collect()}
    assert got == {
        1: ("KI_TC", "KT-4410", Decimal("0.0000"), "Road"),
        2: ("AB_CD", "", Decimal("-1.0000"), "n/a"),
        3: ("CO_PE", "X", Decimal("5.0000"), "n/a"),
    }


def test_end_date_is_day_before_next_start(spark):
    df = products(
        spark,
        {"prd_id": 5, "prd_start_dt": "2021-07-08"},
        {"prd_id": 8, "prd_start_dt": "2019-10-30", "prd_end_dt": "2007-12-28"},
        {"prd_id": 9, "prd_start_dt": "2020-03-01"},
    )
    got = {r.prd_id: r.end_date for r in clean_products(df).collect()}
    assert got == {8: dt.date(2020, 2, 29), 9: dt.date(2021, 7, 7), 5: None}


def test_undated_versions_and_null_keys_stay_open(spark):
    df = products(
        spark,
        {"prd_id": 1, "prd_key": "AA-BB-P1", "prd_start_dt": "2020-01-01"},
        {"prd_id": 2, "prd_key": "AA-BB-P1", "prd_start_dt": None},
        {"prd_id": 3, "prd_key": None, "prd_start_dt": "2020-01-01"},
        {"prd_id": 4, "prd_key": None, "prd_start_dt": "2021-01-01"},
        {"prd_id": 5, "prd_key": "AA-BB-P2", "prd_start_dt": "2022-01-01", "prd_end_dt": "2001-01-01"},
        {"prd_id": 6, "prd_key": "AA-BB-P3", "prd_start_dt": "2022-01-01"},
        {"prd_id": 7, "prd_key": "AA-BB-P3", "prd_start_dt": "2022-01-01"},
    )
    got = {r.prd_id: r.end_date for r in clean_products(df).collect()}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: None, 6: dt.date(2021, 12, 31), 7: None}


def test_integer_dates(spark):
    df = sales(
        spark,
        {"sls_order_dt": 0},
        {"sls_order_dt": 991231},
        {"sls_order_dt": 20231107},
        {"sls_order_dt": 20240229},
        {"sls_order_dt": 20250230},
        {"sls_order_dt": None},
        {"sls_order_dt": -2020101},
    )
    got = [r.order_date for r in clean_sales(df).collect()]
    assert got == [None, None, dt.date(2023, 11, 7), dt.date(2024, 2, 29), None, None, None]


# sales, quantity, price -> repaired sales, repaired price (worked by hand).
REPAIRS = [
    (60, 3, 20, "60", "20"),
    (75, 3, 20, "60", "20"),
    (None, 3, 20, "60", "20"),
    (-60, 3, 20, "60", "20"),
    (60, 3, -20, "60", "20"),
    (60, 3, -4, "12", "20"),
    (60, 3, None, None, "20"),
    (60, 3, 0, "0", "20"),
    (-60, 3, -20, "60", "-20"),
    (None, 3, -20, "60", None),
    (None, 3, None, None, None),
    (60, 0, 20, "0", "20"),
    (60, 0, -20, "0", None),
    (60, None, 20, None, "20"),
    (60, -3, 20, "-60", "20"),
    (100, 3, None, None, "33.33"),
    (17, 4, 6, "24", "6"),
    (91, 7, -2, "14", "13"),
    (Decimal("0.01"), 3, None, None, "0.00"),
    (Decimal("0.02"), 3, None, None, "0.01"),
]


def test_sales_and_price_repair_truth_table(spark):
    df = sales(
        spark,
        *[{"sls_ord_num": f"SO{i}", "sls_sales": s, "sls_quantity": q, "sls_price": p} for i, (s, q, p, _, _) in enumerate(REPAIRS)],
    )
    got = {r.sls_ord_num: (r.sales, r.price) for r in clean_sales(df).collect()}
    for i, (_, _, _, want_sales, want_price) in enumerate(REPAIRS):
        want = (
            None if want_sales is None else Decimal(want_sales),
            None if want_price is None else Decimal(want_price),
        )
        assert got[f"SO{i}"] == want, (REPAIRS[i], got[f"SO{i}"])


def test_no_sales_row_is_dropped_and_repeats_stay(spark):
    df = sales(spark, {}, {}, {"sls_ord_num": None, "sls_quantity": None, "sls_price": None, "sls_sales": None})
    assert clean_sales(df).count() == 3
    assert clean_sales(df).where(F.col("sls_ord_num") == "B301").count() == 2


def test_no_cross_column_checks(spark):
    df = sales(spark, {"sls_order_dt": 20250110, "sls_ship_dt": 20250101, "sls_sales": -60, "sls_quantity": -3, "sls_price": 20})
    row = clean_sales(df).first()
    assert (row.order_date, row.shipping_date) == (dt.date(2025, 1, 10), dt.date(2025, 1, 1))
    assert (row.sales, row.quantity, row.price) == (Decimal("-60.00"), -3, Decimal("20.00"))


def test_wide_amounts_stay_in_a_machine_word_and_too_large_ones_are_seen(spark):
    large = {"sls_sales": None, "sls_quantity": 2_000_000_000, "sls_price": "99999999999999"}
    wide = clean_sales_wide(sales(spark, {"sls_sales": "20.005", "sls_quantity": 1, "sls_price": "20.005"}, large))
    assert dict(wide.dtypes)["sales"] == dict(wide.dtypes)["price"] == "decimal(18,2)"
    found = wide.select("sales", type_violation(F.col("sales"), "decimal(12,2)").alias("misfit")).collect()
    assert sorted((r.sales, r.misfit) for r in found) == [(Decimal("20.01"), False), (Decimal("9999999999999999.99"), True)]
