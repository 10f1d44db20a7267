"""Small source tables built inside tests, with the sources' declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import SOURCE_SCHEMAS

# Base rows made up for the tests; each test overrides the fields it is about.
CUSTOMER = (1, "AW1", "Ann", "Lee", "S", "F", "2021-09-14")
PRODUCT = (1, "KI-TC-KT-4410", "Kettle", 10, "R ", "2018-04-23", None)
SALE = ("B301", "KT-4410", 1, 20240312, 20240315, 20240321, 96, 4, 24)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])


def customers(spark: SparkSession, *overrides: dict) -> DataFrame:
    cols = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"]
    rows = []
    for o in overrides:
        base = dict(zip(cols, CUSTOMER))
        base.update(o)
        rows.append(tuple(base[c] for c in cols))
    return table(spark, "crm_cust_info", rows)


def products(spark: SparkSession, *overrides: dict) -> DataFrame:
    from decimal import Decimal

    cols = ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]
    rows = []
    for o in overrides:
        base = dict(zip(cols, PRODUCT))
        base.update(o)
        if base["prd_cost"] is not None:
            base["prd_cost"] = Decimal(str(base["prd_cost"]))
        rows.append(tuple(base[c] for c in cols))
    return table(spark, "crm_prd_info", rows)


def sales(spark: SparkSession, *overrides: dict) -> DataFrame:
    from decimal import Decimal

    cols = [
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
        "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
    ]
    rows = []
    for o in overrides:
        base = dict(zip(cols, SALE))
        base.update(o)
        for money in ("sls_sales", "sls_price"):
            if base[money] is not None:
                base[money] = Decimal(str(base[money]))
        rows.append(tuple(base[c] for c in cols))
    return table(spark, "crm_sales_details", rows)
