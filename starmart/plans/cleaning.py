"""Cleaning of each source table, one function per source.

Each takes the source DataFrame with its declared schema and returns the
cleaned rows. All are lazy: nothing runs until the caller acts, and Catalyst
fuses the steps with whatever consumes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    category_id_from_key,
    decode_crm_gender,
    decode_erp_gender,
    decode_marital_status,
    decode_product_line,
    default_cost,
    invalid_price,
    invalid_sales,
    null_future_dates,
    parse_date_lenient,
    parse_yyyymmdd,
    product_number_from_key,
    recomputed_sales,
    remove_key_separators,
    repair_price,
    round_money,
    standardize_country,
    strip,
    strip_key_prefix,
    timestamp_literal,
)
from starmart.operators import drop_null_keys, latest_per_key, with_end_date

CUSTOMER_COLUMNS = (
    "cst_id",
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
    "cst_create_date",
)


# Money of cleaned sales lines: as many digits as a machine word holds, several more than the fact declares.
CENTS = "decimal(18,2)"
LARGEST_CENTS = "9999999999999999.99"


def as_of_column(as_of: dt.datetime | str | Column) -> Column:
    """``as_of`` as a ``timestamp_ntz`` column."""
    return as_of if isinstance(as_of, Column) else timestamp_literal(as_of)


def latest_customers(cust: DataFrame) -> DataFrame:
    """One raw CRM record per non-NULL ``cst_id``: the latest by creation date.

    Ranked by the parsed creation timestamp descending, missing or
    unparsable dates last, then by every other raw column ascending with
    NULLs last, so the winner never depends on input order.
    """
    ranked = drop_null_keys(cust, "cst_id").withColumn("__created", parse_date_lenient("cst_create_date"))
    order = [F.col("__created").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in CUSTOMER_COLUMNS if c != "cst_id"
    ]
    return latest_per_key(ranked, ["cst_id"], order)


def clean_customers(cust: DataFrame) -> DataFrame:
    """Latest record per customer id with names stripped and codes decoded."""
    latest = latest_customers(cust)
    return latest.select(
        "cst_id",
        "cst_key",
        strip("cst_firstname").alias("cst_firstname"),
        strip("cst_lastname").alias("cst_lastname"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_crm_gender("cst_gndr").alias("cst_gndr"),
        F.col("__created").alias("cst_create_date"),
    )


def clean_demographics(demo: DataFrame, as_of: dt.datetime | str | Column) -> DataFrame:
    """ERP demographics: ``NAS`` prefix removed, birth dates parsed, future ones blanked."""
    return demo.select(
        strip_key_prefix("cid").alias("cid"),
        null_future_dates(parse_date_lenient("bdate"), as_of_column(as_of)).alias("bdate"),
        decode_erp_gender("gen").alias("gen"),
    )


def clean_locations(loc: DataFrame) -> DataFrame:
    """ERP locations: dashes removed from ids, country names standardized."""
    return loc.select(
        remove_key_separators("cid").alias("cid"),
        standardize_country("cntry").alias("cntry"),
    )


def clean_products(prd: DataFrame) -> DataFrame:
    """Every product version, with key split, cost defaulted, line decoded and end derived.

    The source's own end date is ignored: versions are grouped by product
    number and each ends the day before the next one starts.
    """
    split = prd.select(
        "prd_id",
        category_id_from_key("prd_key").alias("category_id"),
        product_number_from_key("prd_key").alias("product_number"),
        "prd_nm",
        default_cost("prd_cost").alias("cost"),
        decode_product_line("prd_line").alias("product_line"),
        parse_date_lenient("prd_start_dt").alias("start_ts"),
    )
    return with_end_date(split, "product_number", "start_ts", ["prd_id"], "end_date")


def clean_categories(cat: DataFrame) -> DataFrame:
    """The category lookup unchanged, with lower-case column names."""
    return cat.select(
        F.col("id").alias("id"),
        F.col("cat").alias("cat"),
        F.col("subcat").alias("subcat"),
        F.col("maintenance").alias("maintenance"),
    )


def _as_cents(money: Column) -> Column:
    """``money`` rounded to cents, or the largest amount of ``CENTS`` where it is beyond that, which no table takes either."""
    cents = round_money(money)
    return F.coalesce(cents.try_cast(CENTS), F.when(cents.isNotNull(), F.lit(LARGEST_CENTS).cast(CENTS)))


def clean_sales_wide(sales: DataFrame, *others: str) -> DataFrame:
    """Cleaned sales lines with money as ``CENTS``, wider than declared, and the columns ``others`` as they are.

    No row is dropped; dates are parsed, the amount and price repaired from
    the original values of the same row. Each value is rounded where it is
    chosen, so that a line in order, which keeps its own, needs no long decimals.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    amount = F.when(invalid_sales(s, q, p), _as_cents(recomputed_sales(q, p))).otherwise(_as_cents(s))
    price = F.when(invalid_price(p), _as_cents(repair_price(s, q, p))).otherwise(_as_cents(p))
    return sales.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_yyyymmdd("sls_order_dt").alias("order_date"),
        parse_yyyymmdd("sls_ship_dt").alias("shipping_date"),
        parse_yyyymmdd("sls_due_dt").alias("due_date"),
        amount.alias("sales"),
        q.alias("quantity"),
        price.alias("price"),
        *others,
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Cleaned sales lines with sales as decimal(12,2) and price as decimal(10,2)."""
    wide = clean_sales_wide(sales)
    return wide.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "order_date",
        "shipping_date",
        "due_date",
        F.col("sales").cast("decimal(12,2)").alias("sales"),
        "quantity",
        F.col("price").cast("decimal(10,2)").alias("price"),
    )
