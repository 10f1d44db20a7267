"""The star: customer and product dimensions with dense surrogate keys, and the sales fact.

Builds return "wide" frames first (keys as bigint, money at full precision
rounded to cents) so that the warehouse type checks can see values that
would not fit; :func:`declare` then casts to the declared output types.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import prefer, round_money
from starmart.operators import current_versions, left_lookup
from starmart.operators.lookup import spread_lookup
from starmart.operators.skew import MAX_KEY_ROWS, hot_keys
from starmart.operators.surrogate import dense_key_with_count
from starmart.session import BROADCAST_MAX_ROWS, ensure_checkpoint_dir, row_count_at_most
from starmart.plans.cleaning import (
    clean_categories,
    clean_customers,
    clean_demographics,
    clean_locations,
    clean_products,
    clean_sales_wide,
)
from starmart.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, column_types

CUSTOMER_ATTRIBUTES = (
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
)
PRODUCT_ATTRIBUTES = (
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
)


def declare(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` by name, cast to its types (overflow raises)."""
    return df.select(*[F.col(name).cast(typ).alias(name) for name, typ in column_types(ddl)])


def customers_with_demographics(
    sources: Mapping[str, DataFrame], as_of: dt.datetime | str | Column
) -> DataFrame:
    """Clean customers left-joined to clean demographics on ``cst_key = cid``."""
    cust = clean_customers(sources["crm_cust_info"])
    demo = clean_demographics(sources["erp_cust_az12"], as_of)
    return left_lookup(cust, demo, "cst_key", "cid", broadcast_max_rows=None)


def customer_rows(
    sources: Mapping[str, DataFrame], as_of: dt.datetime | str | Column, max_key_rows: int = MAX_KEY_ROWS
) -> DataFrame:
    """Joined customer rows of the dimension, before numbering.

    Both ERP tables are looked up by customer number, so they are joined to
    each other first and the customers meet them in a single join, in which
    adaptive execution can split a number that many customer rows share.
    Every match gives a row: a customer with two ERP rows appears twice, as in
    the source. If a number has more than ``max_key_rows`` rows in an ERP
    table, the tables are looked up one after the other instead, with the rows of such
    numbers spread over tasks.
    """
    cust = clean_customers(sources["crm_cust_info"])
    demo = clean_demographics(sources["erp_cust_az12"], as_of).where("cid is not null")
    loc = clean_locations(sources["erp_loc_a101"]).where("cid is not null")
    hot_demo, hot_loc = hot_keys(demo, "cid", max_key_rows), hot_keys(loc, "cid", max_key_rows)
    if hot_demo is None and hot_loc is None:
        erp = demo.join(loc, "cid", "full")
        joined = cust.join(erp, cust["cst_key"] == erp["cid"], "left")
    else:
        joined = spread_lookup(cust, demo, "cst_key", "cid", hot_demo, max_key_rows).drop("cid")
        joined = spread_lookup(joined, loc, "cst_key", "cid", hot_loc, max_key_rows)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer(F.col("cst_gndr"), F.col("gen")).alias("gender"),
        F.to_date(F.col("bdate")).alias("birthdate"),
        F.to_date(F.col("cst_create_date")).alias("create_date"),
    )


def customer_key_order() -> list[Column]:
    """Customer id, then every other output column, ascending with NULLs last."""
    return [F.col("customer_id").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in CUSTOMER_ATTRIBUTES]


def dim_customers_counted(
    sources: Mapping[str, DataFrame],
    as_of: dt.datetime | str | Column,
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """The customer dimension with ``customer_key`` as bigint, and its row count."""
    rows = customer_rows(sources, as_of)
    return dense_key_with_count(rows, "customer_key", customer_key_order(), num_partitions)


def dim_customers_wide(
    sources: Mapping[str, DataFrame],
    as_of: dt.datetime | str | Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """The customer dimension with ``customer_key`` as bigint."""
    return dim_customers_counted(sources, as_of, num_partitions)[0]


def product_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Current product versions joined to the category lookup, before numbering.

    ``start_ts`` is kept for ordering. The lookup is broadcast only when its
    row count is proven small.
    """
    current = current_versions(clean_products(sources["crm_prd_info"]))
    cats = clean_categories(sources["erp_px_cat_g1v2"])
    joined = left_lookup(current, cats, "category_id", "id")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        "product_number",
        F.col("prd_nm").alias("product_name"),
        "category_id",
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        round_money("cost").alias("cost"),
        "product_line",
        F.to_date("start_ts").alias("start_date"),
        "start_ts",
    )


def product_key_order() -> list[Column]:
    """Start timestamp (undated last), product number, product id, then the rest."""
    return [
        F.col("start_ts").asc_nulls_last(),
        F.col("product_number").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
    ] + [F.col(c).asc_nulls_last() for c in PRODUCT_ATTRIBUTES]


def dim_products_counted(
    sources: Mapping[str, DataFrame], num_partitions: int | None = None
) -> tuple[DataFrame, int]:
    """The product dimension with ``product_key`` as bigint, and its row count."""
    rows = product_rows(sources)
    keyed, count = dense_key_with_count(rows, "product_key", product_key_order(), num_partitions)
    return keyed.drop("start_ts"), count


def dim_products_wide(sources: Mapping[str, DataFrame], num_partitions: int | None = None) -> DataFrame:
    """The product dimension with ``product_key`` as bigint."""
    return dim_products_counted(sources, num_partitions)[0]


def product_key_map(dim_products: DataFrame) -> DataFrame:
    """Surrogate key and business key (product number) of each product row."""
    return dim_products.select("product_key", "product_number")


def customer_key_map(dim_customers: DataFrame) -> DataFrame:
    """Surrogate key and business key (customer id) of each customer row."""
    return dim_customers.select("customer_key", "customer_id")


def _key_map_side(key_map: DataFrame, rows: int | None) -> DataFrame:
    """A key map marked for broadcast when it has few rows, else for hashing where the lines are sent.

    With no known count, its rows are counted up to the bound.
    """
    few = row_count_at_most(key_map, BROADCAST_MAX_ROWS) if rows is None else rows <= BROADCAST_MAX_ROWS
    return F.broadcast(key_map) if few else key_map.hint("shuffle_hash")


def resolve_keys(
    lines: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    product_rows: int | None = None,
    customer_rows: int | None = None,
) -> DataFrame:
    """Look up product and customer surrogate keys for sales lines, cleaned or not.

    Keys match exactly and NULL matches nothing; unmatched lines keep NULL
    keys, and a key matching two dimension rows gives two lines. Each key map
    is broadcast when its row count (given, or counted up to the bound) is
    within the bound, else both sides are shuffled on the key with adaptive
    skew splitting. The lines, which are far more and wider than the keys,
    are then not sorted. Lines not cleaned yet take less room on the way:
    cleaned amounts have more digits than a machine word holds.
    """
    products = _key_map_side(product_key_map(dim_products), product_rows)
    with_product = left_lookup(lines, products, "sls_prd_key", "product_number", broadcast_max_rows=None)
    customers = _key_map_side(customer_key_map(dim_customers), customer_rows)
    return left_lookup(with_product, customers, "sls_cust_id", "customer_id", broadcast_max_rows=None)


def fact_sales_wide(
    sources: Mapping[str, DataFrame],
    dim_products: DataFrame,
    dim_customers: DataFrame,
    product_rows: int | None = None,
    customer_rows: int | None = None,
    clean_lines: DataFrame | None = None,
) -> DataFrame:
    """The sales fact over given dimensions, with keys as bigint and money unnarrowed.

    ``clean_lines`` are sales lines cleaned earlier, to use instead of the source's.
    """
    lines = sources["crm_sales_details"] if clean_lines is None else clean_lines
    resolved = resolve_keys(lines, dim_products, dim_customers, product_rows, customer_rows)
    if clean_lines is None:
        resolved = clean_sales_wide(resolved, "product_key", "customer_key")
    return resolved.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        "order_date",
        "shipping_date",
        "due_date",
        "sales",
        "quantity",
        "price",
    )


@dataclass(frozen=True)
class Star:
    """The three built tables, in wide form (see :func:`declare`)."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    customer_rows: int | None = None
    product_rows: int | None = None

    def declared(self) -> Star:
        """The same tables cast to their declared output types."""
        return Star(
            declare(self.dim_customers, DIM_CUSTOMERS),
            declare(self.dim_products, DIM_PRODUCTS),
            declare(self.fact_sales, FACT_SALES),
            self.customer_rows,
            self.product_rows,
        )


def build_star(
    sources: Mapping[str, DataFrame],
    as_of: dt.datetime | str | Column,
    num_partitions: int | None = None,
    clean_lines: DataFrame | None = None,
) -> Star:
    """Build both dimensions (materialized once, by their numbering) and the fact (see :func:`fact_sales_wide`).

    The two dimensions are independent, so their jobs are submitted from two
    threads and share the cluster instead of waiting for each other.
    """
    spark = next(iter(sources.values())).sparkSession
    ensure_checkpoint_dir(spark)
    with ThreadPoolExecutor(max_workers=2, thread_name_prefix="dimension") as pool:
        customers_job = pool.submit(dim_customers_counted, sources, as_of, num_partitions)
        products_job = pool.submit(dim_products_counted, sources, num_partitions)
        customers, customer_count = customers_job.result()
        products, product_count = products_job.result()
    fact = fact_sales_wide(sources, products, customers, product_count, customer_count, clean_lines)
    return Star(customers, products, fact, customer_count, product_count)
