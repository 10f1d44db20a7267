"""Erase customers on request, in the source tables and in the warehouse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import WHITESPACE
from starmart.plans.deliveries import keeping_delivery, keeps_deliveries
from starmart.plans.star import build_star
from starmart.schemas import SOURCE_SCHEMAS
from starmart.session import bounded_broadcast, materialize
from starmart.sinks.warehouse import forget_previous_rows, load_star
from starmart.sources.tables import read_sources

# Source tables that name customers by number: the column that does, and what their removed rows are counted as.
NUMBERED_TABLES = {
    "crm_cust_info": ("cst_key", "crm_rows"),
    "erp_cust_az12": ("cid", "demographics_rows"),
    "erp_loc_a101": ("cid", "location_rows"),
}


def plain_customer_number(number: Column | str) -> Column:
    """A customer number as all sources agree on it: upper case, without white space, dashes and one leading ``NAS``."""
    column = F.col(number) if isinstance(number, str) else number
    return F.regexp_replace(F.translate(F.upper(column), WHITESPACE + "-", ""), "^NAS", "")


def without_customers(sources: Mapping[str, DataFrame], requested: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The four source tables that know customers, without the requested ones, and what that changes.

    ``requested`` has ``customer_number`` in any spelling. All rows with such a
    number go. Sales lines stay with their amounts, but lose a customer id
    that any removed row bears. The report has one row per requested number:
    the rows removed from each table and the sales lines unlinked; a line
    counts for every number that shares its id.
    """
    numbers = requested.select(plain_customer_number("customer_number").alias("customer_number"))
    numbers = materialize(numbers.where("customer_number is not null").distinct(), "requested-customers")
    sought = bounded_broadcast(numbers)

    kept, report = {}, numbers
    for table, (column, count) in NUMBERED_TABLES.items():
        rows = sources[table].withColumn("customer_number", plain_customer_number(column))
        kept[table] = rows.join(sought, "customer_number", "left_anti").select(sources[table].columns)
        removed = rows.join(sought, "customer_number", "left_semi")
        report = report.join(removed.groupBy("customer_number").agg(F.count(F.lit(1)).alias(count)), "customer_number", "left")

    customers = sources["crm_cust_info"].select(plain_customer_number("cst_key").alias("customer_number"), "cst_id")
    ids = customers.where("cst_id is not null").join(sought, "customer_number", "left_semi").distinct()
    ids = materialize(ids, "requested-ids")

    sales = sources["crm_sales_details"]
    erased = bounded_broadcast(ids.select(F.col("cst_id").alias("erased_id")).distinct())
    linked = sales.join(erased, F.col("sls_cust_id") == F.col("erased_id"), "left")
    still = F.when(F.col("erased_id").isNull(), F.col("sls_cust_id")).alias("sls_cust_id")
    kept["crm_sales_details"] = linked.select(*[still if c == "sls_cust_id" else F.col(c) for c in sales.columns])

    lines = sales.groupBy(F.col("sls_cust_id").alias("cst_id")).agg(F.count(F.lit(1)).alias("lines"))
    unlinked = ids.join(lines, "cst_id").groupBy("customer_number").agg(F.sum("lines").alias("sales_lines"))
    report = report.join(unlinked, "customer_number", "left")
    return kept, report.na.fill(0)


def erase_customers(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    database: str,
    requested: DataFrame,
    as_of: dt.datetime | str,
) -> DataFrame:
    """Write the source tables without the requested customers and reload the warehouse from them.

    The four changed tables are written below ``target_dir``, a new folder,
    under their own names, to take the place of those in ``source_dir``. The
    star is then built from them and replaces that in ``database`` after its
    checks. The rows that the warehouse keeps from before this load, and for later
    deliveries, are replaced as well. A run that stops midway is repeated with another new
    folder. Returns the report of :func:`without_customers`.
    """
    sources = read_sources(spark, source_dir)
    kept, report = without_customers(sources, requested)
    report = materialize(report, "erased-customers")
    for table, rows in kept.items():
        path = f"{target_dir.rstrip('/')}/{table}.parquet"
        rows.write.parquet(path)
        sources[table] = spark.read.schema(SOURCE_SCHEMAS[table]).parquet(path)
    star = build_star(sources, as_of)
    load_star(
        spark,
        database,
        {"dim_customers": star.dim_customers, "dim_products": star.dim_products, "fact_sales": star.fact_sales},
    )
    for table in ("dim_customers", "fact_sales"):
        forget_previous_rows(spark, database, table)
    if keeps_deliveries(spark, database):
        with keeping_delivery(spark, database, sources, "after erasure", alone=True):
            pass
    return report
