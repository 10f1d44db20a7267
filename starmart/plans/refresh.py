"""The nightly full refresh, its row counts per stage, and previews of its outputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import run_start
from starmart.operators import drop_null_keys
from starmart.operators.profile import union_all
from starmart.plans.cleaning import (
    clean_categories,
    clean_customers,
    clean_demographics,
    clean_locations,
    clean_products,
    clean_sales,
)
from starmart.plans.deliveries import keeping_delivery
from starmart.plans.star import Star, build_star
from starmart.schemas import SOURCE_NAMES, WAREHOUSE_ORDER
from starmart.sinks.warehouse import create_star_schema, load_star_measured, qualified
from starmart.sources.csv_files import extract_sources
from starmart.sources.tables import read_sources

STAGE_COUNTS_SCHEMA = "stage string, table_name string, rows bigint"


def cleaned_sources(sources: Mapping[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """Each source after its cleaning step, keyed by the source table name."""
    return {
        "crm_cust_info": clean_customers(sources["crm_cust_info"]),
        "crm_prd_info": clean_products(sources["crm_prd_info"]),
        "crm_sales_details": clean_sales(sources["crm_sales_details"]),
        "erp_cust_az12": clean_demographics(sources["erp_cust_az12"], as_of),
        "erp_loc_a101": clean_locations(sources["erp_loc_a101"]),
        "erp_px_cat_g1v2": clean_categories(sources["erp_px_cat_g1v2"]),
    }


def star_tables(star: Star) -> dict[str, DataFrame]:
    declared = star.declared()
    return {
        "dim_customers": declared.dim_customers,
        "dim_products": declared.dim_products,
        "fact_sales": declared.fact_sales,
    }


def _source_and_clean_counts(
    sources: Mapping[str, DataFrame], as_of
) -> list[tuple[str, str, int]]:
    """Rows of each source and each cleaned source.

    The twelve counts are independent small jobs, submitted concurrently.
    Cleaning keeps one record for each customer id, so their number is that of the
    ids, which takes no second ordering of whole records.
    """
    cleaned = cleaned_sources(sources, as_of)
    cleaned["crm_cust_info"] = drop_null_keys(sources["crm_cust_info"], "cst_id").select("cst_id").distinct()
    tasks = [("extract", name, sources[name]) for name in SOURCE_NAMES]
    tasks += [("clean", name, cleaned[name]) for name in SOURCE_NAMES]
    with ThreadPoolExecutor(max_workers=4, thread_name_prefix="stage-count") as pool:
        counts = list(pool.map(lambda task: task[2].count(), tasks))
    return [(stage, name, n) for (stage, name, _), n in zip(tasks, counts)]


def stage_row_counts(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Row counts after read, clean, transform and (would-be) load, writing nothing."""
    as_of = as_of or run_start(spark)
    star = build_star(sources, as_of)
    rows = _source_and_clean_counts(sources, as_of)
    # The dimensions' sizes are known from their numbering; the fact is counted.
    rows += [
        ("transform", "dim_customers", star.customer_rows),
        ("transform", "dim_products", star.product_rows),
        ("transform", "fact_sales", star.fact_sales.count()),
    ]
    rows += [("load", name, n) for stage, name, n in rows if stage == "transform"]
    return spark.createDataFrame(rows, STAGE_COUNTS_SCHEMA)


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    database: str,
    as_of: dt.datetime | str | None = None,
    fmt: str = "parquet",
    on_table_loaded: Callable[[str], None] | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Read the six sources, build the star, validate it and replace the three tables.

    ``fmt`` is ``csv`` for a folder of headed extract files, else the format
    of the source tables. One ``as_of`` is used for the whole run. Every table
    is written once, beside the rows that readers still see, while its row
    count and type violations are measured; the tables switch to their new
    rows after every check, and a violation raises leaving them as they were. Because surrogate keys are
    a pure function of the input and every table is replaced, never
    appended, running the refresh again after an interruption leaves exactly
    the tables of one uninterrupted run. With a ``delivery`` name, what later deliveries need
    is kept as well (see :mod:`starmart.plans.deliveries`). Returns the 18 stage counts.
    """
    as_of = as_of or run_start(spark)
    # Writing is heavy enough per row to be worth spreading a sales extract held in few blocks.
    if fmt == "csv":
        sources = extract_sources(spark, source_dir)
    else:
        sources = read_sources(spark, source_dir, fmt=fmt, spread=["crm_sales_details"])
    create_star_schema(spark, database)
    keeping = nullcontext() if delivery is None else keeping_delivery(spark, database, sources, delivery, alone=True)
    with keeping as kept:
        star = build_star(kept or sources, as_of, clean_lines=kept and kept["crm_sales_details"])
        counts = _source_and_clean_counts(sources, as_of)
        wide = {"dim_customers": star.dim_customers, "dim_products": star.dim_products, "fact_sales": star.fact_sales}
        loaded, staged = load_star_measured(spark, database, wide, on_table_loaded=on_table_loaded)
    counts += [
        ("transform", "dim_customers", star.customer_rows),
        ("transform", "dim_products", star.product_rows),
        ("transform", "fact_sales", staged["fact_sales"].rows),
    ]
    counts += [("load", r.table_name, int(r.rows)) for r in loaded.collect()]
    return spark.createDataFrame(counts, STAGE_COUNTS_SCHEMA)


def loaded_sales(spark: SparkSession, database: str) -> DataFrame:
    """Every line of the loaded fact with the main attributes of its customer and product."""
    fact, customers, products = (spark.table(qualified(database, t)) for t in ("fact_sales", "dim_customers", "dim_products"))
    joined = fact.join(customers, "customer_key", "left").join(products, "product_key", "left")
    return joined.select(
        "order_number", "order_date", "quantity", "price", "sales",
        "customer_number", "country", "birthdate",
        "product_number", "category", "cost",
    )


def preview_rows(tables: Mapping[str, DataFrame], n: int = 5) -> DataFrame:
    """The first ``n`` rows of each table in a fixed order, each row as JSON text.

    Each table is ordered by all its columns (keys first), so the preview is
    the same on every run; only ``n`` rows per table are kept, by a top-k
    that never sorts the whole table in one task.
    """
    parts = []
    for name, df in tables.items():
        order = [F.col(c).asc_nulls_last() for c in df.columns]
        top = df.orderBy(*order).limit(n)
        position = F.row_number().over(Window.orderBy(*order))
        parts.append(
            top.select(
                F.lit(name).alias("table_name"),
                position.cast("int").alias("position"),
                F.to_json(F.struct(*df.columns)).alias("row"),
            )
        )
    return union_all(parts)
