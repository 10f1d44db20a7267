"""Warehouse loads: binding by name, checks before writes, replace not append."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from starmart.plans.refresh import star_tables
from starmart.plans.star import build_star
from starmart.sinks.warehouse import (
    StarValidationError,
    create_star_schema,
    load_star,
    qualified,
    reload_table,
)
from tests.builders import customers, products, sales, table

AS_OF = dt.datetime(2026, 1, 1)


def small_sources(spark, order_number="B301"):
    return {
        "crm_cust_info": customers(spark, {}, {"cst_id": 2, "cst_key": "AW2"}),
        "erp_cust_az12": table(spark, "erp_cust_az12", [("NASAW1", "1980-01-01", "F")]),
        "erp_loc_a101": table(spark, "erp_loc_a101", [("AW-1", "DE")]),
        "crm_prd_info": products(spark, {}),
        "erp_px_cat_g1v2": table(spark, "erp_px_cat_g1v2", [("KI_TC", "Kitchen", "Tea", "Yes")]),
        "crm_sales_details": sales(spark, {"sls_ord_num": order_number}, {"sls_cust_id": 2}),
    }


@pytest.fixture()
def database(spark, tmp_path):
    name = f"wh_{uuid.uuid4().hex[:8]}"
    create_star_schema(spark, name, location=str(tmp_path / name))
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")


def test_reload_binds_by_name_and_replaces_rows(spark, database):
    tables = star_tables(build_star(small_sources(spark), AS_OF))
    target = qualified(database, "dim_products")
    products_df = tables["dim_products"]
    older = products_df.withColumn("product_key", F.col("product_key") + 100)
    reload_table(older, target)
    reversed_cols = products_df.select(*reversed(products_df.columns))
    assert reload_table(reversed_cols, target) == 1
    assert reload_table(reversed_cols, target) == 1
    row = spark.table(target).first()
    assert (row.product_key, row.product_number, row.category) == (1, "KT-4410", "Kitchen")


def test_load_replaces_all_three_tables(spark, database):
    tables = star_tables(build_star(small_sources(spark), AS_OF))
    first = {r.table_name: r.rows for r in load_star(spark, database, tables).collect()}
    second = {r.table_name: r.rows for r in load_star(spark, database, tables).collect()}
    assert first == second == {"dim_customers": 2, "dim_products": 1, "fact_sales": 2}


def test_failed_check_writes_nothing(spark, database):
    good = star_tables(build_star(small_sources(spark), AS_OF))
    load_star(spark, database, good)
    bad = star_tables(build_star(small_sources(spark, order_number="SO" + "9" * 60), AS_OF))
    with pytest.raises(StarValidationError, match="order_number"):
        load_star(spark, database, bad)
    held = spark.table(qualified(database, "fact_sales")).collect()
    assert sorted(r.order_number for r in held) == ["B301", "B301"]


def fact_files(spark, database):
    return {r.file for r in spark.table(qualified(database, "fact_sales")).select(F.input_file_name().alias("file")).collect()}


def test_readers_keep_the_old_rows_until_a_table_switches(spark, database):
    load_star(spark, database, star_tables(build_star(small_sources(spark, "OLD"), AS_OF)))
    before, seen = spark.table(qualified(database, "fact_sales")), {}

    def look(table: str) -> None:
        seen[table] = {r.order_number for r in spark.table(qualified(database, "fact_sales")).collect()}

    new = star_tables(build_star(small_sources(spark, "NEW"), AS_OF))
    load_star(spark, database, new, on_table_loaded=look)
    assert seen == {"dim_customers": {"OLD", "B301"}, "dim_products": {"OLD", "B301"}, "fact_sales": {"NEW", "B301"}}
    # A query planned before the load still finds its files, and so does the standby table.
    assert {r.order_number for r in before.collect()} == {"OLD", "B301"}
    standby = spark.table(qualified(database, "fact_sales_standby"))
    assert {r.order_number for r in standby.collect()} == {"OLD", "B301"}


def test_what_a_broken_run_left_is_replaced(spark, database):
    from starmart.sinks.warehouse import stage_table

    tables = star_tables(build_star(small_sources(spark, "OLD"), AS_OF))
    load_star(spark, database, tables)
    live = fact_files(spark, database)
    stage_table(spark, database, "fact_sales", tables["fact_sales"])  # a run that stops before it publishes
    assert fact_files(spark, database) == live
    for order in ("SECOND", "THIRD"):
        load_star(spark, database, star_tables(build_star(small_sources(spark, order), AS_OF)))
        held = spark.table(qualified(database, "fact_sales")).collect()
        assert sorted(r.order_number for r in held) == ["B301", order]
    folders = {f.rsplit("/", 2)[1] for f in live | fact_files(spark, database)}
    assert folders <= {"fact_sales", "fact_sales_second"}


def test_duplicate_surrogate_key_is_refused(spark, database):
    good = star_tables(build_star(small_sources(spark), AS_OF))
    dup = dict(good)
    dup["dim_customers"] = good["dim_customers"].withColumn("customer_key", F.lit(1))
    with pytest.raises(StarValidationError, match="check_primary_key"):
        load_star(spark, database, dup)


def test_validation_alone_reports_without_writing(spark):
    from starmart.sinks.warehouse import validate_star

    star = build_star(small_sources(spark, order_number="SO" + "1" * 60), AS_OF)
    tables = {"dim_customers": star.dim_customers, "dim_products": star.dim_products, "fact_sales": star.fact_sales}
    with pytest.raises(StarValidationError, match="fact_sales.order_number: 1 value"):
        validate_star(tables)


def test_fact_job_logs_orphans_without_dropping_lines(spark, caplog):
    import logging
    import time

    from starmart.plans.quality import with_orphan_report

    star = build_star(small_sources(spark), AS_OF).declared()
    lines = star.fact_sales.unionByName(star.fact_sales.withColumn("product_key", F.lit(None).cast("int")))
    with caplog.at_level(logging.WARNING, logger="starmart.fact_sales"):
        assert with_orphan_report(lines).count() == 4
        for _ in range(50):
            if "products unmatched" in caplog.text:
                break
            time.sleep(0.1)
    assert "fact_sales: 2 lines with products unmatched" in caplog.text
