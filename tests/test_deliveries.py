"""A warehouse brought up to date by deliveries, against one full refresh over all of them."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from starmart.plans.deliveries import refresh_incremental
from starmart.plans.refresh import full_refresh
from starmart.schemas import SOURCE_NAMES, SOURCE_SCHEMAS
from starmart.sinks.warehouse import StarValidationError, qualified
from tests.builders import customers, products, sales, table

AS_OF = "2025-01-01 00:00:00"


def test_later_rows_reach_lines_already_held(spark, tmp_path):
    database = f"deliveries_{uuid.uuid4().hex[:8]}"
    first = {
        "crm_cust_info": customers(spark, {"cst_id": 1, "cst_lastname": "Old", "cst_create_date": "2020-01-01"}),
        "crm_prd_info": products(spark, {"prd_id": 1, "prd_cost": 10, "prd_start_dt": "2019-01-01"}),
        "crm_sales_details": sales(spark, {"sls_cust_id": 1}, {"sls_cust_id": 2}, {"sls_cust_id": 2}, {"sls_cust_id": None}),
        "erp_cust_az12": table(spark, "erp_cust_az12", []),
        "erp_loc_a101": table(spark, "erp_loc_a101", []),
        "erp_px_cat_g1v2": table(spark, "erp_px_cat_g1v2", [("KI_TC", "Kitchen", "Kettles", "No")]),
    }
    for name, rows in first.items():
        rows.write.parquet(f"{tmp_path}/first/{name}.parquet")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/{database}'")
    full_refresh(spark, f"{tmp_path}/first", database, as_of=AS_OF, delivery="monday")

    def held() -> list[tuple]:
        fact, people, goods = (spark.table(qualified(database, t)) for t in ("fact_sales", "dim_customers", "dim_products"))
        lines = fact.join(people, "customer_key", "left").join(goods, "product_key", "left")
        return sorted((r.customer_id or 0, r.last_name or "", r.country or "", int(r.cost)) for r in lines.collect())

    assert held() == [(0, "", "", 10)] * 3 + [(1, "Old", "", 10)]

    second = {
        "crm_cust_info": customers(
            spark,
            {"cst_id": 1, "cst_lastname": "New", "cst_create_date": "2021-01-01"},
            {"cst_id": 2, "cst_key": "AW2", "cst_lastname": "Late", "cst_create_date": "2021-01-01"},
        ),
        "crm_prd_info": products(spark, {"prd_id": 2, "prd_cost": 20, "prd_start_dt": "2021-01-01"}),
        "crm_sales_details": sales(spark, {"sls_cust_id": 1}),
        "erp_loc_a101": table(spark, "erp_loc_a101", [("AW-2", "DE")]),
    }
    wanted = [(0, "", "", 20), (1, "New", "", 20), (1, "New", "", 20), (2, "Late", "Germany", 20), (2, "Late", "Germany", 20)]
    refresh_incremental(spark, database, second, "tuesday", AS_OF)
    assert held() == wanted
    # The same delivery again, as after a broken run, changes nothing.
    refresh_incremental(spark, database, second, "tuesday", AS_OF)
    assert held() == wanted

    too_long = {"crm_cust_info": customers(spark, {"cst_id": 3, "cst_key": "AW3", "cst_lastname": "x" * 51})}
    with pytest.raises(StarValidationError, match="last_name"):
        refresh_incremental(spark, database, too_long, "wednesday", AS_OF)
    refresh_incremental(spark, database, {}, "thursday", AS_OF)
    assert held() == wanted and spark.table(qualified(database, "dim_customers")).count() == 2


def test_a_delivery_is_read_and_cleaned_once(spark, tmp_path):
    database = f"deliveries_{uuid.uuid4().hex[:8]}"
    for name in SOURCE_NAMES:
        spark.createDataFrame([], SOURCE_SCHEMAS[name]).write.parquet(f"{tmp_path}/first/{name}.parquet")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/{database}'")
    full_refresh(spark, f"{tmp_path}/first", database, as_of=AS_OF, delivery="monday")
    # Order numbers that differ whenever the lines are read again.
    lines = sales(spark, {"sls_cust_id": 1}, {"sls_cust_id": 2}).withColumn("sls_ord_num", F.expr("uuid()"))
    refresh_incremental(spark, database, {"crm_sales_details": lines}, "tuesday", AS_OF)
    loaded = {r[0] for r in spark.table(qualified(database, "fact_sales")).select("order_number").collect()}
    refresh_incremental(spark, database, {}, "wednesday", AS_OF)
    assert {r[0] for r in spark.table(qualified(database, "fact_sales")).select("order_number").collect()} == loaded
    assert len(loaded) == 2
