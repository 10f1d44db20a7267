"""Declared schemas: the six sources, the built tables and the warehouse tables.

Sources arrive untyped or loosely typed (CSV text, Parquet written by other
tools); every reader binds columns by their normalized name and casts to the
types declared here, so column order and header case never matter.
"""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

# Source tables, in the order a full refresh reads them, with their types.
# Ids are 64-bit, money is decimal(18,4), sales dates are yyyyMMdd integers
# and every other column is text, parsed later by the cleaning steps.
SOURCE_SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date string"
    ),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost decimal(18,4), "
        "prd_line string, prd_start_dt string, prd_end_dt string"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt bigint, "
        "sls_ship_dt bigint, sls_due_dt bigint, sls_sales decimal(18,4), sls_quantity int, "
        "sls_price decimal(18,4)"
    ),
    "erp_cust_az12": "cid string, bdate string, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

SOURCE_NAMES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Where each source's extract file lives under a base folder.
SOURCE_FILES: dict[str, str] = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}

# Output of the three builds, as the jobs return them.
DIM_CUSTOMERS = (
    "customer_key int, customer_id bigint, customer_number string, first_name string, "
    "last_name string, country string, marital_status string, gender string, "
    "birthdate date, create_date date"
)
DIM_PRODUCTS = (
    "product_key int, product_id bigint, product_number string, product_name string, "
    "category_id string, category string, subcategory string, maintenance string, "
    "cost decimal(10,2), product_line string, start_date date"
)
FACT_SALES = (
    "order_number string, product_key int, customer_key int, order_date date, "
    "shipping_date date, due_date date, sales decimal(12,2), quantity int, price decimal(10,2)"
)

# Warehouse tables as the star schema's DDL declares them. Text lengths are
# enforced by Spark on insert for varchar columns.
WAREHOUSE_TABLES: dict[str, str] = {
    "dim_customers": (
        "customer_key int, customer_id int, customer_number varchar(50), first_name varchar(50), "
        "last_name varchar(50), country varchar(50), marital_status varchar(20), "
        "gender varchar(20), birthdate date, create_date date"
    ),
    "dim_products": (
        "product_key int, product_id int, product_number varchar(50), product_name varchar(100), "
        "category_id varchar(50), category varchar(50), subcategory varchar(50), "
        "maintenance varchar(20), cost decimal(10,2), product_line varchar(50), start_date date"
    ),
    "fact_sales": (
        "order_number varchar(50), product_key int, customer_key int, order_date date, "
        "shipping_date date, due_date date, sales decimal(12,2), quantity int, price decimal(10,2)"
    ),
}

# Load order: dimensions before the fact that refers to them.
WAREHOUSE_ORDER: tuple[str, ...] = ("dim_customers", "dim_products", "fact_sales")

# Surrogate and foreign keys of the star.
PRIMARY_KEYS = {"dim_customers": "customer_key", "dim_products": "product_key"}
FOREIGN_KEYS = {"product_key": ("dim_products", "product_key"), "customer_key": ("dim_customers", "customer_key")}


def struct(ddl: str) -> StructType:
    """Parse a ``name type, ...`` string into a StructType."""
    return StructType.fromDDL(ddl)


def columns(ddl: str) -> list[str]:
    """Column names of a ``name type, ...`` string, in order."""
    return [name for name, _ in column_types(ddl)]


def column_types(ddl: str) -> list[tuple[str, str]]:
    """``(name, type)`` pairs of a ``name type, ...`` string, types as written."""
    parts = re.split(r",(?![^()]*\))", ddl)
    return [tuple(p.strip().split(None, 1)) for p in parts if p.strip()]
