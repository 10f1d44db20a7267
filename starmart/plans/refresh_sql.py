"""SQL statements (DuckDB dialect) of row counts per stage and of what loads leave in tables."""

from __future__ import annotations

from starmart.plans.star_sql import STAR_CTES

_CLEANED = {
    "crm_cust_info": "clean_customers",
    "crm_prd_info": "clean_products",
    "crm_sales_details": "clean_sales",
    "erp_cust_az12": "clean_demographics",
    "erp_loc_a101": "clean_locations",
    "erp_px_cat_g1v2": "clean_categories",
}
_TABLES = ("dim_customers", "dim_products", "fact_sales")

STAGE_ROW_COUNTS = STAR_CTES + " UNION ALL ".join(
    [f"SELECT 'extract' AS stage, '{t}' AS table_name, count(*) AS rows FROM {t}" for t in _CLEANED]
    + [f"SELECT 'clean', '{t}', count(*) FROM {c}" for t, c in _CLEANED.items()]
    + [f"SELECT 'transform', '{t}', count(*) FROM {t}" for t in _TABLES]
    + [f"SELECT 'load', '{t}', count(*) FROM {t}" for t in _TABLES]
)

# A refresh reports the same counts it would report without writing.
FULL_REFRESH = STAGE_ROW_COUNTS

TABLE_ROWS = STAR_CTES + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in _TABLES
)

RELOADED_PRODUCTS = STAR_CTES + """
SELECT product_key, CAST(product_id AS INTEGER) AS product_id, product_number, product_name, category_id,
  category, subcategory, maintenance, cost, product_line, start_date
FROM dim_products
"""

SOURCE_ROWS = " UNION ALL ".join(
    f"SELECT '{t}' AS source, count(*) AS rows FROM {t}" for t in _CLEANED
)

DAILY_SALES = STAR_CTES + """
SELECT order_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(sales) AS DECIMAL(22,2)) AS sales
FROM clean_sales GROUP BY order_date
"""
