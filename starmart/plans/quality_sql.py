"""SQL statements (DuckDB dialect) of the data-quality jobs and the warehouse checks."""

from __future__ import annotations

import re

from starmart.functions.columns_sql import (
    COUNTRY,
    CRM_GENDER,
    ERP_GENDER,
    INVALID_PRICE,
    MARITAL,
    PRODUCT_LINE,
    INVALID_SALES,
    PARSE_YMD,
    REPAIRED_PRICE,
    REPAIRED_SALES,
    STRIP,
)
from starmart.plans.star_sql import STAR_CTES
from starmart.schemas import SOURCE_SCHEMAS, WAREHOUSE_TABLES, column_types

UNCATEGORIZED_PRODUCTS = (
    STAR_CTES + "SELECT category_id, count(*) AS products FROM dim_products WHERE category IS NULL GROUP BY 1"
)

SALES_REPAIR_AUDIT = f"""
SELECT
  CASE WHEN NOT {INVALID_SALES} THEN 'kept' WHEN {REPAIRED_SALES} IS NOT NULL THEN 'repaired' ELSE 'lost' END
    AS sales_outcome,
  CASE WHEN NOT {INVALID_PRICE} THEN 'kept' WHEN {REPAIRED_PRICE} IS NOT NULL THEN 'repaired' ELSE 'lost' END
    AS price_outcome,
  count(*) AS rows
FROM crm_sales_details GROUP BY 1, 2
"""

DATE_QUALITY_PROFILE = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE {c} = 0) AS zeros,
  count(*) FILTER (WHERE {c} <> 0 AND length(CAST({c} AS VARCHAR)) <> 8) AS wrong_length,
  count(*) FILTER (WHERE length(CAST({c} AS VARCHAR)) = 8 AND {PARSE_YMD.format(c=c)} IS NULL) AS impossible,
  count(*) FILTER (WHERE {PARSE_YMD.format(c=c)} IS NOT NULL) AS valid,
  """
    + (
        f"count(*) FILTER (WHERE {PARSE_YMD.format(c='sls_ship_dt')} < {PARSE_YMD.format(c='sls_order_dt')})"
        if c == "sls_ship_dt"
        else "CAST(0 AS BIGINT)"
    )
    + " AS ship_before_order FROM crm_sales_details"
    for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
)

SALES_QUARANTINE = STAR_CTES + """
SELECT *, CASE WHEN product_key IS NULL AND customer_key IS NULL THEN 'both'
  WHEN product_key IS NULL THEN 'product' ELSE 'customer' END AS reason
FROM fact_sales WHERE product_key IS NULL OR customer_key IS NULL
"""

ORPHAN_COUNTS = STAR_CTES + """
SELECT count(*) FILTER (WHERE product_key IS NULL) AS products_unmatched,
  count(*) FILTER (WHERE customer_key IS NULL) AS customers_unmatched
FROM fact_sales
"""

SOURCE_NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
    f"count(*) - count({name}) AS nulls, "
    + (f"count(*) FILTER (WHERE {STRIP.format(c=name)} = '')" if typ == "string" else "CAST(0 AS BIGINT)")
    + f" AS blanks FROM {table}"
    for table, ddl in SOURCE_SCHEMAS.items()
    for name, typ in column_types(ddl)
)

DUPLICATE_SOURCE_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows, "
    f"count(*) FILTER (WHERE n > 1) AS repeated_groups "
    f"FROM (SELECT {', '.join(n for n, _ in column_types(ddl))}, count(*) AS n FROM {table} GROUP BY ALL)"
    for table, ddl in SOURCE_SCHEMAS.items()
)

# Each lookup is measured on the joins themselves: left rows are numbered,
# joined, and counted per number.
LOOKUP_FANOUT = STAR_CTES + """
, l1 AS (SELECT row_number() OVER () AS lid, cst_key FROM clean_customers),
o1 AS (SELECT l1.lid, l1.cst_key, d.cid AS hit FROM l1 LEFT JOIN clean_demographics d ON l1.cst_key = d.cid),
l2 AS (SELECT row_number() OVER () AS lid, cst_key FROM o1),
o2 AS (SELECT l2.lid, l.cid AS hit FROM l2 LEFT JOIN clean_locations l ON l2.cst_key = l.cid),
l3 AS (SELECT row_number() OVER () AS lid, category_id FROM clean_products WHERE end_date IS NULL),
o3 AS (SELECT l3.lid, c.id AS hit FROM l3 LEFT JOIN clean_categories c ON l3.category_id = c.id),
l4 AS (SELECT row_number() OVER () AS lid, sls_prd_key, sls_cust_id FROM clean_sales),
o4 AS (SELECT l4.lid, l4.sls_cust_id, p.product_number AS hit FROM l4
       LEFT JOIN dim_products p ON l4.sls_prd_key = p.product_number),
l5 AS (SELECT row_number() OVER () AS lid, sls_cust_id FROM o4),
o5 AS (SELECT l5.lid, c.customer_id AS hit FROM l5 LEFT JOIN dim_customers c ON l5.sls_cust_id = c.customer_id),
stats AS (
  SELECT 'demographics' AS join_name, (SELECT count(*) FROM l1) AS left_rows, lid, hit FROM o1
  UNION ALL SELECT 'location', (SELECT count(*) FROM l2), lid, hit FROM o2
  UNION ALL SELECT 'category', (SELECT count(*) FROM l3), lid, CAST(hit AS VARCHAR) FROM o3
  UNION ALL SELECT 'product_key', (SELECT count(*) FROM l4), lid, hit FROM o4
  UNION ALL SELECT 'customer_key', (SELECT count(*) FROM l5), lid, CAST(hit AS VARCHAR) FROM o5
),
per_left AS (
  SELECT join_name, left_rows, lid, count(*) AS out_rows, count(hit) AS matches FROM stats GROUP BY ALL
)
SELECT join_name, max(left_rows) AS left_rows, sum(out_rows) AS output_rows,
  count(*) FILTER (WHERE matches = 0) AS unmatched_rows, count(*) FILTER (WHERE matches >= 2) AS fanned_rows
FROM per_left GROUP BY join_name
"""

BUSINESS_KEY_DUPLICATES = STAR_CTES + """
, dup AS (
  SELECT 'dim_customers' AS table_name, CAST(customer_id AS VARCHAR) AS business_key, count(*) AS rows
  FROM dim_customers GROUP BY 2 HAVING count(*) > 1
  UNION ALL
  SELECT 'dim_products', product_number, count(*) FROM dim_products GROUP BY 2 HAVING count(*) > 1
)
SELECT d.table_name, d.business_key, d.rows,
  (SELECT count(*) FROM crm_sales_details s WHERE
     (d.table_name = 'dim_customers' AND CAST(s.sls_cust_id AS VARCHAR) = d.business_key)
     OR (d.table_name = 'dim_products' AND s.sls_prd_key = d.business_key)) AS sales_lines
FROM dup d
"""


def _violation(name: str, typ: str) -> str:
    t = typ.lower()
    m = re.fullmatch(r"varchar\((\d+)\)", t)
    if m:
        return f"length({name}) > {m.group(1)}"
    if t == "int":
        return f"({name} < -2147483648 OR {name} > 2147483647)"
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", t)
    if m:
        p, s = int(m.group(1)), int(m.group(2))
        return f"abs(ROUND({name}, {s})) >= {10 ** (p - s)}"
    if t == "date":
        return f"(year({name}) < 1000 OR year({name}) > 9999)"
    return "false"


CONFORM_TYPES = STAR_CTES + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
    f"count(*) FILTER (WHERE {_violation(name, typ)}) AS violations FROM {table}"
    for table, ddl in WAREHOUSE_TABLES.items()
    for name, typ in column_types(ddl)
)

CHECK_PRIMARY_KEY = STAR_CTES + """
SELECT 'dim_customers' AS table_name, 'customer_key' AS key_column, CAST(customer_key AS VARCHAR) AS key_value,
  count(*) AS rows
FROM dim_customers GROUP BY customer_key HAVING customer_key IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_products', 'product_key', CAST(product_key AS VARCHAR), count(*)
FROM dim_products GROUP BY product_key HAVING product_key IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEY = STAR_CTES + """
SELECT 'product_key' AS key_column, product_key AS key_value, count(*) AS rows FROM fact_sales
WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_products) GROUP BY 2
UNION ALL
SELECT 'customer_key', customer_key, count(*) FROM fact_sales
WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customers) GROUP BY 2
"""

UNMAPPED_CODES = " UNION ALL ".join(
    f"SELECT '{table}.{column}' AS source, {column} AS raw, count(*) AS rows FROM {table} "
    f"WHERE {decoded.format(c=column)} = 'n/a' GROUP BY {column}"
    for table, column, decoded in (
        ("crm_cust_info", "cst_marital_status", MARITAL),
        ("crm_cust_info", "cst_gndr", CRM_GENDER),
        ("erp_cust_az12", "gen", ERP_GENDER),
        ("crm_prd_info", "prd_line", PRODUCT_LINE),
    )
)

COUNTRY_SPELLINGS = (
    "SELECT cntry, " + COUNTRY.format(c="cntry") + " AS country, count(*) AS rows FROM erp_loc_a101 GROUP BY ALL"
)

CUSTOMER_SOURCE_CONFLICTS = STAR_CTES + """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM clean_customers c JOIN clean_demographics d ON c.cst_key = d.cid
WHERE c.cst_gndr <> 'n/a' AND d.gen <> 'n/a' AND c.cst_gndr <> d.gen
"""

SHIPPING_LEAD_TIMES = STAR_CTES + """
SELECT 'shipping' AS measure, CAST(year(order_date) AS INTEGER) AS order_year,
  CAST(shipping_date - order_date AS INTEGER) AS days, count(*) AS lines
FROM clean_sales WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'due', CAST(year(order_date) AS INTEGER), CAST(due_date - order_date AS INTEGER), count(*)
FROM clean_sales WHERE order_date IS NOT NULL AND due_date IS NOT NULL GROUP BY ALL
"""

PRODUCT_VERSION_HISTORY = STAR_CTES + """
SELECT prd_id, product_number, category_id, CAST(start_ts AS DATE) AS valid_from, end_date AS valid_to,
  end_date IS NULL AS is_current
FROM clean_products
"""
