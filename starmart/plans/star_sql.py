"""SQL statements (DuckDB dialect) of the cleaning steps, the star and its lookups.

They restate, over the raw source tables registered as views, what the
Spark jobs return, so the two can be compared row for row. Each statement
shares the same chain of common table expressions, :data:`STAR_CTES`; the
engine drops the ones a statement does not use.
"""

from __future__ import annotations

from starmart.functions.columns_sql import (
    AS_OF,
    CATEGORY_ID,
    COUNTRY,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL,
    NAS_PREFIX,
    PARSE_TS,
    PARSE_YMD,
    PRODUCT_LINE,
    PRODUCT_NUMBER,
    REPAIRED_PRICE,
    REPAIRED_SALES,
    STRIP,
)

STAR_CTES = f"""
WITH
cust_ranked AS (
  SELECT *, {PARSE_TS.format(c="cst_create_date")} AS created,
    row_number() OVER (PARTITION BY cst_id ORDER BY {PARSE_TS.format(c="cst_create_date")} DESC NULLS LAST,
      cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,
      cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST, cst_create_date ASC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL
),
latest_customers AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date, created
  FROM cust_ranked WHERE rn = 1
),
clean_customers AS (
  SELECT CAST(cst_id AS BIGINT) AS cst_id, cst_key,
    {STRIP.format(c="cst_firstname")} AS cst_firstname,
    {STRIP.format(c="cst_lastname")} AS cst_lastname,
    {MARITAL.format(c="cst_marital_status")} AS cst_marital_status,
    {CRM_GENDER.format(c="cst_gndr")} AS cst_gndr,
    created AS cst_create_date
  FROM latest_customers
),
clean_demographics AS (
  SELECT {NAS_PREFIX.format(c="cid")} AS cid,
    CASE WHEN {PARSE_TS.format(c="bdate")} <= {AS_OF} THEN {PARSE_TS.format(c="bdate")} END AS bdate,
    {ERP_GENDER.format(c="gen")} AS gen
  FROM erp_cust_az12
),
clean_locations AS (
  SELECT replace(cid, '-', '') AS cid, {COUNTRY.format(c="cntry")} AS cntry FROM erp_loc_a101
),
products_split AS (
  SELECT CAST(prd_id AS BIGINT) AS prd_id,
    {CATEGORY_ID.format(c="prd_key")} AS category_id,
    {PRODUCT_NUMBER.format(c="prd_key")} AS product_number,
    prd_nm,
    CAST(coalesce(prd_cost, 0) AS DECIMAL(18,4)) AS cost,
    {PRODUCT_LINE.format(c="prd_line")} AS product_line,
    {PARSE_TS.format(c="prd_start_dt")} AS start_ts
  FROM crm_prd_info
),
clean_products AS (
  SELECT *, CASE WHEN product_number IS NOT NULL THEN
      CAST(CAST(lead(start_ts) OVER (PARTITION BY product_number ORDER BY start_ts ASC NULLS LAST, prd_id)
        AS DATE) - INTERVAL 1 DAY AS DATE) END AS end_date
  FROM products_split
),
clean_categories AS (
  SELECT "ID" AS id, "CAT" AS cat, "SUBCAT" AS subcat, "MAINTENANCE" AS maintenance FROM erp_px_cat_g1v2
),
clean_sales AS (
  SELECT sls_ord_num, sls_prd_key, CAST(sls_cust_id AS BIGINT) AS sls_cust_id,
    {PARSE_YMD.format(c="sls_order_dt")} AS order_date,
    {PARSE_YMD.format(c="sls_ship_dt")} AS shipping_date,
    {PARSE_YMD.format(c="sls_due_dt")} AS due_date,
    CAST({REPAIRED_SALES} AS DECIMAL(12,2)) AS sales,
    sls_quantity AS quantity,
    CAST({REPAIRED_PRICE} AS DECIMAL(10,2)) AS price
  FROM crm_sales_details
),
customer_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
    coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender,
    CAST(d.bdate AS DATE) AS birthdate, CAST(c.cst_create_date AS DATE) AS create_date
  FROM clean_customers c
  LEFT JOIN clean_demographics d ON c.cst_key = d.cid
  LEFT JOIN clean_locations l ON c.cst_key = l.cid
),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS LAST, customer_number ASC NULLS LAST,
      first_name ASC NULLS LAST, last_name ASC NULLS LAST, country ASC NULLS LAST,
      marital_status ASC NULLS LAST, gender ASC NULLS LAST, birthdate ASC NULLS LAST,
      create_date ASC NULLS LAST) AS INTEGER) AS customer_key, *
  FROM customer_rows
),
product_rows AS (
  SELECT p.prd_id AS product_id, p.product_number, p.prd_nm AS product_name, p.category_id,
    c.cat AS category, c.subcat AS subcategory, c.maintenance,
    CAST(ROUND(p.cost, 2) AS DECIMAL(10,2)) AS cost, p.product_line,
    CAST(p.start_ts AS DATE) AS start_date, p.start_ts
  FROM clean_products p LEFT JOIN clean_categories c ON p.category_id = c.id
  WHERE p.end_date IS NULL
),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_ts ASC NULLS LAST, product_number ASC NULLS LAST,
      product_id ASC NULLS LAST, product_name ASC NULLS LAST, category_id ASC NULLS LAST,
      category ASC NULLS LAST, subcategory ASC NULLS LAST, maintenance ASC NULLS LAST,
      cost ASC NULLS LAST, product_line ASC NULLS LAST, start_date ASC NULLS LAST) AS INTEGER) AS product_key,
    product_id, product_number, product_name, category_id, category, subcategory, maintenance,
    cost, product_line, start_date
  FROM product_rows
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.order_date, s.shipping_date,
    s.due_date, s.sales, s.quantity, s.price
  FROM clean_sales s
  LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
"""

DIM_CUSTOMERS = STAR_CTES + "SELECT * FROM dim_customers"
DIM_PRODUCTS = STAR_CTES + "SELECT * FROM dim_products"
FACT_SALES = STAR_CTES + "SELECT * FROM fact_sales"
KEY_MAP = (
    STAR_CTES
    + "SELECT 'customer' AS dimension, customer_key AS surrogate_key, CAST(customer_id AS VARCHAR) AS business_key "
    "FROM dim_customers UNION ALL "
    "SELECT 'product', product_key, product_number FROM dim_products"
)
CUSTOMER_SURROGATE_KEY = STAR_CTES + "SELECT customer_key, customer_id FROM dim_customers"
PRODUCT_SURROGATE_KEY = STAR_CTES + "SELECT product_key, product_id, product_number FROM dim_products"

CLEAN_CUSTOMERS = STAR_CTES + "SELECT * FROM clean_customers"
CLEAN_DEMOGRAPHICS = STAR_CTES + "SELECT * FROM clean_demographics"
CLEAN_LOCATIONS = STAR_CTES + "SELECT * FROM clean_locations"
CLEAN_PRODUCTS = (
    STAR_CTES
    + "SELECT prd_id, category_id, product_number, prd_nm, cost, product_line, start_ts, end_date FROM clean_products"
)
CLEAN_CATEGORIES = STAR_CTES + "SELECT * FROM clean_categories"
CLEAN_SALES = STAR_CTES + "SELECT * FROM clean_sales"

DROP_NULL_KEYS = "SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL"
LATEST_PER_KEY = (
    STAR_CTES
    + "SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date "
    "FROM latest_customers"
)
DERIVE_END_DATES = STAR_CTES + "SELECT prd_id, product_number, start_ts, end_date FROM clean_products"
CURRENT_VERSIONS = (
    STAR_CTES
    + "SELECT r.* FROM crm_prd_info r JOIN clean_products p ON r.prd_id = p.prd_id WHERE p.end_date IS NULL"
)
JOIN_DEMOGRAPHICS = (
    STAR_CTES
    + "SELECT c.cst_id, c.cst_key, d.bdate, d.gen "
    "FROM clean_customers c LEFT JOIN clean_demographics d ON c.cst_key = d.cid"
)
JOIN_LOCATION = (
    STAR_CTES
    + "SELECT c.cst_id, c.cst_key, l.cntry FROM clean_customers c LEFT JOIN clean_locations l ON c.cst_key = l.cid"
)
JOIN_CATEGORY = (
    STAR_CTES
    + "SELECT p.prd_id, p.category_id, c.cat, c.subcat, c.maintenance "
    "FROM clean_products p LEFT JOIN clean_categories c ON p.category_id = c.id"
)
LOOKUP_PRODUCT_KEY = (
    STAR_CTES
    + "SELECT s.sls_ord_num, s.sls_prd_key, p.product_key "
    "FROM clean_sales s LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number"
)
LOOKUP_CUSTOMER_KEY = (
    STAR_CTES
    + "SELECT s.sls_ord_num, s.sls_cust_id, c.customer_key "
    "FROM clean_sales s LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id"
)
PREFER_MASTER_SOURCE = (
    STAR_CTES
    + "SELECT c.cst_id, c.cst_key, c.cst_gndr AS crm_gender, d.gen AS erp_gender, "
    "coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender "
    "FROM clean_customers c LEFT JOIN clean_demographics d ON c.cst_key = d.cid"
)
CAST_ID = "SELECT cst_key, CAST(cst_id AS BIGINT) AS customer_id FROM crm_cust_info WHERE cst_id IS NOT NULL"
