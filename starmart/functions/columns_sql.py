"""SQL statements (DuckDB dialect) of the column functions applied to their source columns.

Each restates, over the raw source tables registered as views, what the
matching Spark job returns. The templates (``{c}`` stands for a column) are
shared with the statements of the star.
"""

from __future__ import annotations

from starmart.functions.text import WHITESPACE

# The white-space characters as a DuckDB string expression.
WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)

# An ISO date, optionally with a time, as the lenient date parser accepts it.
ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?"

# Templates for one column: strip white space, parse ISO date text.
STRIP = "trim({c}, " + WS + ")"
_ISO_IN_TEMPLATE = ISO.replace("{", "{{").replace("}", "}}")
PARSE_TS = (
    "CASE WHEN regexp_full_match(" + STRIP + ", '" + _ISO_IN_TEMPLATE + "') "
    "THEN TRY_CAST(" + STRIP + " AS TIMESTAMP) END"
)
PARSE_YMD = (
    "CASE WHEN length(CAST({c} AS VARCHAR)) = 8 "
    "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
)

# The clock used for "later than now".
AS_OF = "CAST(current_localtimestamp() AS TIMESTAMP)"

# Sales repair over the raw columns: recomputed amount, invalid flags, and
# the price derived from the original amount, rounded half away from zero
# exactly (in integer ten-thousandths) to cents.
RECOMPUTED = "(CAST(sls_quantity AS DECIMAL(38,4)) * abs(sls_price))"
INVALID_SALES = (
    "(sls_sales IS NULL OR sls_sales <= 0 OR coalesce(CAST(sls_sales AS DECIMAL(38,4)) <> " + RECOMPUTED + ", true))"
)
INVALID_PRICE = "(sls_price IS NULL OR sls_price <= 0)"
REPAIRED_SALES = (
    "ROUND(CASE WHEN " + INVALID_SALES + " THEN " + RECOMPUTED + " ELSE CAST(sls_sales AS DECIMAL(38,4)) END, 2)"
)
_UNITS = "CAST(sls_sales * 10000 AS HUGEINT)"
DERIVED_PRICE = (
    "CASE WHEN sls_quantity IS NULL OR sls_quantity = 0 OR sls_sales IS NULL THEN NULL ELSE "
    "CAST(sign(" + _UNITS + ") * sign(sls_quantity) * "
    "((2 * abs(" + _UNITS + ") + 100 * abs(CAST(sls_quantity AS HUGEINT))) // "
    "(200 * abs(CAST(sls_quantity AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END"
)
REPAIRED_PRICE = (
    "ROUND(CASE WHEN sls_price > 0 THEN CAST(sls_price AS DECIMAL(38,4)) ELSE " + DERIVED_PRICE + " END, 2)"
)

MARITAL = (
    "CASE upper(" + STRIP + ") WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END"
)
CRM_GENDER = "CASE upper(" + STRIP + ") WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END"
ERP_GENDER = (
    "CASE upper(" + STRIP + ") WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' "
    "WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END"
)
PRODUCT_LINE = (
    "CASE upper(" + STRIP + ") WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' "
    "WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END"
)
COUNTRY = (
    "CASE WHEN " + STRIP + " IS NULL OR " + STRIP + " = '' THEN 'n/a' "
    "WHEN " + STRIP + " = 'DE' THEN 'Germany' "
    "WHEN " + STRIP + " IN ('US', 'USA') THEN 'United States' ELSE " + STRIP + " END"
)
NAS_PREFIX = "CASE WHEN starts_with({c}, 'NAS') THEN substr({c}, 4) ELSE {c} END"
CATEGORY_ID = "replace(substr({c}, 1, 5), '-', '_')"
PRODUCT_NUMBER = "substr({c}, 7)"


TRIM_NAMES = (
    "SELECT cst_firstname, cst_lastname, "
    + STRIP.format(c="cst_firstname") + " AS first_name, "
    + STRIP.format(c="cst_lastname") + " AS last_name FROM crm_cust_info"
)
DECODE_MARITAL_STATUS = (
    "SELECT cst_marital_status, " + MARITAL.format(c="cst_marital_status") + " AS marital_status FROM crm_cust_info"
)
DECODE_CRM_GENDER = "SELECT cst_gndr, " + CRM_GENDER.format(c="cst_gndr") + " AS gender FROM crm_cust_info"
DECODE_ERP_GENDER = "SELECT gen, " + ERP_GENDER.format(c="gen") + " AS gender FROM erp_cust_az12"
DECODE_PRODUCT_LINE = (
    "SELECT prd_id, prd_line, " + PRODUCT_LINE.format(c="prd_line") + " AS product_line FROM crm_prd_info"
)
STRIP_KEY_PREFIX = "SELECT cid, " + NAS_PREFIX.format(c="cid") + " AS cid_clean FROM erp_cust_az12"
REMOVE_KEY_SEPARATORS = "SELECT cid, replace(cid, '-', '') AS cid_clean FROM erp_loc_a101"
STANDARDIZE_COUNTRY = "SELECT cntry, " + COUNTRY.format(c="cntry") + " AS country FROM erp_loc_a101"
CATEGORY_ID_FROM_KEY = (
    "SELECT prd_id, prd_key, " + CATEGORY_ID.format(c="prd_key") + " AS category_id FROM crm_prd_info"
)
PRODUCT_NUMBER_FROM_KEY = (
    "SELECT prd_id, prd_key, " + PRODUCT_NUMBER.format(c="prd_key") + " AS product_number FROM crm_prd_info"
)
PARSE_DATE_LENIENT = (
    "SELECT 'crm_cust_info.cst_create_date' AS source, cst_create_date AS raw, "
    + PARSE_TS.format(c="cst_create_date") + " AS parsed FROM crm_cust_info UNION ALL "
    "SELECT 'erp_cust_az12.bdate', bdate, " + PARSE_TS.format(c="bdate") + " FROM erp_cust_az12 UNION ALL "
    "SELECT 'crm_prd_info.prd_start_dt', prd_start_dt, " + PARSE_TS.format(c="prd_start_dt") + " FROM crm_prd_info"
)
NULL_FUTURE_DATES = (
    "SELECT cid, bdate, CASE WHEN " + PARSE_TS.format(c="bdate") + " <= " + AS_OF + " THEN "
    + PARSE_TS.format(c="bdate") + " END AS birthdate FROM erp_cust_az12"
)
PARSE_YYYYMMDD = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw, " + PARSE_YMD.format(c=c) + " AS parsed FROM crm_sales_details"
    for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
)
DEFAULT_COST = "SELECT prd_id, prd_cost, CAST(coalesce(prd_cost, 0) AS DECIMAL(18,4)) AS cost FROM crm_prd_info"
INVALID_SALES_FLAG = (
    "SELECT sls_sales, sls_quantity, sls_price, " + INVALID_SALES + " AS invalid FROM crm_sales_details"
)
INVALID_PRICE_FLAG = "SELECT sls_price, " + INVALID_PRICE + " AS invalid FROM crm_sales_details"
REPAIR_SALES = (
    "SELECT sls_sales, sls_quantity, sls_price, CAST(" + REPAIRED_SALES + " AS DECIMAL(12,2)) AS sales "
    "FROM crm_sales_details"
)
REPAIR_PRICE = (
    "SELECT sls_sales, sls_quantity, sls_price, CAST(" + REPAIRED_PRICE + " AS DECIMAL(10,2)) AS price "
    "FROM crm_sales_details"
)
