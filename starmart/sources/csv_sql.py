"""SQL statements (DuckDB dialect) of the header and line parsing of CSV extract files."""

from __future__ import annotations

from starmart.functions.columns_sql import STRIP

# Fields of a line (carriage return dropped, a comma put in front), quotes
# still on; then each field unquoted.
_FIELDS = (
    r"""regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1)"""
)
_UNQUOTE = (
    """list_transform({f}, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') """
    """THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END)"""
)
FIELDS = _UNQUOTE.format(f=_FIELDS)

NORMALIZE_HEADERS = f"""
WITH h AS (SELECT file_name, {FIELDS} AS f FROM raw_csv_lines WHERE line_no = 1)
SELECT file_name, CAST(position AS INTEGER) AS position, raw_name, lower({STRIP.format(c="raw_name")}) AS name
FROM (SELECT file_name, unnest(f) AS raw_name, unnest(range(1, len(f) + 1)) AS position FROM h)
"""

_WHOLE = (
    "CASE WHEN TRY_CAST({v} AS DECIMAL(38,18)) = floor(TRY_CAST({v} AS DECIMAL(38,18))) "
    "THEN TRY_CAST(TRY_CAST({v} AS DECIMAL(38,18)) AS {t}) END"
)
_MONEY = "TRY_CAST(ROUND(TRY_CAST({v} AS DECIMAL(38,18)), 4) AS DECIMAL(18,4))"
_TEXT = "{v}"
_SALES_COLUMNS = (
    ("sls_ord_num", _TEXT, None),
    ("sls_prd_key", _TEXT, None),
    ("sls_cust_id", _WHOLE, "BIGINT"),
    ("sls_order_dt", _WHOLE, "BIGINT"),
    ("sls_ship_dt", _WHOLE, "BIGINT"),
    ("sls_due_dt", _WHOLE, "BIGINT"),
    ("sls_sales", _MONEY, None),
    ("sls_quantity", _WHOLE, "INTEGER"),
    ("sls_price", _MONEY, None),
)
_FIELD_OF = (
    "CASE WHEN list_position(h.names, '{c}') IS NOT NULL AND list_position(h.names, '{c}') > 0 "
    "THEN d.f[list_position(h.names, '{c}')] END"
)
_NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')"
_VALUE = "CASE WHEN (" + _FIELD_OF + ") IN " + _NULL_TOKENS + " THEN NULL ELSE (" + _FIELD_OF + ") END"

CSV_LINES = rf"""
WITH lines AS (
  SELECT * FROM raw_csv_lines WHERE starts_with(file_name, 'source_crm/sales_details')
), h AS (
  SELECT file_name, list_transform({FIELDS}, lambda n: lower({STRIP.format(c="n")})) AS names
  FROM lines WHERE line_no = 1
), d AS (
  SELECT file_name, line_no, {FIELDS} AS f FROM lines
  WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> ''
), joined AS (
  SELECT d.file_name, d.line_no, d.f, h.names, len(d.f) > len(h.names) AS too_long
  FROM d JOIN h ON d.file_name = h.file_name
), rejected AS (
  SELECT file_name, count(*) AS lines FROM joined GROUP BY file_name HAVING bool_or(too_long)
)
"""

CSV_SCAN = (
    CSV_LINES
    + "SELECT d.file_name, d.line_no, "
    + ", ".join(
        fmt.format(v=_VALUE.format(c=c), t=t) + f" AS {c}" for c, fmt, t in _SALES_COLUMNS
    )
    + " FROM joined d JOIN joined h ON d.file_name = h.file_name AND d.line_no = h.line_no"
    + " WHERE d.file_name NOT IN (SELECT file_name FROM rejected)"
)

CSV_REJECTED_FILES = CSV_LINES + "SELECT file_name, lines FROM rejected"
