"""SQL statements (DuckDB dialect) of query results, by query name.

Each statement reads the raw source tables registered as views under their
names (``crm_cust_info`` and so on) and states what the Spark job of the same
name returns. They exist to check the Spark jobs against an independent
engine; approximate and free-form queries have none.
"""

from __future__ import annotations

from starmart.functions import columns_sql as cols
from starmart.plans import quality_sql as q
from starmart.plans import refresh_sql as r
from starmart.plans import reports_sql as rep
from starmart.plans import star_sql as star
from starmart.sources import csv_sql as csv


def statements() -> dict[str, str]:
    """Query name to SQL statement."""
    return {
        "dim_customers": star.DIM_CUSTOMERS,
        "dim_products": star.DIM_PRODUCTS,
        "fact_sales": star.FACT_SALES,
        "key_map": star.KEY_MAP,
        "customer_surrogate_key": star.CUSTOMER_SURROGATE_KEY,
        "product_surrogate_key": star.PRODUCT_SURROGATE_KEY,
        "clean_customers": star.CLEAN_CUSTOMERS,
        "clean_demographics": star.CLEAN_DEMOGRAPHICS,
        "clean_locations": star.CLEAN_LOCATIONS,
        "clean_products": star.CLEAN_PRODUCTS,
        "clean_categories": star.CLEAN_CATEGORIES,
        "clean_sales": star.CLEAN_SALES,
        "drop_null_keys": star.DROP_NULL_KEYS,
        "latest_per_key": star.LATEST_PER_KEY,
        "derive_end_dates": star.DERIVE_END_DATES,
        "current_versions": star.CURRENT_VERSIONS,
        "join_demographics": star.JOIN_DEMOGRAPHICS,
        "join_location": star.JOIN_LOCATION,
        "join_category": star.JOIN_CATEGORY,
        "lookup_product_key": star.LOOKUP_PRODUCT_KEY,
        "lookup_customer_key": star.LOOKUP_CUSTOMER_KEY,
        "prefer_master_source": star.PREFER_MASTER_SOURCE,
        "cast_id": star.CAST_ID,
        "trim_names": cols.TRIM_NAMES,
        "decode_marital_status": cols.DECODE_MARITAL_STATUS,
        "decode_crm_gender": cols.DECODE_CRM_GENDER,
        "decode_erp_gender": cols.DECODE_ERP_GENDER,
        "decode_product_line": cols.DECODE_PRODUCT_LINE,
        "strip_key_prefix": cols.STRIP_KEY_PREFIX,
        "remove_key_separators": cols.REMOVE_KEY_SEPARATORS,
        "standardize_country": cols.STANDARDIZE_COUNTRY,
        "category_id_from_key": cols.CATEGORY_ID_FROM_KEY,
        "product_number_from_key": cols.PRODUCT_NUMBER_FROM_KEY,
        "parse_date_lenient": cols.PARSE_DATE_LENIENT,
        "null_future_dates": cols.NULL_FUTURE_DATES,
        "parse_yyyymmdd": cols.PARSE_YYYYMMDD,
        "default_cost": cols.DEFAULT_COST,
        "invalid_sales": cols.INVALID_SALES_FLAG,
        "invalid_price": cols.INVALID_PRICE_FLAG,
        "repair_sales": cols.REPAIR_SALES,
        "repair_price": cols.REPAIR_PRICE,
        "sales_by_category_year": rep.SALES_BY_CATEGORY_YEAR,
        "sales_by_country_month": rep.SALES_BY_COUNTRY_MONTH,
        "top_customers_by_sales": rep.TOP_CUSTOMERS_BY_SALES,
        "customer_order_summary": rep.CUSTOMER_ORDER_SUMMARY,
        "sales_by_product_line_quarter": rep.SALES_BY_PRODUCT_LINE_QUARTER,
        "product_margin_by_year": rep.PRODUCT_MARGIN_BY_YEAR,
        "products_bought_together": rep.PRODUCTS_BOUGHT_TOGETHER,
        "customer_rfm_scores": rep.CUSTOMER_RFM_SCORES,
        "customer_retention": rep.CUSTOMER_RETENTION,
        "uncategorized_products": q.UNCATEGORIZED_PRODUCTS,
        "sales_repair_audit": q.SALES_REPAIR_AUDIT,
        "date_quality_profile": q.DATE_QUALITY_PROFILE,
        "sales_quarantine": q.SALES_QUARANTINE,
        "orphan_counts": q.ORPHAN_COUNTS,
        "source_null_profile": q.SOURCE_NULL_PROFILE,
        "duplicate_source_rows": q.DUPLICATE_SOURCE_ROWS,
        "lookup_fanout": q.LOOKUP_FANOUT,
        "business_key_duplicates": q.BUSINESS_KEY_DUPLICATES,
        "conform_types": q.CONFORM_TYPES,
        "check_primary_key": q.CHECK_PRIMARY_KEY,
        "check_foreign_key": q.CHECK_FOREIGN_KEY,
        "stage_row_counts": r.STAGE_ROW_COUNTS,
        "normalize_headers": csv.NORMALIZE_HEADERS,
        "csv_scan": csv.CSV_SCAN,
        "csv_rejected_files": csv.CSV_REJECTED_FILES,
        "unmapped_codes": q.UNMAPPED_CODES,
        "country_spellings": q.COUNTRY_SPELLINGS,
        "customer_source_conflicts": q.CUSTOMER_SOURCE_CONFLICTS,
        "shipping_lead_times": q.SHIPPING_LEAD_TIMES,
        "product_version_history": q.PRODUCT_VERSION_HISTORY,
        "extract_sources": r.SOURCE_ROWS,
        "reload_table": r.RELOADED_PRODUCTS,
        "load_star": r.TABLE_ROWS,
        "full_refresh": r.FULL_REFRESH,
        "refresh_after_failure": r.TABLE_ROWS,
        "stream_clean_sales": star.CLEAN_SALES,
        "stream_fact_sales": star.FACT_SALES,
        "stream_orphan_counts": q.ORPHAN_COUNTS,
        "stream_daily_sales": r.DAILY_SALES,
    }
