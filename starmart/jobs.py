"""Ready-to-run jobs: each reads the source tables from a folder and returns its result.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds one
Parquet table per source (``crm_cust_info.parquet`` and so on), and returns a
lazy DataFrame. Jobs that depend on the clock (birth dates later than "now")
read it once at the start.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import functions as fn
from starmart.operators import current_versions, drop_null_keys, left_lookup, with_end_date
from starmart.operators.checks import check_foreign_key, check_primary_key, conform_types
from starmart.plans import customer_matching, customer_reports, predictions, product_reports, quality, reports
from starmart.plans.cleaning import (
    clean_categories,
    clean_customers,
    clean_demographics,
    clean_locations,
    clean_products,
    clean_sales,
    latest_customers,
)
from starmart.plans.refresh import preview_rows, stage_row_counts, star_tables
from starmart.plans.star import (
    Star,
    build_star,
    customer_rows,
    customers_with_demographics,
    declare,
    dim_customers_wide,
    dim_products_wide,
)
from starmart.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, SOURCE_SCHEMAS, WAREHOUSE_TABLES
from starmart.sources.csv_lines import header_names, parse_csv_lines
from starmart.sources.tables import read_source, read_sources

log = logging.getLogger("starmart.jobs")


def _source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def _star(spark: SparkSession, source_dir: str) -> Star:
    return build_star(read_sources(spark, source_dir), fn.run_start(spark))


# --- the star -----------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per CRM customer, enriched from the ERP, with dense surrogate keys."""
    sources = read_sources(spark, source_dir, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    return declare(dim_customers_wide(sources, fn.run_start(spark)), DIM_CUSTOMERS)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per current product version with category attributes and dense keys."""
    sources = read_sources(spark, source_dir, ["crm_prd_info", "erp_px_cat_g1v2"])
    return declare(dim_products_wide(sources), DIM_PRODUCTS)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sales line, repaired and resolved to the dimensions' keys.

    Lines whose product or customer is unresolved keep NULL keys; their
    counts are logged once the fact has been computed.
    """
    return quality.with_orphan_report(_star(spark, source_dir).declared().fact_sales)


def key_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate and business key of every dimension row."""
    star = _star(spark, source_dir).declared()
    customers = star.dim_customers.select(
        F.lit("customer").alias("dimension"),
        F.col("customer_key").alias("surrogate_key"),
        F.col("customer_id").cast("string").alias("business_key"),
    )
    products = star.dim_products.select(
        F.lit("product").alias("dimension"),
        F.col("product_key").alias("surrogate_key"),
        F.col("product_number").alias("business_key"),
    )
    return customers.unionByName(products)


def customer_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys 1..N in customer id order (then every other column)."""
    return dim_customers(spark, source_dir).select("customer_key", "customer_id")


def product_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product keys 1..N by start date, then product number."""
    return dim_products(spark, source_dir).select("product_key", "product_id", "product_number")


# --- cleaning of each source ------------------------------------------------


def clean_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest CRM record per customer id, names stripped, codes decoded."""
    return clean_customers(_source(spark, source_dir, "crm_cust_info"))


def clean_demographics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics with ids, birth dates and gender cleaned."""
    return clean_demographics(_source(spark, source_dir, "erp_cust_az12"), fn.run_start(spark))


def clean_locations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations with ids and countries cleaned."""
    return clean_locations(_source(spark, source_dir, "erp_loc_a101"))


def clean_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version, cleaned, with derived end dates."""
    return clean_products(_source(spark, source_dir, "crm_prd_info"))


def clean_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category lookup with lower-case column names."""
    return clean_categories(_source(spark, source_dir, "erp_px_cat_g1v2"))


def clean_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales line with dates parsed and amounts and prices repaired."""
    return clean_sales(_source(spark, source_dir, "crm_sales_details"))


# --- single steps -----------------------------------------------------------------


def drop_null_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customer records that have an id, unchanged."""
    return drop_null_keys(_source(spark, source_dir, "crm_cust_info"), "cst_id")


def latest_per_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw latest CRM record per customer id."""
    return latest_customers(_source(spark, source_dir, "crm_cust_info")).drop("__created")


def derive_end_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product version with its derived end date."""
    return clean_products(_source(spark, source_dir, "crm_prd_info")).select(
        "prd_id", "product_number", "start_ts", "end_date"
    )


def current_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product rows whose derived end date is missing."""
    prd = _source(spark, source_dir, "crm_prd_info")
    staged = prd.select(
        "*",
        fn.product_number_from_key("prd_key").alias("__number"),
        fn.parse_date_lenient("prd_start_dt").alias("__start"),
    )
    ended = with_end_date(staged, "__number", "__start", ["prd_id"], "__end")
    return current_versions(ended, "__end").select(*prd.columns)


def join_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customers with the ERP birth date and gender attached."""
    sources = read_sources(spark, source_dir, ["crm_cust_info", "erp_cust_az12"])
    joined = customers_with_demographics(sources, fn.run_start(spark))
    return joined.select("cst_id", "cst_key", "bdate", "gen")


def join_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customers with the ERP country attached (NULL when no location row)."""
    cust = clean_customers(_source(spark, source_dir, "crm_cust_info"))
    loc = clean_locations(_source(spark, source_dir, "erp_loc_a101"))
    return left_lookup(cust, loc, "cst_key", "cid", broadcast_max_rows=None).select("cst_id", "cst_key", "cntry")


def join_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version with its category attributes."""
    prd = clean_products(_source(spark, source_dir, "crm_prd_info"))
    cats = clean_categories(_source(spark, source_dir, "erp_px_cat_g1v2"))
    return left_lookup(prd, cats, "category_id", "id").select("prd_id", "category_id", "cat", "subcat", "maintenance")


def lookup_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line's product surrogate key (NULL when unknown)."""
    sources = read_sources(spark, source_dir, ["crm_prd_info", "erp_px_cat_g1v2", "crm_sales_details"])
    dim = declare(dim_products_wide(sources), DIM_PRODUCTS).select("product_key", "product_number")
    sales = clean_sales(sources["crm_sales_details"])
    return left_lookup(sales, dim, "sls_prd_key", "product_number").select("sls_ord_num", "sls_prd_key", "product_key")


def lookup_customer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line's customer surrogate key (NULL when unknown)."""
    sources = read_sources(spark, source_dir, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_sales_details"])
    dim = declare(dim_customers_wide(sources, fn.run_start(spark)), DIM_CUSTOMERS)
    sales = clean_sales(sources["crm_sales_details"])
    keys = dim.select("customer_key", "customer_id")
    return left_lookup(sales, keys, "sls_cust_id", "customer_id").select("sls_ord_num", "sls_cust_id", "customer_key")


def prefer_master_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM gender, ERP gender and the settled gender of each joined customer row."""
    sources = read_sources(spark, source_dir, ["crm_cust_info", "erp_cust_az12"])
    joined = customers_with_demographics(sources, fn.run_start(spark))
    return joined.select(
        "cst_id",
        "cst_key",
        F.col("cst_gndr").alias("crm_gender"),
        F.col("gen").alias("erp_gender"),
        fn.prefer("cst_gndr", "gen").alias("gender"),
    )


def cast_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer number and whole-number customer id of records with an id."""
    cust = drop_null_keys(_source(spark, source_dir, "crm_cust_info"), "cst_id")
    return cust.select("cst_key", F.col("cst_id").cast("bigint").alias("customer_id"))


# --- column functions applied to their source columns ----------------------------


def trim_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM names with and without surrounding white space."""
    cust = _source(spark, source_dir, "crm_cust_info")
    return cust.select(
        "cst_firstname",
        "cst_lastname",
        fn.strip("cst_firstname").alias("first_name"),
        fn.strip("cst_lastname").alias("last_name"),
    )


def decode_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM marital status codes and their labels."""
    cust = _source(spark, source_dir, "crm_cust_info")
    return cust.select("cst_marital_status", fn.decode_marital_status("cst_marital_status").alias("marital_status"))


def decode_crm_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM gender codes and their labels."""
    cust = _source(spark, source_dir, "crm_cust_info")
    return cust.select("cst_gndr", fn.decode_crm_gender("cst_gndr").alias("gender"))


def decode_erp_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP gender codes or words and their labels."""
    demo = _source(spark, source_dir, "erp_cust_az12")
    return demo.select("gen", fn.decode_erp_gender("gen").alias("gender"))


def decode_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM product line codes and their labels."""
    prd = _source(spark, source_dir, "crm_prd_info")
    return prd.select("prd_id", "prd_line", fn.decode_product_line("prd_line").alias("product_line"))


def strip_key_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics ids with and without their NAS marker."""
    demo = _source(spark, source_dir, "erp_cust_az12")
    return demo.select("cid", fn.strip_key_prefix("cid").alias("cid_clean"))


def remove_key_separators(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP location ids with and without dashes."""
    loc = _source(spark, source_dir, "erp_loc_a101")
    return loc.select("cid", fn.remove_key_separators("cid").alias("cid_clean"))


def standardize_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP country texts and their standardized names."""
    loc = _source(spark, source_dir, "erp_loc_a101")
    return loc.select("cntry", fn.standardize_country("cntry").alias("country"))


def category_id_from_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product keys and the category ids taken from them."""
    prd = _source(spark, source_dir, "crm_prd_info")
    return prd.select("prd_id", "prd_key", fn.category_id_from_key("prd_key").alias("category_id"))


def product_number_from_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product keys and the product numbers taken from them."""
    prd = _source(spark, source_dir, "crm_prd_info")
    return prd.select("prd_id", "prd_key", fn.product_number_from_key("prd_key").alias("product_number"))


def parse_date_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three date-text columns of the sources, parsed row by row."""
    parts = [
        ("crm_cust_info", "cst_create_date"),
        ("erp_cust_az12", "bdate"),
        ("crm_prd_info", "prd_start_dt"),
    ]
    out = None
    for table, column in parts:
        df = _source(spark, source_dir, table).select(
            F.lit(f"{table}.{column}").alias("source"),
            F.col(column).alias("raw"),
            fn.parse_date_lenient(column).alias("parsed"),
        )
        out = df if out is None else out.unionByName(df)
    return out


def null_future_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP birth dates, blanked when later than now."""
    demo = _source(spark, source_dir, "erp_cust_az12")
    as_of = fn.timestamp_literal(fn.run_start(spark))
    return demo.select("cid", "bdate", fn.null_future_dates(fn.parse_date_lenient("bdate"), as_of).alias("birthdate"))


def parse_yyyymmdd(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three integer sales date columns, parsed."""
    sales = _source(spark, source_dir, "crm_sales_details")
    out = None
    for column in quality.SALES_DATE_COLUMNS:
        df = sales.select(
            F.lit(column).alias("column_name"),
            F.col(column).alias("raw"),
            fn.parse_yyyymmdd(column).alias("parsed"),
        )
        out = df if out is None else out.unionByName(df)
    return out


def default_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product costs with missing ones set to zero."""
    prd = _source(spark, source_dir, "crm_prd_info")
    return prd.select("prd_id", "prd_cost", fn.default_cost("prd_cost").alias("cost"))


def _sales_money(spark: SparkSession, source_dir: str) -> DataFrame:
    return _source(spark, source_dir, "crm_sales_details").select("sls_sales", "sls_quantity", "sls_price")


def invalid_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales amounts flagged when missing, not positive or inconsistent."""
    df = _sales_money(spark, source_dir)
    return df.select("*", fn.invalid_sales("sls_sales", "sls_quantity", "sls_price").alias("invalid"))


def invalid_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit prices flagged when missing or not positive."""
    df = _source(spark, source_dir, "crm_sales_details")
    return df.select("sls_price", fn.invalid_price("sls_price").alias("invalid"))


def repair_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales amounts repaired from quantity and price, in cents."""
    df = _sales_money(spark, source_dir)
    repaired = fn.round_money(fn.repair_sales("sls_sales", "sls_quantity", "sls_price"))
    return df.select("*", repaired.cast("decimal(12,2)").alias("sales"))


def repair_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit prices repaired from amount and quantity, in cents."""
    df = _sales_money(spark, source_dir)
    repaired = fn.round_money(fn.repair_price("sls_sales", "sls_quantity", "sls_price"))
    return df.select("*", repaired.cast("decimal(10,2)").alias("price"))


# --- reports -----------------------------------------------------------------------


def sales_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, quantity and sales per product category and order year."""
    star = _star(spark, source_dir).declared()
    return reports.sales_by_category_year(star.fact_sales, star.dim_products)


def sales_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, buying customers and sales per country and order month."""
    star = _star(spark, source_dir).declared()
    return reports.sales_by_country_month(star.fact_sales, star.dim_customers)


def top_customers_by_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 customers with the highest total sales."""
    star = _star(spark, source_dir).declared()
    return reports.top_customers_by_sales(star.fact_sales, star.dim_customers, 100)


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, first and last order dates and sales per customer."""
    star = _star(spark, source_dir).declared()
    return reports.customer_order_summary(star.fact_sales, star.dim_customers)


def approx_distinct_customers_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per product."""
    star = _star(spark, source_dir).declared()
    return reports.approx_distinct_customers_per_product(star.fact_sales)


def approx_price_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per category."""
    star = _star(spark, source_dir).declared()
    return reports.approx_price_quantiles_by_category(star.fact_sales, star.dim_products)


# --- data quality ------------------------------------------------------------------


def uncategorized_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids of current products missing from the category lookup."""
    return quality.uncategorized_products(dim_products(spark, source_dir))


def sales_repair_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines counted by what cleaning did to amount and price."""
    return quality.sales_repair_audit(_source(spark, source_dir, "crm_sales_details"))


def date_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, zero, wrong-length, impossible and valid integer dates."""
    return quality.date_quality_profile(_source(spark, source_dir, "crm_sales_details"))


def sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines with an unresolved key, with the reason (the fact keeps them)."""
    return quality.sales_quarantine(_star(spark, source_dir).declared().fact_sales)


def orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines with an unresolved product and with an unresolved customer."""
    return quality.orphan_counts(_star(spark, source_dir).declared().fact_sales)


def source_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and blank values per column of the six sources."""
    return quality.source_null_profile(read_sources(spark, source_dir))


def duplicate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows per source table."""
    return quality.duplicate_source_rows(read_sources(spark, source_dir))


def lookup_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in, rows out, unmatched and fanned rows of the five lookups."""
    sources = read_sources(spark, source_dir)
    as_of = fn.run_start(spark)
    star = build_star(sources, as_of)
    return quality.lookup_fanout(sources, as_of, star.dim_products, star.dim_customers)


def business_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys with several dimension rows and the sales lines they touch."""
    sources = read_sources(spark, source_dir)
    star = build_star(sources, fn.run_start(spark)).declared()
    return quality.business_key_duplicates(star.dim_customers, star.dim_products, sources["crm_sales_details"])


def unmapped_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw code values the code tables do not know, per coded column."""
    names = ["crm_cust_info", "erp_cust_az12", "crm_prd_info"]
    return quality.unmapped_codes(read_sources(spark, source_dir, names))


def country_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw country texts and the countries they are standardized to."""
    return quality.country_spellings(_source(spark, source_dir, "erp_loc_a101"))


def customer_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose known CRM and ERP genders disagree."""
    sources = read_sources(spark, source_dir, ["crm_cust_info", "erp_cust_az12"])
    return quality.customer_source_conflicts(customers_with_demographics(sources, fn.run_start(spark)))


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines per order year and days to shipping or to the due date."""
    return quality.shipping_lead_times(clean_sales(_source(spark, source_dir, "crm_sales_details")))


def product_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version with its derived validity range and current flag."""
    return quality.product_version_history(clean_products(_source(spark, source_dir, "crm_prd_info")))


# --- checks ------------------------------------------------------------------------


def conform_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per declared warehouse column, the built values that would not fit its type."""
    star = _star(spark, source_dir)
    wide = {"dim_customers": star.dim_customers, "dim_products": star.dim_products, "fact_sales": star.fact_sales}
    return conform_types(wide, WAREHOUSE_TABLES)


def check_primary_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys of the dimensions that are NULL or repeated."""
    star = _star(spark, source_dir).declared()
    return check_primary_key(star.dim_customers, "dim_customers", "customer_key").unionByName(
        check_primary_key(star.dim_products, "dim_products", "product_key")
    )


def check_foreign_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys that point to no dimension row."""
    star = _star(spark, source_dir).declared()
    return check_foreign_key(star.fact_sales, "product_key", star.dim_products, "product_key").unionByName(
        check_foreign_key(star.fact_sales, "customer_key", star.dim_customers, "customer_key")
    )


# --- customers and products over time ------------------------------------------------


# First month that demand_forecast looks ahead to.
FORECAST_FROM = dt.date(2024, 10, 1)


def sales_by_product_line_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, quantity and sales per product line and order quarter."""
    star = _star(spark, source_dir).declared()
    return product_reports.sales_by_product_line_quarter(star.fact_sales, star.dim_products)


def product_margin_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, cost and margin per product and order year, at the cost in force on the order date."""
    sales = clean_sales(_source(spark, source_dir, "crm_sales_details"))
    return product_reports.product_margin_by_year(sales, clean_products(_source(spark, source_dir, "crm_prd_info")))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, how often, and how much more often than chance."""
    star = _star(spark, source_dir).declared()
    return product_reports.products_bought_together(star.fact_sales, star.dim_products)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers scored 1 to 5 by how recently, how often and for how much they bought."""
    star = _star(spark, source_dir).declared()
    return customer_reports.customer_rfm_scores(reports.customer_order_summary(star.fact_sales, star.dim_customers))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-order month who order again, by months since then."""
    star = _star(spark, source_dir).declared()
    return customer_reports.customer_retention(star.fact_sales, star.dim_customers)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's expected monthly quantity for the three months from October 2024 on."""
    sales = clean_sales(_source(spark, source_dir, "crm_sales_details"))
    products = clean_products(_source(spark, source_dir, "crm_prd_info"))
    return product_reports.demand_forecast(sales, products, FORECAST_FROM)


# First day that the predictions on customers know nothing about.
PREDICTED_FROM = dt.date(2024, 10, 1)


def _customer_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated sales lines of known customers: customer id, product number and order date."""
    known = drop_null_keys(_source(spark, source_dir, "crm_cust_info"), "cst_id").select(F.col("cst_id").alias("customer_id"))
    lines = clean_sales(_source(spark, source_dir, "crm_sales_details")).where("order_date is not null")
    lines = lines.select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_prd_key").alias("product_number"), "order_date")
    return lines.join(known.distinct(), "customer_id", "left_semi")


def reorder_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each customer is to order within three months from October 2024 on."""
    return predictions.reorder_probability(_customer_lines(spark, source_dir), PREDICTED_FROM)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each customer that they had not bought before October 2024."""
    products = clean_products(_source(spark, source_dir, "crm_prd_info"))
    return predictions.product_recommendations(_customer_lines(spark, source_dir), products, PREDICTED_FROM)


def customers_registered_twice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of customer ids that probably belong to one person, as of the start of 2025."""
    sources = read_sources(spark, source_dir, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    return customer_matching.customers_registered_twice(customer_rows(sources, "2025-01-01 00:00:00"))


# --- runs without writing -------------------------------------------------------------


def stage_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 18 stage counts of a full refresh, computed without writing."""
    return stage_row_counts(spark, read_sources(spark, source_dir))


def preview_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five rows of each of the three built tables."""
    return preview_rows(star_tables(_star(spark, source_dir)), 5)


# --- CSV extracts held as lines ---------------------------------------------------------


def _raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/raw_csv_lines.parquet")


def normalize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header names of every extract file, as written and normalized."""
    return header_names(_raw_lines(spark, source_dir))


def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the sales-details extract files.

    Files with a line longer than their header give no rows; each is named in
    a warning, and ``csv_rejected_files`` returns them as a table.
    """
    lines = _raw_lines(spark, source_dir).where(F.col("file_name").startswith("source_crm/sales_details"))
    rows, rejected = parse_csv_lines(lines, SOURCE_SCHEMAS["crm_sales_details"])
    for file in rejected.toLocalIterator():
        log.warning("%s rejected: a line of its %s holds more fields than the header", file.file_name, file.lines)
    return rows


def csv_rejected_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales-details extract files rejected for a line longer than their header."""
    lines = _raw_lines(spark, source_dir).where(F.col("file_name").startswith("source_crm/sales_details"))
    _, rejected = parse_csv_lines(lines, SOURCE_SCHEMAS["crm_sales_details"])
    return rejected

