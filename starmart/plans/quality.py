"""Data-quality jobs: what cleaning did, what lookups matched, what the sources hold."""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions import (
    UNKNOWN,
    decode_crm_gender,
    decode_erp_gender,
    decode_marital_status,
    decode_product_line,
    invalid_price,
    invalid_sales,
    parse_yyyymmdd,
    repair_price,
    repair_sales,
    standardize_country,
)
from starmart.operators import current_versions, match_counts
from starmart.operators.checks import duplicate_business_keys
from starmart.operators.profile import null_profile, repeated_rows, union_all
from starmart.plans.cleaning import (
    clean_categories,
    clean_customers,
    clean_demographics,
    clean_locations,
    clean_products,
    clean_sales_wide,
)
from starmart.session import bounded_broadcast

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def _outcome(invalid: Column, repaired: Column) -> Column:
    return (
        F.when(~invalid, F.lit("kept"))
        .when(repaired.isNotNull(), F.lit("repaired"))
        .otherwise(F.lit("lost"))
    )


def sales_repair_audit(sales: DataFrame) -> DataFrame:
    """Sales lines counted by what cleaning did to their amount and their price.

    Outcomes are ``kept`` (valid), ``repaired`` (invalid, replaced by a value)
    and ``lost`` (invalid, replaced by NULL).
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    labelled = sales.select(
        _outcome(invalid_sales(s, q, p), repair_sales(s, q, p)).alias("sales_outcome"),
        _outcome(invalid_price(p), repair_price(s, q, p)).alias("price_outcome"),
    )
    return labelled.groupBy("sales_outcome", "price_outcome").agg(F.count(F.lit(1)).alias("rows"))


def date_quality_profile(sales: DataFrame) -> DataFrame:
    """Per integer date column: missing, zero, wrong-length, impossible and valid counts.

    The five classes add up to the rows. ``ship_before_order`` counts, on the
    ship date column, rows whose order and ship dates are both valid and the
    ship date is earlier.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in SALES_DATE_COLUMNS:
        v = F.col(c)
        text_len = F.length(v.cast("string"))
        parsed = parse_yyyymmdd(v)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__nulls"),
            F.count_if(v == 0).alias(f"{c}__zeros"),
            F.count_if((v != 0) & (text_len != 8)).alias(f"{c}__wrong_length"),
            F.count_if((text_len == 8) & parsed.isNull()).alias(f"{c}__impossible"),
            F.count_if(parsed.isNotNull()).alias(f"{c}__valid"),
        ]
    order, ship = parse_yyyymmdd("sls_order_dt"), parse_yyyymmdd("sls_ship_dt")
    aggs.append(F.count_if(order.isNotNull() & ship.isNotNull() & (ship < order)).alias("__ship_before"))
    row = sales.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__zeros").alias("zeros"),
            F.col(f"{c}__wrong_length").alias("wrong_length"),
            F.col(f"{c}__impossible").alias("impossible"),
            F.col(f"{c}__valid").alias("valid"),
            (F.col("__ship_before") if c == "sls_ship_dt" else F.lit(0).cast("bigint")).alias("ship_before_order"),
        )
        for c in SALES_DATE_COLUMNS
    ]
    return row.select("rows", F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name",
        "rows",
        "e.nulls",
        "e.zeros",
        "e.wrong_length",
        "e.impossible",
        "e.valid",
        "e.ship_before_order",
    )


def sales_quarantine(fact: DataFrame) -> DataFrame:
    """Fact lines with an unresolved product or customer, with the reason.

    ``reason`` is ``product``, ``customer`` or ``both``. The fact keeps these
    lines; this is a copy set aside for follow-up.
    """
    p_missing, c_missing = F.col("product_key").isNull(), F.col("customer_key").isNull()
    reason = (
        F.when(p_missing & c_missing, F.lit("both"))
        .when(p_missing, F.lit("product"))
        .otherwise(F.lit("customer"))
    )
    return fact.where(p_missing | c_missing).select(*fact.columns, reason.alias("reason"))


def orphan_counts(fact: DataFrame) -> DataFrame:
    """Lines with NULL product key and with NULL customer key; always one row."""
    return fact.agg(
        F.count_if(F.col("product_key").isNull()).alias("products_unmatched"),
        F.count_if(F.col("customer_key").isNull()).alias("customers_unmatched"),
    )


def with_orphan_report(fact: DataFrame, log: logging.Logger | None = None) -> DataFrame:
    """The fact, counting unresolved lines as a side effect of whatever action runs it.

    The counts are gathered by an observation in the same pass that produces
    the fact's rows (no extra scan) and logged as warnings once the first
    action on the returned DataFrame completes. No line is dropped.
    """
    log = log or logging.getLogger("starmart.fact_sales")
    seen = Observation("orphan_counts")
    observed = fact.observe(
        seen,
        F.count_if(F.col("product_key").isNull()).alias("products unmatched"),
        F.count_if(F.col("customer_key").isNull()).alias("customers unmatched"),
    )

    def report() -> None:
        for name, value in seen.get.items():
            if value:
                log.warning("fact_sales: %s lines with %s", value, name)

    threading.Thread(target=report, name="fact-orphan-report", daemon=True).start()
    return observed


def uncategorized_products(dim_products: DataFrame) -> DataFrame:
    """Category ids of current products that found no category row, with product counts."""
    return (
        dim_products.where(F.col("category").isNull())
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("products"))
    )


def _fanout_row(name: str, matches: str, weight: Column | None = None) -> Column:
    """Aggregated lookup statistics from per-left-row match counts, optionally weighted."""
    w = weight if weight is not None else F.lit(1)
    m = F.col(matches)
    return F.struct(
        F.lit(name).alias("join_name"),
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum(w * F.greatest(m, F.lit(1))), F.lit(0)).cast("bigint").alias("output_rows"),
        F.coalesce(F.sum(F.when(m == 0, w)), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.coalesce(F.sum(F.when(m >= 2, w)), F.lit(0)).cast("bigint").alias("fanned_rows"),
    )


def _fanout_rows(df: DataFrame, *rows: Column) -> DataFrame:
    """One output row per lookup, all aggregated in one pass over ``df``."""
    return df.agg(F.array(*rows).alias("lookups")).select(F.inline("lookups"))


def lookup_fanout(
    sources: Mapping[str, DataFrame],
    as_of,
    dim_products: DataFrame,
    dim_customers: DataFrame,
) -> DataFrame:
    """Rows in, rows out, unmatched and fanned rows of the five lookups of the star.

    Each lookup is measured from per-key match counts of its right side, so
    no fan-out is materialized. A lookup that follows another (location
    after demographics, customer key after product key) weighs each row by
    the number of copies the earlier lookup made of it.
    """
    cust = clean_customers(sources["crm_cust_info"]).select("cst_key")
    demo = clean_demographics(sources["erp_cust_az12"], as_of)
    loc = clean_locations(sources["erp_loc_a101"])
    # Both ERP tables are counted per customer number first, so customers are joined once.
    erp = demo.select("cid", F.lit(1).alias("demo"), F.lit(0).alias("loc")).union(
        loc.select("cid", F.lit(0), F.lit(1))
    )
    matches = erp.where("cid is not null").groupBy("cid").agg(F.sum("demo").alias("m_demo"), F.sum("loc").alias("m_loc"))
    cust = cust.join(matches, cust["cst_key"] == matches["cid"], "left").na.fill(0, ["m_demo", "m_loc"])
    cust_w = F.greatest(F.col("m_demo"), F.lit(1))

    prods = current_versions(clean_products(sources["crm_prd_info"])).select("category_id")
    prods = match_counts(prods, clean_categories(sources["erp_px_cat_g1v2"]), "category_id", "id", "m_cat")

    sales = clean_sales_wide(sources["crm_sales_details"]).select("sls_prd_key", "sls_cust_id")
    sales = match_counts(sales, dim_products, "sls_prd_key", "product_number", "m_prod")
    sales = match_counts(sales, dim_customers, "sls_cust_id", "customer_id", "m_cust")
    sales_w = F.greatest(F.col("m_prod"), F.lit(1))

    return union_all(
        [
            _fanout_rows(cust, _fanout_row("demographics", "m_demo"), _fanout_row("location", "m_loc", cust_w)),
            _fanout_rows(prods, _fanout_row("category", "m_cat")),
            _fanout_rows(sales, _fanout_row("product_key", "m_prod"), _fanout_row("customer_key", "m_cust", sales_w)),
        ]
    )


def business_key_duplicates(
    dim_customers: DataFrame, dim_products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Business keys with more than one dimension row, and the sales lines they multiply.

    ``sales_lines`` counts raw sales rows whose key equals the business key
    exactly. Sales are reduced to one count per key before the join.
    """
    cust_dups = duplicate_business_keys(dim_customers, F.col("customer_id"), "dim_customers")
    prod_dups = duplicate_business_keys(dim_products, F.col("product_number"), "dim_products")
    cust_sales = sales.groupBy(F.col("sls_cust_id").cast("string").alias("business_key")).agg(
        F.count(F.lit(1)).alias("sales_lines")
    )
    prod_sales = sales.groupBy(F.col("sls_prd_key").alias("business_key")).agg(
        F.count(F.lit(1)).alias("sales_lines")
    )

    def attach(dups: DataFrame, per_key: DataFrame) -> DataFrame:
        j = dups.join(per_key, "business_key", "left")
        return j.select(
            "table_name", "business_key", "rows", F.coalesce("sales_lines", F.lit(0)).alias("sales_lines")
        )

    return attach(cust_dups, cust_sales).unionByName(attach(prod_dups, prod_sales))


def source_null_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Missing and blank values in every column of the given source tables."""
    return union_all([null_profile(df, name) for name, df in sources.items()])


def duplicate_source_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Exact repeated rows in each of the given source tables."""
    return union_all([repeated_rows(df, name) for name, df in sources.items()])


# Coded source columns and the decoder each goes through.
CODED_COLUMNS = (
    ("crm_cust_info", "cst_marital_status", decode_marital_status),
    ("crm_cust_info", "cst_gndr", decode_crm_gender),
    ("erp_cust_az12", "gen", decode_erp_gender),
    ("crm_prd_info", "prd_line", decode_product_line),
)


def unmapped_codes(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Raw code values that decode to ``n/a``, per coded column, with their row counts.

    Shows which spellings the code tables do not know (full words, typos,
    blanks, NULL), so they can be added or fixed at the source.
    """
    parts = []
    for table, column, decoder in CODED_COLUMNS:
        df = sources[table]
        parts.append(
            df.where(decoder(column) == F.lit(UNKNOWN))
            .groupBy(F.col(column).alias("raw"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(f"{table}.{column}").alias("source"), "raw", "rows")
        )
    return union_all(parts)


def country_spellings(locations: DataFrame) -> DataFrame:
    """Each raw country text, the country it is standardized to, and its row count."""
    return locations.groupBy(F.col("cntry"), standardize_country("cntry").alias("country")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def customer_source_conflicts(joined: DataFrame) -> DataFrame:
    """Customer rows whose known CRM and ERP genders disagree.

    ``joined`` is clean customers left-joined to clean demographics. A row is
    a conflict when both sources know the gender (neither is ``n/a`` or
    missing) and the values differ; the CRM value wins in the dimension, so
    these are the rows a data steward may want to confirm.
    """
    crm, erp = F.col("cst_gndr"), F.col("gen")
    conflict = (crm != F.lit(UNKNOWN)) & erp.isNotNull() & (erp != F.lit(UNKNOWN)) & (crm != erp)
    return joined.where(conflict).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        crm.alias("crm_gender"),
        erp.alias("erp_gender"),
    )


def shipping_lead_times(clean: DataFrame) -> DataFrame:
    """Lines per order year and lead time in days, for shipping and for the due date.

    Lines whose order date or the other date is missing are left out;
    negative lead times (shipped before ordered) are kept as such.
    """
    parts = []
    for measure, column in (("shipping", "shipping_date"), ("due", "due_date")):
        dated = clean.where(F.col("order_date").isNotNull() & F.col(column).isNotNull())
        parts.append(
            dated.groupBy(
                F.year("order_date").alias("order_year"),
                F.datediff(F.col(column), F.col("order_date")).alias("days"),
            )
            .agg(F.count(F.lit(1)).alias("lines"))
            .select(F.lit(measure).alias("measure"), "order_year", "days", "lines")
        )
    return union_all(parts)


def product_version_history(clean: DataFrame) -> DataFrame:
    """Every product version with its validity range and whether it is current.

    ``clean`` is the cleaned product versions with derived end dates. A
    version is valid from its start date to its derived end date; the open
    ones are the current versions the product dimension keeps.
    """
    return clean.select(
        "prd_id",
        "product_number",
        "category_id",
        F.to_date("start_ts").alias("valid_from"),
        F.col("end_date").alias("valid_to"),
        F.col("end_date").isNull().alias("is_current"),
    )
