"""Continuous loads: stop and restart from the checkpoint without loss or doubles."""

from __future__ import annotations

from collections import Counter

from starmart.plans.cleaning import clean_sales
from starmart.streaming import daily_sales, read_sales_stream, start_clean_sales, start_daily_sales
from tests.builders import sales


def waves(spark):
    # Made-up sales lines arriving in three waves; the last wave holds a late
    # line for an old date and a repeat of an earlier line.
    return [
        sales(spark, {"sls_ord_num": "B301", "sls_order_dt": 20250101}, {"sls_ord_num": "SO2", "sls_order_dt": 20250102}),
        sales(spark, {"sls_ord_num": "SO3", "sls_order_dt": 20250103, "sls_price": None}),
        sales(spark, {"sls_ord_num": "SO0", "sls_order_dt": 20240101}, {"sls_ord_num": "B301", "sls_order_dt": 20250101}),
    ]


def run_in_legs(spark, tmp_path, start):
    tmp_path.mkdir(parents=True, exist_ok=True)
    landing, checkpoint, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    batches = waves(spark)
    for wave in batches:
        wave.write.mode("append").parquet(landing)
        start(read_sales_stream(spark, landing, max_files_per_trigger=1), out, checkpoint).awaitTermination()
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    return out, everything


def test_cleaned_lines_land_exactly_once(spark, tmp_path):
    out, everything = run_in_legs(spark, tmp_path, start_clean_sales)
    got = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    want = Counter(tuple(r) for r in clean_sales(everything).collect())
    assert got == want


def test_daily_totals_include_late_lines(spark, tmp_path):
    out, everything = run_in_legs(spark, tmp_path, start_daily_sales)
    got = {tuple(r) for r in spark.read.parquet(out).collect()}
    want = {tuple(r) for r in daily_sales(clean_sales(everything)).collect()}
    assert got == want
    assert len(got) == 4


def test_streamed_fact_equals_the_batch_fact(spark, tmp_path):
    import datetime as dt

    from starmart.plans.quality import orphan_counts
    from starmart.plans.star import build_star
    from starmart.streaming import fact_from_stream, start_fact_sales, start_orphan_counts
    from tests.builders import customers, products, table

    # Made-up dimension sources; customer 1 has two ERP spellings.
    sources = {
        "crm_cust_info": customers(spark, {}, {"cst_id": 2, "cst_key": "AW2"}),
        "erp_cust_az12": table(spark, "erp_cust_az12", [("NASAW1", "1980-01-01", "F"), ("AW1", "1981-01-01", "F")]),
        "erp_loc_a101": table(spark, "erp_loc_a101", []),
        "crm_prd_info": products(spark, {}),
        "erp_px_cat_g1v2": table(spark, "erp_px_cat_g1v2", []),
        "crm_sales_details": sales(spark, {}),
    }
    star = build_star(sources, dt.datetime(2026, 1, 1))
    dims = str(tmp_path / "dims")
    star.dim_products.write.parquet(f"{dims}/products")
    star.dim_customers.write.parquet(f"{dims}/customers")
    products_df, customers_df = spark.read.parquet(f"{dims}/products"), spark.read.parquet(f"{dims}/customers")

    out_fact, everything = run_in_legs(
        spark, tmp_path / "fact", lambda s, o, c: start_fact_sales(s, products_df, customers_df, o, c)
    )
    batch = fact_from_stream(everything, products_df, customers_df)
    got = Counter(tuple(r) for r in spark.read.parquet(out_fact).collect())
    assert got == Counter(tuple(r) for r in batch.collect())
    assert sum(got.values()) > everything.count()  # the two ERP spellings double customer 1

    out_counts, _ = run_in_legs(
        spark, tmp_path / "counts", lambda s, o, c: start_orphan_counts(s, products_df, customers_df, o, c)
    )
    assert [tuple(r) for r in spark.read.parquet(out_counts).collect()] == [tuple(orphan_counts(batch).first())]
