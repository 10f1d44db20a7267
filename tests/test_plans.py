"""Plan properties: no Python per row, no single-task exchange, results independent of partitioning."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from starmart.plans.star import build_star
from starmart.sources.tables import read_sources

AS_OF = dt.datetime(2026, 1, 1)


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_star_plans_stay_in_the_jvm_and_never_funnel_into_one_task(spark, odd_dir):
    star = build_star(read_sources(spark, odd_dir), AS_OF).declared()
    for df in (star.dim_customers, star.dim_products, star.fact_sales):
        plan = physical_plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "SinglePartition" not in plan


def test_lines_meet_the_customers_before_their_amounts_are_widened(spark, odd_dir):
    fact = build_star(read_sources(spark, odd_dir), AS_OF).fact_sales
    above, lookups = fact._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter", 1)
    assert "round(" in above and "round(" not in lookups


def test_cleaning_filters_reach_the_scan(spark, odd_dir):
    from starmart.plans.cleaning import clean_customers

    plan = physical_plan(clean_customers(read_sources(spark, odd_dir, ["crm_cust_info"])["crm_cust_info"]))
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partition_count(spark, odd_dir):
    sources = read_sources(spark, odd_dir)
    outputs = []
    for parts in (3, 11):
        star = build_star(sources, AS_OF, num_partitions=parts).declared()
        outputs.append(
            (
                sorted(tuple(r) for r in star.dim_customers.collect()),
                sorted(tuple(r) for r in star.dim_products.collect()),
                sorted(map(repr, (tuple(r) for r in star.fact_sales.collect()))),
            )
        )
    assert outputs[0] == outputs[1]


def test_upper_case_source_columns_bind_in_a_case_sensitive_session(spark, odd_dir):
    from starmart.sources.tables import read_source

    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        rows = read_source(spark, odd_dir, "erp_px_cat_g1v2").where("id IS NOT NULL").count()
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
    assert rows > 0


def test_spreading_touches_only_large_underpartitioned_input(spark):
    from starmart.session import spread_if_underpartitioned

    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores)
    assert spread_if_underpartitioned(wide) is wide
    small = spark.range(0, 1000, numPartitions=1)
    assert spread_if_underpartitioned(small, min_rows_per_task=10_000) is small
    large = spark.range(0, 50_000, numPartitions=1)
    spread = spread_if_underpartitioned(large, min_rows_per_task=10_000)
    assert spread.rdd.getNumPartitions() == min(cores, 5)
    assert spread.count() == 50_000
