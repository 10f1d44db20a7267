"""Reports on buying customers: campaign scores and how long cohorts keep ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranks import rows_below
from starmart.session import materialize

# Campaign scores run from 1 to this number.
SCORES = 5


def customer_rfm_scores(summary: DataFrame) -> DataFrame:
    """Score customers by how recently, how often and for how much they bought.

    ``summary`` has a row per customer (see
    :func:`starmart.plans.reports.customer_order_summary`); those without a last
    order date or a total are left out. A score is 1 and the number of whole
    fifths of all customers that do worse, so equal values score alike.
    """
    buying = summary.where(F.col("last_order_date").isNotNull() & F.col("total_sales").isNotNull())
    buying = materialize(buying.select("customer_key", "orders", "last_order_date", "total_sales"), "buying-customers")
    latest, customers = buying.agg(F.max("last_order_date"), F.count(F.lit(1))).first()
    recency = F.date_diff(F.lit(latest), "last_order_date")
    number = "decimal(22,2)"
    worse = rows_below(
        buying,
        "customer_key",
        {
            "recency_score": (-recency).cast(number),
            "frequency_score": F.col("orders").cast(number),
            "monetary_score": F.col("total_sales").cast(number),
        },
    )
    scores = [
        (F.floor(F.col(name) * SCORES / F.lit(max(customers, 1))) + 1).cast("int").alias(name)
        for name in ("recency_score", "frequency_score", "monetary_score")
    ]
    return buying.join(worse, "customer_key").select(
        "customer_key", recency.cast("int").alias("recency_days"), "orders", "total_sales", *scores
    )


def customer_retention(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again, by months since then.

    A customer is a customer id, so one with several dimension rows counts
    once. Each keeps a set of months, which the calendar bounds.
    """
    months = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    months = months.select("customer_key", F.trunc("order_date", "month").alias("month")).distinct()
    ordered = (
        months.join(dim_customers.select("customer_key", "customer_id"), "customer_key")
        .groupBy("customer_id")
        .agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = (
        ordered.select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # In its first month every customer of a cohort orders.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", "customers", (F.col("customers") / size).alias("share"))
