"""Reports on products: margins at historic costs, products bought together, demand forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import hot_keys
from starmart.plans.reports import MONEY_TOTAL
from starmart.session import bounded_broadcast, materialize

# Products of one order that a single task pairs with each other; larger orders are cut into blocks.
ORDER_BLOCK = 1000


def sales_by_product_line_quarter(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Lines, quantity and sales per product line and order quarter.

    Lines without a product or an order date form NULL groups.
    """
    quarter = F.trunc("order_date", "quarter").alias("order_quarter")
    totals = [F.sum("quantity").alias("quantity"), F.sum("sales").alias("sales")]
    per_key = fact.groupBy("product_key", quarter).agg(F.count(F.lit(1)).alias("lines"), *totals)
    lines = bounded_broadcast(dim_products.select("product_key", "product_line"))
    joined = per_key.join(lines, "product_key", "left").groupBy("product_line", "order_quarter")
    return joined.agg(
        F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("sales").cast(MONEY_TOTAL).alias("sales")
    )


def product_margin_by_year(clean_sales: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Sales, cost and margin per product and order year, at the cost in force on the order date.

    A line takes the cost of the product version whose validity range holds
    its order date. Lines without one, or without an amount or quantity, are
    counted as ``uncosted_lines`` and left out of the sums. Lines are summed per product and
    day first, so a popular product meets its versions once a day.
    """
    known = F.col("sales").isNotNull() & F.col("quantity").isNotNull()
    daily = clean_sales.groupBy(F.col("sls_prd_key").alias("product_number"), "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(known).alias("known_lines"),
        F.sum(F.when(known, F.col("sales"))).alias("sales"),
        F.sum(F.when(known, F.col("quantity"))).alias("quantity"),
    )
    started = F.to_date("start_ts")
    versions = clean_products.where(F.col("end_date").isNull() | (F.col("end_date") >= started)).select(
        F.col("product_number").alias("version_of"),
        started.alias("valid_from"),
        F.col("end_date").alias("valid_to"),
        F.col("cost").alias("unit_cost"),
    )
    in_force = (
        (F.col("product_number") == F.col("version_of"))
        & (F.col("valid_from") <= F.col("order_date"))
        & (F.col("valid_to").isNull() | (F.col("order_date") <= F.col("valid_to")))
    )
    costed = F.col("version_of").isNotNull()
    cost = F.when(costed, F.col("quantity").cast("decimal(20,0)") * F.col("unit_cost"))
    totals = (
        daily.join(bounded_broadcast(versions), in_force, "left")
        .groupBy("product_number", F.year("order_date").alias("order_year"))
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.col("lines") - F.when(costed, F.col("known_lines")).otherwise(0)).alias("uncosted_lines"),
            F.sum(F.when(costed, F.col("sales"))).cast(MONEY_TOTAL).alias("sales"),
            F.sum(cost).cast("decimal(38,4)").alias("cost"),
        )
    )
    return totals.select("*", (F.col("sales") - F.col("cost")).cast("decimal(38,4)").alias("margin"))


def products_bought_together(fact: DataFrame, dim_products: DataFrame, order_block: int = ORDER_BLOCK) -> DataFrame:
    """Pairs of products that share orders, how often, and how much more often than chance.

    Only pairs that occur are ever counted. Products of an order are paired by a
    join on the order. An order of more than ``order_block`` products is cut into
    blocks of them, and every two blocks meet in a task of their own. Lines
    without an order number belong to no order.
    """
    numbers = dim_products.groupBy("product_number").agg(F.min("product_key").alias("product"))
    keys = dim_products.select("product_key", "product_number").join(numbers, "product_number")
    keys = bounded_broadcast(keys.select("product_key", "product"))
    baskets = fact.where("product_key is not null and order_number is not null").join(keys, "product_key").select("order_number", "product").distinct()
    baskets = materialize(baskets, "baskets")

    orders = baskets.agg(F.count_distinct("order_number")).first()[0]
    large = hot_keys(baskets, "order_number", order_block)
    if large is None:
        pairs = baskets.alias("a").join(baskets.alias("b"), "order_number")
    else:
        cut = large.select(F.col("hot").alias("order_number"), F.ceil(F.col("rows") / order_block).alias("blocks"))
        blocks = F.coalesce("blocks", F.lit(1))
        dealt = baskets.join(cut, "order_number", "left").select(
            "order_number",
            "product",
            F.pmod(F.xxhash64("product"), blocks).alias("own"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"),
        )
        first = dealt.withColumnsRenamed({"own": "block_a", "other": "block_b"})
        second = dealt.withColumnsRenamed({"own": "block_b", "other": "block_a"})
        pairs = first.alias("a").join(second.alias("b"), ["order_number", "block_a", "block_b"])
    both = (
        pairs.where("a.product < b.product")
        .groupBy(F.col("a.product").alias("one"), F.col("b.product").alias("two"))
        .agg(F.count(F.lit(1)).alias("orders_both"))
    )

    sold = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders")).join(numbers, "product")
    sold = materialize(sold, "products-sold")

    def of(product: str) -> DataFrame:
        return bounded_broadcast(
            sold.select(F.col("product").alias(product), F.struct("product_number", "orders").alias(f"{product}_sold"))
        )

    named = both.join(of("one"), "one").join(of("two"), "two").select(
        "orders_both",
        F.least("one_sold", "two_sold").alias("a"),
        F.greatest("one_sold", "two_sold").alias("b"),
    )
    chance = F.col("a.orders").cast("double") * F.col("b.orders")
    return named.select(
        F.col("a.product_number").alias("product_a"),
        F.col("b.product_number").alias("product_b"),
        "orders_both",
        F.col("a.orders").alias("orders_a"),
        F.col("b.orders").alias("orders_b"),
        (F.col("orders_both") * F.lit(float(orders)) / chance).alias("lift"),
    )


# Months of history that a forecast looks at, and months it looks ahead.
HISTORY_MONTHS = 24
AHEAD_MONTHS = 3
# Shares of the latest month in the smoothed level that are tried; 0 stands for the plain mean of a year.
SMOOTHING = (0.0, 0.05, 0.1, 0.2, 0.4)


def _level(months: Column, first: int, smoothing: float) -> Column:
    """The expected monthly demand from ``months`` (latest first) from place ``first`` on."""
    if not smoothing:
        weights = [1.0] * 12
    else:
        weights = [(1 - smoothing) ** age for age in range(HISTORY_MONTHS - AHEAD_MONTHS)]
    total = sum((months[first + age] * weight for age, weight in enumerate(weights)), F.lit(0.0))
    return F.greatest(total / sum(weights), F.lit(0.0))


def demand_forecast(clean_sales: DataFrame, clean_products: DataFrame, cutoff: dt.date) -> DataFrame:
    """Forecast each product's monthly quantity for the three months from ``cutoff`` on.

    Sales before the cutoff become one series per product, months without
    sales included as 0. The forecast is a smoothed level; how strongly recent months
    count is chosen by what would have forecast the last three known months
    best, over all products. Net returns never make a forecast negative.
    """
    age = F.months_between(F.lit(cutoff), F.trunc("order_date", "month")).cast("int") - 1
    known = clean_products.select(F.col("product_number").alias("sls_prd_key")).distinct()
    lines = clean_sales.where((F.col("order_date") < F.lit(cutoff)) & F.col("quantity").isNotNull())
    monthly = lines.groupBy("sls_prd_key", age.alias("age")).agg(F.sum("quantity").cast("double").alias("quantity"))
    series = [F.coalesce(F.sum(F.when(F.col("age") == a, F.col("quantity"))), F.lit(0.0)) for a in range(HISTORY_MONTHS)]
    history = (
        monthly.join(bounded_broadcast(known), "sls_prd_key", "left_semi")
        .groupBy(F.col("sls_prd_key").alias("product_number"))
        .agg(F.array(*series).alias("months"))
    )
    history = materialize(history, "monthly-demand")

    months = F.col("months")
    errors = [
        F.sum(sum((F.abs(months[a] - _level(months, AHEAD_MONTHS, s)) for a in range(AHEAD_MONTHS)), F.lit(0.0)))
        for s in SMOOTHING
    ]
    missed = history.agg(*errors).first()
    best = min(zip([m or 0.0 for m in missed], SMOOTHING))[1]
    ahead = F.explode(F.array(*[F.add_months(F.lit(cutoff), n) for n in range(AHEAD_MONTHS)])).alias("month")
    return history.select("product_number", ahead, _level(months, 0, best).alias("forecast"))
