"""How many rows have a smaller value, at any table size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize


def rows_below(df: DataFrame, key: str, measures: Mapping[str, Column]) -> DataFrame:
    """``key`` and, for every measure, the number of rows with a strictly smaller value of it.

    ``key`` is unique, and measures are numbers without NULLs. Equal values are counted
    once and the distinct ones are spread over ranges, so neither a
    table of any size nor a value that most rows share is ordered in one
    task. What the ranges before one hold is a sum over one row per range.
    """
    entries = F.array(*[F.struct(F.lit(n).alias("measure"), c.alias("value")) for n, c in enumerate(measures.values())])
    values = df.select(key, F.inline(entries))
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("rows"))
    # Stored, since range borders could differ if they were drawn again.
    ranged = materialize(
        counts.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id()), "value-ranges"
    )
    earlier = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("measure", "range").agg(F.sum("rows").alias("held"))
    before = before.select("measure", "range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = ranged.join(before, ["measure", "range"]).select(
        "measure", "value", (F.col("before") + F.coalesce(F.sum("rows").over(inside), F.lit(0))).alias("below")
    )
    found = values.join(below, ["measure", "value"])
    return found.groupBy(key).agg(
        *[F.max(F.when(F.col("measure") == n, F.col("below"))).alias(name) for n, name in enumerate(measures)]
    )
