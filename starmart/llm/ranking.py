"""Gapless ranks inside groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: str, order: str, rank: str, rows: int) -> DataFrame:
    """Add ``rank``: 0, 1, 2 ... inside each value of ``group``, each row once.

    A single window per group would sort a group that holds a third of all
    rows in one task. Rows are therefore dealt over about sqrt(``rows``)
    hashed buckets of ``order`` per group: ranks run inside a bucket and start
    where the buckets before it end. The order is arbitrary but depends on
    values alone, so a stage that runs again gives the same ranks. ``df`` must
    not hold the columns ``_bucket`` and ``_before``.
    """
    buckets = max(1, math.isqrt(rows))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(order), F.lit(buckets)))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_bucket")
        .agg(F.count(F.lit(1)).alias("_size"))
        .select(group, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(order)) - 1
    return (
        dealt.join(starts, [group, "_bucket"])
        .withColumn(rank, F.col("_before") + inside)
        .drop("_bucket", "_before")
    )
