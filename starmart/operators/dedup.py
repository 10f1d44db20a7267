"""Null-key filtering and keep-the-latest-record-per-key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose ``keys`` are all non-NULL; every column unchanged."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the first under ``order``.

    ``order`` must be a total order over the columns that matter (for
    example the parsed date descending with NULLs last, then every raw
    column), so the winner never depends on input order; rows equal in all
    ordering columns are interchangeable. Catalyst plans ``row_number() = 1``
    as a group limit that keeps one row per key before the shuffle, so a key
    holding a large share of the rows costs no more than any other.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("__rank", rank).where(F.col("__rank") == 1).drop("__rank")
