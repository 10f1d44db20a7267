"""Keys that hold too many rows for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize, row_count_at_most

# Rows of one key that a single task may sort or join; narrow rows of this number fit its memory many times.
MAX_KEY_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, max_rows: int = MAX_KEY_ROWS) -> DataFrame | None:
    """Keys with more than ``max_rows`` rows, as ``hot`` and their number ``rows``; None if there are none.

    A table with no more rows than that is not counted by key. There is at most one
    such key for every ``max_rows`` rows of the table, so the result is small.
    NULL is no key.
    """
    if row_count_at_most(df, max_rows):
        return None
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("hot")).agg(F.count(F.lit(1)).alias("rows"))
    hot = materialize(counts.where(F.col("rows") > max_rows), "hot-keys")
    return None if hot.isEmpty() else hot
