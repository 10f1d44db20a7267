"""Left lookups and measurements of how lookups match.

Lookups are left outer equi-joins: every left row survives, unmatched rows
get NULLs, and a key that matches several right rows multiplies the left row
(the fan-out is kept deliberately and measured by :func:`match_counts`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.surrogate import numbered_copies
from starmart.session import BROADCAST_MAX_ROWS, bounded_broadcast


def key_condition(left: Column, right: Column, null_safe: bool = False) -> Column:
    """Equality of two keys; NULL matches nothing unless ``null_safe``."""
    return left.eqNullSafe(right) if null_safe else left == right


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    null_safe: bool = False,
    broadcast_max_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left join ``right`` on ``left_key = right_key``, keeping every left row.

    The right side is broadcast only after its row count is checked against
    ``broadcast_max_rows`` (``None`` leaves the choice to the planner);
    larger sides are joined by shuffle.
    """
    if broadcast_max_rows is not None:
        right = bounded_broadcast(right, broadcast_max_rows)
    cond = key_condition(left[left_key], right[right_key], null_safe)
    return left.join(right, cond, "left")


def spread_lookup(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, hot: DataFrame | None, rows_per_part: int
) -> DataFrame:
    """As :func:`left_lookup`, with the ``right`` rows of every hot key spread over several tasks.

    ``hot`` names these keys and their numbers of rows (see
    :func:`starmart.operators.skew.hot_keys`). Their rows are dealt into parts
    of about ``rows_per_part``, identical rows included, and each ``left`` row with such a
    key meets every part.
    """
    if hot is None:
        return left_lookup(left, right, left_key, right_key, broadcast_max_rows=None)
    parts = F.broadcast(hot.select("hot", F.ceil(F.col("rows") / rows_per_part).alias("__parts")))
    dealt = F.pmod(F.xxhash64(*right.columns, "__copy"), F.col("__parts"))
    rows = numbered_copies(right, "__copy").join(parts, F.col(right_key) == F.col("hot"), "left")
    rows = rows.select(*right.columns, F.coalesce(dealt, F.lit(0)).alias("__part"))
    every_part = F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.col("__parts"), F.lit(1)) - 1)
    asking = left.join(parts, F.col(left_key) == F.col("hot"), "left")
    asking = asking.select(*left.columns, F.col("__parts"), F.explode(every_part).alias("__asked"))
    met = asking.join(rows, (F.col(left_key) == F.col(right_key)) & (F.col("__asked") == F.col("__part")), "left")
    # A hot key has matches, so a part without any must not add an unmatched row.
    found = met.where(F.col("__parts").isNull() | F.col(right_key).isNotNull())
    return found.select(*left.columns, *right.columns)


def match_counts(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    name: str = "__matches",
    broadcast_max_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add ``name``: how many ``right`` rows each left row's key matches (0 for NULL).

    The right side is first reduced to one row per key, so measuring a
    lookup never materializes its fan-out.
    """
    per_key = (
        right.where(F.col(right_key).isNotNull())
        .groupBy(F.col(right_key).alias("__lookup_key"))
        .agg(F.count(F.lit(1)).alias(name))
    )
    if broadcast_max_rows is not None:
        per_key = bounded_broadcast(per_key, broadcast_max_rows)
    joined = left.join(per_key, left[left_key] == per_key["__lookup_key"], "left")
    return joined.select(*[left[c] for c in left.columns], F.coalesce(per_key[name], F.lit(0)).alias(name))
