"""Version histories: derive each version's end from the next version's start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.skew import MAX_KEY_ROWS, hot_keys
from starmart.session import materialize

_RANGE = "__range"
_NEXT = "__next_start"


def with_end_date(
    df: DataFrame,
    group: str,
    start: str,
    tiebreak: Sequence[str],
    end: str = "end_date",
    max_group_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Add ``end``: the next version's start minus one day, as a date.

    Versions are grouped by ``group`` and ordered by ``start`` ascending with
    undated versions last, then by ``tiebreak``. The last version of a group,
    a version followed by an undated one and every row with a NULL group are
    open (NULL end). Equal starts give an end before the start, as the
    source rule does.

    A group is ordered in one task unless a group has more than
    ``max_group_rows`` versions. Then all versions are ordered by ranges, which
    may cut a group anywhere, with the same result.
    """
    order = [F.col(start).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    if hot_keys(df, group, max_group_rows) is not None:
        next_start = _next_start_by_ranges(df, group, start, order)
        return next_start.withColumn(end, F.date_sub(F.to_date(_NEXT), 1)).drop(_NEXT)
    # Rows without a group stay open, so they are spread instead of sorted together.
    ungrouped = F.when(F.col(group).isNull(), F.xxhash64(start, *tiebreak))
    next_start = F.lead(F.col(start)).over(Window.partitionBy(group, ungrouped).orderBy(*order))
    end_col = F.when(F.col(group).isNotNull(), F.date_sub(F.to_date(next_start), 1))
    return df.withColumn(end, end_col)


def _next_start_by_ranges(df: DataFrame, group: str, start: str, order: Sequence[Column]) -> DataFrame:
    """Add ``_NEXT``, the start of the next version of the group, with versions spread by ranges of their order.

    The version after the last one of a range is the first one of the next range.
    """
    order = [F.col(group).asc_nulls_last(), *order]
    # Stored, since range borders could differ if they were drawn again.
    ranged = materialize(df.repartitionByRange(*order).withColumn(_RANGE, F.spark_partition_id()), "versions")
    in_range = Window.partitionBy(_RANGE).orderBy(*order)
    version = F.struct(F.col(group).alias("group"), F.col(start).alias("start"))
    firsts = ranged.withColumn("place", F.row_number().over(in_range)).where("place = 1")
    ranges = Window.orderBy(_RANGE)  # one row per range
    borders = firsts.select(F.lag(_RANGE).over(ranges).alias("before"), version.alias("first"))
    following = ranged.withColumn(_NEXT, F.lead(version).over(in_range))
    joined = following.join(F.broadcast(borders), F.col(_RANGE) == F.col("before"), "left")
    found = F.coalesce(_NEXT, "first")
    next_start = F.when(found["group"] == F.col(group), found["start"])
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], next_start.alias(_NEXT))


def current_versions(df: DataFrame, end: str = "end_date") -> DataFrame:
    """Keep the open versions: rows whose derived end is NULL."""
    return df.where(F.col(end).isNull())


def open_version(end: Column | str) -> Column:
    """True for a version whose derived end is NULL."""
    return (F.col(end) if isinstance(end, str) else end).isNull()
