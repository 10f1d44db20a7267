"""Dense surrogate keys 1..N in a total order, computed without a single-task sort.

A window ``row_number()`` without a partition moves every row into one task,
which does not survive a table of billions of rows. Instead rows are range
partitioned on the ordering columns and sorted inside each partition; the
partition number and position within it are frozen by writing the rows to
the shared checkpoint folder as Parquet (the sampled range bounds and the
input order could differ on a retry, and later reads need few columns); the
partition sizes, one number per partition, are summed into offsets; and
each row's key is its partition's offset plus its position. The result equals
``row_number()`` over the same order, whatever the partitioning, cluster size
or input order, up to the order of rows that are equal in every ordering
column, which are interchangeable and are spread over partitions by number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

_PART = "__part"
_ROW_ID = "__row_id"
_SIZE = "__size"
_SPREAD = "__spread"
_BLOCK = "__block"
_COPIES = "__copies"
# Copies of a row that one array of numbers stands for.
_COPIES_AT_ONCE = 4096

# monotonically_increasing_id() puts the partition index above bit 33 and the
# position inside the partition below it.
_POSITION_BITS = 33


def numbered_copies(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``, which tells identical rows apart: 0, 1, 2 ... within each set of them.

    Copies are counted, map tasks first, and dealt out again, so no set of
    them is gathered and a task that runs again gives the same numbers.
    """
    counted = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(_COPIES))
    last_block = F.floor((F.col(_COPIES) - 1) / _COPIES_AT_ONCE)
    blocks = counted.withColumn(_BLOCK, F.explode(F.sequence(F.lit(0).cast("bigint"), last_block)))
    first = F.col(_BLOCK) * _COPIES_AT_ONCE
    last = F.least(F.col(_COPIES), first + _COPIES_AT_ONCE) - 1
    return blocks.withColumn(name, F.explode(F.sequence(first, last))).drop(_BLOCK, _COPIES)


def dense_key_with_count(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    num_partitions: int | None = None,
    key_type: str = "bigint",
) -> tuple[DataFrame, int]:
    """Return ``df`` with ``key`` = rank 1..N under ``order`` first, and N.

    ``order`` is a list of sort expressions (``asc_nulls_last()`` and so on)
    that should make the order total; ties are numbered in an arbitrary but
    fixed way. ``num_partitions`` fixes the number of range partitions;
    by default it follows ``spark.sql.shuffle.partitions`` and adaptive
    execution merges small neighbouring ranges. The partition sizes, one
    number per range partition, are the only data brought to the driver, as
    Spark's own ``zipWithIndex`` does; rows are then keyed by a projection
    over the stored rows, with no join.
    """
    # Rows equal in every ordering column are interchangeable; their copy
    # number as last sort column spreads a large group of them over several
    # range partitions instead of one, the same ones if a stage runs again.
    spread = numbered_copies(df, _SPREAD)
    full_order = [*order, F.col(_SPREAD).asc()]
    # Without an explicit count, adaptive execution sizes the range partitions
    # to the data, merging neighbours only, so ranges stay in order.
    if num_partitions:
        ranged = spread.repartitionByRange(num_partitions, *full_order)
    else:
        ranged = spread.repartitionByRange(*full_order)
    ranged = ranged.sortWithinPartitions(*full_order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_ROW_ID),
    )
    tagged = materialize(tagged, "dense-key")

    sizes = dict(tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE)).collect())
    offsets, total = [], 0
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(part, 0)
    offset = F.lit(0).cast("bigint")
    if offsets:
        table = F.array(*[F.lit(o).cast("bigint") for o in offsets])
        offset = F.element_at(table, F.col(_PART) + 1)
    position = F.col(_ROW_ID) - F.shiftleft(F.col(_PART).cast("bigint"), _POSITION_BITS)
    keyed = tagged.select(
        (offset + position + F.lit(1)).cast(key_type).alias(key),
        *[F.col(c) for c in df.columns],
    )
    return keyed, total


def with_dense_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    num_partitions: int | None = None,
    key_type: str = "bigint",
) -> DataFrame:
    """Return ``df`` with ``key`` = rank 1..N under ``order`` as the first column."""
    return dense_key_with_count(df, key, order, num_partitions, key_type)[0]
