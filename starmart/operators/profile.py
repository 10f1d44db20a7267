"""Data profiles of source tables: missing and blank values, repeated rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions.text import is_blank


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: ``rows``, ``nulls`` and ``blanks`` (text that is empty or white space).

    One aggregation pass over the table; non-text columns have 0 blanks.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    entries = []
    for i, field in enumerate(df.schema.fields):
        name = field.name
        aggs.append(F.count_if(F.col(f"`{name}`").isNull()).alias(f"__n{i}"))
        if isinstance(field.dataType, StringType):
            aggs.append(F.count_if(is_blank(F.col(f"`{name}`"))).alias(f"__b{i}"))
            blanks = F.col(f"__b{i}")
        else:
            blanks = F.lit(0).cast("bigint")
        entries.append(
            F.struct(
                F.lit(name.lower()).alias("column_name"),
                F.col(f"__n{i}").alias("nulls"),
                blanks.alias("blanks"),
            )
        )
    row = df.agg(*aggs)
    return row.select(F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        "rows",
        F.col("e.nulls").alias("nulls"),
        F.col("e.blanks").alias("blanks"),
    )


def repeated_rows(df: DataFrame, table: str) -> DataFrame:
    """``rows``, ``distinct_rows`` and ``repeated_groups`` (distinct rows seen twice or more).

    Rows are equal when every column is equal, NULL equal to NULL. Grouping
    on all columns combines equal rows within each task before the shuffle.
    """
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("__n") > 1).alias("repeated_groups"),
    )


def union_all(frames: Mapping[str, DataFrame] | list[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, by name."""
    items = list(frames.values()) if isinstance(frames, Mapping) else list(frames)
    out = items[0]
    for f in items[1:]:
        out = out.unionByName(f)
    return out
