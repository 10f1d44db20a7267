"""Warehouse constraints as jobs that return their violations.

Parquet tables in Spark accept neither primary-key nor foreign-key
constraints, and casting to ``varchar(n)`` checks nothing, so each rule the
warehouse DDL declares is re-expressed as an aggregation that counts or
lists the rows that break it. Each check is one pass over its table with
partial (map-side) aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schemas import column_types
from starmart.session import bounded_broadcast

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
MIN_YEAR, MAX_YEAR = 1000, 9999


def type_violation(c: Column, declared: str) -> Column | None:
    """A condition true when a value would not fit ``declared``; None if nothing to check.

    varchar(n): more than n characters. int: outside the 32-bit range.
    decimal(p,s): after rounding half up to s places, more than p-s integer
    digits. date: a year outside 1000..9999. NULL always fits.
    """
    t = declared.strip().lower()
    m = re.fullmatch(r"(?:varchar|char)\((\d+)\)", t)
    if m:
        return F.length(c) > int(m.group(1))
    if t in ("int", "integer"):
        return (c < F.lit(INT_MIN)) | (c > F.lit(INT_MAX))
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", t)
    if m:
        p, s = int(m.group(1)), int(m.group(2))
        return F.abs(F.round(c, s)) >= F.lit(10 ** (p - s))
    if t == "date":
        return (F.year(c) < MIN_YEAR) | (F.year(c) > MAX_YEAR)
    return None


def conform_types(tables: Mapping[str, DataFrame], declared: Mapping[str, str]) -> DataFrame:
    """Count, per declared column, the rows whose value would not fit its type.

    ``tables`` maps a table name to its built rows; ``declared`` maps the
    same name to its ``name type, ...`` DDL. One row per declared column:
    ``table_name, column_name, violations``.
    """
    parts = []
    for table, ddl in declared.items():
        df = tables[table]
        aggs = []
        for i, (name, typ) in enumerate(column_types(ddl)):
            cond = type_violation(F.col(name), typ)
            value = F.count_if(cond) if cond is not None else F.lit(0).cast("bigint")
            aggs.append(F.struct(F.lit(i).alias("pos"), F.lit(name).alias("column_name"), value.alias("v")))
        row = df.agg(F.array(*aggs).alias("cols"))
        parts.append(
            row.select(F.explode("cols").alias("c")).select(
                F.lit(table).alias("table_name"),
                F.col("c.column_name").alias("column_name"),
                F.col("c.v").cast("bigint").alias("violations"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or carried by more than one row.

    Returns ``table_name, key_column, key_value (decimal text), rows``.
    """
    counts = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("rows"))
    bad = counts.where(F.col("k").isNull() | (F.col("rows") > 1))
    return bad.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col("k").cast("string").alias("key_value"),
        "rows",
    )


def check_foreign_key(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Non-NULL fact keys absent from the dimension, with the fact lines carrying them.

    The fact is first reduced to one row per key (partial aggregation), so
    only distinct keys are compared with the dimension.
    """
    per_key = (
        fact.where(F.col(fact_key).isNotNull())
        .groupBy(F.col(fact_key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = bounded_broadcast(dim.select(F.col(dim_key).alias("key_value")).distinct())
    missing = per_key.join(keys, "key_value", "left_anti")
    return missing.select(F.lit(fact_key).alias("key_column"), F.col("key_value").cast("int"), "rows")


def duplicate_business_keys(df: DataFrame, key: Column, table: str) -> DataFrame:
    """Business keys (as text) carried by more than one row: ``table_name, business_key, rows``."""
    counts = df.groupBy(key.cast("string").alias("business_key")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > 1).select(F.lit(table).alias("table_name"), "business_key", "rows")
