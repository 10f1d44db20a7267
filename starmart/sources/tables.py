"""Read the six source tables from a folder, bound by name to declared types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import WHITESPACE
from starmart.schemas import SOURCE_NAMES, SOURCE_SCHEMAS, column_types
from starmart.session import spread_if_underpartitioned


def normalize_name(name: str) -> str:
    """A header or column name stripped of white space and lower-cased."""
    return name.strip(WHITESPACE).lower()


def bind_by_name(df: DataFrame, ddl: str, source: str = "input") -> DataFrame:
    """Select the declared columns by normalized name and cast them to their types.

    Column order and header case do not matter; extra columns fall away. A
    declared column that is missing raises, naming the source.
    """
    found: dict[str, str] = {}
    for c in df.columns:
        found.setdefault(normalize_name(c), c)
    cols = []
    for name, typ in column_types(ddl):
        if name not in found:
            raise ValueError(f"{source}: column {name!r} not found among {df.columns}")
        cols.append(F.col(f"`{found[name]}`").cast(typ).alias(name))
    return df.select(*cols)


def source_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_source(
    spark: SparkSession,
    folder: str,
    name: str,
    fmt: str = "parquet",
    spread: bool = False,
    infer: bool = False,
) -> DataFrame:
    """Read one source table ``<folder>/<name>.<fmt>`` with its declared schema.

    Parquet sources are read with the declared schema, matched to the file's
    columns by name without regard to case, so no job is spent reading file
    footers to infer it and a source whose types drift fails loudly. With
    ``infer`` the file's own types are read and cast to the declared ones.
    With ``spread``, a large table stored as too few blocks to keep every
    core busy is redistributed (see :func:`spread_if_underpartitioned`); it
    pays off only when the work after the scan outweighs a shuffle of the raw
    rows, so it is off by default.
    """
    reader = spark.read.format(fmt)
    # Declared names match the file's columns only when resolution ignores
    # case; a case-sensitive session reads the file's own names instead.
    case_sensitive = (spark.conf.get("spark.sql.caseSensitive", "false") or "false").lower() == "true"
    if fmt == "parquet" and not infer and not case_sensitive:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    df = bind_by_name(reader.load(source_path(folder, name, fmt)), SOURCE_SCHEMAS[name], name)
    return spread_if_underpartitioned(df) if spread else df


def read_sources(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] = SOURCE_NAMES,
    fmt: str = "parquet",
    spread: Iterable[str] = (),
) -> dict[str, DataFrame]:
    """Read several source tables; returns ``{name: DataFrame}`` in the given order.

    Tables named in ``spread`` are spread over the cores when they arrive in
    too few blocks (see :func:`read_source`).
    """
    spread = set(spread)
    return {name: read_source(spark, folder, name, fmt, spread=name in spread) for name in names}
