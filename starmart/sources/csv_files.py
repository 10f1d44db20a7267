"""Read headed CSV extract files of the six sources, bound by header name.

One Spark job per source looks at the lines of all its files first. It finds
every file's header, so that files of one source may differ in column order
and header case, and refuses a file that holds a line with more fields than
its header, by name. Files whose quoted fields hold line breaks are then read
whole, one task each; all others are split and read in parallel. Values follow
the source reader's rules (null tokens, whole numbers, decimals rounded to
four places), see :mod:`starmart.sources.csv_lines`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import SOURCE_FILES, SOURCE_NAMES, SOURCE_SCHEMAS, column_types
from starmart.sources.csv_lines import field_count, null_token, split_fields, typed_field
from starmart.sources.tables import normalize_name

# Holds the text of records whose number of fields differs from the header's.
_UNEVEN = "__uneven"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


class SourceReadError(RuntimeError):
    """A source file is missing or cannot be parsed."""


class FileShape(NamedTuple):
    """What the lines of a CSV file tell about it."""

    file: str
    header: tuple[str, ...]  # names as written
    widest: int  # most fields in a line
    whole: bool  # some line ends inside quotes
    unclosed: bool  # the file does


def file_shapes(spark: SparkSession, path: str, source: str) -> list[FileShape]:
    """The shape of every CSV file at ``path`` that has any line, found by one job over all of them."""
    try:
        text = spark.read.text(path)
    except AnalysisException as e:
        raise SourceReadError(f"{source}: cannot read {path}: {e}") from e
    line = F.col("value")
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    lines = text.select(F.col("_metadata.file_path").alias("file"), place.alias("place"), line)
    fields = F.when(line.contains('"'), field_count(line)).otherwise(
        F.length(line) - F.length(F.replace(line, F.lit(","))) + 1
    )
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"')))
    shapes = (
        lines.where(line.rlike(r"[^\x00-\x20]"))  # the reader skips blank lines
        .groupBy("file")
        .agg(
            F.min_by(line, F.col("place")).alias("first"),
            F.max(fields).alias("widest"),
            F.max(quotes % 2 == 1).alias("whole"),
            (F.sum(quotes) % 2 == 1).alias("unclosed"),
        )
        .select("file", split_fields(F.col("first")).alias("header"), "widest", "whole", "unclosed")
    )
    return [FileShape(unquote(r.file), tuple(r.header), *r[2:]) for r in shapes.collect()]


def read_csv_source(spark: SparkSession, path: str, ddl: str, source: str = "input") -> DataFrame:
    """Read one source's headed CSV file(s) into the declared columns and types.

    Each file's fields are bound by its own header; short lines end in NULLs.
    Raises :class:`SourceReadError`, naming the first such file, if a file holds a
    line with more fields than its header, an unclosed quote or no column
    that is declared.
    """
    groups = defaultdict(list)
    for shape in sorted(file_shapes(spark, path, source)):
        if shape.widest > len(shape.header) and not shape.whole:
            raise SourceReadError(f"{source}: {shape.file} holds a line with more fields than its header")
        if shape.unclosed:
            raise SourceReadError(f"{source}: {shape.file} ends inside quotes")
        groups[shape.header, shape.whole].append(shape.file)
    if not groups:
        raise SourceReadError(f"{source}: {path} holds no header")
    parts = []
    for (header, whole), files in groups.items():
        raw = _read_files(spark, files if len(groups) > 1 else [path], header, whole)
        if whole:
            _refuse_long_records(raw, len(header), source)
        parts.append(_bound(raw, header, ddl, f"{source}: {files[0]}"))
    return reduce(DataFrame.unionByName, parts)


def _read_files(spark: SparkSession, files: list[str], header: tuple[str, ...], whole: bool) -> DataFrame:
    """The raw fields ``__c0``, ``__c1`` ... of files that share one header."""
    schema = ", ".join(f"`__c{i}` string" for i in range(len(header)))
    reader = spark.read.options(**CSV_OPTIONS, multiLine=whole)
    if whole:
        # Without pruning, since records are compared with the header's whole width.
        reader = reader.options(columnNameOfCorruptRecord=_UNEVEN, columnPruning="false")
        schema += f", `{_UNEVEN}` string"
    return reader.schema(schema).csv(files)


def _refuse_long_records(raw: DataFrame, width: int, source: str) -> None:
    """Raise if a record of files read whole has more fields than the header."""
    record = F.col(_UNEVEN)
    # Spark can't read the text of uneven records without another column.
    found = raw.select("__c0", record, F.col("_metadata.file_path").alias("file")).where(field_count(record) > width)
    first = found.agg(F.min("file"), F.max("__c0")).first()[0]
    if first:
        raise SourceReadError(f"{source}: {unquote(first)} holds a record with more fields than its header")


def _bound(raw: DataFrame, header: tuple[str, ...], ddl: str, named: str) -> DataFrame:
    """The declared columns, taken from the raw fields by the header's names."""
    positions: dict[str, int] = {}
    for i, name in enumerate(header):
        positions.setdefault(normalize_name(name), i)
    cols = []
    for name, typ in column_types(ddl):
        if name not in positions:
            raise SourceReadError(f"{named}: column {name!r} missing from header {list(header)}")
        cols.append(typed_field(null_token(F.col(f"__c{positions[name]}")), typ).alias(name))
    return raw.select(*cols)


def extract_sources(spark: SparkSession, base: str, names: Iterable[str] = SOURCE_NAMES) -> dict[str, DataFrame]:
    """Open the source files under ``base`` in order, failing on the first missing or unparsable one."""
    return {
        name: read_csv_source(spark, f"{base.rstrip('/')}/{SOURCE_FILES[name]}", SOURCE_SCHEMAS[name], name)
        for name in names
    }


def count_source_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows read per source, in order."""
    spark = next(iter(sources.values())).sparkSession
    return spark.createDataFrame([(name, df.count()) for name, df in sources.items()], "source string, rows bigint")
