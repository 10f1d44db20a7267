"""Parse CSV extract files held as a table of lines, one file per ``file_name``.

Each file has its own header, which may be upper case, padded or in another
column order, so fields are bound to columns by the header of their own
file. Splitting and binding are native expressions; headers are joined to
their data lines by file name (one small row per file), so a file of any
size is parsed by many tasks and never gathered into one.

Rules, as the source systems' reader applies them: a trailing carriage
return is dropped, empty lines are skipped, fields use ``"`` quoting with
doubled quotes, the tokens in :data:`NULL_TOKENS` mean NULL, missing trailing
fields are NULL, and a file with any line holding more fields than its
header is rejected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import strip
from starmart.schemas import column_types

# Field values the source reader treats as missing.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "None")

# Separates fields while a line is taken apart; a line holds no line break.
_BREAK = "\n"


def without_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of field texts, quotes removed.

    Commas outside quotes separate fields; a doubled quote inside quotes
    stands for one quote, and all other text is kept. The line is cut at its
    quotes, so every second part lies inside them; fields may have any length.
    """
    parts = F.split(line, '"')

    def part(text: Column, at: Column) -> Column:
        doubled = (text == "") & (at > 0) & (at < F.size(parts) - 1)
        outside = F.when(doubled, F.lit('"')).otherwise(F.replace(text, F.lit(","), F.lit(_BREAK)))
        return F.when(at % 2 == 1, text).otherwise(outside)

    return F.split(F.array_join(F.transform(parts, part), ""), _BREAK)


def field_count(line: Column) -> Column:
    """Number of fields of a CSV line: commas outside quotes, and one."""
    outside = F.array_join(F.filter(F.split(line, '"'), lambda _, at: at % 2 == 0), "")
    return F.length(outside) - F.length(F.replace(outside, F.lit(","))) + 1


def normalize_header(name: Column) -> Column:
    """A header name stripped of surrounding white space and lower-cased."""
    return F.lower(strip(name))


def header_names(lines: DataFrame) -> DataFrame:
    """One row per (file_name, position): the raw header field and its normalized name."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", split_fields(without_carriage_return(F.col("line"))).alias("fields")
    )
    return headers.select("file_name", F.posexplode("fields").alias("pos", "raw_name")).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalize_header(F.col("raw_name")).alias("name"),
    )


def null_token(field: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL for a missing-value token, else the field."""
    return F.when(~field.isin(*tokens), field)


def whole_number(text: Column, typ: str = "bigint") -> Column:
    """A whole number from text; ``20250101.0`` counts, fractions and junk give NULL.

    Plain digits, which most fields hold, are read without decimals, at a fraction of the time.
    """
    d = text.try_cast("decimal(38,18)")
    return F.coalesce(text.try_cast(typ), F.when(d % 1 == 0, d.try_cast(typ)))


def typed_field(text: Column, typ: str) -> Column:
    """Type one field's text the way the source reader does."""
    t = typ.strip().lower()
    if t in ("bigint", "int", "integer", "smallint"):
        return whole_number(text, t)
    if t.startswith("decimal"):
        return F.round(text.try_cast("decimal(38,18)"), int(t.split(",")[1].rstrip(")"))).try_cast(t)
    if t in ("string", "text") or t.startswith("varchar"):
        return text
    return text.try_cast(t)


def parse_csv_lines(lines: DataFrame, ddl: str) -> tuple[DataFrame, DataFrame]:
    """Parse a lines table ``(file_name, line_no, line)`` into typed rows.

    Returns ``(rows, rejected)``: ``rows`` has ``file_name, line_no`` and the
    columns of ``ddl`` bound by header name; ``rejected`` lists files with a
    line holding more fields than their header, and none of their lines
    appear in ``rows``.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("__file"),
        F.transform(
            split_fields(without_carriage_return(F.col("line"))), lambda n: normalize_header(n)
        ).alias("__names"),
    )
    data = (
        lines.where(F.col("line_no") > 1)
        .select("file_name", "line_no", without_carriage_return(F.col("line")).alias("__line"))
        .where(F.col("__line") != "")
        .select("file_name", "line_no", split_fields(F.col("__line")).alias("__fields"))
    )
    # One header row per file: small next to the data, and sized by the planner.
    bound = data.join(headers, data["file_name"] == headers["__file"], "inner").drop("__file")
    bound = bound.withColumn("__too_long", F.size("__fields") > F.size("__names"))
    rejected = (
        bound.groupBy("file_name")
        .agg(F.max(F.col("__too_long").cast("int")).alias("__bad"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("__bad") == 1)
        .select("file_name", "lines")
    )
    good = bound.join(rejected.select("file_name"), "file_name", "left_anti")

    cols = []
    for name, typ in column_types(ddl):
        pos = F.array_position(F.col("__names"), F.lit(name))
        text = F.when(pos > 0, F.try_element_at(F.col("__fields"), pos.cast("int")))
        cols.append(typed_field(null_token(text), typ).alias(name))
    rows = good.select("file_name", "line_no", *cols)
    return rows, rejected
