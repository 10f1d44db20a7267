"""Warehouse tables: create the star schema, validate, and reload tables in full.

Each load replaces a table's rows and keeps its definition (declared types and
``varchar`` lengths). Columns bind by name, whatever their order in the input.

A star load writes every table once, into a standby table with a folder of its
own, checks what was written, and then points the warehouse tables at these
folders, dimensions before the fact. Readers see the old rows until then and
the new ones after, never an empty or half-written table; a failed check
leaves every table as it was. The two folders of a table take turns, so the
standby table holds the rows from before the last load, and whatever a broken
run left there is replaced by the next one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators.checks import check_foreign_key, check_primary_key, conform_types, type_violation
from starmart.operators.profile import union_all
from starmart.schemas import FOREIGN_KEYS, PRIMARY_KEYS, WAREHOUSE_ORDER, WAREHOUSE_TABLES, column_types

log = logging.getLogger(__name__)

# Ends the name of the second of the two folders between which a table's rows alternate.
_SECOND_FOLDER = "_second"


class StarValidationError(RuntimeError):
    """The built tables break a declared type, length or key rule."""


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_star_schema(
    spark: SparkSession,
    database: str,
    location: str | None = None,
    replace: bool = False,
) -> None:
    """Create the database and its three typed tables if they do not exist.

    With ``replace`` the database is dropped first, with everything in it.
    ``location`` places the database's tables under a given folder.
    """
    if replace:
        spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for table in WAREHOUSE_ORDER:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} ({WAREHOUSE_TABLES[table]}) USING parquet"
        )


def bind_to_table(df: DataFrame, table: str) -> DataFrame:
    """Reorder ``df``'s columns by name to the table's column order."""
    target = df.sparkSession.table(table).columns
    by_name = {c.lower(): c for c in df.columns}
    missing = [c for c in target if c.lower() not in by_name]
    if missing:
        raise ValueError(f"{table}: input lacks columns {missing}")
    return df.select(*[F.col(f"`{by_name[c.lower()]}`").alias(c) for c in target])


def reload_table(df: DataFrame, table: str) -> int:
    """Replace all rows of ``table`` with ``df``'s rows; returns the rows held afterwards.

    Values are cast to the table's declared types on insert; a value that
    does not fit (a too-long text, an overflowing number) fails the write.
    """
    bind_to_table(df, table).write.insertInto(table, overwrite=True)
    return df.sparkSession.table(table).count()


def key_report(star: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The primary-key and foreign-key checks over tables keyed by warehouse table name."""
    primary = [check_primary_key(star[table], table, key) for table, key in PRIMARY_KEYS.items()]
    foreign = [
        check_foreign_key(star["fact_sales"], key, star[dim], dim_key) for key, (dim, dim_key) in FOREIGN_KEYS.items()
    ]
    return {"check_primary_key": union_all(primary), "check_foreign_key": union_all(foreign)}


def _key_problems(report: Mapping[str, DataFrame], max_listed: int) -> list[str]:
    problems = []
    for name, found in report.items():
        rows = found.orderBy(*found.columns).limit(max_listed).collect()
        problems += [f"{name}: {r.asDict()}" for r in rows]
        total = found.count() if len(rows) == max_listed else len(rows)
        if total:
            problems.append(f"{name}: {total} violation(s) in all, {len(rows)} listed")
    return problems


def validate_star(star: Mapping[str, DataFrame], max_listed: int = 20) -> None:
    """Run every check; raise :class:`StarValidationError` listing what failed."""
    misfits = conform_types(star, WAREHOUSE_TABLES).where(F.col("violations") > 0).collect()
    problems = [f"{r.table_name}.{r.column_name}: {r.violations} value(s) do not fit" for r in misfits]
    problems += _key_problems(key_report(star), max_listed)
    if problems:
        raise StarValidationError("star validation failed:\n" + "\n".join(problems))


def _violation_metrics(df: DataFrame, ddl: str) -> list[Column]:
    """Aggregates counting, per declared column, values that would not fit."""
    metrics = []
    for name, typ in column_types(ddl):
        cond = type_violation(F.col(name), typ)
        if cond is not None:
            metrics.append(F.count_if(cond).alias(f"violations:{name}"))
    return metrics


@dataclass
class StagedTable:
    """A table's new rows, written to its standby table, with what was measured on the way."""

    standby: str
    folder: str
    measured: dict[str, int]

    @property
    def rows(self) -> int:
        return self.measured["rows"]

    @property
    def misfits(self) -> dict[str, int]:
        """Values that do not fit their declared type, per column that has any."""
        found = {k.partition(":")[2]: n for k, n in self.measured.items() if k.startswith("violations:")}
        return {column: n for column, n in found.items() if n}


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's rows."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return described[-1]["data_type"]


def _free_folder(spark: SparkSession, table: str) -> str:
    """The one of a table's two folders that does not hold its rows now."""
    used = table_folder(spark, table).rstrip("/")
    return used.removesuffix(_SECOND_FOLDER) if used.endswith(_SECOND_FOLDER) else used + _SECOND_FOLDER


def _point(spark: SparkSession, table: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")


def stage_table(spark: SparkSession, database: str, table: str, df: DataFrame) -> StagedTable:
    """Write a warehouse table's new rows to its standby table, measuring them in the same pass.

    An observation on the write gathers the row count, the values that do not
    fit their declared types and, for the fact, the lines without a product or
    customer, so checking never computes the rows again. Misfits are written
    as NULL; rows that have any are not for publishing.
    """
    declared = column_types(WAREHOUSE_TABLES[table])
    plain = [(name, "string" if typ.startswith("varchar") else typ) for name, typ in declared]
    standby, folder = qualified(database, f"{table}_standby"), _free_folder(spark, qualified(database, table))
    columns = ", ".join(f"`{name}` {typ}" for name, typ in plain)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {standby} ({columns}) USING parquet LOCATION '{folder}'")
    _point(spark, standby, folder)

    metrics = [F.count(F.lit(1)).alias("rows"), *_violation_metrics(df, WAREHOUSE_TABLES[table])]
    if table == "fact_sales":
        metrics += [F.count_if(F.col(key).isNull()).alias(f"unmatched:{key}") for key in FOREIGN_KEYS]
    seen = Observation(f"staged_{table}")
    fitted = df.observe(seen, *metrics).select(*[F.col(name).try_cast(typ).alias(name) for name, typ in plain])
    fitted.write.insertInto(standby, overwrite=True)
    return StagedTable(standby, folder, {name: int(value) for name, value in seen.get.items()})


def publish(spark: SparkSession, database: str, table: str, staged: StagedTable) -> None:
    """Point a warehouse table at its staged rows, and its standby table at the rows it had.

    Queries that are under way go on with the old rows, which stay until the next load.
    """
    live = qualified(database, table)
    before = table_folder(spark, live)
    _point(spark, live, staged.folder)
    _point(spark, staged.standby, before)


def forget_previous_rows(spark: SparkSession, database: str, table: str) -> None:
    """Empty the standby table that holds a warehouse table's rows from before its last load."""
    standby = qualified(database, f"{table}_standby")
    spark.createDataFrame([], spark.table(standby).schema).write.insertInto(standby, overwrite=True)


def load_star(
    spark: SparkSession,
    database: str,
    star: Mapping[str, DataFrame],
    validate: bool = True,
    on_table_loaded: Callable[[str], None] | None = None,
    max_listed: int = 20,
) -> DataFrame:
    """Validate, then replace ``dim_customers``, ``dim_products`` and ``fact_sales`` in order.

    All three are written to standby tables first (see :func:`stage_table`);
    the type, primary-key and foreign-key checks run on these, and a
    violation raises :class:`StarValidationError` leaving the warehouse tables
    as they were. Returns ``table_name, rows`` with the rows each table holds
    afterwards; :func:`load_star_measured` also returns what staging measured.
    """
    held, _ = load_star_measured(spark, database, star, validate, on_table_loaded, max_listed)
    return held


def load_star_measured(
    spark: SparkSession,
    database: str,
    star: Mapping[str, DataFrame],
    validate: bool = True,
    on_table_loaded: Callable[[str], None] | None = None,
    max_listed: int = 20,
) -> tuple[DataFrame, dict[str, StagedTable]]:
    """As :func:`load_star`, also returning each staged table's measurements."""
    # Independent writes; the dimensions fill what the fact leaves idle.
    with ThreadPoolExecutor(max_workers=len(WAREHOUSE_ORDER), thread_name_prefix="stage") as pool:
        writes = {table: pool.submit(stage_table, spark, database, table, star[table]) for table in WAREHOUSE_ORDER}
        staged = {table: write.result() for table, write in writes.items()}
    if validate:
        report = key_report({table: spark.table(staged[table].standby) for table in WAREHOUSE_ORDER})
        problems = [
            f"{table}.{column}: {n} value(s) do not fit"
            for table in WAREHOUSE_ORDER
            for column, n in staged[table].misfits.items()
        ] + _key_problems(report, max_listed)
        if problems:
            raise StarValidationError("star validation failed; no table changed:\n" + "\n".join(problems))
    for key in FOREIGN_KEYS:
        if lines := staged["fact_sales"].measured[f"unmatched:{key}"]:
            log.warning("fact_sales: %s lines with %ss unmatched", lines, key.removesuffix("_key"))
    held = []
    for table in WAREHOUSE_ORDER:
        publish(spark, database, table, staged[table])
        held.append((table, spark.table(qualified(database, table)).count()))
        if on_table_loaded is not None:
            on_table_loaded(table)
    return spark.createDataFrame(held, "table_name string, rows bigint"), staged


def reload_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    empty_url: str | None = None,
) -> None:
    """Reload a table of an external database: empty it, then append ``df``'s rows.

    The table keeps its definition, keys and constraints (it is truncated,
    never dropped). ``empty_url`` is the connection used only for emptying,
    for example one with referential checks switched off for the session
    (MySQL: ``sessionVariables=FOREIGN_KEY_CHECKS=0``); the append uses
    ``url`` with checks on. A failed append raises; the table may then be
    empty, and running the reload again restores it.
    """
    props = dict(properties or {})
    target_cols = df.sparkSession.read.jdbc(url, table, properties=props).columns
    by_name = {c.lower(): c for c in df.columns}
    rows = df.select(*[F.col(f"`{by_name[c.lower()]}`").alias(c) for c in target_cols])
    (
        rows.limit(0)
        .write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(empty_url or url, table, properties=props)
    )
    rows.write.mode("append").jdbc(url, table, properties=props)
