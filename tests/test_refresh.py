"""The full refresh: counts per stage, reruns and recovery after a crash."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from starmart.plans.refresh import full_refresh, stage_row_counts
from starmart.sinks.warehouse import qualified
from starmart.sources.tables import read_sources
from tests.test_csv import write_sources
from tests.test_warehouse import small_sources

AS_OF = dt.datetime(2026, 1, 1)
TABLES = ("dim_customers", "dim_products", "fact_sales")


class Crash(RuntimeError):
    """Stands in for a driver failure between two table writes."""


@pytest.fixture()
def database(spark, tmp_path):
    name = f"refresh_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{tmp_path / name}'")
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")


def contents(spark, database):
    return {t: sorted(map(repr, (tuple(r) for r in spark.table(qualified(database, t)).collect()))) for t in TABLES}


def test_refresh_counts_match_the_counts_without_writing(spark, small_dir, database):
    loaded = {(r.stage, r.table_name): r.rows for r in full_refresh(spark, small_dir, database, as_of=AS_OF).collect()}
    planned = {
        (r.stage, r.table_name): r.rows
        for r in stage_row_counts(spark, read_sources(spark, small_dir), AS_OF).collect()
    }
    assert len(loaded) == 18
    assert loaded == planned


def test_csv_and_parquet_extracts_fill_the_same_tables(spark, database, tmp_path):
    sources = small_sources(spark)
    for name, rows in sources.items():
        rows.write.parquet(str(tmp_path / "parquet" / f"{name}.parquet"))
    write_sources(spark, str(tmp_path / "csv"), sources)
    full_refresh(spark, str(tmp_path / "parquet"), database, as_of=AS_OF)
    from_parquet = contents(spark, database)
    full_refresh(spark, str(tmp_path / "csv"), database, as_of=AS_OF, fmt="csv")
    assert contents(spark, database) == from_parquet
    assert all(from_parquet.values())


def test_rerun_after_a_crash_between_writes_gives_one_runs_tables(spark, small_dir, database, tmp_path):
    full_refresh(spark, small_dir, database, as_of=AS_OF)
    clean_run = contents(spark, database)

    def crash_after_customers(table: str) -> None:
        if table == "dim_customers":
            raise Crash(table)

    other = f"{database}_b"
    spark.sql(f"CREATE DATABASE `{other}` LOCATION '{tmp_path / other}'")
    try:
        with pytest.raises(Crash):
            full_refresh(spark, small_dir, other, as_of=AS_OF, on_table_loaded=crash_after_customers)
        full_refresh(spark, small_dir, other, as_of=AS_OF)
        assert contents(spark, other) == clean_run
        full_refresh(spark, small_dir, other, as_of=AS_OF)
        assert contents(spark, other) == clean_run
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS `{other}` CASCADE")
