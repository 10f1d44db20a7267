"""Keep a warehouse up to date from new deliveries of source rows alone.

A new row may bear on old ones: a customer known later reaches lines already
loaded, and a new product version replaces the current one. So the warehouse
keeps, beside the star, what it needs of each delivery: the latest record of every
customer, cleaned sales lines with their business keys, and the other
tables as they came. Each delivery has a partition of its own in these tables.
Its rows are cleaned and written once, before the load, which reads them from
there, and become a partition after it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.cleaning import CUSTOMER_COLUMNS, clean_sales_wide, latest_customers
from starmart.plans.star import build_star
from starmart.schemas import SOURCE_NAMES, SOURCE_SCHEMAS
from starmart.sinks.warehouse import load_star, qualified, table_folder


def _kept_rows(name: str, rows: DataFrame) -> DataFrame:
    """What later deliveries need of a source table's rows."""
    if name == "crm_cust_info":
        return latest_customers(rows).select(*CUSTOMER_COLUMNS)
    return clean_sales_wide(rows) if name == "crm_sales_details" else rows


def _kept_table(database: str, name: str) -> str:
    return qualified(database, f"delivered_{name}")


def keeps_deliveries(spark: SparkSession, database: str) -> bool:
    """Whether the warehouse was loaded by a refresh that named its delivery."""
    return spark.catalog.tableExists(_kept_table(database, SOURCE_NAMES[0]))


def _store(spark: SparkSession, table: str, rows: DataFrame) -> str:
    """Write rows for a kept table, made if it is missing, to a new folder beside those it holds, and return that."""
    columns = ", ".join(f"`{column}` {typ}" for column, typ in rows.dtypes)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, delivery string) USING parquet PARTITIONED BY (delivery)")
    folder = f"{table_folder(spark, table).rstrip('/')}/stored-{uuid.uuid4().hex}"
    held = spark.table(table).drop("delivery").schema
    rows.select(*[F.col(c.name).cast(c.dataType).alias(c.name) for c in held]).write.parquet(folder)
    return folder


def _add_partition(spark: SparkSession, table: str, delivery: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (delivery = :delivery) LOCATION '{folder}'", args={"delivery": delivery})


def _drop_partition(spark: SparkSession, table: str, delivery: str) -> None:
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (delivery = :delivery)", args={"delivery": delivery})


@contextmanager
def keeping_delivery(
    spark: SparkSession, database: str, sources: Mapping[str, DataFrame], delivery: str, alone: bool = False
) -> Iterator[dict[str, DataFrame]]:
    """Store what later deliveries need of this one, and give these rows to the load that runs meanwhile.

    They are cleaned and written once. After the load they take the place of what an
    earlier attempt at the delivery left; if it fails, they are dropped and the rows kept stay as they were.
    With ``alone``, all other deliveries are forgotten.
    """
    stored: dict[str, str] = {}
    try:
        for name in SOURCE_NAMES:
            new = sources.get(name)
            rows = _kept_rows(name, spark.createDataFrame([], SOURCE_SCHEMAS[name]) if new is None else new)
            table = _kept_table(database, name)
            stored[table] = _store(spark, table, rows)
        schemas = [spark.table(table).drop("delivery").schema for table in stored]
        yield {
            name: spark.read.schema(schema).parquet(folder)
            for name, schema, folder in zip(SOURCE_NAMES, schemas, stored.values())
        }
    except BaseException:
        for table, folder in stored.items():  # files of a partition go with it
            failed = f"failed-{uuid.uuid4().hex}"
            _add_partition(spark, table, failed, folder)
            _drop_partition(spark, table, failed)
        raise
    for table, folder in stored.items():
        if alone:
            spark.sql(f"TRUNCATE TABLE {table}")
        _drop_partition(spark, table, delivery)
        _add_partition(spark, table, delivery, folder)


def refresh_incremental(
    spark: SparkSession, database: str, new: Mapping[str, DataFrame], delivery: str, as_of: dt.datetime | str
) -> DataFrame:
    """Bring a warehouse up to date with the source rows of a new delivery.

    ``new`` holds the delivered rows by source table; tables without any may
    be missing. The warehouse must have been loaded by a full refresh that names its own
    ``delivery``. In the end it equals one full refresh over all rows
    delivered. Old source rows are never read or cleaned again: the dimensions are
    rebuilt from the records kept, and the keys of kept lines are looked up anew,
    since any of them may have changed. The new tables are checked before
    they replace the old ones, and a broken run is repeated with the same
    ``delivery``. Returns the rows that each table holds.
    """
    with keeping_delivery(spark, database, new, delivery) as known:
        for name in SOURCE_NAMES:
            kept = spark.table(_kept_table(database, name)).where(F.col("delivery") != delivery).drop("delivery")
            known[name] = kept.unionByName(known[name]) if name in new else kept
        star = build_star(known, as_of, clean_lines=known["crm_sales_details"])
        tables = {"dim_customers": star.dim_customers, "dim_products": star.dim_products, "fact_sales": star.fact_sales}
        return load_star(spark, database, tables)
