"""Continuous loads of arriving sales lines, restartable from their checkpoints.

Sales extract files landing in a folder are read as a stream. Each row is
cleaned exactly as the batch build cleans it (the same column expressions),
optionally resolved against dimensions built once before the stream starts,
and appended to a table. Appends go through Spark's file sink, whose commit
log makes every micro-batch land exactly once across stops and restarts;
running totals are kept in the stream's state store and the whole (small)
result table is rewritten per micro-batch, which a replayed batch repeats
harmlessly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.cleaning import clean_sales, clean_sales_wide
from starmart.plans.quality import orphan_counts
from starmart.plans.star import declare, resolve_keys
from starmart.schemas import FACT_SALES, SOURCE_SCHEMAS

DEFAULT_TRIGGER = {"availableNow": True}


def read_sales_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales extract files (Parquet) arriving in ``folder``, as a stream with the declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["crm_sales_details"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _append(df: DataFrame, sink: str, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start(sink)


def _rewrite_each_batch(target: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def _complete(df: DataFrame, target: str, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_rewrite_each_batch(target))
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_clean_sales(
    stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Clean arriving sales lines and append them to the Parquet table at ``sink``."""
    return _append(clean_sales(stream), sink, checkpoint, trigger, name)


def fact_from_stream(stream: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Arriving sales lines cleaned and resolved as the batch fact resolves them."""
    resolved = resolve_keys(stream, dim_products, dim_customers)
    fact = clean_sales_wide(resolved, "product_key", "customer_key").select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        "order_date",
        "shipping_date",
        "due_date",
        "sales",
        "quantity",
        "price",
    )
    return declare(fact, FACT_SALES)


def start_fact_sales(
    stream: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append arriving sales lines, resolved against fixed dimensions, to the fact at ``sink``.

    The dimensions should be read from stored tables so that every
    micro-batch joins against the same rows without rebuilding them.
    """
    return _append(fact_from_stream(stream, dim_products, dim_customers), sink, checkpoint, trigger, name)


def start_orphan_counts(
    stream: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keep running counts of arriving lines with no product or customer key at ``target``."""
    counts = orphan_counts(fact_from_stream(stream, dim_products, dim_customers))
    return _complete(counts, target, checkpoint, trigger, name)


def daily_sales(clean: DataFrame) -> DataFrame:
    """Lines, quantity and repaired sales per order date (NULL dates form a group)."""
    return clean.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales").cast("decimal(22,2)").alias("sales"),
    )


def start_daily_sales(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Maintain daily totals at ``target`` as lines arrive.

    There is no watermark: a late line for an old date updates that date's
    totals and is never dropped. The state holds one row per order date,
    which grows with the calendar, not with the data.
    """
    return _complete(daily_sales(clean_sales(stream)), target, checkpoint, trigger, name)
