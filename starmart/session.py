"""Session-level helpers: the shared checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be shipped to every task.
# Lookups here are two or three narrow columns, so this stays far below
# executor memory; larger sides are joined by shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only in local mode.

    On a cluster the folder must be shared storage that the cluster names in
    ``spark.checkpoint.dir``; a machine-local folder would lose checkpoints
    with the executor that wrote them, so it is never invented there.
    """
    current = checkpoint_dir(spark)
    if current:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(current)
        except Exception:
            pass
        return current
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage for this cluster")
    local = tempfile.mkdtemp(prefix="starmart-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Like a reliable checkpoint this cuts the lineage and survives executor
    loss, and it freezes values that would differ on recomputation; unlike a
    checkpoint of rows it stores columns, so later reads prune to the
    columns they use. The folder is new for every call.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for staged data."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/starmart-{uuid.uuid4().hex}/{name}"


# A source is spread over the cluster's cores only when each resulting task
# still gets at least this many rows.
MIN_ROWS_PER_TASK = 100_000


def spread_if_underpartitioned(df: DataFrame, min_rows_per_task: int = MIN_ROWS_PER_TASK) -> DataFrame:
    """Redistribute a large input that arrives in fewer partitions than there are cores.

    A file written as one unsplittable block (one Parquet row group) is read
    by a single task, and every per-row step after it runs on one core. When
    the input already has a partition per core, which is the case for any
    table of real size, it is returned untouched and nothing is counted;
    otherwise its row count (from file footers for Parquet) decides whether
    a round-robin redistribution pays off.
    """
    spark = df.sparkSession
    try:
        cores = spark.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) leave partitioning to Spark.
        return df
    if partitions >= cores:
        return df
    rows = df.count()
    tasks = min(cores, rows // min_rows_per_task)
    if tasks < 2:
        return df
    return df.repartition(tasks)


# Narrow rows that one task brings together by key. They may take so few bytes when
# compressed that Spark, which sizes tasks by bytes, would give it many times more.
ROWS_TOGETHER = 1_000_000


def bring_together(df: DataFrame, key: str, rows_per_task: int = ROWS_TOGETHER) -> DataFrame:
    """Send all rows of a key to one task, with about ``rows_per_task`` rows in each task."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartition(tasks, key)


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than needed."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    Otherwise ``df`` is returned unchanged and the join shuffles both sides,
    with adaptive execution splitting skewed keys.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
