"""Take in CSV extract files of all sources as they arrive, each exactly once.

Files landing below a folder are read as a stream of lines. Every micro-batch
goes to partitions of its own in the tables of a database: one typed table per source,
the lines of rejected files, and a log with one row per file. A batch that is
repeated after a stop holds the same files and replaces what it left, so
nothing is lost or taken in twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.profile import union_all
from starmart.schemas import SOURCE_FILES, SOURCE_SCHEMAS, columns
from starmart.session import materialize
from starmart.sinks.warehouse import qualified
from starmart.sources.csv_lines import parse_csv_lines

FILE_LOG = "extract_files"
REJECTED_LINES = "rejected_lines"
_TABLES = {
    **SOURCE_SCHEMAS,
    FILE_LOG: "file_name string, source string, status string, rows bigint, nulls bigint",
    REJECTED_LINES: "file_name string, line_no bigint, line string",
}


def create_intake_tables(spark: SparkSession, database: str) -> None:
    """Create what is missing of the tables that files are taken into; the database must exist."""
    for table, ddl in _TABLES.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} ({ddl}, batch bigint) USING parquet PARTITIONED BY (batch)"
        )


def source_of_file(file_name: Column) -> Column:
    """The source that a file belongs to by its path up to the last ``_``; NULL if none."""
    source = F.lit(None).cast("string")
    for name, path in SOURCE_FILES.items():
        source = F.when(F.regexp_extract(file_name, "(?s)^(.*)_", 1) == path.removesuffix(".csv"), F.lit(name)).otherwise(source)
    return source


def read_extract_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files arriving anywhere below ``folder``, with the file's path from there and the place of its block."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return reader.load(folder).select(
        F.substring_index(path, folder.rstrip("/") + "/", -1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def _with_headers_marked(lines: DataFrame) -> DataFrame:
    """Stored ``lines`` with ``line_no``: 1 for each file's first line, then larger numbers in order of the file's blocks.

    Files of any size are read in blocks by several tasks, so only the first line has its true number.
    """
    lines = materialize(lines.withColumn("read", F.monotonically_increasing_id()), "arrived-lines")
    first = lines.where("block = 0").groupBy("file_name").agg(F.min("read").alias("first"))
    number = F.when((F.col("block") == 0) & (F.col("read") == F.col("first")), F.lit(1)).otherwise(F.col("read") + 2)
    return lines.join(first, "file_name").select("file_name", number.cast("bigint").alias("line_no"), "line")


def take_in_files(lines: DataFrame, database: str, batch: int) -> None:
    """Parse a batch of arrived files and put their rows, or their lines if rejected, into the tables.

    The rows of a file count as taken in once the log names it. Files without
    any line are not seen.
    """
    spark = lines.sparkSession
    create_intake_tables(spark, database)

    def put(rows: DataFrame, table: str) -> None:
        into = f"INSERT OVERWRITE TABLE {qualified(database, table)} PARTITION (batch = {int(batch)})"
        spark.sql(f"{into} SELECT * FROM {{rows}}", rows=rows.select(*columns(_TABLES[table])))

    lines = materialize(_with_headers_marked(lines).withColumn("source", source_of_file(F.col("file_name"))), "numbered-lines")
    files = materialize(lines.select("file_name", "source").distinct(), "arrived-files")
    refused, counted = [files.where("source is null").select("file_name")], []
    for source in [r.source for r in files.where("source is not null").select("source").distinct().collect()]:
        rows, rejected = parse_csv_lines(lines.where(F.col("source") == source), SOURCE_SCHEMAS[source])
        rows = materialize(rows, "typed-rows")
        refused.append(rejected.select("file_name"))
        nulls = sum((F.col(c).isNull().cast("bigint") for c in columns(SOURCE_SCHEMAS[source])), F.lit(0))
        counted.append(rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("nulls")))
        put(rows, source)
    refused = materialize(union_all(refused).withColumn("status", F.lit("rejected")), "rejected-files")
    put(lines.join(refused, "file_name", "left_semi"), REJECTED_LINES)
    log = files.join(refused, "file_name", "left").withColumn("status", F.coalesce("status", F.lit("loaded")))
    if counted:
        log = log.join(union_all(counted), "file_name", "left")
    else:
        log = log.withColumns({"rows": F.lit(0), "nulls": F.lit(0)})
    put(log.na.fill(0, ["rows", "nulls"]), FILE_LOG)


def start_extract_intake(stream: DataFrame, database: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Take in arriving files (see :func:`read_extract_stream`) until the stream stops; restart with the same checkpoint."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(lambda lines, batch: take_in_files(lines, database, batch)).start()
