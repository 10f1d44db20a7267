"""Exact deduplication by content hash, with a byte comparison inside the groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import bounded_broadcast, materialize


def content_hash(text: Column) -> Column:
    """128-bit hash of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Group rows of equal text and name the one to keep: the smallest id, or the ``largest``.

    Returns one row per input row: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. A missing text equals the empty one. Texts
    are equal when all their bytes are: groups come from the 128-bit hash, and
    a group whose smallest and largest text differ is split by text. Rows that
    repeat an id and its text count in ``group_size`` and share one verdict.
    Rows without an id are grouped too, and kept only if no copy has an id.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    texts = texts.withColumn("hash", hashed(F.col("body")))
    prints = materialize(texts.select("id", "hash", F.sha2("body", 256).alias("sha")), "content_hashes")

    repeated = prints.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    mixed = (
        texts.join(bounded_broadcast(repeated), "hash", "left_semi")
        .groupBy("hash")
        .agg(F.min("body").alias("low"), F.max("body").alias("high"))
        .filter("low != high")
        .select("hash")
    )
    mixed = materialize(mixed, "hash_collisions")
    if mixed.isEmpty():
        prints = prints.withColumn("body", F.lit(""))
    else:
        prints = texts.join(mixed.withColumn("mixed", F.lit(True)), "hash", "left").select(
            "id", "hash", F.sha2("body", 256).alias("sha"), F.when(F.col("mixed"), F.col("body")).otherwise("").alias("body")
        )

    groups = prints.groupBy("hash", "body").agg(chosen("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return prints.join(groups, ["hash", "body"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
