"""Each operator applied to its whole table with production settings.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.exact_dedup import exact_duplicates
from starmart.llm.filter_audit import audit_document_filters
from starmart.llm.host_rules import judge_by_host
from starmart.llm.importance import resample_by_importance
from starmart.llm.lm_scoring import language_model_scores
from starmart.llm.near_dedup import near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.pairwise_quality import score_quality, train_quality_model
from starmart.llm.pieces import decode_documents, decodes_exactly, encode_documents
from starmart.llm.sharding import rendezvous_shard, shard_records
from starmart.llm.snapshots import render_conversations
from starmart.llm.token_records import scan_token_records, write_token_records
from starmart.session import scratch_path

SHARDS = 24


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """Remainder that decides which fold a document is in."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents whose three-word shingles are at least 85 % alike, grouped over all links."""
    return near_duplicates(_table(spark, sf_dir, "documents"), width=3, percent=85)


def document_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule measures of every document and whether it and its source pass."""
    return judge_by_host(_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = train_quality_model(docs, labels.filter(_fold("doc_id", 5) != 0))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of equal text; the latest, with the largest id, stays."""
    return exact_duplicates(_table(spark, sf_dir, "documents"), keep="largest")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, sf_dir, "documents"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document out of 24, its place there, and its shard out of 25."""
    text = F.coalesce("text", F.lit(""))
    records = _table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    sharded = shard_records(records, [1.0] * SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vocabulary pieces of every document, and whether they decode to its exact text."""
    decoded = decode_documents(encode_documents(_table(spark, sf_dir, "documents")))
    return decoded.select("doc_id", "n_pieces", "ids", decodes_exactly(decoded).alias("exact"))


def training_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chat texts of the conversations that no longer one begins with."""
    return render_conversations(_table(spark, sf_dir, "conversations"))


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    scored = language_model_scores(_table(spark, sf_dir, "documents"), _fold("doc_id", 10) != 0)
    held_out = (_fold("doc_id", 10) == 0).alias("held_out")
    return scored.select("doc_id", held_out, *scored.columns[1:])


def document_token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document, written to record files and read back."""
    path = scratch_path(spark, "token-records")
    write_token_records(_table(spark, sf_dir, "documents"), path)
    records = scan_token_records(spark, path)
    return records.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank among the 5 % drawn."""
    return resample_by_importance(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document filter removes from every source, in every order of the filters."""
    return audit_document_filters(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
