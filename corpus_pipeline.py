"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir), where docs is what the stage before it
kept, and returns the documents it keeps in their original columns; the last
returns the packed pieces. Documents without an id cannot be named in a
verdict and pass the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.exact_dedup import exact_duplicates
from starmart.llm.host_rules import judge_by_host
from starmart.llm.near_dedup import near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.pairwise_quality import score_quality, train_quality_model
from starmart.session import materialize


def _without(docs: DataFrame, verdicts: DataFrame, rejected: str) -> DataFrame:
    """Documents whose id has no rejected verdict."""
    return docs.join(verdicts.filter(rejected).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the preference model scores as low quality."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, score_quality(docs, model), "predicted = 0")


def keep_passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a failing source."""
    return _without(docs, judge_by_host(docs), "not kept")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return _without(docs, exact_duplicates(docs), "not kept")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs), "not kept")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_passing_rules),
    ("exact dedup", keep_one_of_copies),
    ("near dedup", keep_one_of_near_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage reads what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if place < len(STAGES) - 1:
            docs = materialize(docs, f"stage_{place}")
    return docs
