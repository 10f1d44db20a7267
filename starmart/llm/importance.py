"""Importance resampling: draw the documents that look most like a target collection.

Every document is weighed by how much more frequent its word sequences are
among target texts than among all documents. Random noise of the Gumbel
distribution is added to each weight, so that taking the highest scores is a
draw without replacement in which weights are log odds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.ngrams import features_of
from starmart.operators.surrogate import with_dense_key
from starmart.session import materialize

BUCKETS = 10_000
LONGEST = 3


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for group in features_of(batch.column(0), longest, buckets):
                total += np.bincount(group.buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    partial = texts.select(text_col).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in partial.groupBy("bucket").agg(F.sum("n")).collect():  # a row per bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of log odds that a feature is from the target, by bucket, with one added to each count."""
    odds = (target + 1.0) * (source.sum() + len(source)) / ((source + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def weigh_documents(
    docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = LONGEST
) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight``, the sum of the features' gains, of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in features_of(batch.column("body"), longest, len(gains)):
                size = len(group.words)
                # Sums of whole numbers below 2^53 are exact in doubles.
                weight = np.bincount(group.owners, gains[group.buckets], size).astype(np.int64)
                features = np.bincount(group.owners, minlength=size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[group.texts], *map(pa.array, (group.words, features, weight))],
                    ["id", "n_words", "n_features", "weight"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    return texts.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that the key and the seed determine."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(draw)))


def _least(holds: Callable[[int], bool], low: int, high: int) -> int:
    """The smallest number from ``low`` to ``high`` that holds, if all above it hold and ``high`` does."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if holds(middle) else (middle + 1, high)
    return low


def draw_highest(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Add ``rank`` 1, 2, 3 ... to the ``percent`` % eligible rows of highest ``score``, NULL to others.

    The number drawn is rounded down. Equal scores go to smaller values of the whole-number column ``id``, rows
    without one last; of rows equal in both, some are drawn. ``scored`` should
    be stored: the lowest score drawn is found by bisection, each step an
    exact count over its rows, and so is the last id among equal scores.
    Only drawn rows are sorted, by ranges.
    """
    place = F.coalesce(F.col("id").cast("long"), F.lit(2**63 - 1))
    pool = scored.where(eligible).select("score", place.alias("place"))
    bounds = pool.agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("low"), F.max("score").alias("high")).first()
    wanted = percent * bounds["n"] // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))

    last = _least(lambda score: pool.where(F.col("score") > score).count() < wanted, bounds["low"], bounds["high"])
    above, tied = pool.where(F.col("score") > last).count(), pool.where(F.col("score") == last)
    ties = tied.agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("low"), F.max("place").alias("high")).first()
    final = ties["high"]
    if above + ties["n"] > wanted:
        final = _least(lambda id: above + tied.where(F.col("place") <= id).count() >= wanted, ties["low"], final)

    drawn = F.coalesce(eligible, F.lit(False)) & (
        (F.col("score") > last) | ((F.col("score") == last) & (place <= final))
    )
    ranked = with_dense_key(scored.where(drawn), "rank", [F.col("score").desc(), place.asc()])
    # Rows that repeat the last id can be more than are wanted.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Draw ``percent`` % of the documents of ``min_words`` words or more, those like ``target`` most likely.

    Returns every row's id, ``n_features``, ``weight``, ``score`` and ``rank``, NULL
    if not drawn. Missing and empty texts have no features and weight 0. Ids
    are whole numbers; rows that repeat an id are weighed and drawn each on
    its own. An empty target or corpus is allowed.
    """
    gains = bucket_gains(bucket_counts(target, text_col), bucket_counts(docs, text_col))
    weighed = weigh_documents(docs, gains, id_col, text_col)
    score = (F.col("weight") + gumbel_noise(F.col("id"), seed)).alias("score")
    scored = materialize(weighed.select("*", score), "importance-scores")
    ranked = draw_highest(scored, F.col("n_words") >= min_words, percent)
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
