"""Rendezvous hashing of records over weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.ranking import rank_within


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) that wins ``key``, shards drawing in proportion to weight.

    Every shard draws an exponential waiting time from a hash of the key and
    its own number, and the shortest wins. A draw depends on no other shard:
    adding one moves only the keys it wins, removing one moves only its own,
    and raising a weight moves keys only into that shard. A shard of weight 0
    wins nothing. Rows without a key share one shard.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must be zero or more, one of them above zero")
    draws = [
        F.struct((-F.log(_uniform(key, shard)) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard"))
        for shard, weight in enumerate(weights)
        if weight > 0
    ]
    return F.array_min(F.array(*draws))["shard"]


def _uniform(key: Column, shard: int) -> Column:
    """A number strictly between 0 and 1 that a key and a shard determine."""
    mixed = F.shiftrightunsigned(F.xxhash64(F.xxhash64(key), F.lit(shard)), 12)
    return (mixed.cast("double") + 0.5) / F.lit(2.0**52)


def shard_records(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id", shard: str = "shard", slot: str = "slot"
) -> DataFrame:
    """Add each record's ``shard`` and its place there, ``slot``, gapless from 0.

    Keys decide shards alone, so repeated keys share a shard; each row has a
    slot of its own. Columns of ``df`` called like the added ones are replaced.
    An empty input gives an empty result.
    """
    placed = df.drop(shard, slot).withColumn(shard, rendezvous_shard(F.col(key), weights))
    return rank_within(placed, shard, key, slot, df.count())


def write_shards(df: DataFrame, path: str, shard: str = "shard") -> None:
    """Write records as Parquet below ``path``, one folder ``shard=N`` per shard."""
    df.write.partitionBy(shard).parquet(path)
