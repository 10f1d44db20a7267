"""Rendezvous shards: balance, growth, weights and gapless slots."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm.queries import sharded_documents
from starmart.llm.sharding import rendezvous_shard, shard_records, write_shards
from tests.llm.cases import documents, odd_texts


def test_growth_moves_records_only_into_the_new_shard(spark):
    keys = spark.range(20_000).select(
        rendezvous_shard(F.col("id"), [1.0] * 8).alias("before"), rendezvous_shard(F.col("id"), [1.0] * 9).alias("after")
    )
    rows = keys.collect()
    assert all(r.after in (r.before, 8) for r in rows)
    assert 0.08 < sum(r.after == 8 for r in rows) / len(rows) < 0.14


def test_shares_follow_weights(spark):
    shards = spark.range(40_000).select(rendezvous_shard(F.col("id"), [1.0, 3.0, 0.0, 4.0]).alias("s")).collect()
    share = Counter(r.s for r in shards)
    assert share[2] == 0
    assert [round(share[s] / len(shards) * 8) for s in (0, 1, 3)] == [1, 3, 4]
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), [0.0])


def test_slots_are_gapless_for_odd_rows(spark, tmp_path):
    rows = [*enumerate(odd_texts() * 9), (None, "a"), (None, "a"), (1, "b"), (1, "b")]
    sharded = shard_records(documents(spark, rows).withColumn("slot", F.lit(7)), [1.0] * 3)
    slots = defaultdict(list)
    for r in sharded.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    assert sum(map(len, slots.values())) == len(rows)
    write_shards(sharded, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)
    assert shard_records(documents(spark, []), [1.0]).count() == 0


def test_documents_table(spark, odd_dir):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = sharded_documents(spark, odd_dir).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {d: (len(t) + 8, zlib.crc32(t)) for d, t in texts.items()}
    assert all(r.law == "key" and r.grown_shard in (r.shard, 24) for r in found)
