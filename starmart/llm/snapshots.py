"""Chat logs to training texts: growing snapshots of a conversation become one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

# Turns handled together; longer conversations are rendered in several parts.
PART_TURNS = 1024
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Place every turn in its conversation and hash all turns up to it.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; adds ``place`` (from
    0), ``n_turns`` and ``digest``, two sums of hashes that each turn enters
    with its place. Turn rows logged twice count once. Turns are ordered by
    number, then role and text; missing numbers come first. Sums run inside
    ranges of turn numbers and start from the totals of earlier ranges, so a
    very long conversation is spread over tasks.
    """
    turns = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    ranged = turns.withColumn("range", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(2**62))))
    keys = ["conv_id", "range"]
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    counts = ranged.groupBy(keys).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(
        *keys, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("n_turns")
    )
    inside = Window.partitionBy(keys).orderBy("turn", "role", "text")
    placed = ranged.join(counts, keys).withColumn("place", F.col("before") + F.row_number().over(inside) - 1)
    for seed in (0, 1):
        hashed = F.xxhash64(F.lit(seed), "place", "role", "text").cast("decimal(20,0)")
        placed = placed.withColumn(f"hash{seed}", hashed)
    placed = materialize(placed.drop("before"), "placed_turns")

    totals = placed.groupBy(keys).agg(F.sum("hash0").alias("sum0"), F.sum("hash1").alias("sum1"))
    zero = F.lit(0).cast("decimal(38,0)")
    totals = totals.select(*keys, *[F.coalesce(F.sum(f"sum{s}").over(earlier), zero).alias(f"before{s}") for s in (0, 1)])
    running = Window.partitionBy(keys).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    digest = F.struct(*[(F.col(f"before{s}") + F.sum(f"hash{s}").over(running)).cast("decimal(38,0)") for s in (0, 1)])
    return placed.join(totals, keys).select("conv_id", "place", "n_turns", digest.alias("digest"), "role", "text")


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Ids of conversations that are not the beginning of a longer one: ``conv_id``.

    Of conversations equal in all turns, the smallest id stays.
    """
    ends = prefixes.filter(F.col("place") == F.col("n_turns") - 1).select("conv_id", "place", "digest")
    whole = ends.groupBy("place", "digest").agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.filter(F.col("place") < F.col("n_turns") - 1).select("place", "digest").distinct()
    return whole.join(inner, ["place", "digest"], "left_anti").select("conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Render every conversation that no longer one begins with.

    Returns ``conv_id``, ``part``, ``n_turns`` (of the whole conversation) and
    ``text``: one row per conversation, or one per ``PART_TURNS`` turns of a
    longer one, whose texts continue each other, so that a conversation of any
    length needs no more than that in one place. Missing roles become ``unknown``, missing texts are
    empty, and turns without a conversation id are dropped.
    """
    known = turns.filter("conv_id is not null")
    prefixes = materialize(turn_prefixes(known), "turn_prefixes")
    kept = prefixes.join(maximal_conversations(prefixes), "conv_id", "left_semi")
    segment = F.concat(F.lit(TURN_START), _plain("role"), F.lit("\n"), _plain("text"), F.lit(TURN_END + "\n"))
    parts = (
        kept.withColumn("part", F.floor(F.col("place") / PART_TURNS))
        .groupBy("conv_id", "part")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.sort_array(F.collect_list(F.struct("place", segment.alias("segment")))).alias("segments"),
        )
    )
    return parts.select(
        "conv_id",
        "part",
        F.col("n_turns").cast("int").alias("n_turns"),
        F.array_join(F.transform("segments", lambda s: s["segment"]), "").alias("text"),
    )


def _plain(column: str) -> Column:
    """Text in which turn markers are broken, so that no text can open or close a turn."""
    return F.regexp_replace(column, r"<\|(im_start|im_end)\|>", "< |$1|>")
