"""Connected components of link tables, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map each linked node to the smallest node it can reach: ``node``, ``component``.

    Alternates two steps on the link table until it no longer changes: nodes
    hand their larger neighbours, then their smaller ones, to the smallest
    neighbour. Links never grow in number and end as stars around the smallest
    node of each component; the rounds grow with the logarithm of the longest
    path. Each round is written to the shared checkpoint folder, so no plan
    grows and a lost executor costs one round. Smallest nodes point to
    themselves; nodes in no link, loops and missing ends have no row.
    """
    pair = [F.greatest(left, right).alias("node"), F.least(left, right).alias("root")]
    current = links.filter(F.col(left) != F.col(right)).select(*pair).distinct()
    current = materialize(current, "links")
    state = _state(current)
    while True:
        current = materialize(_small_star(_large_star(current)), "links")
        previous, state = state, _state(current)
        if state == previous:
            break
    roots = current.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return current.select("node", F.col("root").alias("component")).union(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = both.groupBy("node").agg(F.min("root").alias("low"))
    return (
        both.join(lowest, "node")
        .filter("root > node")
        .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("root").alias("low"))
    moved = links.join(lowest, "node").filter("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return lowest.select("node", F.col("low").alias("root")).union(moved).distinct()


def _state(links: DataFrame) -> tuple[int, int | None]:
    """Number of links and a checksum that ignores their order."""
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "root")).alias("sum")).first()
    return row["n"], row["sum"]
