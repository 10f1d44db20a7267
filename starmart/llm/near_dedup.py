"""Near-duplicate detection with min-max hashing and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.graph import connected_components
from starmart.llm.shingles import band_hashes, min_max_signature, permutations, shingle_set
from starmart.session import bounded_broadcast, materialize

# 32 bands of 4 permutations, each giving a minimum and a maximum: two texts of
# similarity 0.85 share no band with a chance of 4 in 100,000, of 0.8 of 3 in 1,000.
BANDS = 32
PERMUTATIONS_PER_BAND = 4
# Most distinct texts of a family compared in one task is twice this.
BLOCK = 256
# Family members (24 bytes each) sent to every task; more are joined by a shuffle.
BROADCAST_MEMBERS = 500_000
# Columns of the shingle matrix held at once while texts are compared.
_COLUMNS = 4096


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    bands: int = BANDS,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` % alike.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (smallest id reachable over links) and ``kept``, true for that id.
    Signatures only propose families of texts that may be alike; every link is
    confirmed on the full sets. Texts without words are linked with nothing.
    Rows that repeat an id share its component. Rows without an id are linked
    with nothing and kept.

    Equal sets are merged first, so copies cost nothing later on. A large
    family is compared in blocks of texts, each pair of blocks in its own
    task: memory stays bounded, work grows with the square of the number of
    distinct texts in that family.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = materialize(
        texts.mapInArrow(
            _sketcher(width, bands), f"id {id_type}, n_shingles long, set_key binary, bands array<long>"
        ),
        "sketches",
    )
    linkable = sketches.filter("n_shingles > 0 and id is not null")
    sets = materialize(linkable.groupBy("set_key", "bands").agg(F.min("id").alias("rep")), "shingle_sets")

    rows = sets.select("rep", F.explode("bands").alias("band"))
    hubs = rows.groupBy("band").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    families = connected_components(rows.join(hubs, "band").filter("rep != hub").select("rep", "hub"), "rep", "hub")

    links = materialize(_confirmed_links(texts, families, width, percent), "confirmed_links")
    components = connected_components(links, "left", "right")
    by_set = sets.join(components, sets["rep"] == components["node"], "left").select(
        "set_key", F.coalesce("component", "rep").alias("component")
    )
    found = sketches.withColumn("own_key", F.when(F.expr("n_shingles > 0 and id is not null"), F.col("set_key")))
    component = F.coalesce("component", "id")
    return found.join(by_set.withColumnRenamed("set_key", "own_key"), "own_key", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _sketcher(width: int, bands: int):
    """Arrow batches of (id, text) to set size, set fingerprint and band hashes."""
    multipliers = permutations(bands * PERMUTATIONS_PER_BAND)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, hashes = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signature = min_max_signature(shingles, multipliers) if len(shingles) else None
                hashes.append(None if signature is None else band_hashes(signature, bands))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_key", "bands"],
            )

    return sketch


def _confirmed_links(texts: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join all texts of a family that are alike: ``left``, ``right``.

    A text meets every other text of its family in at least one task: families
    of up to ``BLOCK`` texts in one, larger ones in a task per pair of blocks.
    """
    families = materialize(families, "families")
    sizes = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = families.join(sizes, "component").select(F.col("node").alias("id"), "component", "blocks")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != own)
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(own.alias("low"), own.alias("high")))).otherwise(
        F.transform(others, lambda b: F.struct(F.least(b, own).alias("low"), F.greatest(b, own).alias("high")))
    )
    meetings = (
        texts.join(bounded_broadcast(members, BROADCAST_MEMBERS), "id")
        .dropDuplicates(["id"])
        .select("id", "body", "component", F.explode(pairs).alias("pair"))
    )
    id_type = texts.schema["id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id")
        left, right = linked_texts([shingle_set(text.as_py(), width) for text in table.column("body")], percent)
        return pa.table({"left": ids.take(pa.array(left)), "right": ids.take(pa.array(right))})

    return meetings.groupBy("component", "pair").applyInArrow(compare, f"left {id_type}, right {id_type}").distinct()


def linked_texts(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked sets: a star of links for each group of sets that links connect."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    _, column, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(count), sizes)
    shared = spread[column] > 1
    number = np.cumsum(spread > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((count, count), np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        has = np.zeros((count, min(_COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        has[row[part], column[part] - start] = 1
        common += (has @ has.T).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    return _stars(linked)


def _stars(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link every row of a symmetric matrix to the first row that it reaches."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        edge = np.zeros(len(linked), bool)
        edge[first] = root[first] < 0
        while edge.any():
            root[edge] = first
            edge = linked[edge].any(axis=0) & (root < 0)
    away = np.flatnonzero(root != np.arange(len(linked)))
    return root[away], away
