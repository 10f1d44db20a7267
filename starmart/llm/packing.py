"""Best-fit packing of tokenized documents into sequences of fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.byte_level import byte_level_encoding, read_vocabulary
from starmart.llm.ranking import rank_within
from starmart.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    vocabulary: bytes | None = None,
) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    A document is its token ids and one end id; a missing text has the end id
    alone. Only longer documents are cut, into full pieces after a first piece
    that holds the rest. Returns one row per piece: the id, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    Rows that repeat an id are packed each on their own.

    Which lengths share a sequence is planned over the number of pieces of
    each length, so the plan costs the same for any number of documents.
    Pieces then take the planned slots of their length by rank.
    """
    pieces = materialize(tokenized_pieces(docs, id_col, text_col, capacity, vocabulary), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    keyed = pieces.withColumn("_key", F.struct("id", "piece", "copy"))
    ranked = rank_within(keyed, "length", "_key", "rank", sum(counts.values())).drop("_key")
    placed = ranked.mapInArrow(
        _placer(plan_slots(counts, capacity)), f"{_piece_schema(docs, id_col)}, sequence_id long, offset long"
    )
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def _piece_schema(docs: DataFrame, id_col: str) -> str:
    id_type = docs.schema[id_col].dataType.simpleString()
    return f"id {id_type}, copy string, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(
    docs: DataFrame, id_col: str, text_col: str, capacity: int = SEQUENCE_TOKENS, vocabulary: bytes | None = None
) -> DataFrame:
    """Pieces of every document: ``id``, ``copy``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``copy`` tells rows that repeat an id apart where their texts differ.
    """
    vocabulary = vocabulary or read_vocabulary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(vocabulary)
        for batch in batches:
            of, rows = [], []
            for place, text in enumerate(batch.column(1)):
                ids = encoding.encode(text.as_py() or "", allowed_special="all")
                ids.append(END_ID)
                raw = np.array(ids, "<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    of.append(place)
                    rows.append((piece, start, end - start, zlib.crc32(raw[start:end])))
                    start = end
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            own = batch.select([0, 2]).take(pa.array(of, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["id", "copy", "piece", "start", "length", "ids_crc32"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), F.md5(text_col).alias("copy"))
    return texts.mapInArrow(cut, _piece_schema(docs, id_col))


def plan_slots(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Assign all pieces to sequences, best fit first, longest pieces first.

    ``counts`` has the number of pieces of each length. Each row of the plan
    covers pieces of consecutive rank: length, first rank, pieces per
    sequence, first sequence, offset of the first piece there. Sequences with
    equal room are filled together, so the plan's size depends on the
    lengths, not on the number of pieces.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of (first sequence, number)
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        free = iter(sorted(space for space in room if space >= length))
        while left:
            space = next(free, None)
            if space is None:
                space, runs = capacity, [(sequences, -(-left // (capacity // length)))]
                sequences += runs[0][1]
            else:
                runs = room.pop(space)
            each = space // length
            while runs and left:
                first, number = runs.pop()
                full = min(number, left // each)
                rest = left - full * each if full < number else 0
                rest = min(rest, each - 1) if rest else 0
                rows.append((length, rank, each, first, capacity - space))
                taken = full * each + rest
                rank, left = rank + taken, left - taken
                if full:
                    room.setdefault(space - each * length, []).append((first, full))
                if rest:
                    room.setdefault(space - rest * length, []).append((first + full, 1))
                if number > full + bool(rest):
                    runs.append((first + full + bool(rest), number - full - bool(rest)))
            if runs:
                room.setdefault(space, []).extend(runs)
    room.pop(0, None)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _placer(plan: np.ndarray):
    """Replace the rank of each piece by its planned sequence and offset."""
    starts = [plan[plan[:, 0] == length] for length in range(int(plan[:, 0].max(initial=0)) + 1)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for one in np.unique(length):
                here = np.flatnonzero(length == one)
                run = starts[one][np.searchsorted(starts[one][:, 1], rank[here], "right") - 1]
                turn, place_in = np.divmod(rank[here] - run[:, 1], run[:, 2])
                sequence[here], offset[here] = run[:, 3] + turn, run[:, 4] + place_in * one
            kept = batch.select(["id", "copy", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence), pa.array(offset)],
                [*kept.schema.names, "sequence_id", "offset"],
            )

    return place
