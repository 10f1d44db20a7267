"""Token ids of documents in framed binary files, with an index for reads in any order.

A record is the length of its data in bytes (64 bits), the masked CRC-32C of
that length, the data, and the masked CRC-32C of the data, all little-endian:
the framing of TFRecord files. The data are a document's token ids, 16 bits
each, or 32 if the vocabulary has more ids than fit.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.byte_level import byte_level_encoding, read_vocabulary
from starmart.llm.checksums import masked_crc32c
from starmart.session import materialize

END_ID = 2
# Files are handled as 16-bit units; a record has so many beside its data: four of length and two checksums of two.
_FRAME = 8
# Records are framed and read in groups of about this many bytes, a longer one alone.
_AT_ONCE = 4 << 20
# Bytes of records that one task reads.
_TASK_BYTES = 16 << 20


def _groups(sizes: np.ndarray) -> Iterator[slice]:
    """Neighbours whose sizes add up to about ``_AT_ONCE``."""
    number = (np.cumsum(sizes) - sizes) // _AT_ONCE
    cuts = np.flatnonzero(np.diff(number)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
        if end > start:
            yield slice(int(start), int(end))


def _surroundings(units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The units of each record beside its data, one column per record."""
    sizes = (lengths * 2).astype("<u8").view("<u2")
    checks = masked_crc32c(sizes, np.full(len(lengths), 4)), masked_crc32c(units, lengths)
    return np.concatenate([part.view("<u2").reshape(len(lengths), -1).T for part in (sizes, *checks)])


def _places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the units beside the data, and those of the data, lie in records of these lengths."""
    ends = np.cumsum(lengths + _FRAME)
    starts = ends - lengths - _FRAME
    around = np.stack([*(starts + place for place in range(6)), ends - 2, ends - 1])
    return around, np.arange(int(lengths.sum())) + np.repeat(6 + _FRAME * np.arange(len(lengths)), lengths)


def frame_records(units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Records, as 16-bit units, for data that lie one after another in ``units``."""
    around, inside = _places(lengths)
    framed = np.empty(len(units) + _FRAME * len(lengths), "<u2")
    framed[around], framed[inside] = _surroundings(units, lengths), units
    return framed


def unframe_records(framed: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The data of records of known length, one after another; raises where a checksum differs."""
    around, inside = _places(lengths)
    units = framed[inside]
    wrong = (framed[around] != _surroundings(units, lengths)).any(axis=0)
    if wrong.any():
        raise ValueError(f"{int(wrong.sum())} damaged record(s), the first at place {int(wrong.argmax())} of its group")
    return units


def write_token_records(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    vocabulary: bytes | None = None,
) -> None:
    """Write the token ids of every document, and an end id, below the new folder ``path``.

    Documents are ordered by id, those without one last; rows that repeat an
    id have a record each. A missing text has the end id alone. Each task
    writes one file under a name of its own, and the index names the files
    that count, so what a lost task leaves behind is never read. ``path`` must be
    on storage that all executors reach. The index, ``path/index``, is written
    last: ``id``, ``file``, ``offset`` of the record and ``size`` of its data in
    bytes, ``start`` (ids of all documents before it) and ``n_tokens``.
    """
    vocabulary = vocabulary or read_vocabulary()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(vocabulary)
        width = 2 if max(encoding.max_token_value, end_id) < 1 << 16 else 4
        part = TaskContext.get().partitionId()
        file = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        system, folder = FileSystem.from_uri(path)
        system.create_dir(folder)
        before, offset = 0, 0
        with system.open_output_stream(f"{folder}/{file}") as out:
            for batch in batches:
                for group in _groups(np.array([v.as_py() or 0 for v in batch.column("size")])):
                    texts = batch.column("body")[group].to_pylist()
                    encoded = [encoding.encode_to_numpy(text or "", allowed_special="all") for text in texts]
                    lengths = np.array([len(ids) + 1 for ids in encoded])
                    ids = np.full(int(lengths.sum()), end_id, f"<u{width}")
                    ends = np.cumsum(lengths)
                    inside = np.ones(len(ids), bool)
                    inside[ends - 1] = False
                    ids[inside] = np.concatenate(encoded)
                    out.write(frame_records(ids.view("<u2"), lengths * width // 2).tobytes())
                    records = lengths * width + 2 * _FRAME
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("id")[group],
                            pa.array(np.full(len(texts), part, np.int32)),
                            pa.array([file] * len(texts)),
                            pa.array(offset + np.cumsum(records) - records),
                            pa.array(lengths * width),
                            pa.array(before + ends - lengths),
                            pa.array(lengths),
                        ],
                        ["id", "part", "file", "offset", "size", "before", "n_tokens"],
                    )
                    before, offset = before + int(ends[-1]), offset + int(records.sum())

    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("body"), F.octet_length(text_col).alias("size")
    )
    order = [F.col("id").asc_nulls_last(), F.xxhash64("body").asc()]
    ranged = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, part int, file string, offset long, size long, before long, n_tokens long"
    records = materialize(ranged.mapInArrow(write, schema), "token-records")

    # One row per file: how many ids the files before it hold.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = records.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    files = files.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    index = records.join(files, "part").select(
        "id", "file", "offset", "size", (F.col("first") + F.col("before")).alias("start"), "n_tokens"
    )
    index.write.parquet(f"{path.rstrip('/')}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's record lies below ``path`` (see :func:`write_token_records`)."""
    return spark.read.parquet(f"{path.rstrip('/')}/index")


def read_token_records(index: DataFrame, path: str) -> DataFrame:
    """Read the records that rows of the index name, in the order of these rows.

    Returns ``id``, ``start``, ``n_tokens`` and ``ids`` (binary, 32 bits each). Filter or
    shuffle the index first to read some records, or all in another order;
    neighbours in a file are read together. A damaged record fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = FileSystem.from_uri(path)
        for batch in batches:
            lengths, data_sizes, offsets = (batch.column(c).to_numpy() for c in ("n_tokens", "size", "offset"))
            files = np.array(batch.column("file").to_pylist())
            for group in _groups(data_sizes):
                start, size, file = offsets[group], data_sizes[group] + 2 * _FRAME, files[group]
                apart = (start[1:] != start[:-1] + size[:-1]) | (file[1:] != file[:-1])
                cuts = np.flatnonzero(apart) + 1
                blocks = []
                for first, end in zip([0, *cuts], [*cuts, len(start)]):
                    with system.open_input_file(f"{folder}/{file[first]}") as source:
                        blocks.append(source.read_at(int(size[first:end].sum()), int(start[first])))
                units = unframe_records(np.frombuffer(b"".join(blocks), "<u2"), data_sizes[group] // 2)
                ids = units.view(f"<u{data_sizes[group][0] // lengths[group][0]}").astype("<u4")
                bounds = np.concatenate(([0], np.cumsum(lengths[group]) * 4)).astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                kept = [batch.column(name)[group] for name in ("id", "start", "n_tokens")]
                yield pa.RecordBatch.from_arrays([*kept, data], ["id", "start", "n_tokens", "ids"])

    id_type = index.schema["id"].dataType.simpleString()
    return index.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids binary")


def scan_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records below ``path``, in file order within each task (see :func:`read_token_records`)."""
    index = read_index(spark, path)
    size = index.agg(F.sum("size")).first()[0] or 0
    spread = index.repartitionByRange(1 + size // _TASK_BYTES, "start").sortWithinPartitions("start")
    return read_token_records(spread, path)
