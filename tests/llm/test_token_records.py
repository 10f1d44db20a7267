"""Framed token records against the tokenizer, known checksums and damaged files."""

from __future__ import annotations

import itertools
import os
import struct
import sys
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.byte_level import byte_level_encoding, read_vocabulary
from starmart.llm.checksums import masked_crc32c
from starmart.llm.token_records import read_index, read_token_records, scan_token_records, write_token_records
from tests.llm.cases import documents, odd_texts


def ids_of(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def plain_masked_crc32c(data: bytes) -> int:
    """Bit by bit."""
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums_of_many_messages():
    # The published CRC-32C of 32 zero bytes is 8A9136AA.
    crc = 0x8A9136AA
    assert masked_crc32c(np.zeros(16, "<u2"), np.array([16])) == [((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF]
    lengths = np.array([1, 2, 0, 125, 126, 127, 128, 129, 256, 600])
    units = np.random.default_rng(1).integers(0, 2**16, lengths.sum(), np.uint16)
    parts = np.split(units, np.cumsum(lengths)[:-1])
    assert masked_crc32c(units, lengths).tolist() == [plain_masked_crc32c(p.tobytes()) for p in parts]


def test_every_character_has_the_tokenizers_ids():
    encoding = byte_level_encoding(read_vocabulary())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    points = (p for p in range(0, sys.maxunicode, 7) if not 0xD800 <= p < 0xE000)
    texts = [" ".join(f"a{chr(p)}b{chr(p)}{chr(p)}1" for p in some) for some in itertools.batched(points, 2000)]
    texts += ["one <|endoftext|> two", "<|endoftext|>", "it's  \n\n 12 o'clock "]
    for text, wanted in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert encoding.encode(text, allowed_special="all") == wanted.ids


def test_records_hold_the_ids_in_order(spark, tmp_path):
    texts = [*odd_texts(), "one <|endoftext|> two"]
    rows = [(1000 - n, text) for n, text in enumerate(texts)]
    write_token_records(documents(spark, rows).repartition(3), str(tmp_path / "records"))
    found = scan_token_records(spark, str(tmp_path / "records")).orderBy("start").collect()
    before = 0
    for row, (doc_id, text) in zip(found, sorted(rows), strict=True):
        ids = np.array([*ids_of(text), 2], "<u4")
        assert (row.id, row.start, row.n_tokens, bytes(row.ids)) == (doc_id, before, len(ids), ids.tobytes())
        before += len(ids)


def test_files_are_framed_records_in_document_order(spark, tmp_path):
    write_token_records(documents(spark, [(3, "c c"), (1, "a"), (2, None)]), str(tmp_path / "records"))
    data = b"".join(f.read_bytes() for f in sorted(Path(tmp_path / "records").glob("*.records")))
    for text in ("a", None, "c c"):
        (size,) = struct.unpack("<Q", data[:8])
        assert struct.unpack("<I", data[8:12]) == (plain_masked_crc32c(data[:8]),)
        body = data[12 : 12 + size]
        assert np.frombuffer(body, "<u2").tolist() == [*ids_of(text), 2]
        assert struct.unpack("<I", data[12 + size : 16 + size]) == (plain_masked_crc32c(body),)
        data = data[16 + size :]
    assert not data


def test_shuffled_and_partial_reads(spark, tmp_path):
    path = str(tmp_path / "records")
    write_token_records(documents(spark, [(n, f"text {n}") for n in range(50)]), path)
    some = read_index(spark, path).where("id % 3 = 0").coalesce(1).orderBy(F.xxhash64("id"))
    found = read_token_records(some, path).select("id", F.crc32("ids").alias("crc")).collect()
    assert [r.id for r in found] == [r.id for r in some.collect()] and len(found) == 17
    assert all(r.crc == zlib.crc32(np.array([*ids_of(f"text {r.id}"), 2], "<u4").tobytes()) for r in found)


def test_damaged_records_are_refused(spark, tmp_path):
    path = tmp_path / "records"
    write_token_records(documents(spark, [(1, "some text")]), str(path))
    (file,) = path.glob("*.records")
    data = bytearray(file.read_bytes())
    data[13] ^= 1
    file.write_bytes(data)
    with pytest.raises(Exception, match="damaged"):
        scan_token_records(spark, str(path)).collect()


def test_repeated_rows_missing_ids_and_empty_table(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None)]
    write_token_records(documents(spark, rows), str(tmp_path / "some"))
    found = scan_token_records(spark, str(tmp_path / "some")).orderBy("start").collect()
    assert [r.id for r in found] == [1, 1, 1, None, None]
    assert [r.start for r in found] == [0, 2, 4, 6, 7] or [r.start for r in found] == [0, 2, 4, 6, 8]
    write_token_records(documents(spark, []), str(tmp_path / "none"))
    assert scan_token_records(spark, str(tmp_path / "none")).count() == 0
