"""Encoding and decoding with a SentencePiece vocabulary.

The best segmentation is the one with the highest sum of piece scores. An
Aho-Corasick automaton reports all pieces that end at each character in one
pass over the text, and each report relaxes the best score up to there.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Marks a space in the vocabulary file.
_SPACE = "▁"
# Spaces and the word after them.
_UNIT = re.compile(r" *[^ ]*")
# Distinct words whose ids a task remembers before it starts afresh.
_REMEMBERED = 300_000
# Keeps the first few merges from looking far likelier than the rest.
ZIPF_SHIFT = 100.0
# Below the score of any piece, so bytes are used only where no piece fits.
_BYTE_PENALTY = 10.0
# Stands where a character is spelled in bytes: length, score and piece of none.
_BYTES = (1, 0.0, -1)


def read_model(path: str | None = None) -> bytes:
    """Content of a vocabulary file; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_scores(stored: np.ndarray) -> np.ndarray:
    """Log probabilities of pieces, up to a constant.

    Vocabularies made by merging store 0, -1, -2 ... in the order of the
    merges, which says how frequent pieces are but not by how much; Zipf's law
    turns such ranks into log probabilities. Other scores are used as stored.
    """
    if (stored == np.round(stored)).all() and stored.min() < -100:
        return -np.log(1.0 + ZIPF_SHIFT - stored)
    return stored


class _Remembered(dict):
    """Results of a function of text, kept for short texts up to a number of them."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, text: str) -> bytes:
        found = self._compute(text)
        if len(text) < 100:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[text] = found
        return found


class PieceCodec:
    """Encoder and decoder for the pieces and scores of a vocabulary with byte pieces.

    A text is encoded with one space put before it, which decoding removes.
    Characters that no piece covers become the pieces of their bytes, so
    decoding gives back every text exactly.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._bytes_of: list[bytes] = []
        self._byte_ids = [vocabulary.unk_id()] * 256
        self._automaton = ahocorasick.Automaton()
        pieces = range(vocabulary.get_piece_size())
        scores = piece_scores(np.array([vocabulary.get_score(piece) for piece in pieces]))
        # Texts can be cut before a space unless a piece goes on past one.
        self._cuts = True
        for piece in pieces:
            name = vocabulary.id_to_piece(piece)
            if vocabulary.is_byte(piece):
                self._byte_ids[int(name[3:5], 16)] = piece
                self._bytes_of.append(bytes([int(name[3:5], 16)]))
            elif vocabulary.is_control(piece) or vocabulary.is_unknown(piece) or vocabulary.is_unused(piece):
                self._bytes_of.append(b"")
            else:
                plain = name.replace(_SPACE, " ")
                self._cuts &= " " not in plain.lstrip(" ")
                self._bytes_of.append(plain.encode())
                self._automaton.add_word(plain, (len(plain), float(scores[piece]), piece))
        self._automaton.make_automaton()
        self._gap = float(scores.min()) - _BYTE_PENALTY
        self._known = _Remembered(lambda unit: array("i", self._segment(unit)).tobytes())

    def _segment(self, text: str) -> list[int]:
        """Ids of the best segmentation; of equal ones, that with the longest last piece."""
        gap = self._gap
        best = [0.0] + [-math.inf] * len(text)
        # The piece that ends at each place, as the automaton reports it.
        last = [_BYTES] * (len(text) + 1)
        reached = 0
        for end, found in self._automaton.iter(text):
            while reached < end:
                # No piece can end here any more: bytes are the alternative.
                as_bytes = best[reached] + gap
                reached += 1
                if as_bytes > best[reached]:
                    best[reached], last[reached] = as_bytes, _BYTES
            total = best[end + 1 - found[0]] + found[1]
            if total > best[end + 1]:
                best[end + 1], last[end + 1] = total, found
        for place in range(reached + 1, len(text) + 1):
            if best[place - 1] + gap > best[place]:
                best[place], last[place] = best[place - 1] + gap, _BYTES
        ids: list[int] = []
        at = len(text)
        while at:
            length, _, piece = last[at]
            if piece >= 0:
                ids.append(piece)
            else:
                ids.extend(self._byte_ids[b] for b in reversed(text[at - 1].encode("utf-8", "surrogatepass")))
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of ``text``; none for the empty text."""
        if not text:
            return np.empty(0, "<i4")
        if not self._cuts:
            return np.array(self._segment(" " + text), "<i4")
        return np.frombuffer(b"".join(map(self._known.__getitem__, _UNIT.findall(" " + text))), "<i4")

    def decode(self, ids: Sequence[int]) -> str:
        """The text that ``ids`` stand for; broken byte sequences become replacement characters."""
        return b"".join(map(self._bytes_of.__getitem__, ids))[1:].decode("utf-8", "replace")

    def decode_all(self, ids: pa.ListArray) -> list[str]:
        """The text of every list of ids; missing ids give the empty text."""
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()).tolist()
        flat = ids.flatten().to_numpy()
        # One text's ids at a time become Python numbers, which take ten times the memory.
        return [self.decode(flat[start:end].tolist()) for start, end in zip([0, *ends], ends)]


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: bytes | None = None
) -> DataFrame:
    """Encode every text: the id, ``n_pieces``, ``ids`` and ``text_hash``. A missing text has no pieces.

    ``text_hash`` is the 64-bit hash of the text, by which a decoded text can be checked.
    """
    model = model or read_model()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            found = [codec.encode(text.as_py() or "") for text in batch.column("body")]
            sizes = np.array([len(ids) for ids in found], np.int64)
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            flat = np.concatenate([*found, np.empty(0, np.int32)])
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            columns = [batch.column("id"), pa.array(sizes), ids, batch.column("text_hash")]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_pieces", "ids", "text_hash"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), _hash(F.col(text_col)).alias("text_hash"))
    id_type = texts.schema["id"].dataType.simpleString()
    encoded = texts.mapInArrow(encode, f"id {id_type}, n_pieces long, ids array<int>, text_hash long")
    return encoded.withColumnRenamed("id", id_col)


def _hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def decode_documents(encoded: DataFrame, ids_col: str = "ids", model: bytes | None = None) -> DataFrame:
    """Add ``text``, decoded from the piece ids, to every row. Missing ids give the empty text.

    A column called ``text`` is replaced.
    """
    model = model or read_model()
    rows = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            texts = codec.decode_all(batch.column(ids_col))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField("text", StringType())]))


def decodes_exactly(decoded: DataFrame) -> Column:
    """Whether the decoded ``text`` is the one that was encoded, by its hash."""
    return _hash(decoded["text"]) == decoded["text_hash"]
