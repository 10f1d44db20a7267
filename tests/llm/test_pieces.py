"""Round trips and best segmentations."""

from __future__ import annotations

import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from starmart.llm.pieces import PieceCodec, decode_documents, decodes_exactly, encode_documents, piece_scores, read_model
from tests.llm.cases import documents, odd_texts

ODD = ["", " ", "  a  b ", "▁x ▁", "é😀漢\n\t", "<s> </s> <0x41>", "\x00", "　", "a" * 3000]


def test_texts_survive_a_round_trip(spark):
    texts = [*odd_texts(), *ODD]
    encoded = encode_documents(documents(spark, list(enumerate(texts))))
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    for r in encoded.collect():
        assert r.n_pieces == len(r.ids) and library.decode(list(r.ids)) == (texts[r.doc_id] or "")
    decoded = decode_documents(encoded)
    found = decoded.withColumn("exact", decodes_exactly(decoded)).collect()
    assert {r.doc_id: r.text for r in found} == {n: t or "" for n, t in enumerate(texts)} and all(r.exact for r in found)
    other = decode_documents(encoded.withColumn("ids", F.slice("ids", 1, 3)))
    assert not other.where("doc_id = 9").select(decodes_exactly(other)).first()[0]
    assert encode_documents(documents(spark, [])).count() == 0


def test_no_segmentation_scores_higher():
    codec = PieceCodec(read_model())
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    size = library.get_piece_size()
    scores = piece_scores(np.array([library.get_score(n) for n in range(size)]))
    score = {library.id_to_piece(n).replace("▁", " "): scores[n] for n in range(size) if not library.is_byte(n)}
    draw = random.Random(5)
    for _ in range(60):
        word = " " + "".join(draw.choices("theanrsing", k=draw.randrange(1, 10)))
        best = -np.inf
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            ends = [0, *[n + 1 for n, cut in enumerate(cuts) if cut], len(word)]
            parts = [word[a:b] for a, b in itertools.pairwise(ends)]
            best = max(best, sum(score.get(part, -np.inf) for part in parts))
        assert np.isclose(sum(scores[n] for n in codec.encode(word[1:])), best)


def test_decoding_many_texts_takes_little_more_memory_than_the_texts():
    codec = PieceCodec(read_model())
    ids = codec.encode("the last of many words " * 100)
    offsets = np.arange(1001, dtype=np.int32) * len(ids)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.tile(ids, 1000)))
    tracemalloc.start()
    texts = codec.decode_all(lists)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(texts) == {"the last of many words " * 100}
    assert peak < 2 * sum(map(len, texts))
