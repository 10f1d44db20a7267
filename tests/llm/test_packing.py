"""Packed pieces against the tokenizer, and the planner against its bounds."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.packing import pack_documents, plan_slots
from tests.llm.cases import documents, odd_texts


def test_pieces_hold_the_tokenizers_ids_without_gaps(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*odd_texts(), "  a\t b \n\n c ", "<|endoftext|> it's 12 o'clock"]
    found = pack_documents(documents(spark, list(enumerate(texts))), capacity=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for number, r in enumerate(sorted(pieces[doc], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (number, at)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            assert r.length == 64 or number == 0
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) == -(-sum(r.length for r in found) // 64)


@pytest.mark.parametrize("seed", range(40))
def test_planned_slots_never_overlap(seed):
    draw = random.Random(seed)
    capacity = draw.choice([8, 64, 2048])
    lengths = [min(capacity, max(1, int(draw.lognormvariate(draw.choice([1, 4, 6]), 1)))) for _ in range(draw.choice([0, 1, 700]))]
    plan, sequences = plan_slots(Counter(lengths), capacity), defaultdict(list)
    for length, count in Counter(lengths).items():
        runs = plan[plan[:, 0] == length]
        for rank in range(count):
            _, first, each, sequence, offset = runs[np.searchsorted(runs[:, 1], rank, "right") - 1]
            sequences[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= 1.25 * sum(lengths) / capacity + 2


def test_repeated_rows_missing_ids_and_empty_table(spark):
    found = pack_documents(documents(spark, [(1, "a"), (1, "a"), (None, "b"), (None, None)])).collect()
    assert sorted(r.offset for r in found) == [0, 2, 4, 6]
    assert len(found) == 4 and {r.sequence_id for r in found} == {0}
    assert pack_documents(documents(spark, [])).count() == 0
