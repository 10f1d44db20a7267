"""Importance resampling against a plain version of its rules."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm.importance import draw_highest, resample_by_importance
from starmart.llm.ngrams import features_of
from tests.llm.cases import documents, odd_texts, words


def features(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [" ".join(found[at : at + n]) for n in (1, 2, 3) for at in range(len(found) - n + 1)]


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % 10000


def test_features_have_the_buckets_of_their_bytes():
    texts = [*odd_texts(), "Ab-cd\x7fEF", "x" * 70 + " ÀB " + "漢" * 40 + " end", "a", "b", None, "c d"]
    column = pa.array(["not here", *texts])[1:]
    found = [Counter() for _ in texts]
    counts = []
    for group in features_of(column, 3, 10000):
        counts += group.words.tolist()
        for owner, place in zip(group.owners, group.buckets):
            found[group.texts.start + owner][place] += 1
    assert found == [Counter(map(bucket, features(t))) for t in texts]
    assert counts == [sum(" " not in f for f in features(t)) for t in texts]


def expected(rows: list[tuple], target: list[str], percent: int) -> dict:
    """Per id: number of features, weight, score and rank."""
    S = Counter(bucket(f) for _, text in rows for f in features(text))
    T = Counter(bucket(f) for text in target for f in features(text))
    s_all, t_all = S.total(), T.total()
    gain = lambda b: math.floor(1000 * math.log((T[b] + 1) * (s_all + 10000) / ((S[b] + 1) * (t_all + 10000))))
    out, eligible = {}, []
    for doc_id, text in rows:
        found = features(text)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[doc_id] = [len(found), weight, score, None]
        if sum(" " not in f for f in found) >= 20:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[: percent * len(eligible) // 100], 1):
        out[doc_id][3] = rank
    return out


def test_documents_like_the_target_are_drawn(spark):
    target = [" ".join(f"goal{n % 7}" for n in range(at, at + 30)) for at in range(10)]
    rows = [(n, " ".join(words(10 + n % 40, n, 300))) for n in range(300)]
    rows += [(n, " ".join(words(10, n, 300)) + " " + target[n % 10]) for n in range(300, 310)]
    rows += [(400 + n, text) for n, text in enumerate(odd_texts())]
    drawn = resample_by_importance(documents(spark, rows), documents(spark, [(0, t) for t in [*target, None]]))
    found = {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in drawn.collect()}
    assert found == expected(rows, target, 5)
    assert all(found[n][3] for n in range(300, 310))


@pytest.mark.parametrize("seed", range(4))
def test_equal_scores_go_to_smaller_ids(spark, seed):
    draw = np.random.default_rng(seed)
    rows = [(int(n), int(draw.integers(3)), bool(draw.integers(4))) for n in draw.permutation(90)]
    scored = spark.createDataFrame(rows, "id long, score long, fit boolean")
    found = {r.id: r["rank"] for r in draw_highest(scored, F.col("fit"), 40).collect()}
    order = sorted((-score, n) for n, score, fit in rows if fit)
    ranks = {n: rank for rank, (_, n) in enumerate(order[: 40 * len(order) // 100], 1)}
    assert found == {n: ranks.get(n) for n, _, _ in rows}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(words(30, 1))
    rows = [(1, text)] * 10 + [(None, text)] * 10 + [(2, None)]
    found = resample_by_importance(documents(spark, rows), documents(spark, []), percent=25).collect()
    assert len(found) == 21 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5]
    assert resample_by_importance(documents(spark, []), documents(spark, [])).count() == 0
