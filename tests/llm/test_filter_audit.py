"""Filter audits against applying the filters one after another."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from starmart.llm.filter_audit import audit_document_filters, audit_filter_orders, shapley_weights
from tests.llm.cases import documents, odd_texts, words


def failures(rows: list[tuple]) -> list[set[str]]:
    """The letters of the filters that each (doc_id, text, source) fails."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        failed = {
            "A": len(found) < 50,
            "B": 100 * len(set(found)) < 65 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": smaller,
        }
        out.append({letter for letter, is_failed in failed.items() if is_failed})
    return out


def expected(rows: list[tuple], good: set, toxic: set) -> dict:
    out, shares = {}, Counter()
    failed = failures(rows)
    parts = {source or "" for _, _, source in rows}
    for part in parts:
        here = [(i, f) for (i, _, source), f in zip(rows, failed) if (source or "") == part]
        for order in permutations("ABCDE"):
            left = here
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                out[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(letter in f for _, f in here) - len(gone),
                    sum(f == {letter} for _, f in here),
                    sum(i in good for i, _ in gone),
                    sum(i in toxic for i, _ in gone),
                ]
                shares[part, letter] += len(gone)
    return {(p, o, s): (*v, shares[p, o[s - 1]]) for (p, o, s), v in out.items()}


def test_every_order_of_the_document_filters(spark):
    texts = [*odd_texts(), " ".join(words(49, 2)), " ".join(words(50, 2)), " ".join(words(90, 3, 60)), "A B # c"]
    texts += [" ".join(words(60, 4)) + end for end in ("", "", " X%", " " + "LOUD " * 9)]
    rows = [(n % 40, texts[n % len(texts)], ["one", "two", None, ""][n % 4]) for n in range(40)]
    good, toxic = {1, 12, 13, 16}, {2, 12, 15}
    labels = spark.createDataFrame(
        [(n, int(n in good), int(n in toxic)) for n in range(0, 20)] + [(None, 1, 1), (21, None, None), (1, 0, 0)],
        "doc_id long, quality int, toxic int",
    )
    found = audit_document_filters(documents(spark, rows), labels).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected(rows, good, toxic)
    assert len(found) == 3 * 600


@pytest.mark.parametrize("filters", range(1, 7))
def test_least_squares_give_the_mean_over_all_orders(filters):
    removed = np.random.default_rng(filters).integers(0, 1000, 1 << filters)
    removed[0] = 0
    shares = [0] * filters
    for order in permutations(range(filters)):
        before = 0
        for place in order:
            shares[place] += removed[before | 1 << place] - removed[before]
            before |= 1 << place
    assert (shapley_weights(filters) @ removed).tolist() == shares


def test_other_filters_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([("p", 1), ("p", 3), ("p", 0), ("p", 3)], "part string, failed int")
    found = {(r.filter_order, r.step): tuple(r)[3:] for r in audit_filter_orders(rows, "XY").collect()}
    assert found == {("XY", 1): (1, 3, 0, 1, 4), ("XY", 2): (1, 0, 2, 0, 2), ("YX", 1): (2, 2, 0, 0, 2), ("YX", 2): (1, 1, 2, 1, 4)}
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_document_filters(documents(spark, []), labels).count() == 0
    repeated = documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, None)])
    first = audit_document_filters(repeated, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed) == (4, 0)
