"""Exact duplicates, hash collisions and odd rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm.exact_dedup import content_hash, exact_duplicates
from tests.llm.cases import documents, odd_texts


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("hashed", [content_hash, F.length], ids=["hash", "colliding hash"])
def test_groups_hold_equal_texts_only(spark, keep, hashed):
    rows = list(enumerate([*odd_texts(), "two", "tow", "two"]))
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(doc)
    expected = {}
    for text, members in groups.items():
        chosen = min(members) if keep == "smallest" else max(members)
        sha = hashlib.sha256(text.encode()).hexdigest()
        expected |= {doc: (chosen, len(members), doc == chosen, sha) for doc in members}
    found = exact_duplicates(documents(spark, rows), keep=keep, hashed=hashed).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected
    assert len(found) == len(rows)


def test_missing_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (None, "b")]
    found = exact_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or -1, r.keep_id or -1, r.group_size, r.kept) for r in found) == [
        (-1, -1, 1, True), (-1, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)
    ]
    assert exact_duplicates(documents(spark, [])).count() == 0
