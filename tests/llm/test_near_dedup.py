"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from starmart.llm import near_dedup
from starmart.llm.graph import connected_components
from starmart.llm.near_dedup import near_duplicates
from tests.llm.cases import documents, odd_texts, words


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall("[^\x20\x09-\x0d]+", lowered)
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def brute_force(rows: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {doc: shingles(text, width) for doc, text in rows}
    component = {doc: doc for doc in sets}
    changed = True
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {doc: (len(sets[doc]), component[doc]) for doc in sets}


def edited(base: list[str], edits: int, seed: int) -> str:
    draw = random.Random(seed)
    copy = list(base)
    for place in draw.sample(range(len(copy)), edits):
        copy[place] = f"edit{seed}x{place}"
    return " ".join(copy)


def sample_rows() -> list[tuple[int, str | None]]:
    bases = [words(120, seed) for seed in range(4)]
    texts = [edited(base, edits, 100 * b + n) for b, base in enumerate(bases) for n, edits in enumerate([0, 0, 1, 2, 2, 3, 5, 9])]
    texts += odd_texts() + [" ".join(words(60, seed)) for seed in range(20, 40)]
    random.Random(3).shuffle(texts)
    return list(enumerate(texts, start=5))


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, width, percent):
    rows = sample_rows()
    found = near_duplicates(documents(spark, rows), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, width, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    rows = sample_rows()
    found = near_duplicates(documents(spark, rows), width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 3, 85)


def test_missing_and_repeated_ids_and_empty_table(spark):
    text = " ".join(words(40, 9))
    rows = [(None, text), (None, text), (3, text), (3, text), (2, text), (9, None)]
    found = near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [
        (-1, -1, True), (-1, -1, True), (2, 2, True), (3, 2, False), (3, 2, False), (9, 9, True)
    ]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_long_paths(spark):
    path = [(n, n + 1) for n in range(1, 60)] + [(100, 90), (90, 95), (95, 95), (200, 200)]
    found = connected_components(spark.createDataFrame(path, "a long, b long"), "a", "b").collect()
    expected = {n: 1 for n in range(1, 61)} | {100: 90, 90: 90, 95: 90}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
