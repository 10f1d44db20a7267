"""Text measures against plain Python, and host verdicts."""

from __future__ import annotations

import re
from collections import Counter

from starmart.llm.host_rules import judge_by_host
from tests.llm.cases import documents, odd_texts, words


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    found = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    times = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        if re.search("[^\x20\x09-\x0d]", line):
            repeated += line in seen
            seen.add(line)
    return len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text)), repeated, len(covered)


def test_measures_equal_plain_python(spark):
    texts = odd_texts() + ["a b c d a b c d a b c", "a a a a", "a b c a b c", "x # $% a|b <i>\r\nx # $% a|b <i>\r\n", "\x1c a\x85b \x0b c"]
    texts += [" ".join(words(300, seed, vocabulary=8)) for seed in range(8)]
    rows = list(enumerate(texts))
    found = judge_by_host(documents(spark, rows)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found}
    assert got == {doc: measures(text) for doc, text in rows}
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in found)


def test_hosts_are_judged_by_shrunk_rates(spark):
    good = [" ".join(words(80, seed)) for seed in range(40)]
    rows = [(n, good[n % 40], f"sound{n % 4}") for n in range(400)]
    rows += [(1000 + n, "too short" if n < 190 else good[n % 40], "spam") for n in range(200)]
    rows += [(2000, "short", "tiny"), (2001, good[0], "tiny"), (3000, good[1], None), (3001, "short", None)]
    found = {r.doc_id: r for r in judge_by_host(documents(spark, rows)).collect()}
    assert all(found[n].kept for n in range(400))
    assert not any(found[1000 + n].kept for n in range(200))
    assert found[1199].base_failed is False and found[1199].host_rate > 0.9
    assert found[2001].kept and found[2001].host_rate < 0.5
    assert found[3000].kept and found[3000].host_rate is None and not found[3001].kept


def test_empty_table_and_single_host(spark):
    assert judge_by_host(documents(spark, [])).count() == 0
    found = judge_by_host(documents(spark, [(1, None), (1, None), (None, " ".join(words(90, 1)))])).collect()
    assert sorted((r.doc_id or 0, r.base_failed) for r in found) == [(0, False), (1, True), (1, True)]
