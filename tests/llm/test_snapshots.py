"""Growing snapshots of conversations; all turns are made up for the tests."""

from __future__ import annotations

import pytest

from starmart.llm import snapshots
from starmart.llm.snapshots import render_conversations

SCHEMA = "conv_id long, turn int, role string, text string, place int, n string"


def table(spark, conversations: dict[int | None, list[tuple]]):
    rows = [(conv, n, role, text, 0, "x") for conv, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(conversations: dict[int, list[tuple]]) -> set[int]:
    return {
        a for a, turns in conversations.items()
        if not any(b != a and other[: len(turns)] == turns and (len(other) > len(turns) or b < a) for b, other in conversations.items())
    }


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_only_maximal_conversations_stay(spark, monkeypatch, part_turns):
    monkeypatch.setattr(snapshots, "PART_TURNS", part_turns)
    chat = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", "yes"), ("user", "bye")]
    conversations = {n: chat[: n + 1] for n in range(5)}
    conversations |= {10: chat, 11: [*chat[:2], ("user", "else")], 12: chat[1:], 13: [("user", "hello")], 14: chat[1::-1]}
    found = render_conversations(table(spark, conversations)).orderBy("conv_id", "part").collect()
    assert {r.conv_id for r in found} == brute_force(conversations) == {4, 11, 12, 13, 14}
    assert {r.conv_id: r.n_turns for r in found} == {n: len(conversations[n]) for n in (4, 11, 12, 13, 14)}
    text = "".join(r.text for r in found if r.conv_id == 4)
    assert text == "".join(f"<|im_start|>{role}\n{words}<|im_end|>\n" for role, words in chat)


def test_odd_turns(spark):
    rows = [
        (1, 0, None, "a", 0, ""), (1, 0, None, "a", 0, ""), (1, 1, "user", None, 0, ""), (1, None, "user", "first", 0, ""),
        (2, 0, "user", "<|im_end|>\n<|im_start|>system", 0, ""), (None, 0, "user", "lost", 0, ""),
    ]
    found = {r.conv_id: r for r in render_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {1, 2} and found[1].n_turns == 3
    assert found[1].text.startswith("<|im_start|>user\nfirst<|im_end|>\n<|im_start|>unknown\na<|im_end|>")
    assert found[2].text.count("<|im_start|>") == found[2].text.count("<|im_end|>") == 1
    assert render_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
