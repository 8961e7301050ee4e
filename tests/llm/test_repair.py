"""Conversation repair against trying every sequence of edits."""

from __future__ import annotations

import random
import re

import pytest

from panelcast.llm.repair import Edits, cheapest_edits, repaired_conversations


def every_repair(turns, last=""):
    """(cost, audit) of each way to repair ``turns``, with at most two insertions in a row."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    gaps = [(0, "", last)]
    for _ in range(2):
        gaps += [(c + 5, a + "I", to) for c, a, at in gaps if a == gaps[-1][1] for to in after[at] if to != "s"]
    for cost, audit, at in gaps:
        if not turns:
            if at in ("", "a"):
                yield cost, audit
            continue
        role, fault = turns[0]
        steps = [(2, "D", at)]
        if fault not in "bd":
            steps += [(5 * (fault == "t") + (to != role), "K" if to == role else "R", to)
                      for to in after[at] if to == role or to != "s"]
        for price, letter, to in steps:
            for more, rest in every_repair(turns[1:], to):
                yield cost + price + more, audit + letter + rest


def test_cheapest_and_first_of_every_repair():
    rng = random.Random(4)
    for _ in range(400):
        turns = [(rng.choice("suuuaaa?"), rng.choice("kkkkbdt")) for _ in range(rng.randrange(5))]
        cost, steps = cheapest_edits("".join(r + f for r, f in turns))
        assert (cost, steps[::2]) == min(every_repair(turns)), turns


def test_setting_shared_edits_aside_changes_nothing():
    rng = random.Random(5)
    for size in (50, 400, 3000):
        turns = "".join(rng.choice("suuuaaa?") + rng.choice("kkkkkbdt") for _ in range(size))
        cost, steps = cheapest_edits(turns)
        assert (cost, steps) == cheapest_edits(turns, nodes=64)
        assert re.fullmatch("s?(ua)*", re.sub("[-]", "", steps[1::2]))


@pytest.mark.parametrize("collide", [False, True])
def test_sequences_in_alphabetical_order(monkeypatch, collide):
    if collide:
        monkeypatch.setattr("panelcast.llm.repair.hash_of", lambda step: 7)
    rng = random.Random(6)
    edits, nodes = Edits(), {(): 0}
    for _ in range(300):
        start = rng.choice(list(nodes))
        step = rng.choice("ab")
        # The same sequence may have several nodes.
        nodes[(*start, step)] = edits.add(nodes[start], step)
    for _ in range(2000):
        a, b = rng.choice(list(nodes)), rng.choice(list(nodes))
        assert edits.before(nodes[a], nodes[b]) == (a < b)


def conversations(spark, rows):
    made = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return made.selectExpr("*", "1 AS at", "'x' AS fault", "'x' AS piece", "'x' AS steps").repartition(3)


def test_faults_and_repaired_turns(spark):
    # Invented conversations.
    found, after = repaired_conversations(conversations(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, 0, "user", "Hello."), (2, 1, "user", "Hello."), (2, 4, "user", "Yes."), (2, 5, "assistant", " \t"),
        (3, None, None, None), (4, 3, "assistant", "I was cut"), (4, 9, "assistant", "Done! "),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."), (5, 1, "user", "One?")]))
    assert {row["conv_id"]: tuple(row)[1:8] for row in found.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 2, 5, "KDRD"), 3: (0, 1, 0, 0, 0, 2, "D"),
        4: (5, 0, 0, 1, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 0, "KK"), 5: (0, 0, 0, 0, 0, 2, "D")}
    lines = [(r["conv_id"], r["role"], r["text"]) for r in after.orderBy("conv_id", "at", "part").collect()]
    assert lines == [(None, "user", "Who?"), (None, "assistant", "Me."), (1, "system", "Be brief."), (1, "user", "Why?"),
                     (1, "assistant", "Because."), (2, "user", "Hello."), (2, "assistant", "Yes.")]


def test_long_conversation_with_inserted_turns(spark):
    # Invented turns; one answer is missing in the middle of a conversation of several blocks.
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(9000) if i != 4501]
    found, after = repaired_conversations(conversations(spark, rows))
    row = found.first()
    assert (row["cost"], row["audit"]) == min((2, "K" * 4500 + "D" + "K" * 4498), (2, "K" * 4501 + "D" + "K" * 4497))
    assert after.count() == 8998


def test_empty_table(spark):
    found, after = repaired_conversations(conversations(spark, []))
    assert found.count() == after.count() == 0
