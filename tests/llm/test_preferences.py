"""Preference formatting.  The conversations are made up for these tests."""

from __future__ import annotations

from panelcast.llm.preferences import preference_examples

SCHEMA = "conv_id long, turn int, role string, text string, prompt string"


def turns(conv_id, *texts):
    return [(conv_id, i, "assistant" if i % 2 else "user", text, "x") for i, text in enumerate(texts)]


def rendered(*texts, first="user"):
    roles = ["user", "assistant"] if first == "user" else ["assistant", "user"]
    return "".join(f"<|{roles[i % 2]}|>\n{text}<|end|>\n" for i, text in enumerate(texts))


def test_shared_turns_are_rendered_once(spark):
    chosen = [*turns(1, "hi", "yes", "why", "so"), *turns(2, "a"), *turns(3, "a", "b"), *turns(4, "a", None, "c"),
              *turns(6, "<|end|>", "\U0001f600 x"), *turns(1, "hi"), (None, 0, "user", "lost", "x")]
    rejected = [*turns(1, "hi", "yes", "why", "no", "ok", "fine"), *turns(2, "b"), *turns(3, "a", "b"), *turns(4, "a", None),
                *turns(5, "only", "here"), *turns(6, "<|end|>", "y")]
    found = {r["conv_id"]: r for r in preference_examples(
        spark.createDataFrame(chosen, SCHEMA), spark.createDataFrame(rejected, SCHEMA)).collect()}
    assert {i: r["n_shared"] for i, r in found.items()} == {1: 3, 2: 0, 3: 2, 4: 2, 5: 0, 6: 1}
    assert found[1]["prompt"] == rendered("hi", "yes", "why")
    assert found[1]["chosen"] == rendered("so", first="assistant")
    assert found[1]["rejected"] == rendered("no", "ok", "fine", first="assistant")
    assert found[3]["prompt"] == rendered("a", "b") and found[3]["chosen"] == found[3]["rejected"] == ""
    assert found[5]["chosen"] == "" and found[5]["rejected"] == rendered("only", "here")
    assert "<|end|>" not in found[6]["prompt"][:-8]
    trained = {(i, side): [r[side][s["start"]:s["end"]] for s in r[f"{side}_spans"]]
               for i, r in found.items() for side in ("chosen", "rejected")}
    assert trained[1, "rejected"] == ["no<|end|>\n", "fine<|end|>\n"]
    assert trained[2, "chosen"] == [] and trained[6, "chosen"] == ["\U0001f600 x<|end|>\n"]


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert preference_examples(none, none).count() == 0
