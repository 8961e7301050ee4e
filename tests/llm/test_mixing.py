"""Source mixing: targets against step-by-step refilling, and the words that documents give."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelcast.llm.mixing import cycled_weights, mixed_documents, source_targets, taken_words, word_count
from tests.llm.tables import documents


def refilled(sizes, weights, share=1.5, most=2.0):
    """Give every source its part; while one is above its limit, hold it there and share the rest out again."""
    held = {}
    while True:
        rest = share * sum(sizes.values()) - sum(held.values())
        free = {s: weights[s] for s in sizes if s not in held and weights[s]}
        given = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in given if given[s] > most * sizes[s]]
        if not over:
            return {s: 0.0 for s in sizes} | held | given
        held |= {s: most * sizes[s] for s in over}


def test_targets_equal_refilling(spark):
    rng = random.Random(3)
    for n in (1, 2, 7, 12):
        sizes = {f"s{i:02d}": rng.choice([0, 1, 50, 1000, 10**6]) for i in range(n)}
        weights = {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(sorted(sizes))}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r["source"]: r["target"] for r in source_targets(table, cycled_weights(table)).collect()}
        assert found == pytest.approx(refilled(sizes, weights))


def rows():
    rng = random.Random(4)
    made = [(i, " ".join(["w"] * rng.randrange(40)), rng.choice(["a", "a", "a", "b", "\u00e9", None])) for i in range(300)]
    return [*made, (400, None, "a"), (401, " ", "nothing"), (402, "x " * 5000, "b"), (5, "w w", "a"), (5, "w w", "a"),
            (None, "w w w", None)]


def counted(docs):
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("doc_id", "source").alias("row"))


def test_sources_reach_their_targets(spark):
    found = taken_words(counted(documents(spark, rows()))).select("row.*", "size", "source_size", "target", "taken").collect()
    assert len(found) == len(rows())
    taken = defaultdict(int)
    for row in found:
        assert 0 <= row["taken"] <= 2 * row["size"]
        taken[row["source"]] += row["taken"]
    for row in found:
        assert taken[row["source"]] == pytest.approx(row["target"], abs=1)
    again = taken_words(counted(documents(spark, rows()[::-1]).repartition(7))).select(
        "row.*", "size", "source_size", "target", "taken").collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_mix_repeats_and_cuts_documents(spark):
    docs = documents(spark, [(i, f" a{i}  b{i}\tc{i} ", "x" if i % 4 else "y") for i in range(40)])
    want = {r["doc_id"]: r["taken"] for r in taken_words(counted(docs)).select("row.doc_id", "taken").collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = defaultdict(int)
    for row in mixed.collect():
        words = re.findall(r"\S+", row["text"])
        assert words == [f"{c}{row['doc_id']}" for c in "abc"][:len(words)]
        found[row["doc_id"]] += len(words)
    assert found == {doc_id: n for doc_id, n in want.items() if n}


def test_empty_table(spark):
    assert mixed_documents(documents(spark, [])).count() == 0
