"""Text grading: order of the thresholds, and accuracy on texts that the model hasn't seen."""

from __future__ import annotations

import random

import numpy as np

from panelcast.llm.grading import fit_grades, fit_ordinal, graded, text_features, well_graded
from tests.llm.tables import documents

WORDS = {2: "river stone light garden winter", 1: "river stone idiot moron winter", 0: "buy click free win cash"}


def texts(n, seed):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[i % 3].split(), k=rng.randrange(20, 60)))) for i in range(n)]


def test_unseen_texts(spark):
    rows = texts(600, 1)
    labels = spark.createDataFrame(
        [(i, int(i % 3 > 0), int(i % 3 == 1)) for i, _ in rows[:400]] + [(5000, None, None), (5001, 1, None)],
        "doc_id long, quality int, toxic int")
    docs = documents(spark, [*rows, (601, None), (602, ""), (603, "river " * 300_000), (None, "stone light")])
    model = fit_grades(docs, labels)
    assert np.all(np.diff(model.thresholds) > 0)
    found = graded(docs, model)
    assert found.columns == [*docs.columns] or set(found.columns) == set(docs.columns)
    grades = {row["doc_id"]: row["grading"] for row in found.collect()}
    assert len(grades) == 604
    unseen = [i for i, _ in rows[400:]]
    assert np.mean([grades[i]["kept"] == (i % 3 == 2) for i in unseen]) > 0.95
    assert np.mean([round(grades[i]["expected_grade"]) == i % 3 for i in unseen]) > 0.9

    kept = well_graded(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == {i for i, g in grades.items() if g["kept"]}


def test_without_labels_everything_stays(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert well_graded(documents(spark, [(1, "a"), (2, None)]), none).count() == 2
    assert well_graded(documents(spark, []), none).count() == 0


def test_one_grade_only():
    rows = [text_features("a b c")] * 5
    model = fit_ordinal(rows, np.full(5, 2))
    assert model.tails("a b c")[-1] > 0.5


def test_repeated_ids_count_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr("panelcast.llm.grading.fit_ordinal", lambda rows, grades: seen.append((len(rows), list(grades))))
    docs = documents(spark, [(1, f"word{i}") for i in range(3000)] + [(2, "other"), (2, "other"), (3, None)])
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, 0, 0), (3, 1, 1)], "doc_id long, quality int, toxic int")
    fit_grades(docs, labels, 10)
    assert seen == [(3, [2, 0, 1])]
