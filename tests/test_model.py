"""Model properties: leaf means, save and load, importances, baselines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from panelcast import jobs
from panelcast.plans import features
from panelcast.plans import model as M
from panelcast.schema import COUNT_FIELDS


@pytest.fixture(scope="module")
def fitted(spark, data_root, tmp_path_factory):
    folder = os.path.join(data_root, "sf0.001")
    split = jobs.split_matrix(spark, folder)
    path = str(tmp_path_factory.mktemp("model") / "m")
    model, train = jobs.train_and_save(split, path)
    return split, model, train, path


def test_each_leaf_predicts_its_mean_label(fitted):
    split, model, train, _ = fitted
    scored = model.transform(train)
    per_leaf = scored.groupBy("prediction").agg(F.avg("label").alias("m")).collect()
    assert 1 <= len(per_leaf) <= 8
    for r in per_leaf:
        assert abs(r["prediction"] - r["m"]) < 1e-9


def test_leaf_report_sums_to_train_side(fitted):
    split, model, train, _ = fitted
    leaves = M.leaf_report(model, train).collect()
    assert sum(r["examples"] for r in leaves) == train.count()
    weighted = sum(r["examples"] * r["prediction"] for r in leaves) / train.count()
    assert abs(weighted - train.agg(F.avg("label")).first()[0]) < 1e-9


def test_roundtrip_scores_identically(fitted):
    split, model, _, path = fitted
    test = split.where(F.col("side") == "test")
    a = M.score(model, test).orderBy("device_id", "seq").collect()
    b = M.score(M.load_model(path), test).orderBy("device_id", "seq").collect()
    assert a == b


def test_importances_sum_to_one(fitted):
    _, model, _, _ = fitted
    imp = M.feature_importance(model)
    assert len(imp) == 105
    total = sum(v for _, _, v in imp)
    assert abs(total - 1.0) < 1e-9 or total == 0
    assert sum(1 for _, _, v in imp if v > 0) <= 7


def test_fit_is_no_worse_than_train_mean(fitted):
    split, model, train, _ = fitted
    summary = M.fit_summary(model, train).first()
    var = train.agg(F.var_pop("label")).first()[0]
    assert summary["train_mse"] <= var + 1e-12
    assert summary["features"] == 105 and summary["trees"] == 1 and summary["depth"] <= 3


def test_vectors_equal_those_of_the_saved_stages(fitted):
    split, model, _, _ = fitted
    few = split.orderBy("device_id", "seq").limit(50)
    saved = model.transform(few).select("device_id", "seq", "features", "prediction").collect()
    assert saved == M.predicted(model, few).join(M.with_vectors(few).select("device_id", "seq", "features"), ["device_id", "seq"]).select(
        "device_id", "seq", "features", "prediction").orderBy("device_id", "seq").collect()


def test_stored_vectors_give_the_same_model(spark, data_root):
    """Vectors take the place of the feature columns, for fits and for scores."""
    split = features.holdout_split(jobs.training_matrix(spark, os.path.join(data_root, "sf0.001"))).coalesce(1).sort("device_id", "seq")
    vectors = M.vectors_only(split)
    assert vectors.columns == ["device_id", "seq", "record_date", "label", "bucket", "side", "features"]
    plain, short = M.fit_model(split), M.fit_model(vectors)
    assert M.booster(plain).toDebugString.split("\n")[1:] == M.booster(short).toDebugString.split("\n")[1:]
    assert M.score(plain, split).collect() == M.score(short, vectors).collect()


def test_matrix_leaves_out_examples_with_missing_values(spark):
    """One record without loss_count spoils the seven examples after it, one without a rate also its own."""
    rows = [("a", 20240301 + i, *[None if (i, c) in ((9, "loss_count"), (24, "good_count")) else 100 + i + n
                                  for n, c in enumerate(COUNT_FIELDS)]) for i in range(31)]
    kept = spark.createDataFrame(rows, "device_id string, record_date int, " + ", ".join(f"{c} int" for c in COUNT_FIELDS))
    matrix = features.training_matrix_from_kept(kept)
    found = [row["seq"] for row in matrix.orderBy("seq").collect()]
    assert found == [8, 9, 10, *range(18, 25)][:len(found)] and len(found) == 10
    slow = features.complete_examples(features.example_windows(features.numbered_history(kept)))
    assert matrix.columns == slow.columns and matrix.exceptAll(slow).isEmpty() and slow.exceptAll(matrix).isEmpty()
    filters = matrix._jdf.queryExecution().optimizedPlan().toString()
    assert filters.count("array_contains") == 1
