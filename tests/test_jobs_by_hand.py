"""Jobs on small hand-made tables, with every expected value written out."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelcast import jobs
from panelcast.operators.clean import drop_sparse_columns, map_text_columns
from panelcast.operators.quality import preview
from panelcast.plans import features, model
from panelcast.schema import raw_schema
from tests.test_report_panel import days, report

# Nine records of one device; every count differs from day to day and from every other count.
COUNTS = {"good_count": 50, "play_users": 100, "lag_ts_count": 200, "loss_count": 300, "lag_count": 400, "switch_count": 500,
          "good_switch_count": 600, "live_switch_count": 700, "good_live_switch_count": 800}
DEVICE = [report("one", day, **{name: str(base + day) for name, base in COUNTS.items()}) for day in range(1, 10)]

# The feature vector of the device's second example, whose inputs are days 2 to 8, oldest first.
SLOTS = [
    52 / 102, 53 / 103, 54 / 104, 55 / 105, 56 / 106, 57 / 107, 58 / 108,
    52, 53, 54, 55, 56, 57, 58,
    102, 103, 104, 105, 106, 107, 108,
    202, 203, 204, 205, 206, 207, 208,
    302, 303, 304, 305, 306, 307, 308,
    402, 403, 404, 405, 406, 407, 408,
    502, 503, 504, 505, 506, 507, 508,
    602, 603, 604, 605, 606, 607, 608,
    702, 703, 704, 705, 706, 707, 708,
    802, 803, 804, 805, 806, 807, 808,
    202 / 102, 203 / 103, 204 / 104, 205 / 105, 206 / 106, 207 / 107, 208 / 108,
    302 / 102, 303 / 103, 304 / 104, 305 / 105, 306 / 106, 307 / 107, 308 / 108,
    402 / 102, 403 / 103, 404 / 104, 405 / 105, 406 / 106, 407 / 107, 408 / 108,
    602 / 502 + 1e-4, 603 / 503 + 1e-4, 604 / 504 + 1e-4, 605 / 505 + 1e-4, 606 / 506 + 1e-4, 607 / 507 + 1e-4, 608 / 508 + 1e-4,
    802 / 702 + 1e-4, 803 / 703 + 1e-4, 804 / 704 + 1e-4, 805 / 705 + 1e-4, 806 / 706 + 1e-4, 807 / 707 + 1e-4, 808 / 708 + 1e-4,
]


def feed(spark, path, rows):
    spark.createDataFrame(rows, raw_schema()).repartition(3).write.parquet(f"{path}/device_reports.parquet")
    return str(path)


def test_every_feature_slot(spark, tmp_path):
    folder = feed(spark, tmp_path, DEVICE)
    found = jobs.feature_vectors(spark, folder).where("seq = 9").orderBy("slot").collect()
    assert [row["slot"] for row in found] == list(range(105))
    assert [row["value"] for row in found] == pytest.approx(SLOTS, rel=1e-12)
    assert {row["label"] for row in found} == {59 / 109} and len({row["side"] for row in found}) == 1
    # The vector that the model is fitted on has the same slots, with the label apart.
    matrix = jobs.training_matrix(spark, folder)
    stages = model.gbt_pipeline().getStages()[:2]
    vector = stages[1].transform(stages[0].transform(matrix)).where("seq = 9").first()
    assert vector["features"].toArray().tolist() == pytest.approx(SLOTS, rel=1e-12) and vector["label"] == 59 / 109


@pytest.mark.parametrize("parts", [1, 5])
def test_callers_function_over_columns(spark, parts):
    texts = [(" OLT\t", "a"), ("-1", " b "), ("NULL", None), (None, ""), ("n/a ", "n/a"), ("－1", "\n"), ("NULLs", "c")]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "at int, unit_type string, device_id string")
    found = map_text_columns(rows.repartition(parts), jobs.trim_and_blank, ["unit_type", "device_id"])
    assert found.columns == rows.columns and found.schema["unit_type"].dataType.simpleString() == "string"
    assert [tuple(row)[1:] for row in found.orderBy("at").collect()] == [
        ("OLT", "a"), (None, "b"), (None, None), (None, None), (None, None), ("－1", "\n"), ("NULLs", "c")]
    length = map_text_columns(rows, lambda text: str(len(text)), ["unit_type"]).orderBy("at").collect()
    assert [row["unit_type"] for row in length] == ["5", "2", "4", None, "4", "2", "5"], "null never reaches the function"


def test_sparse_columns_by_threshold(spark):
    rows = spark.createDataFrame([(None, None, None, None), (None, None, 1, None), (1, None, 1, None), (1, 1, 1, None)],
                                 "half int, above int, below int, other int")
    assert drop_sparse_columns(rows, 0.5, ["half", "above", "below"]).columns == ["half", "below", "other"]
    assert drop_sparse_columns(rows, 0.2, ["half", "above", "below"]).columns == ["other"]
    assert drop_sparse_columns(rows.limit(0), 0.5, ["half", "above"]).columns == rows.columns
    assert drop_sparse_columns(rows, 1.0).count() == 4


def test_preview_in_time_order(spark, tmp_path):
    late = report("b", 1)[:-2] + (dt.datetime(2019, 7, 2), "f")
    rows = [report("c", 2), report("b", 1), late, report("b", 1, play_users="99"), report("z", 1, record_date="NULL"),
            report("a", 3), report("NULL", 2)]
    found = jobs.preview_rows(spark, feed(spark, tmp_path, rows)).collect()
    assert [(r["record_date"], r["device_id"], r["play_users"], r["received_at"].day) for r in found] == [
        (None, "z", 100, 1), (20190601, "b", 99, 1), (20190601, "b", 100, 1), (20190601, "b", 100, 2),
        (20190602, None, 100, 1), (20190602, "c", 100, 1), (20190603, "a", 100, 1)]
    typed = jobs.typed_reports(spark, str(tmp_path))
    assert [r["device_id"] for r in preview(typed, 2).collect()] == ["z", "b"]


def test_registry_and_hub_attributes(spark, tmp_path):
    folder = feed(spark, tmp_path, [report("a", 1), report("a", 1), report("b", 1), report("A", 1), report("no", 1, play_users="0")])
    spark.createDataFrame([("a", 5, "OLT", 70), ("b", 6, "BRAS", None), ("no", 1, "OLT", 70), ("unused", 1, "OLT", 70)],
                          "device_id string, area_code int, unit_type string, parent_id long").write.parquet(
        f"{folder}/device_registry.parquet")
    spark.createDataFrame([(70, 40), (71, 10)], "parent_id long, uplink_gbps int").write.parquet(f"{folder}/access_hubs.parquet")
    found = jobs.enrich_reports(spark, folder).drop("received_at")
    assert found.columns == ["device_id", "record_date", "play_users", "good_count", "reg_area_code", "reg_unit_type", "hub_id",
                             "hub_uplink_gbps"]
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("A", 20190601, 100, 81, None, None, None, None), ("a", 20190601, 100, 81, 5, "OLT", 70, 40),
        ("a", 20190601, 100, 81, 5, "OLT", 70, 40), ("b", 20190601, 100, 81, 6, "BRAS", None, None)]


@pytest.fixture(scope="module")
def split(spark, tmp_path_factory):
    """Four examples: three to train on, with labels 0.88, 0.89 and 0.90, and one to test, with label 0.88."""
    folder = feed(spark, tmp_path_factory.mktemp("split"), [*days("long", range(1, 11)), *days("test", range(1, 9))])
    return features.holdout_split(jobs.training_matrix(spark, folder)).withColumn(
        "side", F.when(F.col("device_id") == "test", "test").otherwise("train"))


def test_next_rate_uses_the_latest_records(spark, tmp_path):
    rows = [*days("eight", range(1, 9)), *days("seven", range(1, 8)), *days("six", range(1, 7)),
            *days("null", range(1, 9), 8, loss_count="-1"), *days("old_null", range(1, 9), 1, loss_count="-1")]
    folder = feed(spark, tmp_path, rows)
    latest = {row["device_id"]: row for row in jobs.features.latest_feature_rows(jobs.kept_reports(spark, folder)).collect()}
    assert {k: (row["last_record_date"], row["records"]) for k, row in latest.items()} == {
        "eight": (20190608, 8), "seven": (20190607, 7), "old_null": (20190608, 8)}
    assert [latest["eight"][f"good_rate_{j}"] for j in range(1, 8)] == pytest.approx([0.82, 0.83, 0.84, 0.85, 0.86, 0.87, 0.88])
    assert latest["seven"]["good_count_lags"] == [81, 82, 83, 84, 85, 86, 87]
    forecasts = {row["device_id"]: row["prediction"] for row in jobs.forecast_next_rate(spark, folder).collect()}
    # The only complete examples have label 0.88.
    assert forecasts == {device: pytest.approx(0.88) for device in latest}
    assert not any(map(math.isnan, forecasts.values()))
