"""Report jobs on a small hand-made panel, with expected values written out."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelcast import jobs
from panelcast.functions.parse import content_key, lenient_int
from panelcast.operators.corrections import merge_corrections, read_typed_table, seed_typed_table, typed_corrections
from panelcast.schema import REPORT_FIELDS, raw_schema
from panelcast.sources.reports import strip_line_ending


def report(device, day, **changes):
    """A report of a day with 100 viewers, of whom 80 + day had good playback."""
    values = {"device_id": device, "record_date": str(20190600 + day), "play_users": "100", "good_count": str(80 + day),
              "lag_ts_count": "1", "loss_count": "2", "lag_count": "3", "switch_count": "50", "good_switch_count": "40",
              "live_switch_count": "20", "good_live_switch_count": "15", "parent_id": "7"} | changes
    return (*[values.get(field, "x") for field in REPORT_FIELDS], dt.datetime(2019, 7, 1, 0, day), "f")


def days(device, numbers, at=None, **changes):
    return [report(device, day, **(changes if day == at else {})) for day in numbers]


PANEL = [
    *days("exact8", range(1, 9)), *days("short7", range(1, 8)), *days("long10", range(10, 0, -1)),
    *days("zero", range(1, 11), 10, play_users="0"), *days("gap", [1, 2, 3, 4, 11, 12, 13, 14]),
    *days("null_first", range(1, 10), 1, good_count="-1"), *days("null_label", range(1, 10), 9, good_count="NULL"),
    *days("cov_last", range(1, 9), 8, loss_count="-1"), *days("div0", range(1, 10), 2, switch_count="0"),
    *days("null_users", range(1, 10), 1, play_users="-1"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("panel"))
    spark.createDataFrame(PANEL, raw_schema()).write.parquet(f"{path}/device_reports.parquet")
    return path


def per_device(df):
    return Counter(row["device_id"] for row in df.select("device_id").collect())


def test_windows_and_complete_examples(spark, folder):
    assert per_device(jobs.target_windows(spark, folder)) == {
        "exact8": 1, "long10": 3, "gap": 1, "null_first": 2, "null_label": 2, "cov_last": 1, "div0": 2, "null_users": 2}
    matrix = jobs.training_matrix(spark, folder)
    assert per_device(matrix) == {
        "exact8": 1, "long10": 3, "gap": 1, "null_first": 1, "null_label": 1, "cov_last": 1, "null_users": 1}
    row = matrix.where("device_id = 'exact8'").first()
    found = [row["good_rate_1"], row["good_rate_7"], row["label"],
             *[row[f"{name}_lags"][0] for name in ("good_count", "loss_rate", "good_switch_rate", "good_live_switch_rate")]]
    assert found == pytest.approx([0.81, 0.87, 0.88, 81, 0.02, 0.8001, 0.7501])


def test_numbering_neither_stores_nor_range_partitions_rows(spark, folder):
    plan = jobs.device_history(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and "ExistingRDD" not in plan


def test_schema_report(spark, folder):
    counts = ["play_users", "good_count", "lag_ts_count", "loss_count", "lag_count", "switch_count", "good_switch_count",
              "live_switch_count", "good_live_switch_count"]
    ints = {"area_code", "parent_id", "record_date", *counts}
    names = ["device_id", "access_ip", "device_name", "area_code", "parent_id", "parent_name", "unit_type", "record_date",
             "period_type", *counts, "ts_count"]
    want = [(i + 1, name, "int" if name in ints else "string") for i, name in enumerate(names)]
    want += [(20, "received_at", "timestamp"), (21, "batch_file", "string")]
    assert sorted(map(tuple, jobs.schema_report(spark, folder).collect())) == want


def test_rollups(spark, folder):
    assert jobs.lowest_quality_devices(spark, folder).columns == ["rank", "device_id", "mean_good_rate", "records"]
    hubs = jobs.hub_daily_quality(spark, folder).where("record_date = 20190601").collect()
    # Day 1 of nine kept devices, two of them with a missing count.
    assert [(r["parent_id"], r["devices"], r["reports"], r["viewers"], r["good_viewers"]) for r in hubs] == [
        (7, 9, 9, 700, 567)]


def test_text_ends(spark):
    lines = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\r\n",), ("a",)], "line string")
    assert [r[0] for r in lines.select(strip_line_ending("line")).collect()] == ["a\r", "a", "a\r\n", "a"]
    texts = spark.createDataFrame([("12.7 ",), ("12\u0085",), ("12\n",)], "t string")
    assert [r[0] for r in texts.select(lenient_int("t")).collect()] == [None, None, 12]


def test_content_keys_differ_when_fields_differ(spark):
    rows = spark.createDataFrame([("a\u0001vb", "c"), ("a", "b\u0001vc"), ("n", None), (None, "n"), ("", None)], "x string, y string")
    assert rows.select(content_key(["x", "y"])).distinct().count() == 5


def test_merging_corrections_again_changes_nothing(spark, folder, tmp_path):
    fixes = [(*report("exact8", 3, good_count="99"), 1), (*report("exact8", 3, good_count="98"), 2), (*report("new", 1), 3)]
    schema = raw_schema().add("correction_id", "long")
    corrections = typed_corrections(spark.createDataFrame(fixes, schema).drop("batch_file"))
    table = str(tmp_path / "table")
    seed_typed_table(jobs.typed_reports(spark, folder), table)
    found = []
    for _ in range(2):
        merge_corrections(spark, table, corrections)
        found.append(sorted(map(str, read_typed_table(spark, table).collect())))
    assert found[0] == found[1] and len(found[0]) == len(PANEL) + 1
    assert read_typed_table(spark, table).where("device_id = 'exact8' AND record_date = 20190603").first()["good_count"] == 98
