"""Versioned tables: changes show at once, and stored files stay as they are."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from panelcast import jobs
from panelcast.plans import refresh
from panelcast.schema import raw_schema
from tests.test_report_panel import days, report


def files(path):
    return {str(f): f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}


def test_building_the_matrix_again_replaces_it(spark, tmp_path):
    for name, rows in (("old", [*days("a", range(1, 10)), *days("gone", range(1, 10))]), ("new", days("a", range(1, 12)))):
        spark.createDataFrame(rows, raw_schema()).write.parquet(f"{tmp_path}/{name}/device_reports.parquet")
    table = str(tmp_path / "matrix")
    counts = [jobs.build_training_matrix(spark, f"{tmp_path}/{name}", table).count() for name in ("old", "old", "new")]
    assert counts == [4, 4, 4]
    assert {row["device_id"] for row in refresh.read_matrix(spark, table).collect()} == {"a"}


def test_refresh_leaves_files_of_other_devices_alone(spark, tmp_path):
    rows = [*days("late", range(1, 10)), *days("zero", range(1, 10)), *days("same", range(1, 10))]
    arrived = [report("late", 10), report("zero", 10, play_users="0"), report("fresh", 1)]
    feed = lambda reports: jobs.features.type_reports(spark.createDataFrame(reports, raw_schema()))
    none = feed(rows).limit(0).selectExpr("*", "1L AS correction_id")
    table = str(tmp_path / "matrix")
    refresh.store_matrix(refresh.matrix_of(feed(rows)), table)
    before = files(table)
    refresh.refresh_matrix(spark, table, feed(rows + arrived), none, feed(arrived).select("device_id").distinct())
    after, full = refresh.read_matrix(spark, table), refresh.matrix_of(feed(rows + arrived))
    assert sorted(map(str, after.collect())) == sorted(map(str, full.select(after.columns).collect()))
    assert before.items() <= files(table).items()
    added = spark.read.parquet(table).where("version = 1 AND marker = 0")
    assert {row["device_id"] for row in added.collect()} == {"late"}
