"""Settled daily records, replayed forecasts and playback alerts, with values written out."""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast import jobs
from panelcast.plans import alerts
from panelcast.schema import raw_schema
from tests.test_report_panel import report


def received(row, *when):
    return (*row[:-2], dt.datetime(*when), row[-1])


def test_one_record_per_device_and_date(spark, tmp_path):
    part = lambda n, **changes: report("head", 1, period_type="15min", play_users=str(n), **changes)
    feed = [received(report("a ", 1, play_users="5"), 2019, 7, 2), received(report("A", 1, play_users="7"), 2019, 7, 3),
            received(report("a", 1, play_users="9"), 2019, 7, 3), report("A", 2), report("b", 1, play_users="0"),
            part(10), part(10), part(20, good_count="NULL"), report("HEAD", 1, play_users="1"),
            report(" null", 1), report("\t", 1), report("c", 1, record_date="20190631"), report("-1", 1)]
    fixes = [(*received(report("a", 2, play_users="50"), 2019, 8, 1)[:-1], i) for i in (1, 2)]
    fixes += [(*received(report("a", 2, play_users="60"), 2019, 7, 9)[:-1], 3), (*report("new", 5)[:-1], 4), (*report("", 5)[:-1], 5)]
    spark.createDataFrame(feed, raw_schema()).repartition(3).write.parquet(f"{tmp_path}/device_reports.parquet")
    schema = raw_schema()
    schema.fields[-1] = type(schema)().add("correction_id", "long").fields[0]
    spark.createDataFrame(fixes, type(schema)(schema.fields)).write.parquet(f"{tmp_path}/report_corrections.parquet")
    found = jobs.clean_daily_panel(spark, str(tmp_path))
    rows = {(r["device_id"], r["record_date"] % 100): (r["source"], r["play_users"], r["good_count"], r["good_rate"])
            for r in found.collect()}
    assert rows == {("A", 1): ("latest", 9, 81, 9.0), ("A", 2): ("correction", 50, 82, 1.64), ("B", 1): ("latest", 0, 81, None),
                    ("HEAD", 1): ("sum", 31, 162, 162 / 31), ("NEW", 5): ("correction", 100, 85, 0.85)}


def test_drops_beyond_a_devices_usual_errors(spark):
    usual = [(d, i, 20240500 + i, 0.0, 0.0, e) for d, n, e in (("a", 7, 0.1), ("b", 7, -0.2), ("few", 6, 0.0)) for i in range(1, n + 1)]
    later = [("a", 8, 20240601, 0.0, 0.0, 0.29), ("a", 9, 20240602, 0.0, 0.0, 0.31), ("b", 8, 20240601, 0.0, 0.0, 0.5),
             ("b", 9, 20240601, 0.0, 0.0, 0.7), ("b", 10, 20240602, 0.0, 0.0, -9.0), ("few", 7, 20240601, 0.0, 0.0, 1.0)]
    forecasts = spark.createDataFrame(usual + later, jobs.FORECASTS)
    found = alerts.playback_drops(forecasts, 20240601).collect()
    assert sorted((r["device_id"], r["seq"], round(r["alert_limit"], 9)) for r in found) == [("a", 9, 0.3), ("b", 9, 0.6)]


def test_shortfall_of_hubs(spark):
    rows = [("a", 8, 20240601, 0.5, 0.75, 0.25), ("a", 9, 20240601, 0.5, 0.5, 0.0), ("b", 8, 20240601, 1.0, 0.5, -0.5),
            ("x", 8, 20240601, 0.0, 0.5, 0.5), ("c", 8, 20240601, 0.5, 0.5, 0.0)]
    registry = spark.createDataFrame([("a", 7), ("b", 7), ("c", None)], "device_id string, parent_id long")
    found = alerts.hub_shortfalls(spark.createDataFrame(rows, jobs.FORECASTS), registry).collect()
    assert {r["hub_id"]: tuple(r)[2:] for r in found} == {
        7: (2, 3, pytest.approx(2 / 3), pytest.approx(7 / 12), pytest.approx(-1 / 12)), None: (2, 2, 0.25, 0.5, 0.25)}
    matrix = spark.createDataFrame([(None, 0.1)], "record_date int, label double")
    assert alerts.later_forecasts(matrix, 20240601) is None
