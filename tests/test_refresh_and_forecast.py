"""Refreshing a stored matrix after late reports equals a full rebuild; multi-step forecasts start
from the next-rate forecast."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelcast import jobs
from panelcast.schema import REPORT_FIELDS, raw_schema


def rows(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else (tuple(v) if isinstance(v, list) else v)
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_refresh_equals_full_rebuild(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    refreshed = jobs.refresh_features_for_late_reports(spark, folder)
    full = jobs.full_rebuild_with_corrections(spark, folder)
    assert rows(refreshed.select(*full.columns)) == rows(full)


def test_refresh_of_odd_reports(spark, tmp_path):
    """Late, repeated and corrected reports, and reports and corrections without a device or date."""
    early, late = dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 2)

    def report(device, day, received, users="10", good="7"):
        found = dict.fromkeys(REPORT_FIELDS, "3") | {"device_id": device, "record_date": day, "play_users": users,
                                                     "good_count": good}
        return (*found.values(), received, "f")

    days = [str(20240401 + i) for i in range(10)]
    feed = [report(d, day, early) for d in ("a", "b", "c", "NULL") for day in [*days, "NULL"]]
    feed += [report("a", days[3], late, good="9"), report("b", days[0], late, users="0"), feed[25], report("NULL", days[1], late)]
    fixes = [report("c", days[2], late, good="1"), report("c", "NULL", late), report("NULL", days[2], late)]
    spark.createDataFrame(feed, raw_schema()).write.parquet(str(tmp_path / "device_reports.parquet"))
    corrections = spark.createDataFrame(fixes, raw_schema()).drop("batch_file")
    corrections.withColumn("correction_id", F.lit(1).cast("bigint")).write.parquet(str(tmp_path / "report_corrections.parquet"))
    refreshed = jobs.refresh_features_for_late_reports(spark, str(tmp_path))
    assert rows(refreshed) == rows(jobs.full_rebuild_with_corrections(spark, str(tmp_path)))
    # Device b had no viewers once; the other two have a record for each day and one more.
    assert {r["device_id"]: r["count"] for r in refreshed.groupBy("device_id").count().collect()} == {"a": 5, "c": 5}


def test_old_records_are_dropped_before_devices_come_together(spark, data_root):
    latest = jobs.features.latest_feature_rows(jobs.kept_reports(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in latest._jdf.queryExecution().executedPlan().toString()


def test_replayed_forecasts_are_read_from_storage(spark, data_root):
    replayed = jobs.replay_forecasts_as_known(spark, os.path.join(data_root, "sf0.001"))
    plan = replayed._jdf.queryExecution().executedPlan().toString()
    assert "known-forecasts" in plan
