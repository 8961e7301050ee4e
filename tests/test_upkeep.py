"""Figure revisions, input drift and the choice of models, on small made-up reports."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from panelcast.functions.parse import yyyymmdd_to_date
from panelcast.operators.corrections import apply_corrections
from panelcast.operators.rollups import good_share, share_totals
from panelcast.plans import drift, features, revisions
from panelcast.plans.model import errors, fit_model, score
from panelcast.schema import raw_schema
from panelcast.storage import cut_lineage
from tests.test_report_panel import report


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_figures_at_each_age_equal_a_merge_of_what_was_known(spark):
    draw = random.Random(5)

    def some(n, **more):
        return [report(draw.choice(["a", "b", "NULL"]), draw.randint(1, 3), play_users=draw.choice(["10", "0", "NULL"]),
                       good_count=draw.choice(["5", "9", "x"]), **more)[:-2]
                + (dt.datetime(2019, 6, 1) + dt.timedelta(hours=12 * draw.randint(0, 140)),) for _ in range(n)]

    late = report("late", 9)[:-2] + (dt.datetime(2019, 9, 1), "f")
    feed = [(*row, "f") for row in some(60) + some(3, record_date="20190631")] + [late]
    typed = features.type_reports(spark.createDataFrame(feed, raw_schema()))
    fixes = features.type_reports(spark.createDataFrame([(*row, "f") for row in some(40)], raw_schema())).drop(
        "batch_file").withColumn("correction_id", F.monotonically_increasing_id())
    fixes = cut_lineage(fixes)

    def figures(age):
        lag = F.date_diff("received_at", yyyymmdd_to_date("record_date"))
        merged = apply_corrections(typed.where(lag <= age), fixes.where(lag <= age))
        return {r["record_date"]: tuple(r)[1:] for r in merged.where(yyyymmdd_to_date("record_date").isNotNull()).groupBy(
            "record_date").agg(*share_totals()).withColumn("good_share", good_share()).collect()}

    final = figures(10_000)
    wanted = []
    for age in revisions.AGES:
        known = figures(age)
        for day, (*_, share) in final.items():
            then = known.get(day, (0, 0, 0, None))
            wanted.append((day, age, *then, share, None if None in (share, then[3]) else share - then[3]))
    assert rows_of(revisions.figure_revisions(typed, fixes)) == sorted(wanted, key=repr)
    assert (20190609, 60, 0, 0, 0, None, 0.89, None) in wanted
    assert revisions.figure_revisions(typed.where("false"), fixes.where("false")).count() == 0


def test_drift_equals_the_largest_difference_of_shares(spark):
    draw = random.Random(3)
    rows = [(draw.choice([20240301, 20240430, 20240501, 20240630, 20240631, None]), draw.choice([None, 1, 2, 2, 5]),
             draw.random() if i % 3 else 0.5, None) for i in range(400)] + [(20240701, None, -1.0, None)]
    found = drift.input_drift(spark.createDataFrame(rows, "record_date int, a int, b double, c int"), ["a", "b", "c"], 202405)
    wanted = {}
    for at, name in enumerate("abc", 1):
        old = [r[at] for r in rows if r[0] in (20240301, 20240430) and r[at] is not None]
        for month in (202405, 202406, 202407):
            new = [r[at] for r in rows if r[0] and r[0] // 100 == month and r[0] != 20240631 and r[at] is not None]
            mean = lambda v: pytest.approx(sum(v) / len(v)) if v else None
            gap = max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new))
                      for x in old + new) if old and new else None
            wanted[name, month] = (len(old), len(new), mean(old), mean(new), gap if gap is None else pytest.approx(gap))
    assert {(r["series"], r["month"]): tuple(r)[2:] for r in found.collect()} == wanted
    assert wanted["a", 202407][4] is None and wanted["c", 202405] == (0, 0, None, None, None)


@pytest.fixture(scope="module")
def matrix(spark):
    reports = [
        report(device, day, good_count=str(50 + (day * step) % 40)) for device, step in (("a", 7), ("b", 11), ("c", 1))
        for day in range(1, 29)]
    return cut_lineage(features.training_matrix_from_kept(features.type_reports(spark.createDataFrame(reports, raw_schema()))))
