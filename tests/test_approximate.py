"""Approximate aggregates and the seeded split stay within their stated error bounds."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from panelcast import jobs


def test_distinct_devices_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = {r["record_date"]: r["devices"] for r in jobs.approx_daily_devices(spark, folder).collect()}
    typed = jobs.typed_reports(spark, folder).where(F.col("record_date").isNotNull() & F.col("device_id").isNotNull())
    exact = {r[0]: r[1] for r in typed.groupBy("record_date").agg(F.countDistinct("device_id")).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert approx[d] >= 1 and abs(approx[d] - n) <= 0.05 * n


def test_rate_quantiles_within_rank_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    q = {r["record_date"]: r for r in jobs.approx_rate_quantiles(spark, folder).collect()}
    rates = jobs.quality_rates(spark, folder).where(F.col("good_rate").isNotNull() & F.col("record_date").isNotNull())
    values = {}
    for r in rates.select("record_date", "good_rate").collect():
        values.setdefault(r[0], []).append(r[1])
    for d, vs in values.items():
        vs.sort()
        n = len(vs)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            got = q[d][name]
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_seeded_split_share_and_stability(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    a = jobs.seeded_random_split(spark, folder)
    b = jobs.seeded_random_split(spark, folder)
    n = a.count()
    train = a.where(F.col("side") == "train").count()
    assert abs(train / n - 0.8) <= 3 / math.sqrt(n)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_label_histogram_counts_every_example(spark, data_root):
    folder = os.path.join(data_root, "odd")
    hist = jobs.label_histogram(spark, folder)
    assert hist.agg(F.sum("examples")).first()[0] == jobs.training_matrix(spark, folder).count()
    assert all(-1 <= r["bin"] <= 20 for r in hist.collect())
