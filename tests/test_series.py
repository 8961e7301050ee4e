"""Record numbering and windows against brute force, with a heavy device spread over partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from panelcast.operators.series import frames, history_arrays, number_records
from panelcast.plans.features import numbered_history
from panelcast.schema import COUNT_FIELDS


def _panel(spark):
    # Made-up panel: one heavy device with most rows (repeated dates, nulls), several small ones.
    rng = random.Random(7)
    rows = []
    for i in range(900):
        rows.append(("HEAVY", 20240301 + i % 40, rng.choice([None, 1, 2, 3]), rng.random()))
    for d in range(6):
        for i in range(rng.randint(1, 12)):
            rows.append((f"dev{d}", None if i == 0 and d % 2 else 20240301 + i, i, rng.random()))
    return spark.createDataFrame(rows, "device_id string, record_date int, play_users int, v double")


def test_numbering_is_consecutive_and_ordered(spark):
    df = _panel(spark)
    numbered = number_records(df.repartition(7), order=["record_date", "play_users", "v"])
    got = {}
    for r in numbered.collect():
        got.setdefault(r["device_id"], []).append((r["seq"], r["record_date"], r["play_users"], r["v"]))
    for key, items in got.items():
        items.sort()
        assert [s for s, *_ in items] == list(range(1, len(items) + 1))

        def sort_key(x):
            return tuple((v is not None, v if v is not None else 0) for v in x[1:])
        assert [x[1:] for x in items] == [x[1:] for x in sorted(items, key=sort_key)]


def test_frames_match_brute_force(spark):
    df = _panel(spark)
    numbered = number_records(df.repartition(5), order=["record_date", "play_users", "v"])
    out = frames(numbered, ["v"], 4, min_seq=1, block=8, carry=())
    hist = {}
    for r in numbered.collect():
        hist.setdefault(r["device_id"], {})[r["seq"]] = r["v"]
    n = 0
    for r in out.collect():
        n += 1
        h = hist[r["device_id"]]
        want = [h.get(r["seq"] - 3 + i) for i in range(4)]
        assert list(r["v_frame"]) == want
    assert n == df.count()


def test_frames_reach_into_earlier_batches(spark):
    numbered = number_records(_panel(spark), order=["record_date", "play_users", "v"])
    want = sorted(map(str, frames(numbered, ["v", "play_users"], 4, block=8).collect()))
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        assert sorted(map(str, frames(numbered, ["v", "play_users"], 4, block=8).collect())) == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_history_arrays_keep_order(spark):
    df = _panel(spark)
    numbered = number_records(df.repartition(3), order=["record_date", "play_users", "v"])
    arrays = history_arrays(numbered, "v", chunk=50)
    by_seq = {}
    for r in numbered.collect():
        by_seq.setdefault(r["device_id"], []).append((r["seq"], r["v"]))
    for r in arrays.collect():
        assert list(r["history"]) == [v for _, v in sorted(by_seq[r["device_id"]])]
        assert r["records"] == len(r["history"])
    assert arrays.where(F.col("device_id") == "HEAVY").first()["records"] == 900


def test_numbering_does_not_depend_on_partitions(spark):
    # Made-up panel with a heavy device.
    rng = random.Random(11)
    rows = [("HEAVY" if i % 3 else f"d{i % 97}", 20240301 + rng.randint(0, 60), rng.randint(0, 5), float(i))
            for i in range(6000)]
    df = spark.createDataFrame(rows, "device_id string, record_date int, play_users int, v double")
    order = ["record_date", "play_users", "v"]
    first = number_records(df.repartition(9), order=order).select("device_id", "seq", "v")
    second = number_records(df.repartition(4), order=order).select("device_id", "seq", "v")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_history_is_numbered_from_one_reading(spark):
    days = [("a", 2, 5), ("a", 1, None), ("a", 2, 5), ("a", None, 3), (None, 1, 1), (None, 1, 0), ("b", 2, 4), ("a", 2, 1)]
    counts = [F.lit(1).alias(c) for c in COUNT_FIELDS if c != "play_users"]
    kept = spark.createDataFrame(days, "device_id string, record_date int, play_users int").select("*", *counts)
    history = numbered_history(kept).select("device_id", "seq", "record_date", "play_users")
    assert sorted(map(tuple, history.collect()), key=str) == sorted([
        ("a", 1, None, 3), ("a", 2, 1, None), ("a", 3, 2, 1), ("a", 4, 2, 5), ("a", 5, 2, 5), ("b", 1, 2, 4),
        (None, 1, 1, 0), (None, 2, 1, 1)], key=str)
    assert "ReusedExchange" in history._jdf.queryExecution().executedPlan().toString()
