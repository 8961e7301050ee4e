"""Delivered-line ingest: the delimited reader agrees with the plain tab split."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from panelcast import jobs
from panelcast.schema import REPORT_FIELDS
from panelcast.sources import lines as L


def test_csv_reader_equals_tab_split_with_empty_as_null(spark, data_root):
    for tables in ("sf0.001", "odd"):
        folder = os.path.join(data_root, tables)
        tsv = jobs.tsv_text_ingest(spark, folder)
        non_empty = tsv.where(~((F.col("field_count") == 1) & (F.col("device_id") == "")))
        expected = non_empty.select(
            "batch_file", "line_no", *[F.when(F.col(f) != "", F.col(f)).alias(f) for f in REPORT_FIELDS]
        )
        got = jobs.csv_reader_ingest(spark, folder)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_line_kinds(spark):
    # Made-up delivered file: a header, a report, a short line, an empty line, a CRLF report.
    report = "\t".join(["EQ1", "10.0.0.1", "n", "1", "-1", "NULL", "OLT", "20240301", "day",
                        "10", "9", "0", "0", "0", "4", "3", "2", "1", "NULL"])
    rows = [("f", 1, "\t".join(REPORT_FIELDS)), ("f", 2, report), ("f", 3, "EQ2\t1"), ("f", 4, ""),
            ("f", 5, report + "\r")]
    df = spark.createDataFrame(rows, "batch_file string, line_no bigint, line string")
    kinds = {r["line_no"]: r["kind"] for r in L.classify_lines(df).collect()}
    assert kinds == {1: "header", 2: "report", 3: "malformed", 4: "empty", 5: "report"}
    typed = L.typed_report_lines(L.classify_lines(df)).orderBy("line_no").collect()
    assert [r["play_users"] for r in typed] == [10, 10]
    assert typed[0]["parent_id"] is None and typed[0]["ts_count"] is None


def _write_text_files(spark, folder, out):
    # The delivered lines written back as text files, one folder per delivered file.
    lines = jobs.report_lines(spark, folder)
    files = [r[0] for r in lines.select("batch_file").distinct().orderBy("batch_file").limit(5).collect()]
    for f in files:
        (lines.where(F.col("batch_file") == f).orderBy("line_no").select("line").coalesce(1)
         .write.text(str(out / f)))
    return files, lines.where(F.col("batch_file").isin(files))


def test_text_files_round_trip(spark, data_root, tmp_path):
    from panelcast.sources.reports import read_report_text

    folder = os.path.join(data_root, "sf0.001")
    files, lines = _write_text_files(spark, folder, tmp_path)
    read = read_report_text(spark, str(tmp_path / "*"))
    # Text reading also ends a line at a carriage return, so compare without line endings.
    expected = jobs.tsv_text_ingest(spark, folder).where(F.col("batch_file").isin(files)).drop("batch_file", "line_no")
    got = read.drop("batch_file")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_delimited_files_round_trip(spark, data_root, tmp_path):
    from panelcast.sources.reports import read_delimited_files

    folder = os.path.join(data_root, "sf0.001")
    files, lines = _write_text_files(spark, folder, tmp_path)
    read = read_delimited_files(spark, str(tmp_path / "*")).drop("batch_file")
    expected = jobs.csv_reader_ingest(spark, folder).where(F.col("batch_file").isin(files)).drop(
        "batch_file", "line_no")
    assert Counter(map(tuple, read.collect())) == Counter(map(tuple, expected.collect()))
