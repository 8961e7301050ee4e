"""Delivered report files, as a table of (batch_file, line_no, line).

A delivered line is a report when it splits at tabs into exactly 19 fields.
Header lines (first field ``device_id``) and empty lines are skipped and
counted; every other line is set aside in a quarantine with its field count.
Everything is column expressions over the line table, so splitting, checking
and typing run in one narrow stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.clean import type_reports
from panelcast.schema import REPORT_FIELDS
from panelcast.sources.reports import parse_lines_delimited, split_lines, strip_line_ending

LINE_KEYS = ["batch_file", "line_no"]
HEADER_FIRST_FIELD = "device_id"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all text files below ``folder``, which only line feeds end.

    ``batch_file`` is the whole path, as files of different folders may share a
    name.  A text file doesn't number its lines, so ``line_no`` is null.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return text.select(
        F.col("_metadata.file_path").alias("batch_file"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"))


def ragged_lines(lines: DataFrame, fields: int = len(REPORT_FIELDS)) -> DataFrame:
    """Non-empty lines whose tab-separated field count is not ``fields``."""
    text = strip_line_ending("line")
    count = (F.size(F.split(text, "\t", -1))).cast("int")
    return lines.select(*LINE_KEYS, count.alias("field_count"), text.alias("line")).where(
        (F.col("line") != "") & (F.col("field_count") != fields)
    )


def tsv_text(lines: DataFrame) -> DataFrame:
    """Every line split into the 19 named text fields with its field count (no cleaning)."""
    return split_lines(lines.select(*LINE_KEYS, "line"))


def csv_text(lines: DataFrame) -> DataFrame:
    """Every non-empty line through the delimited-text reader: empty fields become null."""
    return parse_lines_delimited(lines.select(*LINE_KEYS, "line"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line split into the 19 text fields, with the line text (carriage
    return removed), ``field_count`` and ``kind``: ``empty``, ``header``,
    ``report`` or ``malformed``."""
    text = lines.select(*LINE_KEYS, strip_line_ending("line").alias("line"))
    pieces = F.split(F.col("line"), "\t", -1)
    split = text.select(
        *LINE_KEYS,
        "line",
        *[F.get(pieces, i).alias(name) for i, name in enumerate(REPORT_FIELDS)],
        F.size(pieces).cast("int").alias("field_count"),
    )
    kind = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(F.col("device_id") == HEADER_FIRST_FIELD, F.lit("header"))
        .when(F.col("field_count") == len(REPORT_FIELDS), F.lit("report"))
        .otherwise(F.lit("malformed"))
    )
    return split.withColumn("kind", kind)


def typed_report_lines(classified: DataFrame) -> DataFrame:
    """Report lines typed as the feed: batch_file, line_no and the 19 typed fields."""
    reports = classified.where(F.col("kind") == "report").select(*LINE_KEYS, *REPORT_FIELDS)
    return type_reports(reports)


def malformed_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither empty, header nor 19-field reports."""
    return classified.where(F.col("kind") == "malformed").select(*LINE_KEYS, "line", "field_count")
