"""Sources of device reports.

Reports reach us two ways: as the feed table (one row per received line, all
fields text) and as raw tab-separated files.  Both are read with a declared
schema; nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.schema import REPORT_FIELDS, raw_schema, text_schema


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A parquet table ``name`` of ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_device_reports(spark: SparkSession, path: str) -> DataFrame:
    """The report feed with its declared 19-field text schema and load columns."""
    return spark.read.schema(raw_schema()).parquet(path)


def strip_line_ending(line: str | Column) -> Column:
    """The line without a carriage return that ends it."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def split_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each text line at every tab into the 19 named report fields.

    Quotes are ordinary characters, nothing is trimmed and empty pieces stay
    empty strings.  Missing pieces are null and pieces beyond the 19th are
    dropped.  ``field_count`` is the number of pieces (an empty line has 1).
    Other columns of ``lines`` are kept in front.
    """
    keep = [c for c in lines.columns if c != line_col]
    pieces = F.split(strip_line_ending(line_col), "\t", -1)
    fields = [F.get(F.col("_pieces"), i).alias(name) for i, name in enumerate(REPORT_FIELDS)]
    return (
        lines.withColumn("_pieces", pieces)
        .select(*keep, *fields, F.size("_pieces").cast("int").alias("field_count"))
    )


def parse_lines_delimited(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse text lines with Spark's delimited-text reader (``from_csv``).

    Tab separator, no quote character, declared all-text schema; empty fields
    become null, short lines are padded with nulls and extra fields dropped.
    Empty lines are skipped.  Other columns of ``lines`` are kept in front.
    """
    keep = [c for c in lines.columns if c != line_col]
    text = strip_line_ending(line_col)
    schema = text_schema().simpleString()[len("struct<"):-1].replace(":", " ")
    parsed = F.from_csv(text, schema, {"sep": "\t", "quote": "\u0000", "mode": "PERMISSIVE"})
    return (
        lines.where(text != "")
        .withColumn("_fields", parsed)
        .select(*keep, *[F.col("_fields")[f].alias(f) for f in REPORT_FIELDS])
    )


def read_delimited_files(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated report files with the declared 19-field text schema.

    No header, no quote character; empty fields become null.  The file name of
    each row is kept in ``batch_file``.
    """
    return (
        spark.read.schema(text_schema())
        .option("sep", "\t")
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .csv(path)
        .withColumn("batch_file", F.col("_metadata.file_name"))
    )


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered tab-separated text files line by line and split them into the
    19 named text fields (no header handling, quotes kept, empty pieces kept).

    ``batch_file`` is the name of the file each line came from; ``field_count``
    the number of tab-separated pieces.  Lines are read as text, so splitting
    runs in the scan's tasks with no shuffle.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("batch_file"), F.col("value").alias("line")
    )
    return split_lines(lines)
