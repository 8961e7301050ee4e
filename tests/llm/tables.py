"""Small tables for the tests, with columns whose names operators might use themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLASHING = ("row", "key", "size", "word", "name", "level", "print", "text_hash", "text_sha256", "grading", "_row")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of ``(doc_id, text)`` or ``(doc_id, text, source)`` with further columns."""
    rows = [(*row, None) if len(row) == 2 else row for row in rows]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    return made.withColumns({name: F.lit(name) for name in CLASHING})
