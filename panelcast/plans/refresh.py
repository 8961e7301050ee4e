"""Keep a stored training matrix equal to a full rebuild after late reports.

A device's examples depend only on that device's rows (exclusion, record
order and windows are all per device), so after late rows or corrections
only the devices they touch need new examples.  A refresh rebuilds these from
the merged feed and adds them to the stored matrix as a new version; the files
that hold the other devices are neither read nor rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.corrections import apply_corrections
from panelcast.plans import features
from panelcast.versions import next_version, read_latest, replace_rows, write_version

KEY = "device_id"


def matrix_of(merged: DataFrame) -> DataFrame:
    """The training matrix of a merged typed report table."""
    return features.training_matrix_from_kept(features.kept_reports(merged))


def store_matrix(matrix: DataFrame, path: str) -> None:
    """Store ``matrix`` at ``path`` in place of any earlier one."""
    replace_rows(matrix, path, [KEY])


def affected_devices(feed: DataFrame, corrections: DataFrame, since) -> DataFrame:
    """Distinct devices with a feed row or a correction received at or after ``since``."""
    late = feed.where(F.col("received_at") >= F.lit(since)).select(KEY)
    fixed = corrections.where(F.col("received_at") >= F.lit(since)).select(KEY)
    return late.unionByName(fixed).where(F.col(KEY).isNotNull()).distinct()


def refresh_matrix(spark: SparkSession, path: str, feed: DataFrame, corrections: DataFrame, affected: DataFrame) -> None:
    """Rebuild the examples of the ``affected`` devices in the matrix stored at ``path``.

    ``feed`` and ``corrections`` are the complete typed inputs.
    """
    # Only affected devices are rebuilt: the semi joins keep their rows alone.
    merged = apply_corrections(
        feed.join(affected, KEY, "left_semi"), corrections.join(affected, KEY, "left_semi")
    )
    write_version(matrix_of(merged), path, next_version(spark, path), [KEY], affected)


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """The current examples of a stored matrix."""
    return read_latest(spark, path, [KEY])
