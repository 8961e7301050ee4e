"""One trustworthy record per device and date.

The feed holds repeated deliveries, several versions of a day's counts, part-day
reports and misspelt device keys, and corrections come separately.  Here each
device and date gets its counts from the best source it has: a correction, else
the sum of its part-day reports, else the report received last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.parse import content_key, strip_control, yyyymmdd_to_date
from panelcast.functions.rates import rate_columns
from panelcast.operators.clean import type_reports
from panelcast.operators.corrections import winning_corrections
from panelcast.schema import MISSING_TEXTS, TARGET, TIEBREAK_FIELDS

KEY = ["device_id", "record_date"]
# The period of reports that cover a part of their day.
PART_DAY = "15min"


def plain_key(device_id: str = "device_id") -> Column:
    """A device key without outer blanks, a-z in upper case; null when nothing or a missing-value text is left."""
    key = F.translate(strip_control(device_id), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.when(~key.isin("", *MISSING_TEXTS), key)


def usable() -> Column:
    """Whether a row has a device and a real date."""
    return F.col("device_id").isNotNull() & yyyymmdd_to_date("record_date").isNotNull()


def keyed_reports(raw: DataFrame) -> DataFrame:
    """Typed reports or corrections with plain device keys, and the ``content`` of the fields as delivered."""
    return type_reports(raw.withColumn("content", content_key())).withColumn("device_id", plain_key())


def settled_reports(reports: DataFrame) -> DataFrame:
    """Per device and date: ``part_day``, the ``sum`` of each count, and the counts received ``latest``.

    Reports of equal content count once.  A struct's nulls sort lowest, and equal
    contents have equal counts.
    """
    counts = F.struct("received_at", *TIEBREAK_FIELDS)
    distinct = reports.groupBy(*KEY, "content").agg(F.max(counts).alias("report"),
                                                    F.max(F.col("period_type") == PART_DAY).alias("part_day"))
    return distinct.groupBy(*KEY).agg(
        F.coalesce(F.max("part_day"), F.lit(False)).alias("part_day"), F.max("report").alias("latest"),
        F.struct(*[F.sum(f"report.{c}").alias(c) for c in TIEBREAK_FIELDS]).alias("sum"))


def daily_panel(reports: DataFrame, corrections: DataFrame) -> DataFrame:
    """One row per device and date of usable :func:`keyed_reports`: its ``source``, nine counts and good_rate."""
    fixed = winning_corrections(corrections).select(*KEY, F.struct(*TIEBREAK_FIELDS).alias("correction"))
    both = settled_reports(reports).join(fixed, KEY, "full")
    source = F.when(F.col("correction").isNotNull(), "correction").when(F.col("part_day"), "sum").otherwise("latest")
    counts = [F.when(F.col("source") == "correction", F.col(f"correction.{c}")).when(F.col("source") == "sum", F.col(f"sum.{c}"))
              .otherwise(F.col(f"latest.{c}")).cast("bigint").alias(c) for c in TIEBREAK_FIELDS]
    settled = both.withColumn("source", source).select(*KEY, "source", *counts)
    return settled.withColumn(TARGET, rate_columns()[TARGET])
