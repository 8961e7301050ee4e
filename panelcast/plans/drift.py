"""Shift of the model's input series since the training period.

A series has drifted as far as the shares of its values up to some number differ
between the two periods, at the number where they differ most (the two-sample
Kolmogorov-Smirnov distance).  Equal values are counted first.  The running
counts are then taken within ranges of values, and the totals of the ranges
before are added, so that no task holds a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.parse import yyyymmdd_to_date
from panelcast.storage import stored

SIDES = ["reference", "month"]


def value_counts(rows: DataFrame, series: Sequence[str], since: int) -> DataFrame:
    """``series, month, value, n``: how often each value occurs; the time before the month ``since`` is month 0.

    A series without any value in a month has a row with a null value there.
    """
    dated = rows.where(yyyymmdd_to_date("record_date").isNotNull())
    month = F.floor(F.col("record_date") / 100).cast("int")
    values = F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("value")) for s in series])
    return dated.select(F.when(month >= since, month).otherwise(0).alias("month"), F.inline(values)).groupBy(
        "series", "month", "value").agg(F.count("value").alias("n"))


def running_counts(points: DataFrame) -> DataFrame:
    """``points`` with ``reference_upto`` and ``month_upto``: the counts of all values up to each one."""
    group = ["series", "month"]
    ranged = stored(points.repartitionByRange(*group, "value").withColumn("part", F.spark_partition_id()), "value-ranges")
    # One row for each range of values and month.
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*group, "part").agg(*[F.sum(f"{s}_n").alias(f"{s}_n") for s in SIDES]).select(
        *group, "part", *[F.coalesce(F.sum(f"{s}_n").over(earlier), F.lit(0)).alias(f"{s}_before") for s in SIDES])
    upto = Window.partitionBy(*group, "part").orderBy("value")
    return ranged.join(before, [*group, "part"]).withColumns(
        {f"{s}_upto": F.col(f"{s}_before") + F.sum(f"{s}_n").over(upto) for s in SIDES})


def input_drift(rows: DataFrame, series: Sequence[str], since: int) -> DataFrame:
    """Per series and month from ``since`` (yyyyMM) on: both sides' counts and means, and their distance.

    Rows without a real date and null values are left out.  A mean is null when
    its side has no values, and the distance when either has none.
    """
    counts = stored(value_counts(rows, series, since), "value-counts")
    sides = counts.groupBy("series", "month").agg(
        F.sum("n").alias("values"), F.try_divide(F.sum(F.col("value") * F.col("n")), F.sum("n")).alias("mean"))

    def side(name: str) -> list[Column]:
        return [F.col("values").alias(f"{name}_values"), F.col("mean").alias(f"{name}_mean")]

    months = sides.where("month > 0").select("series", "month", *side("month"))
    totals = months.join(sides.where("month = 0").select("series", *side("reference")), "series", "left").withColumn(
        "reference_values", F.coalesce("reference_values", F.lit(0)))

    present = counts.where("value IS NOT NULL")
    # The reference's values stand beside those of every month.
    reference = present.where("month = 0").drop("month").join(months.select("series", "month"), "series")
    points = reference.withColumns({"reference_n": F.col("n"), "month_n": F.lit(0)}).unionByName(
        present.where("month > 0").withColumns({"reference_n": F.lit(0), "month_n": F.col("n")}))
    points = points.groupBy("series", "month", "value").agg(*[F.sum(f"{s}_n").alias(f"{s}_n") for s in SIDES])
    shares = [F.try_divide(F.col(f"{s}_upto"), F.col(f"{s}_values")) for s in SIDES]
    distances = running_counts(points).join(totals, ["series", "month"]).groupBy("series", "month").agg(
        F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    return totals.join(distances, ["series", "month"], "left").select(
        "series", "month", "reference_values", "month_values", "reference_mean", "month_mean", "distance")
