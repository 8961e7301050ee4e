"""How playback figures of past dates moved while late reports and corrections came in.

A report counts from the first age at which it had arrived until a correction
of its device and date takes its place, and a correction until the next one
does.  Every row thus has a span of ages, and one aggregation by date gives the
figures at all ages at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.parse import yyyymmdd_to_date
from panelcast.operators.corrections import KEY
from panelcast.operators.rollups import good_share

# Days after the record date at which the figures are shown.
AGES = (1, 3, 7, 14, 30, 60)
TOTALS = ["reports", "viewers", "good_viewers"]


def first_age(ages: Sequence[int]) -> Column:
    """The position in ``ages`` at which a row had first arrived; their number for a row that came after all."""
    days = F.date_diff("received_at", yyyymmdd_to_date("record_date"))
    return F.size(F.filter(F.array(*map(F.lit, ages)), lambda age: F.coalesce(age < days, F.lit(True))))


def figure_revisions(feed: DataFrame, corrections: DataFrame, ages: Sequence[int] = AGES) -> DataFrame:
    """Per record date and age: reports, viewers, good_viewers, good_share, final_share and revision.

    Both inputs are typed.  Rows without a real date are left out, and so are
    corrections without a device.  A date has a row for each age, with zeros for
    ages at which nothing had arrived.
    """
    final = len(ages)
    dated = yyyymmdd_to_date("record_date").isNotNull()
    # At most one correction for each age of a device and date, however often it was corrected.
    newest = corrections.where(dated & F.col("device_id").isNotNull()).groupBy(*KEY, first_age(ages).alias("known")).agg(
        F.max(F.struct("received_at", "correction_id", "play_users", "good_count")).alias("fix"))
    following = F.lead("known", 1, final + 1).over(Window.partitionBy(*KEY).orderBy("known"))
    fixes = newest.select("record_date", "known", following.alias("until"), "fix.play_users", "fix.good_count")
    replaced = newest.groupBy(*KEY).agg(F.min("known").alias("until"))
    reports = feed.where(dated).join(replaced, KEY, "left").select(
        "record_date", first_age(ages).alias("known"), F.coalesce("until", F.lit(final + 1)).alias("until"),
        "play_users", "good_count")

    both = F.col("play_users").isNotNull() & F.col("good_count").isNotNull()
    counted = reports.unionByName(fixes).select(
        "record_date", "known", "until", F.lit(1).alias("reports"),
        F.when(both, F.col("play_users")).otherwise(0).alias("viewers"),
        F.when(both, F.col("good_count")).otherwise(0).alias("good_viewers"))

    def at(step: int) -> list[Column]:
        there = (F.col("known") <= step) & (F.col("until") > step)
        return [F.sum(F.when(there, F.col(c)).otherwise(0)).cast("bigint").alias(c) for c in TOTALS]

    aged = F.array(*[F.struct(F.lit(age).alias("age_days"), *at(step)) for step, age in enumerate(ages)])
    by_date = counted.groupBy("record_date").agg(*at(final), aged.alias("aged")).where("reports > 0")
    return (
        by_date.select("record_date", good_share().alias("final_share"), F.inline("aged"))
        .withColumn("good_share", good_share())
        .select("record_date", "age_days", *TOTALS, "good_share", "final_share",
                (F.col("final_share") - F.col("good_share")).alias("revision"))
    )
