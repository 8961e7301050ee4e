"""Re-sent reports that supersede earlier ones.

A correction names a device and a date.  Per (device_id, record_date) the
winning correction is the one received last, ties to the larger
correction_id; it replaces every feed row of that key or adds the key.

The winner is a ``max`` over a struct, an algebraic aggregate combined
map-side, so a key corrected many times never gathers its corrections in one
task.  Feed rows are matched by an anti join on the composite key, which
spreads a device with many rows over its dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.clean import type_reports
from panelcast.schema import REPORT_FIELDS
from panelcast.versions import next_version, read_latest, write_version

KEY = ["device_id", "record_date"]
TYPED_COLUMNS = [*REPORT_FIELDS, "received_at", "batch_file"]


def typed_corrections(raw: DataFrame) -> DataFrame:
    """Corrections typed as the feed: missing-value texts to null, lenient integer cast."""
    return type_reports(raw)


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """One typed row per (device_id, record_date): the latest correction, ties to the larger id.

    Corrections with a null device_id or record_date are ignored.
    """
    usable = corrections.where(F.col("device_id").isNotNull() & F.col("record_date").isNotNull())
    payload = [c for c in [*REPORT_FIELDS, "received_at", "correction_id"] if c not in KEY]
    best = F.max(F.struct(F.col("received_at").alias("_t"), F.col("correction_id").alias("_id"),
                          *[F.col(c) for c in payload]))
    return usable.groupBy(*KEY).agg(best.alias("_w")).select(*KEY, *[F.col(f"_w.{c}").alias(c) for c in payload])


def apply_corrections(feed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Feed rows without a winning correction (correction_id null), plus one row
    per winning correction (batch_file null).  Feed rows with a null key stay."""
    winners = winning_corrections(corrections)
    kept = feed.join(winners.select(*KEY), KEY, "left_anti").select(
        *TYPED_COLUMNS, F.lit(None).cast("bigint").alias("correction_id")
    )
    added = winners.select(
        *REPORT_FIELDS, "received_at", F.lit(None).cast("string").alias("batch_file"), "correction_id"
    )
    return kept.unionByName(added)


def seed_typed_table(typed_feed: DataFrame, table: str) -> None:
    """Store the typed feed as a new typed report table with an empty ``correction_id``,
    ready for corrections to be merged in."""
    write_version(typed_feed.select(*TYPED_COLUMNS, F.lit(None).cast("bigint").alias("correction_id")), table, 0, KEY)


def merge_corrections(spark: SparkSession, table: str, corrections: DataFrame, version: int | None = None) -> None:
    """Upsert typed ``corrections`` into the typed report ``table``.

    Only the corrected rows are written, as a new version of their device and
    date.  Per (device_id, record_date) the winner among the new corrections and
    those already applied replaces every row of the key, so merging the same
    corrections again changes nothing and arrival order does not matter.
    """
    columns = [*REPORT_FIELDS, "received_at", "correction_id"]
    incoming = winning_corrections(corrections).select(*columns)
    applied = read_typed_table(spark, table).where(F.col("correction_id").isNotNull()).select(*columns)
    winners = winning_corrections(incoming.unionByName(applied.join(incoming.select(*KEY), KEY, "left_semi")))
    rows = winners.select(*REPORT_FIELDS, "received_at", F.lit(None).cast("string").alias("batch_file"), "correction_id")
    write_version(rows, table, next_version(spark, table) if version is None else version, KEY, incoming)


def read_typed_table(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of a typed report table: feed rows, and corrections in place of those that they supersede."""
    return read_latest(spark, table, KEY)
