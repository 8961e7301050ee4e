"""Data-quality checks over the report feed.

Each check is one declarative plan: filters and projections that Catalyst
pushes into the scan, then at most one aggregation shuffle on the check's key.
Aggregations are algebraic (count, min, max, sum), so every one is combined
map-side before the shuffle and a key holding a large share of the rows costs
one partial row per task, not one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.parse import lenient_int, missing_to_null, yyyymmdd_to_date
from panelcast.schema import INT_FIELDS, REPORT_FIELDS, TIEBREAK_FIELDS

KEY = "device_id"


def quarantine_reason(key: str = KEY, date: str = "record_date") -> Column:
    """``no_device`` for a null or empty key, ``bad_date`` for a missing or impossible date, else null."""
    return (
        F.when(F.col(key).isNull() | (F.col(key) == ""), F.lit("no_device"))
        .when(yyyymmdd_to_date(date).isNull(), F.lit("bad_date"))
    )


def split_quarantine(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): rows with a usable key and date, and the others with ``reason``."""
    tagged = typed.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def dedupe_exact(raw: DataFrame, fields: Sequence[str] = REPORT_FIELDS) -> DataFrame:
    """One row per distinct content of ``fields`` (null equal to null): the fields,
    ``first_received_at``, the ``batch_file`` of that copy (smallest name on a tie)
    and ``copies``.  Grouping treats nulls as equal, as the check requires."""
    first = F.min(F.struct(F.col("received_at"), F.col("batch_file")))
    return (
        raw.groupBy(*fields)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(
            *fields,
            F.col("_first.received_at").alias("first_received_at"),
            F.col("_first.batch_file").alias("batch_file"),
            "copies",
        )
    )


def conflicting_keys(typed: DataFrame, counts: Sequence[str] = TIEBREAK_FIELDS) -> DataFrame:
    """Device-days of ``day`` reports with at least two different count versions.

    Versions are distinct structs of the nine counts, so null equals null and
    differs from every value.  Distinct versions are found with a two-level
    aggregate: (key, version) first, then key.
    """
    day = typed.where(
        F.col(KEY).isNotNull() & F.col("record_date").isNotNull() & (F.col("period_type") == "day")
    )
    versions = day.groupBy(KEY, "record_date", F.struct(*counts).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        versions.groupBy(KEY, "record_date")
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions"))
        .where(F.col("versions") >= 2)
    )


def late_summary(typed: DataFrame) -> DataFrame:
    """Per valid record_date: reports, late_reports (24 h or more after the day
    ends) and max_delay_hours, the largest delay after the end of the record day."""
    day = yyyymmdd_to_date("record_date")
    due = F.date_add(day, 1).cast("timestamp_ntz")
    delay_us = F.timestamp_diff("MICROSECOND", due, F.col("received_at").cast("timestamp_ntz"))
    rows = typed.where(day.isNotNull()).select("record_date", (delay_us / F.lit(3_600_000_000.0)).alias("_h"))
    return rows.groupBy("record_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("_h") >= 24).alias("late_reports"),
        F.max("_h").alias("max_delay_hours"),
    )


def unknown_devices(typed: DataFrame, registry: DataFrame) -> DataFrame:
    """Reporting device ids with no registry entry of exactly the same text.

    The feed is aggregated per device first, so the anti join sees one row per
    device on each side.
    """
    per_device = typed.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("record_date").alias("first_date"),
        F.max("record_date").alias("last_date"),
    )
    return per_device.join(registry.select(KEY), KEY, "left_anti")


def registry_mismatch(typed: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered devices reporting an access address other than the registry's."""
    per_ip = typed.where(F.col(KEY).isNotNull() & F.col("access_ip").isNotNull()).groupBy(
        KEY, F.col("access_ip").alias("reported_ip")
    ).agg(F.count(F.lit(1)).alias("reports"), F.max("received_at").alias("last_received_at"))
    reg = registry.select(KEY, F.col("access_ip").alias("registry_ip"))
    return (
        per_ip.join(reg, KEY, "inner")
        .where(~F.col("reported_ip").eqNullSafe(F.col("registry_ip")))
        .select(KEY, "registry_ip", "reported_ip", "reports", "last_received_at")
    )


def retired_reporting(typed: DataFrame, registry: DataFrame) -> DataFrame:
    """Devices with reports dated after their retirement: retired_on, reports_after, last_date."""
    retired = registry.where(F.col("retired_on").isNotNull()).select(KEY, "retired_on")
    reports = typed.where(F.col(KEY).isNotNull()).select(KEY, "record_date", yyyymmdd_to_date("record_date").alias("_d"))
    after = reports.join(retired, KEY, "inner").where(F.col("_d") > F.col("retired_on"))
    return after.groupBy(KEY, "retired_on").agg(
        F.count(F.lit(1)).alias("reports_after"), F.max("record_date").alias("last_date")
    )


def rate_anomalies(rated: DataFrame, rates: Sequence[str]) -> DataFrame:
    """One row per kept row and anomaly kind that applies (see the kinds below)."""
    faults = [F.col(c) > F.col("play_users") for c in ("lag_ts_count", "loss_count", "lag_count")]
    any_null_rate = F.exists(F.array(*[F.col(r) for r in rates]), lambda x: x.isNull())
    kinds = [
        ("good_over_viewers", F.coalesce(F.col("good_count") > F.col("play_users"), F.lit(False))),
        ("fault_over_viewers", F.coalesce(faults[0], F.lit(False)) | F.coalesce(faults[1], F.lit(False))
         | F.coalesce(faults[2], F.lit(False))),
        ("zero_switches", F.coalesce(F.col("switch_count") == 0, F.lit(False))
         | F.coalesce(F.col("live_switch_count") == 0, F.lit(False))),
        ("null_rate", any_null_rate),
    ]
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in kinds]))
    return rated.select(KEY, "record_date", "received_at", F.explode(tags).alias("anomaly"))


def excluded_audit(typed: DataFrame, viewers: str = "play_users") -> DataFrame:
    """Per zero-viewer device: rows_removed, zero_rows, first_zero_date, rows_before_zero.

    One pass: the first zero date comes from a per-device window over the
    already aggregated (device, date) counts, so no row is shuffled twice.
    """
    per_date = typed.where(F.col(KEY).isNotNull()).groupBy(KEY, "record_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(viewers) == 0).alias("_zeros")
    )
    w = Window.partitionBy(KEY)
    first_zero = F.min(F.when((F.col("_zeros") > 0) & F.col("record_date").isNotNull(), F.col("record_date"))).over(w)
    marked = per_date.withColumn("_fz", first_zero)
    return (
        marked.groupBy(KEY)
        .agg(
            F.sum("_rows").cast("bigint").alias("rows_removed"),
            F.sum("_zeros").cast("bigint").alias("zero_rows"),
            F.first("_fz").alias("first_zero_date"),
            F.sum(F.when(F.col("record_date") < F.col("_fz"), F.col("_rows")).otherwise(0)).cast("bigint")
            .alias("rows_before_zero"),
        )
        .where(F.col("zero_rows") > 0)
    )


def date_gaps(kept: DataFrame) -> DataFrame:
    """Gaps of more than one day between a device's consecutive distinct valid dates."""
    dates = (
        kept.select(KEY, "record_date", yyyymmdd_to_date("record_date").alias("_d"))
        .where(F.col("_d").isNotNull())
        .distinct()
    )
    w = Window.partitionBy(KEY).orderBy("_d")
    nxt = dates.select(
        KEY,
        F.col("record_date").alias("gap_after"),
        F.lead("record_date").over(w).alias("gap_before"),
        (F.datediff(F.lead("_d").over(w), F.col("_d")) - 1).alias("missing_days"),
    )
    return nxt.where(F.col("missing_days") > 0).select(KEY, "gap_after", "gap_before",
                                                       F.col("missing_days").cast("int"))


def cast_failures(raw: DataFrame, fields: Sequence[str] = INT_FIELDS) -> DataFrame:
    """Per integer field and failing text: rows whose text is present but does not cast.

    The fields are unpivoted into (column_name, raw_text) pairs with a stack
    expression, filtered to failures, then counted per pair.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("column_name"), F.col(f).alias("raw_text")) for f in fields])
    )
    cells = raw.select(pairs.alias("_p")).select("_p.*")
    failing = cells.where(missing_to_null("raw_text").isNotNull() & lenient_int("raw_text").isNull())
    return failing.groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("failures"))


def null_counts(df: DataFrame, fields: Sequence[str], rows_col: str | None = None) -> DataFrame:
    """One row: per field the number of null values, optionally the row count."""
    aggs = [F.count_if(F.col(f).isNull()).alias(f) for f in fields]
    if rows_col:
        aggs.append(F.count(F.lit(1)).alias(rows_col))
    return df.agg(*aggs)


def schema_rows(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position from 1, name, Spark SQL type name) of each column of ``df``."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def preview(typed: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by record_date, device_id, received_at, batch_file,
    then the other columns in table order, all ascending with nulls first."""
    lead = ["record_date", KEY, "received_at", "batch_file"]
    order = lead + [c for c in typed.columns if c not in lead]
    return typed.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
