"""Quality rollups: good-playback shares per date, area and hub, and per-device profiles.

All are hash aggregations with map-side partial aggregation.  Exact distinct
device counts are computed as a two-level aggregate (group key + device, then
group key), which Spark plans as one shuffle of pre-aggregated rows; at scale
``approx_distinct_devices`` trades that for a fixed-size sketch per group.
Lookups against the hub list (a fixed 4,000 rows) and the registry (one row
per device) are plain joins: adaptive execution broadcasts a side only when
its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.schema import WINDOW

KEY = "device_id"


def _both_present() -> Column:
    return F.col("play_users").isNotNull() & F.col("good_count").isNotNull()


def share_totals() -> list[Column]:
    """reports, viewers and good_viewers aggregates over rows with both counts present."""
    both = _both_present()
    return [
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum(F.when(both, F.col("play_users"))), F.lit(0)).cast("bigint").alias("viewers"),
        F.coalesce(F.sum(F.when(both, F.col("good_count"))), F.lit(0)).cast("bigint").alias("good_viewers"),
    ]


def good_share() -> Column:
    """good_viewers / viewers, null when viewers is 0."""
    return F.when(F.col("viewers") != 0, F.col("good_viewers") / F.col("viewers")).alias("good_share")


def quality_by(kept: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: devices, reports, viewers, good_viewers and good_share.

    ``devices`` is an exact distinct count done as a two-level aggregate: the
    first level reduces rows to one per (group, device) with partial sums, the
    second sums those, so each shuffle moves pre-aggregated rows.
    """
    both = _both_present()
    per_device = kept.groupBy(*keys, KEY).agg(
        F.count(F.lit(1)).alias("_r"),
        F.sum(F.when(both, F.col("play_users"))).alias("_v"),
        F.sum(F.when(both, F.col("good_count"))).alias("_g"),
    )
    return per_device.groupBy(*keys).agg(
        F.count(F.col(KEY)).cast("bigint").alias("devices"),
        F.sum("_r").cast("bigint").alias("reports"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("viewers"),
        F.coalesce(F.sum("_g"), F.lit(0)).cast("bigint").alias("good_viewers"),
    ).withColumn("good_share", good_share())


def daily_quality(kept: DataFrame) -> DataFrame:
    """Network-wide share per non-null record_date."""
    return quality_by(kept.where(F.col("record_date").isNotNull()), ["record_date"])


def area_daily_quality(kept: DataFrame) -> DataFrame:
    """Share per typed area_code (null its own group) and non-null record_date."""
    return quality_by(kept.where(F.col("record_date").isNotNull()), ["area_code", "record_date"])


def hub_daily_quality(kept: DataFrame) -> DataFrame:
    """Share per typed parent_id (null, no hub, its own group) and non-null record_date."""
    return quality_by(kept.where(F.col("record_date").isNotNull()), ["parent_id", "record_date"])


def hub_quality(kept: DataFrame, hubs: DataFrame) -> DataFrame:
    """Share per typed parent_id over the whole span, with the hub's name and uplink."""
    per_hub = quality_by(kept, ["parent_id"])
    hub = hubs.select(
        F.col("parent_id").alias("_hub"), F.col("parent_name").alias("hub_name"), "uplink_gbps"
    )
    joined = per_hub.join(hub, per_hub["parent_id"].cast("bigint") == hub["_hub"], "left")
    return joined.select(
        "parent_id", "hub_name", "uplink_gbps", "devices", "reports", "viewers", "good_viewers", "good_share"
    )


def lowest_mean_rate(rates: DataFrame, n: int = 20, min_records: int = WINDOW + 1) -> DataFrame:
    """The ``n`` devices with the smallest mean good_rate over at least
    ``min_records`` non-null rates, ranked 1..n with ties by device_id.

    A top-k: per-device means are a small aggregate (one row per device) and
    ``orderBy().limit()`` plans as a take-ordered, keeping only ``n`` rows per
    task before the final merge.
    """
    per_device = (
        rates.where(F.col("good_rate").isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("records"), F.avg("good_rate").alias("mean_good_rate"))
        .where(F.col("records") >= min_records)
    )
    top = per_device.orderBy(F.col("mean_good_rate").asc(), F.col(KEY).asc()).limit(n)
    return top.select(
        F.row_number().over(_rank_window("mean_good_rate", ascending=True)).cast("int").alias("rank"),
        KEY, "mean_good_rate", "records",
    )


def _rank_window(metric: str, ascending: bool):
    from pyspark.sql import Window

    order = F.col(metric).asc() if ascending else F.col(metric).desc()
    return Window.orderBy(order, F.col(KEY).asc())


def device_summary(typed: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per non-null device: records, first/last date, excluded, good-rate statistics, examples.

    The exclusion flag comes from a zero-viewer count in the same aggregate,
    so the profile needs one shuffle.
    """
    rate = F.when(
        F.col("good_count").isNotNull() & F.col("play_users").isNotNull() & (F.col("play_users") != 0),
        F.col("good_count").cast("double") / F.col("play_users").cast("double"),
    )
    per = typed.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("record_date").alias("first_date"),
        F.max("record_date").alias("last_date"),
        (F.count_if(F.col("play_users") == 0) > 0).alias("excluded"),
        F.avg(rate).alias("mean_good_rate"),
        F.min(rate).alias("min_good_rate"),
        F.max(rate).alias("max_good_rate"),
    )
    examples = F.when(F.col("excluded"), F.lit(0)).otherwise(F.greatest(F.col("records") - window, F.lit(0)))
    return per.withColumn("examples", examples.cast("bigint"))


def enrich_with_registry(kept: DataFrame, registry: DataFrame, hubs: DataFrame) -> DataFrame:
    """Each kept row with its registry area, class and hub, and the hub's uplink.

    Registry ids are unique and hub ids are unique, so both left joins keep
    exactly one row per kept row.  The registry has one row per device and the
    hub list 4,000 rows: adaptive execution broadcasts them while small and
    falls back to a sort-merge join (with skew splitting of heavy devices) when
    the registry outgrows the threshold.
    """
    reg = registry.select(
        KEY,
        F.col("area_code").alias("reg_area_code"),
        F.col("unit_type").alias("reg_unit_type"),
        F.col("parent_id").alias("hub_id"),
    )
    hub = hubs.select(F.col("parent_id").alias("_hub"), F.col("uplink_gbps").alias("hub_uplink_gbps"))
    rows = kept.select(KEY, "record_date", "received_at", "play_users", "good_count")
    with_reg = rows.join(reg, KEY, "left")
    return with_reg.join(hub, with_reg["hub_id"] == hub["_hub"], "left").drop("_hub")


def approx_distinct_devices(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per record_date an HyperLogLog++ estimate of distinct devices (relative sd ``rsd``).

    The sketch is a fixed-size buffer per group, merged map-side, so the
    aggregate never holds the device ids of a date.
    """
    return (
        typed.where(F.col("record_date").isNotNull() & F.col(KEY).isNotNull())
        .groupBy("record_date")
        .agg(F.greatest(F.approx_count_distinct(KEY, rsd), F.lit(1)).cast("bigint").alias("devices"))
    )


def approx_rate_quantiles(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per record_date approximate p50, p90 and p99 of good_rate (Greenwald-Khanna
    sketches of relative rank error ``1 / accuracy``, merged map-side)."""
    q = F.percentile_approx("good_rate", [0.5, 0.9, 0.99], accuracy)
    return (
        rates.where(F.col("good_rate").isNotNull() & F.col("record_date").isNotNull())
        .groupBy("record_date")
        .agg(q.alias("_q"))
        .select("record_date", *[F.get("_q", i).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )
