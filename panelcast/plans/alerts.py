"""Playback that falls short of its forecast, by device and by upstream hub."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.plans.features import KEY
from panelcast.plans.model import fit_model, score


def later_forecasts(matrix: DataFrame, cutoff: int) -> DataFrame | None:
    """Device, seq, record_date, ``actual``, ``forecast`` and ``shortfall`` of the examples dated ``cutoff`` or later,
    by a model fitted on all earlier ones; None without earlier ones.  Examples without date take no part."""
    earlier = matrix.where(F.col("record_date") < cutoff)
    if earlier.isEmpty():
        return None
    found = score(fit_model(earlier), matrix.where(F.col("record_date") >= cutoff))
    return found.select(KEY, "seq", "record_date", F.col("label").alias("actual"), F.col("prediction").alias("forecast"),
                        (F.col("prediction") - F.col("label")).alias("shortfall"))


def playback_drops(forecasts: DataFrame, since: int, factor: float = 3.0, least: int = 7) -> DataFrame:
    """The forecasts dated ``since`` or later whose shortfall is above ``alert_limit``.

    A device's limit is ``factor`` times the root mean square of its earlier
    shortfalls; with fewer than ``least`` of these it raises no alerts.
    """
    usual = forecasts.where(F.col("record_date") < since).groupBy(KEY).agg(
        F.count("*").alias("examples"), (F.sqrt(F.avg(F.col("shortfall") ** 2)) * factor).alias("alert_limit"))
    limits = usual.where(F.col("examples") >= least).select(KEY, "alert_limit")
    return forecasts.where(F.col("record_date") >= since).join(limits, KEY).where("shortfall > alert_limit")


def hub_shortfalls(forecasts: DataFrame, registry: DataFrame) -> DataFrame:
    """Per upstream hub, null included, and date: devices, examples, and how far playback fell below the forecast."""
    hubs = registry.select(KEY, F.col("parent_id").alias("hub_id"))
    found = forecasts.join(hubs, KEY, "left").groupBy("hub_id", "record_date").agg(
        F.count_distinct(KEY).alias("devices"), F.count("*").alias("examples"),
        F.avg("actual").alias("mean_actual"), F.avg("forecast").alias("mean_forecast"))
    return found.withColumn("shortfall", F.col("mean_forecast") - F.col("mean_actual"))
