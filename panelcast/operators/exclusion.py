"""Exclusion of devices that ever reported zero viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zero_play_devices(typed: DataFrame, key: str = "device_id", viewers: str = "play_users") -> DataFrame:
    """Distinct non-null keys with at least one row where ``viewers`` is 0."""
    return typed.where((F.col(viewers) == 0) & F.col(key).isNotNull()).select(key).distinct()


def exclude_devices(typed: DataFrame, excluded: DataFrame, key: str = "device_id") -> DataFrame:
    """Every row of ``typed`` whose non-null key is not in ``excluded``.

    A left anti join: the excluded set is a distinct key list, so adaptive
    execution broadcasts it when its measured size is small and otherwise
    splits skewed keys of the large side.  Rows with a null key are removed
    and never affect other keys.
    """
    return typed.where(F.col(key).isNotNull()).join(excluded, key, "left_anti")


def exclude_zero_play_devices(typed: DataFrame, key: str = "device_id", viewers: str = "play_users") -> DataFrame:
    """Remove every row of devices that ever reported zero viewers, and null keys."""
    return exclude_devices(typed, zero_play_devices(typed, key, viewers), key)
