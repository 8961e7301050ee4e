"""Joins and row selection where keys may be null and rows repeated."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   also: Column | None = None) -> DataFrame:
    """``left`` joined with ``right`` where the ``keys`` are equal or both null; the keys come out once."""
    renamed = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    return left.join(renamed, same if also is None else same & also, how).drop(*[f"_{key}" for key in keys])


def rows_with_keys(docs: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``wanted`` (column ``key``), one for each key.

    The key is a struct, whose null fields compare as equal.
    """
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return keyed.join(wanted, "key", "left_semi").withColumn("copy", copy).where("copy = 1").select("row.*")
