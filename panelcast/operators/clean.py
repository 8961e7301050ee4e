"""Cleaning and typing of report fields."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.parse import int_from_parts, int_parts, missing_to_null, strip_control
from panelcast.schema import INT_FIELDS, MISSING_TEXTS, REPORT_FIELDS


def sentinel_to_null(
    df: DataFrame, fields: Sequence[str] = REPORT_FIELDS, missing: Sequence[str] = MISSING_TEXTS
) -> DataFrame:
    """Turn the exact missing-value texts into nulls in ``fields``; other columns pass through."""
    return df.withColumns({f: missing_to_null(f, missing) for f in fields})


def lenient_int_cast(df: DataFrame, fields: Sequence[str] = INT_FIELDS) -> DataFrame:
    """Cast ``fields`` to 32-bit integers with :func:`lenient_int`; bad text becomes null.

    The texts are stripped in a projection of their own, so that each is stripped
    once.  Spark compiles the typing of a whole row into one method, and the JVM
    only interprets methods above 8,000 bytes, so the steps for a field are few.
    """
    stripped = df.withColumns({f: strip_control(f) for f in fields})
    return stripped.withColumns({f: int_from_parts(*int_parts(F.col(f))) for f in fields})


def type_reports(raw: DataFrame) -> DataFrame:
    """The typed reports: missing-value texts to null, then the lenient integer cast.

    One row per input row, in the column order of the input.  Arrival times keep
    their clock reading in the session's time zone.
    """
    typed = lenient_int_cast(sentinel_to_null(raw))
    return typed.withColumn("received_at", F.col("received_at").cast("timestamp")) if "received_at" in raw.columns else typed


def map_text_columns(
    df: DataFrame,
    fn: Callable[[str], str | None],
    fields: Sequence[str] = REPORT_FIELDS,
) -> DataFrame:
    """Apply a caller's per-value text function to each of ``fields``, in place.

    The function runs in an Arrow-batched pandas UDF; null stays null without
    calling it.  Column names, order and text type are kept.
    """

    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))

    udf = F.pandas_udf(apply, "string")
    return df.withColumns({f: udf(F.col(f)) for f in fields})


def null_fractions(df: DataFrame, fields: Sequence[str]) -> dict[str, float]:
    """Share of null values per field, from one aggregate over ``df``."""
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f).isNull()).alias(f) for f in fields]
    ).first()
    rows = row["_rows"]
    return {f: (row[f] / rows if rows else 0.0) for f in fields}


def drop_sparse_columns(
    df: DataFrame, threshold: float = 0.5, fields: Sequence[str] = REPORT_FIELDS
) -> DataFrame:
    """Drop the fields whose null share is strictly above ``threshold``.

    Only ``fields`` are candidates; other columns always stay.  The decision
    needs one aggregate pass, whose one-row result is read on the driver.
    """
    candidates = [f for f in fields if f in df.columns]
    shares = null_fractions(df, candidates)
    return df.drop(*[f for f in candidates if shares[f] > threshold])
