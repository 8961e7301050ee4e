"""Record order and sliding windows over each device's history.

A device's history is its rows in record order.  One device may hold a large
share of all rows, so nothing here sends a whole device to one task:

* :func:`number_records` groups rows by key and the first two order columns,
  numbers them within their group, and adds the rows in the key's earlier
  groups.  Only the group counts of a key come together, so a heavy key's rows
  spread over as many tasks as it has dates and viewer counts.
* :func:`frames` cuts windows of consecutive records.  Records are grouped in
  blocks of consecutive positions; each block also receives the last few
  records of the block before it, so every group is bounded by
  ``block + size - 1`` rows whatever the key's size, and the shuffle carries
  each record about ``1 + (size - 1) / block`` times.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.schema import TIEBREAK_FIELDS

# Record order within a device: the date, then the counts, nulls first.
RECORD_ORDER = ["record_date"] + TIEBREAK_FIELDS


def number_records(
    df: DataFrame,
    key: str = "device_id",
    order: Sequence[str] = RECORD_ORDER,
    seq: str = "seq",
    read_once: bool = False,
) -> DataFrame:
    """Add ``seq``, numbering each key's rows 1..n in ``order`` (nulls first).

    Rows equal in the key and every order column are interchangeable and get
    consecutive numbers in some order.

    ``read_once`` takes the group sizes from the shuffled rows instead of counting
    ``df`` again.  It pays when ``df`` is costly to compute and holds only the key
    and short order columns.
    """
    lead, rest = order[:2], order[2:]
    # A struct is never null, and its null fields are equal and sort first.
    group = F.struct(key, *lead).alias("_group")
    before = Window.partitionBy(f"_group.{key}").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_group").orderBy(*[F.col(c).asc_nulls_first() for c in rest or lead])
    # The group's columns travel once, within the group.
    grouped = df.select(group, *[c for c in df.columns if c not in (key, *lead)]).withColumn(
        "_within", F.row_number().over(within))
    # The last number in a group needs all order columns, as the rows do, so both can use the same shuffle.
    sizes = (grouped.groupBy("_group").agg(F.max("_within").alias("_rows")) if read_once
             else df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")))
    starts = sizes.select("_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    numbered = grouped.join(starts, "_group").withColumn(seq, (F.col("_before") + F.col("_within")).cast("int"))
    return numbered.select(*[F.col(f"_group.{c}" if c in (key, *lead) else c) for c in df.columns], seq)


def _framed(batches: Iterator[pa.RecordBatch], size: int, seq: str, kept: Sequence[str],
            series: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The frames of the rows marked ``_home``, from rows in order whose earlier records come right before them."""
    back = np.arange(size - 1, -1, -1)
    table = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        # Frames reach back into the batch before.
        earlier = table.slice(max(len(table) - size + 1, 0)) if table else rows.slice(0, 0)
        table = pa.concat_tables([earlier, rows]).combine_chunks()
        home = np.flatnonzero(table["_home"].to_numpy())
        home = home[home >= len(earlier)]
        if not len(home):
            continue
        missing = table[seq].to_numpy()[home][:, None] <= back
        at = pa.array((home[:, None] - back).ravel(), mask=missing.ravel())
        starts = pa.array(np.arange(len(home) + 1, dtype=np.int32) * size)
        own = table.select(kept).take(pa.array(home)).combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column for column in own.columns]
            + [pa.ListArray.from_arrays(starts, table[s].combine_chunks().take(at)) for s in series],
            [*kept, *[f"{s}_frame" for s in series]])


def frames(
    history: DataFrame,
    series: Sequence[str],
    size: int,
    key: str = "device_id",
    seq: str = "seq",
    carry: Sequence[str] = ("record_date",),
    min_seq: int = 1,
    block: int = 64,
) -> DataFrame:
    """For each record t with ``seq >= min_seq``: for every series s an array
    ``s_frame`` of ``size`` values at seq t - size + 1 .. t (oldest first; the
    last element is record t itself, positions before seq 1 are null).

    ``history`` must hold consecutive seq numbers 1..n per key, as made by
    :func:`number_records`.  Output: key, seq, the ``carry`` columns of record
    t, and the frame arrays.
    """
    if block < size:
        raise ValueError("block must be at least the frame size")
    pos = (F.col(seq) - 1) % block
    home = F.floor((F.col(seq) - 1) / block)
    kept = [key, seq, *carry]
    parts = history.select(*kept, *[s for s in series if s not in kept], F.explode(
        F.when(pos > block - size, F.array(home, home + 1)).otherwise(F.array(home))).alias("_block"))
    ordered = parts.repartition(key, "_block").sortWithinPartitions(key, "_block", seq)
    marked = ordered.withColumn("_home", (home == F.col("_block")) & (F.col(seq) >= min_seq)).drop("_block")
    types = {f.name: f.dataType for f in history.schema}
    schema = T.StructType([T.StructField(c, types[c]) for c in kept]
                          + [T.StructField(f"{s}_frame", T.ArrayType(types[s])) for s in series])
    return marked.mapInArrow(lambda batches: _framed(batches, size, seq, kept, series), schema)


def lag_windows(
    history: DataFrame,
    target: str,
    covariates: Sequence[str],
    window: int,
    key: str = "device_id",
    seq: str = "seq",
    block: int = 64,
) -> DataFrame:
    """Examples of every record t with more than ``window`` earlier records.

    Columns: key, seq (t), record_date of t, ``target_1..window`` (the target at
    seq t - window - 1 + j, oldest first), one array ``s_lags`` of the same
    ``window`` earlier values per covariate s, and ``label``, the target at t.
    Nulls stay in place.
    """
    series = [target, *[c for c in covariates if c != target]]
    f = frames(history, series, window + 1, key, seq, ("record_date",), window + 1, block)
    lags = {f"{target}_{j}": F.get(F.col(f"{target}_frame"), j - 1) for j in range(1, window + 1)}
    arrays = {f"{s}_lags": F.slice(F.col(f"{s}_frame"), 1, window) for s in covariates}
    label = F.get(F.col(f"{target}_frame"), window).alias("label")
    return f.select(
        key,
        seq,
        "record_date",
        *[v.alias(k) for k, v in lags.items()],
        *[v.alias(k) for k, v in arrays.items()],
        label,
    )


def rolling_mean(
    history: DataFrame,
    value: str,
    size: int,
    key: str = "device_id",
    seq: str = "seq",
    block: int = 64,
) -> DataFrame:
    """Moving average of ``value`` over each record and its ``size - 1``
    predecessors: ``rolling_mean`` averages the non-null values (null when all
    are null) and ``window_records`` counts the records in range."""
    f = frames(history, [value], size, key, seq, ("record_date",), 1, block)
    vals = F.filter(F.col(f"{value}_frame"), lambda x: x.isNotNull())
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    return f.select(
        key,
        seq,
        "record_date",
        F.get(F.col(f"{value}_frame"), size - 1).alias(value),
        F.when(F.size(vals) > 0, total / F.size(vals)).alias("rolling_mean"),
        F.least(F.col(seq), F.lit(size)).cast("int").alias("window_records"),
    )


def history_arrays(
    history: DataFrame,
    value: str,
    key: str = "device_id",
    seq: str = "seq",
    chunk: int = 4096,
) -> DataFrame:
    """One row per key: ``records`` and ``history``, the list of ``value`` in seq order.

    Built in two levels, bounded chunks of consecutive records first, so no
    task sorts a heavy key's whole history; the final list of a key is
    inherently as long as its history.
    """
    part = F.floor((F.col(seq) - 1) / chunk)
    chunks = (
        history.groupBy(key, part.alias("_chunk"))
        .agg(F.array_sort(F.collect_list(F.struct(F.col(seq), F.col(value)))).alias("_c"))
        .select(key, F.struct("_chunk", F.transform("_c", lambda r: r[value]).alias("v")).alias("_c"))
    )
    return chunks.groupBy(key).agg(
        F.flatten(F.transform(F.array_sort(F.collect_list("_c")), lambda c: c["v"])).alias("history")
    ).select(key, F.size("history").cast("int").alias("records"), "history")
