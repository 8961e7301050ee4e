"""From the report feed to the 105-feature training matrix.

The chain is lazy and runs as one Spark plan:

    typed reports -> kept reports -> rates -> record order (seq)
                  -> sliding windows of seven earlier records -> complete examples

No step collects table data to the driver and no step sends a whole device to
one task (see :mod:`panelcast.operators.series`), so a head-end device holding
a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.rates import rate_columns
from panelcast.operators.clean import type_reports
from panelcast.operators.exclusion import exclude_zero_play_devices
from panelcast.operators.series import RECORD_ORDER, lag_windows, number_records
from panelcast.schema import COUNT_FIELDS, COVARIATE_SERIES, RATE_FIELDS, TARGET, WINDOW, feature_names
from panelcast.sources.reports import read_device_reports

KEY = "device_id"
EXAMPLE_KEY = [KEY, "seq", "record_date"]
HOLDOUT_SEED = 42
TRAIN_BUCKETS = 80


def typed_reports(spark: SparkSession, feed_path: str) -> DataFrame:
    """The report feed read with its declared text schema and typed."""
    return type_reports(read_device_reports(spark, feed_path))


def kept_reports(typed: DataFrame) -> DataFrame:
    """Typed rows of devices that never reported zero viewers (null keys removed)."""
    return exclude_zero_play_devices(typed, KEY, "play_users")


def with_rates(kept: DataFrame) -> DataFrame:
    """``kept`` with the six quality rates added."""
    return kept.withColumns(rate_columns())


def quality_rates(kept: DataFrame) -> DataFrame:
    """Keys and the six quality rates of each kept record."""
    return with_rates(kept).select(KEY, "record_date", "received_at", *RATE_FIELDS)


def numbered_history(kept: DataFrame) -> DataFrame:
    """Kept rows with rates and ``seq``, the record position within the device.

    Only the columns the windows need travel through the shuffles.
    """
    narrow = kept.select(KEY, "record_date", *COUNT_FIELDS)
    return with_rates(number_records(narrow, KEY, RECORD_ORDER, "seq", read_once=True))


def device_history(kept: DataFrame) -> DataFrame:
    """One row per kept record: device_id, seq, record_date and good_rate."""
    return numbered_history(kept).select(KEY, "seq", "record_date", TARGET)


def example_windows(history: DataFrame, covariates: Sequence[str] = COVARIATE_SERIES,
                    window: int = WINDOW) -> DataFrame:
    """Every record with ``window`` earlier records: target lags, covariate lag
    lists and the label, from a numbered history."""
    return lag_windows(history, TARGET, list(covariates), window, KEY, "seq")


def target_windows(history: DataFrame, window: int = WINDOW) -> DataFrame:
    """Keys, ``good_rate_1..window`` (oldest first) and the label."""
    return example_windows(history, [], window)


def covariate_lags(history: DataFrame, window: int = WINDOW) -> DataFrame:
    """Keys and one ``s_lags`` list of the ``window`` earlier values per covariate."""
    w = example_windows(history, COVARIATE_SERIES, window)
    return w.select(*EXAMPLE_KEY, *[f"{s}_lags" for s in COVARIATE_SERIES])


def join_feature_blocks(targets: DataFrame, covariates: DataFrame) -> DataFrame:
    """Join separately built blocks one-to-one on (device_id, seq).

    Both sides hold one row per example key, so the inner join neither loses
    nor doubles examples; the covariate side's copy of record_date is dropped.
    """
    lags = [f"{s}_lags" for s in COVARIATE_SERIES]
    joined = targets.join(covariates.select(KEY, "seq", *lags), [KEY, "seq"], "inner")
    return joined.select(*EXAMPLE_KEY, *[f"{TARGET}_{j}" for j in range(1, WINDOW + 1)], *lags, "label")


def _present(column: str, rows: DataFrame) -> Column:
    """Whether a number is neither null nor NaN."""
    present = F.col(column).isNotNull()
    return present & ~F.isnan(column) if dict(rows.dtypes)[column] == "double" else present


def complete_examples(examples: DataFrame, window: int = WINDOW) -> DataFrame:
    """Examples whose every feature and label are non-null and not NaN."""
    # One condition for each column: Spark derives conditions from those that name many, too many to hold.
    for c in [*[f"{TARGET}_{j}" for j in range(1, window + 1)], "label"]:
        examples = examples.where(F.col(c).isNotNull() & ~F.isnan(c))
    for s in COVARIATE_SERIES:
        # Looking for NaN gives true when there is one, and null when a value is missing.
        examples = examples.where(~F.array_contains(F.col(f"{s}_lags").cast("array<double>"), F.lit(float("nan"))))
    return examples


def training_matrix_from_kept(kept: DataFrame, window: int = WINDOW) -> DataFrame:
    """Keys, 105 features in fixed order and the label, complete examples only.

    Each record is checked once for missing values, and an example for incomplete
    records, which takes a fraction of the time of :func:`complete_examples`.
    """
    history = numbered_history(kept)
    checked = history.withColumn("complete", reduce(and_, [_present(c, history) for c in (TARGET, *COVARIATE_SERIES)]))
    examples = example_windows(checked, [*COVARIATE_SERIES, "complete"], window)
    whole = examples.where(_present("label", examples) & ~F.array_contains("complete_lags", False))
    return whole.drop("complete_lags")


def training_matrix(spark: SparkSession, feed_path: str) -> DataFrame:
    """The training matrix of the report feed at ``feed_path``."""
    return training_matrix_from_kept(kept_reports(typed_reports(spark, feed_path)))


def latest_feature_rows(kept: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per device with at least ``window`` records, the feature row after its last record.

    Only the latest ``window`` records of each device are gathered: every task
    first drops a device's older ones, so a long history costs no more than a short one.
    """
    newest = Window.partitionBy(KEY).orderBy(*[F.col(c).desc_nulls_last() for c in RECORD_ORDER])
    latest = kept.select(KEY, *RECORD_ORDER).withColumn("back", F.row_number().over(newest)).where(F.col("back") <= window)
    record = F.struct((-F.col("back")).alias("at"), "record_date", TARGET, *COVARIATE_SERIES)
    recent = with_rates(latest).groupBy(KEY).agg(F.array_sort(F.collect_list(record)).alias("recent"))
    counts = kept.groupBy(KEY).agg(F.count(F.lit(1)).cast("int").alias("records")).where(F.col("records") >= window)
    rows = recent.join(counts, KEY).select(
        KEY, F.element_at("recent.record_date", -1).alias("last_record_date"), "records",
        *[F.get(f"recent.{TARGET}", F.lit(j - 1)).alias(f"{TARGET}_{j}") for j in range(1, window + 1)],
        *[F.col(f"recent.{s}").alias(f"{s}_lags") for s in COVARIATE_SERIES],
        F.lit(0.0).alias("label"))
    return complete_examples(rows, window)


def holdout_bucket(seed: int = HOLDOUT_SEED) -> Column:
    """Bucket 0..99 from the MD5 of ``seed|device_id|record_date``.

    It depends only on the key text, never on row order or partitioning.
    """
    text = F.concat_ws(
        "|", F.lit(str(seed)), F.col(KEY), F.coalesce(F.col("record_date").cast("string"), F.lit(""))
    )
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (head % 100).cast("int")


def holdout_split(matrix: DataFrame, seed: int = HOLDOUT_SEED, train_buckets: int = TRAIN_BUCKETS) -> DataFrame:
    """``matrix`` with ``bucket`` and ``side`` (train below ``train_buckets``, else test)."""
    return matrix.withColumn("bucket", holdout_bucket(seed)).withColumn(
        "side", F.when(F.col("bucket") < train_buckets, F.lit("train")).otherwise(F.lit("test"))
    )


def seeded_random_split(matrix: DataFrame, seed: int = HOLDOUT_SEED, train_share: float = 0.8) -> DataFrame:
    """``matrix`` with ``side`` drawn per example from a seeded uniform draw.

    The draw hashes the example key with the seed, so a rerun over the same
    stored input gives the same sides whatever the partitioning.
    """
    u = (F.xxhash64(F.lit(seed), F.col(KEY), F.col("seq")).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    return matrix.withColumn("side", F.when(u < train_share, F.lit("train")).otherwise(F.lit("test")))


def feature_array(window: int = WINDOW) -> Column:
    """All 105 features of a matrix row as one array of doubles, in model order."""
    parts = [F.array(*[F.col(f"{TARGET}_{j}").cast("double") for j in range(1, window + 1)])]
    parts += [F.col(f"{s}_lags").cast("array<double>") for s in COVARIATE_SERIES]
    return F.concat(*parts)


def feature_vectors(split: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per example and feature slot: device_id, seq, side, slot, value, label."""
    return split.select(
        KEY, "seq", "side", "label", F.posexplode(feature_array(window)).alias("slot", "value")
    ).select(KEY, "seq", "side", F.col("slot").cast("int").alias("slot"), "value", "label")


def flat_features(matrix: DataFrame, window: int = WINDOW) -> DataFrame:
    """The matrix with the lag lists spread into scalar columns named ``s_j``."""
    cols = [F.col(c) for c in matrix.columns]
    for s in COVARIATE_SERIES:
        cols += [F.get(F.col(f"{s}_lags"), j - 1).cast("double").alias(f"{s}_{j}") for j in range(1, window + 1)]
    return matrix.select(*cols)


__all__ = [
    "complete_examples",
    "covariate_lags",
    "device_history",
    "example_windows",
    "feature_array",
    "feature_names",
    "feature_vectors",
    "flat_features",
    "holdout_bucket",
    "holdout_split",
    "join_feature_blocks",
    "latest_feature_rows",
    "kept_reports",
    "numbered_history",
    "quality_rates",
    "seeded_random_split",
    "target_windows",
    "training_matrix",
    "training_matrix_from_kept",
    "typed_reports",
    "with_rates",
]
