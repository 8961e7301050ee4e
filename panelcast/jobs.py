"""Jobs over a folder of report tables.

Every job takes the Spark session and the folder that holds the tables
(``device_reports``, ``report_lines``, ``report_corrections``,
``device_registry`` and ``access_hubs`` as parquet) and returns a DataFrame.
Jobs that store results write them below the session's shared
``spark.checkpoint.dir``, in a folder of their own for each run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import quality, rollups
from panelcast.operators.clean import drop_sparse_columns, map_text_columns, sentinel_to_null
from panelcast.operators.corrections import (
    apply_corrections,
    merge_corrections,
    read_typed_table,
    seed_typed_table,
    typed_corrections,
)
from panelcast.operators.exclusion import zero_play_devices as zero_play_keys
from panelcast.operators.series import history_arrays, rolling_mean
from panelcast.plans import (
    alerts,
    daily_panel,
    drift,
    evaluation,
    features,
    model,
    multistep,
    refresh,
    replay,
    revisions,
    upkeep,
)
from panelcast.schema import COUNT_FIELDS, INT_FIELDS, RATE_FIELDS, REPORT_FIELDS, WINDOW
from panelcast.sources import lines as line_sources
from panelcast.sources.reports import read_device_reports, read_table
from panelcast.storage import cut_lineage, stored, work_folder


# ---------------------------------------------------------------- inputs


def raw_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The report feed with its declared text schema."""
    return read_device_reports(spark, os.path.join(folder, "device_reports.parquet"))


def typed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The typed reports: missing-value texts to null, lenient integer cast of twelve fields."""
    return features.typed_reports(spark, os.path.join(folder, "device_reports.parquet"))


def kept_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of devices that never reported zero viewers."""
    return features.kept_reports(typed_reports(spark, folder))


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_registry")


def hubs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_hubs")


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_lines")


# ---------------------------------------------------------------- cleaning


def sentinel_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Every report field with the exact texts -1 and NULL turned into nulls."""
    return sentinel_to_null(raw_reports(spark, folder))


def trim_and_blank(value: str) -> str | None:
    """Trim spaces and tabs; -1, NULL, n/a and the empty text become null."""
    v = value.strip(" \t")
    return None if v in ("-1", "NULL", "n/a", "") else v


def mapped_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every report field passed through :func:`trim_and_blank` as a caller's function."""
    return map_text_columns(raw_reports(spark, folder), trim_and_blank)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per report field after the missing-value rule, before any cast."""
    return quality.null_counts(sentinel_nulls(spark, folder), REPORT_FIELDS)


def null_profile_after_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per report field of the typed reports, and the row count."""
    return quality.null_counts(typed_reports(spark, folder), REPORT_FIELDS, "rows")


def sparse_columns_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """The typed reports without fields more than half null."""
    return drop_sparse_columns(typed_reports(spark, folder), 0.5, REPORT_FIELDS)


def cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Present texts of the integer fields that fail the lenient cast, counted."""
    return quality.cast_failures(raw_reports(spark, folder), INT_FIELDS)


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name and type of each column of the typed reports."""
    rows = quality.schema_rows(typed_reports(spark, folder))
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 typed reports in time order."""
    return quality.preview(typed_reports(spark, folder), 20)


def quarantined_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reports without a device key or a valid date, with the reason.

    Writes the clean table and the quarantine below the shared folder and
    returns the stored quarantine.
    """
    clean, bad = quality.split_quarantine(typed_reports(spark, folder))
    out = work_folder(spark, "quarantine")
    clean.write.mode("overwrite").parquet(os.path.join(out, "clean"))
    bad.write.parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


# ---------------------------------------------------------------- feed checks


def ragged_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_sources.ragged_lines(report_lines(spark, folder))


def dedupe_exact(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_exact(raw_reports(spark, folder))


def conflicting_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_keys(typed_reports(spark, folder))


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_summary(typed_reports(spark, folder))


def unknown_devices(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_devices(typed_reports(spark, folder), registry(spark, folder))


def registry_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.registry_mismatch(typed_reports(spark, folder), registry(spark, folder))


def retired_reporting(spark: SparkSession, folder: str) -> DataFrame:
    return quality.retired_reporting(typed_reports(spark, folder), registry(spark, folder))


def rate_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rate_anomalies(features.with_rates(kept_reports(spark, folder)), RATE_FIELDS)


def excluded_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.excluded_audit(typed_reports(spark, folder))


def date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_gaps(kept_reports(spark, folder))


# ---------------------------------------------------------------- delivered files


def tsv_text_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return line_sources.tsv_text(report_lines(spark, folder))


def csv_reader_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return line_sources.csv_text(report_lines(spark, folder))


def ingest_lines(lines: DataFrame, out: str) -> dict[str, int]:
    """Store typed report lines in ``out``/reports and malformed lines in
    ``out``/quarantine, which must be new; return the counts of each kind of line.

    Each table is cut from the lines directly; the text is split again for each,
    which costs less than storing all lines once more.
    """
    classified = line_sources.classify_lines(lines)
    line_sources.typed_report_lines(classified).write.parquet(os.path.join(out, "reports"))
    line_sources.malformed_lines(classified).write.parquet(os.path.join(out, "quarantine"))
    counts = {r["kind"]: r["n"] for r in classified.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {k: counts.get(k, 0) for k in ("report", "malformed", "header", "empty")}


def ingest_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed report lines of the delivered files, malformed lines set aside."""
    out = work_folder(spark, "ingest")
    counts = ingest_lines(report_lines(spark, folder), out)
    spark.createDataFrame(sorted(counts.items()), "kind string, lines bigint").write.parquet(
        os.path.join(out, "line_counts"))
    return spark.read.parquet(os.path.join(out, "reports"))


def partitioned_panel_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed reports partitioned by record_date, replacing only loaded dates.

    Dynamic partition overwrite replaces exactly the partitions present in the
    written data.  The result counts the stored rows per partition.
    """
    out = work_folder(spark, "panel")
    typed = typed_reports(spark, folder)
    write_by_date(typed, out)
    # Loading the last week again replaces exactly those dates and leaves the others alone.
    last = typed.agg(F.max("record_date")).first()[0]
    if last is not None:
        write_by_date(typed.where(F.col("record_date") > last - 7), out)
    return spark.read.parquet(out).groupBy("record_date").agg(F.count(F.lit(1)).alias("rows"))


def write_by_date(typed: DataFrame, path: str) -> None:
    """Write ``typed`` partitioned by record_date, overwriting only the dates it holds."""
    (
        typed.hint("rebalance", "record_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("record_date")
        .parquet(path)
    )


def apply_report_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the corrections into a stored typed report table and return the table.

    The typed feed is stored first, then the corrected rows are added to it.
    """
    corrections = typed_corrections(read_table(spark, folder, "report_corrections"))
    table = os.path.join(work_folder(spark, "typed_reports"), "table")
    seed_typed_table(typed_reports(spark, folder), table)
    merge_corrections(spark, table, corrections)
    return read_typed_table(spark, table)


def merged_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The typed feed with corrections merged in, as one lazy plan."""
    corrections = typed_corrections(read_table(spark, folder, "report_corrections"))
    return apply_corrections(typed_reports(spark, folder), corrections)


# ---------------------------------------------------------------- rollups


def daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.daily_quality(kept_reports(spark, folder))


def area_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.area_daily_quality(kept_reports(spark, folder))


def hub_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.hub_daily_quality(kept_reports(spark, folder))


def hub_quality(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.hub_quality(kept_reports(spark, folder), hubs(spark, folder))


def quality_by_date_unexcluded(spark: SparkSession, folder: str) -> DataFrame:
    """Per-date reports, viewers, good viewers and share over all typed reports
    (no exclusion): the batch counterpart of the streaming daily totals."""
    typed = typed_reports(spark, folder).where(F.col("record_date").isNotNull())
    return typed.groupBy("record_date").agg(*rollups.share_totals()).withColumn("good_share", rollups.good_share())


def lowest_quality_devices(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.lowest_mean_rate(features.quality_rates(kept_reports(spark, folder)))


def device_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    typed = typed_reports(spark, folder)
    return rollups.device_summary(typed)


def enrich_reports(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.enrich_with_registry(kept_reports(spark, folder), registry(spark, folder), hubs(spark, folder))


def approx_daily_devices(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.approx_distinct_devices(typed_reports(spark, folder))


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.approx_rate_quantiles(features.quality_rates(kept_reports(spark, folder)))


def quality_figure_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each date's playback figures at several ages, against those of everything that arrived."""
    corrections = typed_corrections(read_table(spark, folder, "report_corrections"))
    return revisions.figure_revisions(typed_reports(spark, folder), corrections)


# ---------------------------------------------------------------- panel and features


def zero_play_devices(spark: SparkSession, folder: str) -> DataFrame:
    return zero_play_keys(typed_reports(spark, folder))


def quality_rates(spark: SparkSession, folder: str) -> DataFrame:
    return features.quality_rates(kept_reports(spark, folder))


def device_history(spark: SparkSession, folder: str) -> DataFrame:
    return features.device_history(kept_reports(spark, folder))


def device_history_arrays(spark: SparkSession, folder: str) -> DataFrame:
    return history_arrays(device_history(spark, folder), "good_rate")


def min_history_devices(spark: SparkSession, folder: str, window: int = WINDOW) -> DataFrame:
    counts = kept_reports(spark, folder).groupBy("device_id").agg(F.count(F.lit(1)).alias("records"))
    return counts.where(F.col("records") > window).withColumn("windows", F.col("records") - window)


def target_windows(spark: SparkSession, folder: str) -> DataFrame:
    return features.target_windows(features.numbered_history(kept_reports(spark, folder)))


def covariate_lags(spark: SparkSession, folder: str) -> DataFrame:
    return features.covariate_lags(features.numbered_history(kept_reports(spark, folder)))


def joined_feature_blocks(spark: SparkSession, folder: str) -> DataFrame:
    history = features.numbered_history(kept_reports(spark, folder))
    return features.join_feature_blocks(features.target_windows(history), features.covariate_lags(history))


def rolling_good_rate(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_mean(device_history(spark, folder), "good_rate", WINDOW)


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return features.training_matrix_from_kept(kept_reports(spark, folder))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return features.holdout_split(training_matrix(spark, folder)).select(
        "device_id", "seq", "record_date", "bucket", "side"
    )


def seeded_random_split(spark: SparkSession, folder: str) -> DataFrame:
    return features.seeded_random_split(training_matrix(spark, folder)).select("device_id", "seq", "side")


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_vectors(features.holdout_split(training_matrix(spark, folder)))


def build_training_matrix(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the training matrix as a table and read it back.

    The table is ``out`` (by default a fresh folder under the shared checkpoint
    folder); what an earlier run stored there is replaced.
    """
    out = out or work_folder(spark, "training_matrix")
    refresh.store_matrix(training_matrix(spark, folder), out)
    return refresh.read_matrix(spark, out)


# ---------------------------------------------------------------- model


def split_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The split training matrix, materialised once for repeated fits."""
    return stored(features.holdout_split(training_matrix(spark, folder)), "split-matrix")


def split_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The split examples with their features as vectors, stored once for fits and scores."""
    return stored(model.vectors_only(features.holdout_split(training_matrix(spark, folder))), "split-vectors")


def matrix_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All examples with their features as vectors, stored once for fits and scores."""
    return stored(model.vectors_only(training_matrix(spark, folder)), "matrix-vectors")


def regression_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Test-side errors of the last known rate as the forecast."""
    split = features.holdout_split(training_matrix(spark, folder))
    return model.errors(split.where(F.col("side") == "test"), "good_rate_7", "label")


def naive_baseline_errors(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.naive_baselines(split_matrix(spark, folder))


def feature_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.summary_stats(training_matrix(spark, folder))


def feature_label_correlation(spark: SparkSession, folder: str) -> DataFrame:
    split = features.holdout_split(training_matrix(spark, folder))
    return evaluation.label_correlation(split.where(F.col("side") == "train"))


def label_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.label_histogram(training_matrix(spark, folder))


def train_and_save(split: DataFrame, out: str):
    """Fit the one-tree model on the train side and save it to ``out``."""
    train = split.where(F.col("side") == "train")
    fitted = model.fit_model(train)
    model.save_model(fitted, out)
    return fitted, train


def train_quality_model(spark: SparkSession, folder: str) -> DataFrame:
    split = split_vectors(spark, folder)
    fitted, train = train_and_save(split, work_folder(spark, "model"))
    return model.fit_summary(fitted, train)


def gbt_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    split = split_vectors(spark, folder)
    fitted, _ = train_and_save(split, work_folder(spark, "model"))
    return model.score(fitted, split.where(F.col("side") == "test"))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the fitted model and of its reloaded copy, side by side."""
    split = split_vectors(spark, folder)
    path = work_folder(spark, "model")
    fitted, _ = train_and_save(split, path)
    loaded = model.load_model(path)
    test = split.where(F.col("side") == "test")
    before = model.score(fitted, test, ("device_id", "seq")).withColumnRenamed("prediction", "prediction_saved")
    after = model.score(loaded, test, ("device_id", "seq")).select(
        "device_id", "seq", F.col("prediction").alias("prediction_loaded")
    )
    return before.join(after, ["device_id", "seq"]).select(
        "device_id", "seq", "prediction_saved", "prediction_loaded",
        (F.col("prediction_saved") == F.col("prediction_loaded")).alias("same"),
    )


def model_leaf_report(spark: SparkSession, folder: str) -> DataFrame:
    split = split_vectors(spark, folder)
    fitted, train = train_and_save(split, work_folder(spark, "model"))
    return model.leaf_report(fitted, train)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    split = split_vectors(spark, folder)
    fitted, _ = train_and_save(split, work_folder(spark, "model"))
    return evaluation.importance_frame(spark, model.feature_importance(fitted))


def worst_forecast_devices(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.worst_devices(gbt_holdout_predictions(spark, folder))


def tree_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.tree_count_sweep(split_vectors(spark, folder))


def cross_validated_errors(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.cross_validated(split_vectors(spark, folder))


def rolling_origin_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.rolling_origin(matrix_vectors(spark, folder))


FORECAST_COLUMNS = "train_examples bigint, test_examples bigint, mae double, mse double"


def forecast_quality(spark: SparkSession, folder: str, seed: int = features.HOLDOUT_SEED,
                     out: str | None = None) -> DataFrame:
    """End to end: feed -> matrix -> split -> one-tree model (saved) -> holdout errors.

    The null profile of the raw fields is computed and shown on the way, as a
    first look at the input; the model is saved below ``out`` (by default a
    fresh folder under the shared checkpoint folder).
    """
    null_profile(spark, folder).show(truncate=False)
    found = train_and_judge(typed_reports(spark, folder), seed, out or work_folder(spark, "forecast"))
    return spark.createDataFrame([found], FORECAST_COLUMNS)


def train_and_judge(typed: DataFrame, seed: int, out: str) -> tuple:
    """Train a model on ``typed`` reports, save it as ``out``/model and return the values of FORECAST_COLUMNS.

    Without training examples there is no model, and without examples on either side there are no errors.
    """
    matrix = features.training_matrix_from_kept(features.kept_reports(typed))
    split = stored(model.vectors_only(features.holdout_split(matrix, seed)), "split-vectors")
    sides = {r["side"]: r["count"] for r in split.groupBy("side").count().collect()}
    if not sides.get("train"):
        return 0, sides.get("test", 0), None, None
    fitted, _ = train_and_save(split, os.path.join(out, "model"))
    err = model.errors(model.score(fitted, split.where(F.col("side") == "test"), ())).first()
    return sides["train"], err["examples"], err["mae"], err["mse"]


def forecast_from_files(spark: SparkSession, folder: str, seed: int = features.HOLDOUT_SEED,
                        out: str | None = None) -> DataFrame:
    """End to end from a folder of tab-separated report files: typed reports, saved model, holdout errors.

    ``out`` (by default a fresh folder under the shared checkpoint folder) gets
    the tables ``reports`` and ``quarantine`` and the ``model``.  The null
    profile of the raw fields is shown on the way.
    """
    out = out or work_folder(spark, "forecast")
    lines = line_sources.read_lines(spark, folder)
    counts = ingest_lines(lines, out)
    raw = line_sources.classify_lines(lines).where(F.col("kind") == "report").select(*REPORT_FIELDS)
    quality.null_counts(sentinel_to_null(raw), REPORT_FIELDS).show(truncate=False)
    found = train_and_judge(spark.read.parquet(os.path.join(out, "reports")), seed, out)
    return spark.createDataFrame(
        [(lines.select("batch_file").distinct().count(), counts["report"], counts["malformed"], *found)],
        f"files bigint, reports bigint, quarantined bigint, {FORECAST_COLUMNS}")


def forecast_next_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Next good_rate of every device from its latest seven records, with the saved model.

    The forecasts are written to a table next to the model and read back.
    """
    split = split_vectors(spark, folder)
    base = work_folder(spark, "next_rate")
    train_and_save(split, os.path.join(base, "model"))
    loaded = model.load_model(os.path.join(base, "model"))
    rows = features.latest_feature_rows(kept_reports(spark, folder))
    scored = model.predicted(loaded, rows).select("device_id", "last_record_date", "records", "prediction")
    scored.write.mode("overwrite").parquet(os.path.join(base, "forecasts"))
    return spark.read.parquet(os.path.join(base, "forecasts"))



def multi_step_forecast(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Forecasts 1..horizon records ahead per device, each step fed back as an input."""
    split = split_vectors(spark, folder)
    base = work_folder(spark, "multi_step")
    fitted, _ = train_and_save(split, os.path.join(base, "model"))
    latest = features.latest_feature_rows(kept_reports(spark, folder))
    return multistep.forecast_ahead(fitted, latest, horizon)


LATE_CUTOFF = "2024-05-01 00:00:00"


def refresh_features_for_late_reports(spark: SparkSession, folder: str, since: str = LATE_CUTOFF) -> DataFrame:
    """Store the matrix as it stood before ``since``, then refresh only the devices
    whose rows or corrections arrived later; returns the refreshed stored matrix."""
    feed = typed_reports(spark, folder)
    corrections = typed_corrections(read_table(spark, folder, "report_corrections"))
    cut = F.lit(since).cast("timestamp_ntz")
    before = apply_corrections(feed.where(F.col("received_at") < cut), corrections.where(F.col("received_at") < cut))
    path = os.path.join(work_folder(spark, "matrix"), "matrix")
    refresh.store_matrix(refresh.matrix_of(before), path)
    affected = cut_lineage(refresh.affected_devices(feed, corrections, cut))
    refresh.refresh_matrix(spark, path, feed, corrections, affected)
    return refresh.read_matrix(spark, path)


def full_rebuild_with_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The training matrix of the feed with every correction merged in."""
    return refresh.matrix_of(merged_reports(spark, folder))


def clean_daily_panel(spark: SparkSession, folder: str) -> DataFrame:
    """One record per device and date from feed and corrections; rows without a device or real date are set aside."""
    reports = daily_panel.keyed_reports(raw_reports(spark, folder))
    corrections = daily_panel.keyed_reports(read_table(spark, folder, "report_corrections"))
    out = work_folder(spark, "daily_panel")
    good = daily_panel.usable()
    reports.unionByName(corrections, allowMissingColumns=True).where(~good).write.parquet(os.path.join(out, "quarantine"))
    daily_panel.daily_panel(reports.where(good), corrections.where(good)).write.parquet(os.path.join(out, "panel"))
    return spark.read.parquet(os.path.join(out, "panel"))


# ---------------------------------------------------------------- watching the forecast


def replay_forecasts_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of past days from the reports known then, with what each device's next record showed."""
    return replay.replayed_forecasts(typed_reports(spark, folder))


FORECASTS = "device_id string, seq int, record_date int, actual double, forecast double, shortfall double"


def forecasts_from(spark: SparkSession, folder: str, cutoff: int) -> DataFrame:
    """The examples from a date on with forecasts by a model of the time before; none without earlier examples."""
    found = alerts.later_forecasts(matrix_vectors(spark, folder), cutoff)
    return spark.createDataFrame([], FORECASTS) if found is None else found


def playback_drop_alerts(spark: SparkSession, folder: str, cutoff: int = 20240501, since: int = 20240601) -> DataFrame:
    """Records from ``since`` on whose playback fell further below the forecast than is usual for their device.

    The model knows the time before ``cutoff``; a device's usual errors are those in between.
    """
    out = work_folder(spark, "drop_alerts")
    alerts.playback_drops(forecasts_from(spark, folder, cutoff), since).write.parquet(out)
    return spark.read.parquet(out)


def hub_forecast_shortfall(spark: SparkSession, folder: str, cutoff: int = 20240527) -> DataFrame:
    """How far playback fell short of the forecast, per upstream hub and date."""
    return alerts.hub_shortfalls(forecasts_from(spark, folder, cutoff), registry(spark, folder))


def weekly_model_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly reviews of a freshly trained model against the one in use; the better one stays."""
    return upkeep.weekly_reviews(matrix_vectors(spark, folder), work_folder(spark, "model_in_use"))


def regional_models(spark: SparkSession, folder: str) -> DataFrame:
    """One model per area against the model for the whole network."""
    return upkeep.area_errors(split_vectors(spark, folder), registry(spark, folder), work_folder(spark, "area_models"))


def input_drift(spark: SparkSession, folder: str, since: int = 202405) -> DataFrame:
    """How far each input series of the model has shifted, by month, since the time before ``since``."""
    return drift.input_drift(features.with_rates(kept_reports(spark, folder)), [*COUNT_FIELDS, *RATE_FIELDS], since)
