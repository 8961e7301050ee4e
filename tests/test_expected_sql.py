"""Each report job equals its plain-SQL statement, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from panelcast import jobs
from panelcast.plans import expected_sql as X
from tests.compare import assert_same

CASES = {
    "typed_reports": (jobs.typed_reports, X.TYPED_REPORTS_SQL),
    "sentinel_nulls": (jobs.sentinel_nulls, X.SENTINEL_TO_NULL_SQL),
    "null_profile": (jobs.null_profile, X.NULL_PROFILE_SQL),
    "null_profile_after_cast": (jobs.null_profile_after_cast, X.NULL_PROFILE_AFTER_CAST_SQL),
    "cast_failures": (jobs.cast_failures, X.CAST_FAILURE_REPORT_SQL),
    "zero_play_devices": (jobs.zero_play_devices, X.ZERO_PLAY_DEVICES_SQL),
    "kept_reports": (jobs.kept_reports, X.KEPT_REPORTS_SQL),
    "quality_rates": (jobs.quality_rates, X.QUALITY_RATES_SQL),
    "device_history": (jobs.device_history, X.DEVICE_HISTORY_SQL),
    "device_history_arrays": (jobs.device_history_arrays, X.DEVICE_HISTORY_ARRAYS_SQL),
    "min_history_devices": (jobs.min_history_devices, X.MIN_HISTORY_DEVICES_SQL),
    "target_windows": (jobs.target_windows, X.TARGET_WINDOWS_SQL),
    "covariate_lags": (jobs.covariate_lags, X.COVARIATE_LAGS_SQL),
    "joined_feature_blocks": (jobs.joined_feature_blocks, X.JOIN_FEATURE_BLOCKS_SQL),
    "training_matrix": (jobs.training_matrix, X.TRAINING_MATRIX_SQL),
    "holdout_split": (jobs.holdout_split, X.HOLDOUT_SPLIT_SQL),
    "regression_errors": (jobs.regression_errors, X.REGRESSION_ERRORS_SQL),
    "label_histogram": (jobs.label_histogram, X.LABEL_HISTOGRAM_SQL),
    "rolling_good_rate": (jobs.rolling_good_rate, X.ROLLING_GOOD_RATE_SQL),
    "daily_quality": (jobs.daily_quality, X.DAILY_NETWORK_QUALITY_SQL),
    "area_daily_quality": (jobs.area_daily_quality, X.AREA_DAILY_QUALITY_SQL),
    "hub_quality": (jobs.hub_quality, X.HUB_QUALITY_ROLLUP_SQL),
    "lowest_quality_devices": (jobs.lowest_quality_devices, X.LOWEST_QUALITY_DEVICES_SQL),
    "device_quality_summary": (jobs.device_quality_summary, X.DEVICE_QUALITY_SUMMARY_SQL),
    "conflicting_keys": (jobs.conflicting_keys, X.CONFLICTING_REPORT_KEYS_SQL),
    "dedupe_exact": (jobs.dedupe_exact, X.DEDUPE_EXACT_REPORTS_SQL),
    "unknown_devices": (jobs.unknown_devices, X.UNKNOWN_DEVICES_SQL),
    "registry_mismatch": (jobs.registry_mismatch, X.REGISTRY_MISMATCH_SQL),
    "retired_reporting": (jobs.retired_reporting, X.RETIRED_DEVICES_REPORTING_SQL),
    "excluded_audit": (jobs.excluded_audit, X.EXCLUDED_DEVICE_AUDIT_SQL),
    "date_gaps": (jobs.date_gaps, X.DATE_GAP_REPORT_SQL),
    "late_reports": (jobs.late_reports, X.LATE_REPORT_SUMMARY_SQL),
    "rate_anomalies": (jobs.rate_anomalies, X.RATE_ANOMALIES_SQL),
    "quarantined_reports": (jobs.quarantined_reports, X.QUARANTINE_BAD_REPORTS_SQL),
    "partitioned_panel_write": (jobs.partitioned_panel_write, X.PARTITIONED_PANEL_WRITE_SQL),
    "apply_report_corrections": (jobs.apply_report_corrections, X.APPLY_REPORT_CORRECTIONS_SQL),
    "tsv_text_ingest": (jobs.tsv_text_ingest, X.TSV_TEXT_INGEST_SQL),
    "clean_daily_panel": (jobs.clean_daily_panel, X.CLEAN_DAILY_PANEL_SQL),
    "ragged_lines": (jobs.ragged_lines, X.RAGGED_LINE_REPORT_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, tables, name):
    job, sql = CASES[name]
    folder = os.path.join(data_root, tables)
    assert_same(job(spark, folder), folder, sql)
