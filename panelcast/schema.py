"""Column names, types and constants of the device report panel."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 report fields, in delivery order.
REPORT_FIELDS = [
    "device_id",
    "access_ip",
    "device_name",
    "area_code",
    "parent_id",
    "parent_name",
    "unit_type",
    "record_date",
    "period_type",
    "play_users",
    "good_count",
    "lag_ts_count",
    "loss_count",
    "lag_count",
    "switch_count",
    "good_switch_count",
    "live_switch_count",
    "good_live_switch_count",
    "ts_count",
]

# Columns the feed carries after the report fields.
LOAD_FIELDS = ["received_at", "batch_file"]

# The nine viewer and fault counts, in feature order.
COUNT_FIELDS = [
    "good_count",
    "play_users",
    "lag_ts_count",
    "loss_count",
    "lag_count",
    "switch_count",
    "good_switch_count",
    "live_switch_count",
    "good_live_switch_count",
]

# The same counts in delivery order; they break ties between records of one date.
TIEBREAK_FIELDS = [
    "play_users",
    "good_count",
    "lag_ts_count",
    "loss_count",
    "lag_count",
    "switch_count",
    "good_switch_count",
    "live_switch_count",
    "good_live_switch_count",
]

# Fields typed as 32-bit integers by the lenient cast.
INT_FIELDS = ["area_code", "parent_id", "record_date"] + TIEBREAK_FIELDS

# Texts that mean "missing" in any field (exact, case-sensitive match).
MISSING_TEXTS = ["-1", "NULL"]

# Rates derived per record: name -> (numerator, denominator, offset added after dividing).
RATE_SPECS = {
    "good_rate": ("good_count", "play_users", None),
    "lag_ts_rate": ("lag_ts_count", "play_users", None),
    "loss_rate": ("loss_count", "play_users", None),
    "lag_rate": ("lag_count", "play_users", None),
    "good_switch_rate": ("good_switch_count", "switch_count", 0.0001),
    "good_live_switch_rate": ("good_live_switch_count", "live_switch_count", 0.0001),
}
RATE_FIELDS = list(RATE_SPECS)

# The forecast target and the fourteen covariate series, in feature order.
TARGET = "good_rate"
COVARIATE_SERIES = COUNT_FIELDS + [r for r in RATE_FIELDS if r != TARGET]

# Records of history per example.
WINDOW = 7


def raw_schema() -> T.StructType:
    """The feed as delivered: 19 text fields, then the load columns."""
    return T.StructType(
        [T.StructField(f, T.StringType()) for f in REPORT_FIELDS]
        + [
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("batch_file", T.StringType()),
        ]
    )


def text_schema() -> T.StructType:
    """The 19 report fields as text, the declared schema for delimited files."""
    return T.StructType([T.StructField(f, T.StringType()) for f in REPORT_FIELDS])


def feature_names(window: int = WINDOW) -> list[str]:
    """Names of the features in model order: target lags, then each covariate's lags."""
    names = [f"{TARGET}_{j}" for j in range(1, window + 1)]
    for s in COVARIATE_SERIES:
        names += [f"{s}_{j}" for j in range(1, window + 1)]
    return names
