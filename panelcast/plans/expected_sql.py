"""Plain-SQL statements of what the report jobs return.

Each constant is a complete DuckDB query over the tables registered as views
under their own names (``device_reports``, ``report_lines``,
``report_corrections``, ``device_registry``, ``access_hubs``).  They are
written independently of the DataFrame code (windows as ``LAG``/``row_number``,
exclusion as ``NOT IN``) so that tests can compare the two.
"""

from __future__ import annotations

from panelcast.functions.sqltext import (
    lenient_int,
    missing_to_null,
    rate_exprs,
    real_date,
    record_order,
    typed_select,
)
from panelcast.schema import COUNT_FIELDS, INT_FIELDS, RATE_FIELDS, REPORT_FIELDS, TIEBREAK_FIELDS, WINDOW

_COVARIATES = COUNT_FIELDS + [r for r in RATE_FIELDS if r != "good_rate"]

TYPED_REPORTS_SQL = typed_select("device_reports")

SENTINEL_TO_NULL_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {f} IN ('-1', 'NULL') THEN NULL ELSE {f} END AS {f}" for f in REPORT_FIELDS
) + ", received_at, batch_file FROM device_reports"

NULL_PROFILE_SQL = (
    f"WITH s AS ({SENTINEL_TO_NULL_SQL}) SELECT "
    + ", ".join(f"CAST(count(*) - count({f}) AS BIGINT) AS {f}" for f in REPORT_FIELDS)
    + " FROM s"
)

NULL_PROFILE_AFTER_CAST_SQL = (
    f"WITH t AS ({TYPED_REPORTS_SQL}) SELECT "
    + ", ".join(f"CAST(count(*) - count({f}) AS BIGINT) AS {f}" for f in REPORT_FIELDS)
    + ", CAST(count(*) AS BIGINT) AS rows FROM t"
)

ZERO_PLAY_DEVICES_SQL = (
    f"WITH t AS ({TYPED_REPORTS_SQL}) "
    "SELECT DISTINCT device_id FROM t WHERE play_users = 0 AND device_id IS NOT NULL"
)

KEPT_REPORTS_SQL = (
    f"WITH t AS ({TYPED_REPORTS_SQL}) SELECT * FROM t WHERE device_id IS NOT NULL AND device_id NOT IN "
    "(SELECT device_id FROM t WHERE play_users = 0 AND device_id IS NOT NULL)"
)

QUALITY_RATES_SQL = (
    f"WITH k AS ({KEPT_REPORTS_SQL}) SELECT device_id, record_date, received_at, "
    + ", ".join(rate_exprs())
    + " FROM k"
)

_HISTORY_SQL = (
    f"WITH k AS ({KEPT_REPORTS_SQL}) SELECT device_id, record_date, "
    + ", ".join(TIEBREAK_FIELDS) + ", " + ", ".join(rate_exprs())
    + f", CAST(row_number() OVER (PARTITION BY device_id ORDER BY {record_order()}) AS INTEGER) AS seq FROM k"
)

DEVICE_HISTORY_SQL = f"WITH h AS ({_HISTORY_SQL}) SELECT device_id, seq, record_date, good_rate FROM h"

MIN_HISTORY_DEVICES_SQL = (
    f"WITH k AS ({KEPT_REPORTS_SQL}) SELECT device_id, CAST(count(*) AS BIGINT) AS records, "
    f"CAST(count(*) - {WINDOW} AS BIGINT) AS windows FROM k GROUP BY device_id HAVING count(*) > {WINDOW}"
)

TARGET_WINDOWS_SQL = (
    f"WITH h AS ({_HISTORY_SQL}), w AS (SELECT device_id, seq, record_date, "
    + ", ".join(
        f"LAG(good_rate, {WINDOW + 1 - j}) OVER (PARTITION BY device_id ORDER BY seq) AS good_rate_{j}"
        for j in range(1, WINDOW + 1)
    )
    + f", good_rate AS label FROM h) SELECT * FROM w WHERE seq > {WINDOW}"
)


def _lag_list(series: str) -> str:
    items = ", ".join(
        f"LAG({series}, {WINDOW + 1 - j}) OVER (PARTITION BY device_id ORDER BY seq)" for j in range(1, WINDOW + 1)
    )
    return f"list_value({items}) AS {series}_lags"


_EXAMPLES_SQL = (
    f"WITH h AS ({_HISTORY_SQL}), w AS (SELECT device_id, seq, record_date, "
    + ", ".join(
        f"LAG(good_rate, {WINDOW + 1 - j}) OVER (PARTITION BY device_id ORDER BY seq) AS good_rate_{j}"
        for j in range(1, WINDOW + 1)
    )
    + ", "
    + ", ".join(_lag_list(s) for s in _COVARIATES)
    + f", good_rate AS label FROM h) SELECT * FROM w WHERE seq > {WINDOW}"
)

COVARIATE_LAGS_SQL = (
    f"WITH e AS ({_EXAMPLES_SQL}) SELECT device_id, seq, record_date, "
    + ", ".join(f"{s}_lags" for s in _COVARIATES)
    + " FROM e"
)

JOIN_FEATURE_BLOCKS_SQL = _EXAMPLES_SQL

TRAINING_MATRIX_SQL = (
    f"WITH e AS ({_EXAMPLES_SQL}) SELECT * FROM e WHERE "
    + " AND ".join(f"good_rate_{j} IS NOT NULL AND NOT isnan(good_rate_{j})" for j in range(1, WINDOW + 1))
    + " AND "
    + " AND ".join(f"list_count({s}_lags) = {WINDOW}" for s in _COVARIATES)
    + " AND label IS NOT NULL AND NOT isnan(label)"
)

_BUCKET = (
    "CAST(TRY_CAST('0x' || substr(md5('42|' || device_id || '|' || coalesce(CAST(record_date AS VARCHAR), '')), 1, 8)"
    " AS BIGINT) % 100 AS INTEGER)"
)

HOLDOUT_SPLIT_SQL = (
    f"WITH m AS ({TRAINING_MATRIX_SQL}), b AS (SELECT device_id, seq, record_date, {_BUCKET} AS bucket FROM m) "
    "SELECT device_id, seq, record_date, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS side FROM b"
)

REGRESSION_ERRORS_SQL = (
    f"WITH m AS ({TRAINING_MATRIX_SQL}), t AS (SELECT *, {_BUCKET} AS bucket FROM m) "
    f"SELECT CAST(count(*) AS BIGINT) AS examples, avg(abs(good_rate_{WINDOW} - label)) AS mae, "
    f"avg((good_rate_{WINDOW} - label) * (good_rate_{WINDOW} - label)) AS mse FROM t WHERE bucket >= 80"
)

LABEL_HISTOGRAM_SQL = (
    f"WITH m AS ({TRAINING_MATRIX_SQL}) SELECT CAST(CASE WHEN label < 0 THEN -1 WHEN label > 1 THEN 20 "
    "WHEN label = 1 THEN 19 ELSE floor(label * 20) END AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS examples "
    "FROM m GROUP BY 1"
)

DEVICE_HISTORY_ARRAYS_SQL = (
    f"WITH h AS ({DEVICE_HISTORY_SQL}) SELECT device_id, CAST(count(*) AS INTEGER) AS records, "
    "list(good_rate ORDER BY seq) AS history FROM h GROUP BY device_id"
)

ROLLING_GOOD_RATE_SQL = (
    f"WITH h AS ({DEVICE_HISTORY_SQL}) SELECT device_id, seq, record_date, good_rate, "
    f"avg(good_rate) OVER (PARTITION BY device_id ORDER BY seq ROWS BETWEEN {WINDOW - 1} PRECEDING AND CURRENT ROW)"
    f" AS rolling_mean, CAST(least(seq, {WINDOW}) AS INTEGER) AS window_records FROM h"
)

_SHARE = (
    "CAST(count(*) AS BIGINT) AS reports, "
    "CAST(coalesce(sum(CASE WHEN play_users IS NOT NULL AND good_count IS NOT NULL THEN play_users END), 0)"
    " AS BIGINT) AS viewers, "
    "CAST(coalesce(sum(CASE WHEN play_users IS NOT NULL AND good_count IS NOT NULL THEN good_count END), 0)"
    " AS BIGINT) AS good_viewers"
)


def _with_share(inner: str, keys: str) -> str:
    return (
        f"WITH g AS ({inner}) SELECT {keys}, devices, reports, viewers, good_viewers, "
        "CASE WHEN viewers <> 0 THEN CAST(good_viewers AS DOUBLE) / viewers END AS good_share FROM g"
    )


DAILY_NETWORK_QUALITY_SQL = _with_share(
    f"WITH k AS ({KEPT_REPORTS_SQL}) SELECT record_date, CAST(count(DISTINCT device_id) AS BIGINT) AS devices, "
    f"{_SHARE} FROM k WHERE record_date IS NOT NULL GROUP BY record_date",
    "record_date",
)

AREA_DAILY_QUALITY_SQL = _with_share(
    f"WITH k AS ({KEPT_REPORTS_SQL}) SELECT area_code, record_date, "
    f"CAST(count(DISTINCT device_id) AS BIGINT) AS devices, {_SHARE} FROM k WHERE record_date IS NOT NULL "
    "GROUP BY area_code, record_date",
    "area_code, record_date",
)

HUB_QUALITY_ROLLUP_SQL = (
    f"WITH k AS ({KEPT_REPORTS_SQL}), g AS (SELECT parent_id, CAST(count(DISTINCT device_id) AS BIGINT) AS devices,"
    f" {_SHARE} FROM k GROUP BY parent_id) "
    "SELECT g.parent_id, h.parent_name AS hub_name, h.uplink_gbps, devices, reports, viewers, good_viewers, "
    "CASE WHEN viewers <> 0 THEN CAST(good_viewers AS DOUBLE) / viewers END AS good_share "
    "FROM g LEFT JOIN access_hubs h ON h.parent_id = g.parent_id"
)

LOWEST_QUALITY_DEVICES_SQL = (
    f"WITH r AS ({QUALITY_RATES_SQL}), d AS (SELECT device_id, CAST(count(*) AS BIGINT) AS records, "
    f"avg(good_rate) AS mean_good_rate FROM r WHERE good_rate IS NOT NULL GROUP BY device_id "
    f"HAVING count(*) >= {WINDOW + 1}) "
    "SELECT CAST(row_number() OVER (ORDER BY mean_good_rate, device_id) AS INTEGER) AS rank, device_id, records, "
    "mean_good_rate FROM d QUALIFY rank <= 20"
)

DEVICE_QUALITY_SUMMARY_SQL = (
    f"WITH t AS ({TYPED_REPORTS_SQL}), r AS (SELECT *, CASE WHEN good_count IS NOT NULL AND play_users IS NOT NULL"
    " AND play_users <> 0 THEN CAST(good_count AS DOUBLE) / play_users END AS rate FROM t WHERE device_id IS NOT NULL)"
    ", g AS (SELECT device_id, CAST(count(*) AS BIGINT) AS records, min(record_date) AS first_date, "
    "max(record_date) AS last_date, bool_or(coalesce(play_users = 0, false)) AS excluded, avg(rate) AS mean_good_rate,"
    " min(rate) AS min_good_rate, max(rate) AS max_good_rate FROM r GROUP BY device_id) "
    f"SELECT *, CAST(CASE WHEN excluded THEN 0 ELSE greatest(records - {WINDOW}, 0) END AS BIGINT) AS examples FROM g"
)

CONFLICTING_REPORT_KEYS_SQL = (
    f"WITH t AS ({TYPED_REPORTS_SQL}) SELECT device_id, record_date, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(DISTINCT (" + ", ".join(TIEBREAK_FIELDS) + ")) AS BIGINT) AS versions FROM t "
    "WHERE device_id IS NOT NULL AND record_date IS NOT NULL AND period_type = 'day' "
    "GROUP BY device_id, record_date HAVING count(DISTINCT (" + ", ".join(TIEBREAK_FIELDS) + ")) >= 2"
)

DEDUPE_EXACT_REPORTS_SQL = (
    "SELECT " + ", ".join(REPORT_FIELDS)
    + ", min(received_at) AS first_received_at, arg_min(batch_file, (received_at, batch_file)) AS batch_file, "
    "CAST(count(*) AS BIGINT) AS copies FROM device_reports GROUP BY ALL"
)

UNKNOWN_DEVICES_SQL = (
    f"WITH t AS ({TYPED_REPORTS_SQL}) SELECT device_id, CAST(count(*) AS BIGINT) AS reports, "
    "min(record_date) AS first_date, max(record_date) AS last_date FROM t WHERE device_id IS NOT NULL "
    "AND device_id NOT IN (SELECT device_id FROM device_registry) GROUP BY device_id"
)

REGISTRY_MISMATCH_SQL = (
    f"WITH t AS ({TYPED_REPORTS_SQL}) SELECT t.device_id, r.access_ip AS registry_ip, t.access_ip AS reported_ip, "
    "CAST(count(*) AS BIGINT) AS reports, max(t.received_at) AS last_received_at FROM t "
    "JOIN device_registry r ON r.device_id = t.device_id WHERE t.access_ip IS NOT NULL "
    "AND t.access_ip IS DISTINCT FROM r.access_ip GROUP BY t.device_id, r.access_ip, t.access_ip"
)

RETIRED_DEVICES_REPORTING_SQL = (
    f"WITH t AS ({TYPED_REPORTS_SQL}) SELECT t.device_id, r.retired_on, CAST(count(*) AS BIGINT) AS reports_after, "
    "max(t.record_date) AS last_date FROM t JOIN device_registry r ON r.device_id = t.device_id "
    f"WHERE r.retired_on IS NOT NULL AND {real_date('t.record_date')} > r.retired_on GROUP BY t.device_id, r.retired_on"
)

EXCLUDED_DEVICE_AUDIT_SQL = (
    f"WITH t AS ({TYPED_REPORTS_SQL}), z AS (SELECT device_id, min(record_date) AS first_zero_date FROM t "
    "WHERE play_users = 0 AND device_id IS NOT NULL GROUP BY device_id) "
    "SELECT t.device_id, CAST(count(*) AS BIGINT) AS rows_removed, "
    "CAST(count(*) FILTER (WHERE t.play_users = 0) AS BIGINT) AS zero_rows, any_value(z.first_zero_date) AS "
    "first_zero_date, CAST(count(*) FILTER (WHERE t.record_date < z.first_zero_date) AS BIGINT) AS rows_before_zero "
    "FROM t JOIN z ON z.device_id = t.device_id GROUP BY t.device_id"
)

DATE_GAP_REPORT_SQL = (
    f"WITH k AS ({KEPT_REPORTS_SQL}), d AS (SELECT DISTINCT device_id, record_date, {real_date('record_date')} AS day"
    " FROM k), v AS (SELECT * FROM d WHERE day IS NOT NULL), n AS (SELECT device_id, record_date AS gap_after, "
    "LEAD(record_date) OVER (PARTITION BY device_id ORDER BY day) AS gap_before, "
    "CAST(LEAD(day) OVER (PARTITION BY device_id ORDER BY day) - day - 1 AS INTEGER) AS missing_days FROM v) "
    "SELECT * FROM n WHERE missing_days > 0"
)

LATE_REPORT_SUMMARY_SQL = (
    f"WITH t AS ({TYPED_REPORTS_SQL}), d AS (SELECT record_date, "
    f"epoch_us(received_at) - epoch_us(CAST({real_date('record_date')} + 1 AS TIMESTAMP)) AS us FROM t "
    f"WHERE {real_date('record_date')} IS NOT NULL) "
    "SELECT record_date, CAST(count(*) AS BIGINT) AS reports, "
    "CAST(count(*) FILTER (WHERE us >= 86400000000) AS BIGINT) AS late_reports, "
    "max(us) / 3600000000.0 AS max_delay_hours FROM d GROUP BY record_date"
)

RATE_ANOMALIES_SQL = (
    f"WITH k AS ({KEPT_REPORTS_SQL}), r AS (SELECT *, " + ", ".join(rate_exprs()) + " FROM k) "
    "SELECT device_id, record_date, received_at, 'good_over_viewers' AS anomaly FROM r WHERE good_count > play_users "
    "UNION ALL SELECT device_id, record_date, received_at, 'fault_over_viewers' FROM r WHERE "
    "coalesce(lag_ts_count > play_users, false) OR coalesce(loss_count > play_users, false) "
    "OR coalesce(lag_count > play_users, false) "
    "UNION ALL SELECT device_id, record_date, received_at, 'zero_switches' FROM r WHERE "
    "coalesce(switch_count = 0, false) OR coalesce(live_switch_count = 0, false) "
    "UNION ALL SELECT device_id, record_date, received_at, 'null_rate' FROM r WHERE "
    + " OR ".join(f"{x} IS NULL" for x in RATE_FIELDS)
)

QUARANTINE_BAD_REPORTS_SQL = (
    f"WITH t AS ({TYPED_REPORTS_SQL}) SELECT *, CASE WHEN device_id IS NULL OR device_id = '' THEN 'no_device' "
    f"ELSE 'bad_date' END AS reason FROM t WHERE device_id IS NULL OR device_id = '' "
    f"OR {real_date('record_date')} IS NULL"
)

PARTITIONED_PANEL_WRITE_SQL = (
    f"WITH t AS ({TYPED_REPORTS_SQL}) SELECT record_date, CAST(count(*) AS BIGINT) AS rows FROM t GROUP BY record_date"
)

CAST_FAILURE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS column_name, raw_text, CAST(count(*) AS BIGINT) AS failures FROM "
    f"(SELECT {f} AS raw_text, {lenient_int(missing_to_null(f))} AS typed FROM device_reports) "
    f"WHERE raw_text NOT IN ('-1', 'NULL') AND typed IS NULL GROUP BY raw_text"
    for f in INT_FIELDS
)

APPLY_REPORT_CORRECTIONS_SQL = (
    f"WITH t AS ({TYPED_REPORTS_SQL}), c AS ({typed_select('report_corrections').replace(', batch_file FROM', ', correction_id FROM')}), "
    "w AS (SELECT * FROM c WHERE device_id IS NOT NULL AND record_date IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY device_id, record_date ORDER BY received_at DESC, correction_id DESC) = 1) "
    "SELECT t.*, CAST(NULL AS BIGINT) AS correction_id FROM t WHERE NOT EXISTS "
    "(SELECT 1 FROM w WHERE w.device_id = t.device_id AND w.record_date = t.record_date) "
    "UNION ALL SELECT " + ", ".join(REPORT_FIELDS) + ", received_at, CAST(NULL AS VARCHAR) AS batch_file, "
    "correction_id FROM w"
)

TSV_TEXT_INGEST_SQL = (
    "WITH l AS (SELECT batch_file, line_no, regexp_replace(line, '\\r$', '') AS text FROM report_lines), "
    "p AS (SELECT batch_file, line_no, string_split(text, chr(9)) AS parts FROM l) SELECT batch_file, line_no, "
    + ", ".join(f"parts[{i + 1}] AS {f}" for i, f in enumerate(REPORT_FIELDS))
    + ", CAST(len(parts) AS INTEGER) AS field_count FROM p"
)

RAGGED_LINE_REPORT_SQL = (
    "WITH l AS (SELECT batch_file, line_no, regexp_replace(line, '\\r$', '') AS text FROM report_lines) "
    "SELECT batch_file, line_no, CAST(len(string_split(text, chr(9))) AS INTEGER) AS field_count, text AS line "
    "FROM l WHERE text <> '' AND len(string_split(text, chr(9))) <> 19"
)

_PLAIN_KEY = ("translate(regexp_replace(device_id, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
              "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')")
_USABLE = (f"SELECT * REPLACE ({_PLAIN_KEY} AS device_id) FROM {{}} WHERE {_PLAIN_KEY} NOT IN ('', '-1', 'NULL') "
           f"AND {real_date('record_date')} IS NOT NULL")
_NEWEST = "QUALIFY row_number() OVER (PARTITION BY device_id, record_date ORDER BY received_at DESC NULLS LAST, {}) = 1"

CLEAN_DAILY_PANEL_SQL = (
    f"WITH d AS (SELECT {', '.join(REPORT_FIELDS)}, max(received_at) AS received_at, min(batch_file) AS batch_file "
    f"FROM device_reports GROUP BY {', '.join(REPORT_FIELDS)}), typed AS ({typed_select('d')}), r AS ({_USABLE.format('typed')}), "
    f"fixes AS ({typed_select('report_corrections').replace(', batch_file FROM', ', correction_id FROM')}), "
    f"c AS ({_USABLE.format('fixes')} {_NEWEST.format('correction_id DESC')}), "
    "s AS (SELECT device_id, record_date, bool_or(coalesce(period_type = '15min', FALSE)) AS part_day, "
    + ", ".join(f"sum({f}) AS {f}" for f in TIEBREAK_FIELDS) + " FROM r GROUP BY device_id, record_date), "
    f"l AS (SELECT * FROM r {_NEWEST.format(', '.join(f'{f} DESC NULLS LAST' for f in TIEBREAK_FIELDS))}), "
    "keys AS (SELECT device_id, record_date FROM s UNION SELECT device_id, record_date FROM c), "
    "p AS (SELECT device_id, record_date, CASE WHEN c.received_at IS NOT NULL THEN 'correction' WHEN part_day THEN 'sum' "
    "ELSE 'latest' END AS source, "
    + ", ".join(f"CAST(CASE WHEN c.received_at IS NOT NULL THEN c.{f} WHEN part_day THEN s.{f} ELSE l.{f} END AS BIGINT) AS {f}"
                for f in TIEBREAK_FIELDS)
    + " FROM keys LEFT JOIN c USING (device_id, record_date) LEFT JOIN s USING (device_id, record_date) "
    "LEFT JOIN l USING (device_id, record_date)) "
    "SELECT *, CAST(good_count AS DOUBLE) / NULLIF(play_users, 0) AS good_rate FROM p"
)
