"""SQL text of the report rules, for stating expected results in plain SQL.

The library computes with DataFrame expressions; these helpers spell the same
rules as portable SQL (DuckDB dialect) so that a job's result can be checked
against an independent statement of it.
"""

from __future__ import annotations

from panelcast.schema import INT_FIELDS, MISSING_TEXTS, RATE_SPECS, REPORT_FIELDS, TIEBREAK_FIELDS

_MISSING_LIST = ", ".join(f"'{m}'" for m in MISSING_TEXTS)


def missing_to_null(col: str) -> str:
    """The text, or NULL when it is exactly a missing-value text."""
    return f"CASE WHEN {col} IN ({_MISSING_LIST}) THEN NULL ELSE {col} END"


def lenient_int(expr: str) -> str:
    """The lenient integer cast of a text expression."""
    t = f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    whole = (
        f"regexp_extract({t}, '^[+-]?', 0) || "
        f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0')"
    )
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) "
        f"WHEN regexp_full_match({t}, '[+-]?[0-9]*\\.[0-9]*') THEN TRY_CAST({whole} AS INTEGER) END"
    )


def real_date(col: str) -> str:
    """The DATE of an integer yyyyMMdd, or NULL when it is not a real date in 2000..2099."""
    text = f"lpad(CAST({col} AS VARCHAR), 8, '0')"
    parsed = f"CAST(try_strptime({text}, '%Y%m%d') AS DATE)"
    return (
        f"CASE WHEN {col} BETWEEN 20000101 AND 20991231 AND strftime({parsed}, '%Y%m%d') = {text} "
        f"THEN {parsed} END"
    )


def typed_select(source: str) -> str:
    """SELECT of the typed reports from a table with the 19 text fields and load columns."""
    cols = []
    for f in REPORT_FIELDS:
        m = missing_to_null(f)
        cols.append(f"{lenient_int(m)} AS {f}" if f in INT_FIELDS else f"{m} AS {f}")
    return f"SELECT {', '.join(cols)}, received_at, batch_file FROM {source}"


def rate_exprs() -> list[str]:
    """The six quality rates as SQL select items."""
    out = []
    for name, (num, den, offset) in RATE_SPECS.items():
        q = f"CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0)"
        out.append(f"{q} + {offset} AS {name}" if offset is not None else f"{q} AS {name}")
    return out


def record_order() -> str:
    """ORDER BY items of the record order within a device."""
    return ", ".join(f"{c} ASC NULLS FIRST" for c in ["record_date", *TIEBREAK_FIELDS])
