"""Parsing of the text fields of a report.

All functions build JVM-side column expressions, so they stay inside
whole-stage code generation and are pushed through Catalyst like any
built-in expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.schema import MISSING_TEXTS, REPORT_FIELDS

# Characters stripped from both ends of a field before casting: U+0000 to U+0020.
_EDGE_CHARS = "".join(chr(i) for i in range(0x21))
# An optional sign and digits, perhaps with a fraction; and a fraction without digits before its dot.
_WHOLE_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
_FRACTION_TEXT = r"^[+-]?\.[0-9]*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: str | Column, missing: Sequence[str] = MISSING_TEXTS) -> Column:
    """True when the whole text is one of the missing-value texts (exact match)."""
    return _col(c).isin(list(missing))


def missing_to_null(c: str | Column, missing: Sequence[str] = MISSING_TEXTS) -> Column:
    """The text, or null when it is exactly one of the missing-value texts."""
    col = _col(c)
    return F.when(~col.isin(list(missing)), col)


def strip_control(c: str | Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (a set trim, no regex)."""
    return F.btrim(_col(c), F.lit(_EDGE_CHARS))


def lenient_int(c: str | Column) -> Column:
    """Lenient text-to-int cast.

    Surrounding characters up to U+0020 are stripped.  Signed ASCII digits give
    that integer; a decimal such as ``12.7``, ``5.``, ``.5`` or ``-1.0`` gives its
    signed integer part (an empty integer part is 0).  Values outside the 32-bit
    range and every other text give null, never an error, whatever the ANSI mode.

    One regex test validates most texts; the integer part is the text before the
    first dot, so the per-value cost is a trim, a match and a substring.
    """
    return int_from_parts(*int_parts(strip_control(c)))


def int_parts(stripped: Column) -> tuple[Column, Column, Column]:
    """(is a number with an integer part, that part's text, is a fraction alone) of an already stripped text."""
    return stripped.rlike(_WHOLE_TEXT), F.substring_index(stripped, ".", 1), stripped.rlike(_FRACTION_TEXT)


def int_from_parts(valid: Column, whole: Column, fraction: Column) -> Column:
    """The 32-bit integer of a validated integer-part text; 0 for a fraction alone."""
    return F.when(valid, whole.try_cast("int")).when(fraction, F.lit(0))


def yyyymmdd_to_date(c: str | Column, first: int = 20000101, last: int = 20991231) -> Column:
    """The calendar date of an integer ``yyyyMMdd``, or null when it is not a real
    date within ``first`` to ``last``."""
    col = _col(c)
    text = F.lpad(col.cast("string"), 8, "0")
    parsed = F.try_to_date(text, "yyyyMMdd")
    in_range = col.between(first, last)
    # A round trip rejects texts the parser would accept loosely.
    exact = F.date_format(parsed, "yyyyMMdd") == text
    return F.when(in_range & exact, parsed)


def content_key(fields: Sequence[str] = REPORT_FIELDS) -> Column:
    """A SHA-256 of the report fields, each led by its length, so that only equal fields give equal keys."""
    parts = [F.coalesce(F.concat(F.char_length(f).cast("string"), F.lit(":"), F.col(f)), F.lit("n")) for f in fields]
    return F.sha2(F.concat(*parts), 256)
