"""Column expressions: parsing of report texts and derived quality rates."""

from panelcast.functions.parse import (
    is_missing_text,
    lenient_int,
    missing_to_null,
    strip_control,
    yyyymmdd_to_date,
)
from panelcast.functions.rates import rate, rate_columns

__all__ = [
    "is_missing_text",
    "lenient_int",
    "missing_to_null",
    "rate",
    "rate_columns",
    "strip_control",
    "yyyymmdd_to_date",
]
