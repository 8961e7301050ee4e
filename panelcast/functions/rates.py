"""Quality rates derived from the viewer and fault counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.schema import RATE_SPECS


def rate(numerator: str, denominator: str, offset: float | None = None) -> Column:
    """``numerator / denominator`` in double precision, null when either is null or
    the denominator is 0.  ``offset`` is added after dividing; it does not guard
    the denominator.  Rates are not clamped, so values above 1 stay."""
    q = F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))
    q = F.when(F.col(denominator) != 0, q)
    return q + F.lit(offset) if offset is not None else q


def rate_columns(specs: dict[str, tuple] = RATE_SPECS) -> dict[str, Column]:
    """Expressions for every rate of ``specs``, keyed by output name."""
    return {name: rate(*spec) for name, spec in specs.items()}
