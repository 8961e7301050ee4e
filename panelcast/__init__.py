"""panelcast: next-period forecasting over per-device telemetry panels, built on Spark.

Reports from network devices are typed, cleaned and profiled, devices that ever
reported zero viewers are excluded, quality rates are derived, each device's
history is put in record order and cut into sliding windows of lag features,
and a one-tree gradient-boosted regression model is trained, saved, applied and
evaluated.  Every step is a DataFrame -> DataFrame function, so the whole chain
from raw text to training matrix is one lazy Spark plan.
"""

from panelcast.schema import (
    COUNT_FIELDS,
    INT_FIELDS,
    RATE_FIELDS,
    REPORT_FIELDS,
    WINDOW,
)

__all__ = ["COUNT_FIELDS", "INT_FIELDS", "RATE_FIELDS", "REPORT_FIELDS", "WINDOW"]
