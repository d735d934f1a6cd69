"""The forecasting calendar of the grocery data set.

History ends the day before the forecast cutoff; the forecast covers the
16 days from the cutoff. These are the dates of the original competition
set-up, which the presets below reproduce.
"""

from __future__ import annotations

from datetime import date, timedelta

HISTORY_END = date(2017, 8, 15)
FORECAST_CUTOFF = date(2017, 8, 16)
FORECAST_END = date(2017, 8, 31)
VALIDATION_CUTOFF = date(2017, 7, 26)
# Items with no sales row strictly after this day are forecast as 0.
ACTIVE_AFTER = date(2017, 8, 10)
# Modelling jobs scan sales from this day on.
SCAN_SINCE = date(2016, 1, 1)
# The main job's history window, which fixes the series set.
FULL_HISTORY_START = date(2016, 12, 26)
HORIZONS = 16


def weekly(first: date, n: int) -> list[date]:
    """``n`` cutoffs a week apart, starting at ``first``."""
    return [first + timedelta(days=7 * k) for k in range(n)]
