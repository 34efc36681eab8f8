"""Default parameters that change results."""

import datetime as _dt

#: Reference date standing in for "today" in every date rule.
DEFAULT_AS_OF = _dt.date(2026, 1, 1)

#: |z| at or above which a day is extreme.
Z_THRESHOLD = 2.0

#: Rows in the centred moving mean over the day-of-year climatology.
SMOOTH_WINDOW = 15

#: Non-null values a variable needs (strictly more than) for summaries / anomalies.
MIN_SUMMARY_VALUES = 10
MIN_ANOMALY_VALUES = 60

#: Days after which the satellite's Final product replaces the quick Late one.
IMERG_FINAL_LATENCY_DAYS = 107

#: First day of the satellite record.
IMERG_FIRST_DAY = _dt.date(2000, 6, 1)

#: Reanalysis request window lengths in years, and availability.
ERA5_WINDOW_YEARS = 5
ERA5_LAG_DAYS = 2
POWER_WINDOW_YEARS = 10
POWER_FIRST_YEAR = 1981
EARLIEST_YEAR = 1950

#: Nearest stations reported by the ranking view.
NEAREST_REPORTED = 8

#: POWER missing-value sentinel.
POWER_SENTINEL = -999.0
