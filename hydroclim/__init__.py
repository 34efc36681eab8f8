"""hydroclim: multi-site daily weather and hydrology analytics on Spark.

Raw provider responses (reanalysis JSON, satellite point text, station
catalogs and station CSV downloads) are decoded into typed daily tables,
merged per site, and turned into hydrological calendars, day-of-year
climatologies, anomalies, extremes, seasonal summaries and coverage reports.
Every operator is a DataFrame-to-DataFrame function keyed by ``site_id``.
"""

__version__ = "0.1.0"
