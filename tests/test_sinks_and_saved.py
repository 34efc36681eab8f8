import datetime as dt
import glob
import os

import pytest

from helpers import rows_of
from hydroclim.sources.saved_series import saved_series_long, snapshot_health
from hydroclim.sources.tables import SAVED_SERIES

T1, T2 = dt.datetime(2025, 10, 1), dt.datetime(2025, 11, 1)


def test_saved_series_latest_save_wins_and_health(spark):
    old = "date,precip_imerg\n2020-01-01,1.0000\n2020-01-02,\n"
    new = "date,precip_imerg\n2020-01-02,2.5000\n2020-01-03,x\n"
    rows = [(1, "IMERG", T1, "a.csv", old), (1, "IMERG", T1, "a.csv", old), (1, "IMERG", T2, "b.csv", new),
            (1, "IMERG", T2, "c.csv", "date,precip_imerg\n")]
    saved = spark.createDataFrame(rows, SAVED_SERIES)
    got = rows_of(saved_series_long(saved), "date", "value")
    assert got == [(dt.date(2020, 1, 1), 1.0), (dt.date(2020, 1, 2), 2.5), (dt.date(2020, 1, 3), None)]
    health = rows_of(snapshot_health(saved), "file_name", "n_rows", "n_with_data", "head_has_data", "usable")
    assert health == [("a.csv", 2, 1, True, True), ("b.csv", 2, 2, True, True), ("c.csv", 0, 0, False, False)]


def test_latest_file_owns_its_dates(spark):
    saved = spark.createDataFrame(
        [(1, "ERA5Land", dt.datetime(2025, 1, 1), "old.csv", "date,p,q\n2020-01-01,1,2\n2020-01-02,3,4"),
         (1, "ERA5Land", dt.datetime(2025, 2, 1), "new.csv", "date,p\n2020-01-01,9")],
        "site_id long, source string, saved_at timestamp, file_name string, body string")
    assert rows_of(saved_series_long(saved), "date", "variable", "value") == [
        (dt.date(2020, 1, 1), "p", 9.0), (dt.date(2020, 1, 2), "p", 3.0), (dt.date(2020, 1, 2), "q", 4.0)]
