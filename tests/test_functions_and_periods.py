import datetime as dt

from pyspark.sql import functions as F

from helpers import rows_of, site, sites_df
from hydroclim.functions.calendar import with_calendar
from hydroclim.functions.geo import haversine_km
from hydroclim.operators import satellite


def test_calendar_parts(spark):
    dates = [dt.date(2020, 2, 29), dt.date(2021, 3, 1), dt.date(2020, 4, 1), dt.date(2020, 9, 30),
             dt.date(2020, 10, 1), dt.date(2020, 12, 31)]
    df = with_calendar(spark.createDataFrame([(d,) for d in dates], "date date"))
    got = {r["date"]: (r["doy"], r["season"], r["water_year"]) for r in df.collect()}
    assert got == {dt.date(2020, 2, 29): (60, "Snow", 2020), dt.date(2021, 3, 1): (60, "Snow", 2021),
                   dt.date(2020, 4, 1): (92, "Melt", 2020), dt.date(2020, 9, 30): (274, "Rainfall", 2020),
                   dt.date(2020, 10, 1): (275, "Rainfall", 2021), dt.date(2020, 12, 31): (366, "Snow", 2021)}


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 179.9, 0.0, -179.9)], "a double, b double, c double, d double")
    got = [round(r[0], 4) for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got == [111.1949, 22.239]


def test_grid_snap_and_labels(spark):
    s = sites_df(spark, [site(1, 50.0605, -122.9597), site(2, 49.5, -121.3), site(3, 0.0, 0.0),
                         site(4, 90.0, 180.0), site(5, None, -120.0)])
    assert rows_of(satellite.grid_snap(s), "site_id", "lat_idx", "lon_idx") == [
        (1, 1400, 570), (2, 1394, 586), (3, 900, 1799), (4, 1799, 3599)]


def test_normalize_period_bounds(spark):
    as_of = dt.date(2026, 1, 1)
    s = sites_df(spark, [site(1, start=1940, end=2030, imerg_start=" ", imerg_end=None),
                         site(2, start=2012, end=2025, imerg_start="2016", imerg_end="2024"),
                         site(3, start=2012, end=2025, imerg_start="2012-6-1", imerg_end="later"),
                         site(4, start=2020, end=2015, imerg_start="20x4", imerg_end="2021-02-30")])
    rows = rows_of(satellite.normalize_period(s, as_of), "site_id", "start_year", "end_year", "imerg_start",
                   "imerg_end", "valid")
    assert rows == [(1, 1950, 2026, dt.date(2000, 6, 1), dt.date(2025, 12, 31), True),
                    (2, 2012, 2025, dt.date(2016, 1, 1), dt.date(2024, 12, 31), True),
                    (3, 2012, 2025, dt.date(2012, 6, 1), None, False),
                    (4, 2020, 2015, None, None, False)]


def test_backfill_windows(spark):
    s = sites_df(spark, [site(1, start=2012, end=2025), site(2, start=2020, end=2015)])
    w = satellite.backfill_windows(s, dt.date(2025, 3, 10))
    era5 = rows_of(w.where("source = 'ERA5Land'"), "window_start", "window_end")
    assert era5 == [(dt.date(2012, 1, 1), dt.date(2016, 12, 31)), (dt.date(2017, 1, 1), dt.date(2021, 12, 31)),
                    (dt.date(2022, 1, 1), dt.date(2025, 3, 8))]
    power = rows_of(w.where("source = 'POWER'"), "window_start", "window_end")
    assert power == [(dt.date(2012, 1, 1), dt.date(2021, 12, 31)), (dt.date(2022, 1, 1), dt.date(2025, 3, 10))]


def test_spine_routing_and_counts(spark):
    as_of = dt.date(2025, 3, 10)
    s = sites_df(spark, [site(1, 50.0605, -122.9597, imerg_start="2024-11-20", imerg_end="2024-11-26"),
                         site(2, imerg_start="2024-11-26", imerg_end="2024-11-20"),
                         site(3, imerg_start="2024-11-20", imerg_end="2024-11-26", use_imerg=False)])
    spine = satellite.imerg_date_spine(s, as_of)
    routed = satellite.imerg_product_routing(spine, as_of)
    counts = rows_of(satellite.imerg_product_day_counts(routed), "site_id", "final_days", "late_days", "total_days")
    assert counts == [(1, 4, 3, 7)]
    manifest = satellite.granule_manifest(routed, s).where("date = '2024-11-26'").collect()[0]
    assert manifest["path"] == "2024/11/3B-DAY-L.MS.MRG.3IMERG.20241126-S000000-E235959.V07B.nc4"
    assert manifest["selector"] == "[0][570][1400]"


def test_missing_days_and_retry_candidates(spark):
    d = [dt.date(2020, 1, i) for i in range(1, 11)]
    spine = spark.createDataFrame([(1, d[0]), (1, d[1]), (1, d[2])], "site_id long, date date")
    stored = spark.createDataFrame([(1, d[0], 0.0), (1, d[1], None)], "site_id long, date date, precip_imerg double")
    assert rows_of(satellite.imerg_missing_days(spine, stored), "date") == [(d[1],), (d[2],)]
    four = [(1, x, None if i < 4 else 1.0) for i, x in enumerate(d)]
    five = [(2, x, None if i < 5 else 1.0) for i, x in enumerate(d)]
    s = spark.createDataFrame(four + five, "site_id long, date date, precip_imerg double")
    assert rows_of(satellite.retry_candidates(s), "site_id", "date") == [(1, x) for x in d[:4]]


def test_patch_missing_adds_no_days(spark):
    d1, d2, d3 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    saved = spark.createDataFrame([(1, "IMERG", d1, "precip_imerg", None), (1, "IMERG", d2, "precip_imerg", 2.0)],
                                  "site_id long, source string, date date, variable string, value double")
    stored = spark.createDataFrame([(1, d1, 5.0), (1, d2, 7.0), (1, d3, 1.0)],
                                   "site_id long, date date, precip_imerg double")
    rows = rows_of(satellite.imerg_patch_missing(saved, stored), "date", "precip_imerg", "patched")
    assert rows == [(d1, 5.0, True), (d2, 2.0, False)]
