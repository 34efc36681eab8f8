import datetime as dt

from helpers import rows_of
from hydroclim.operators import climatology, summaries
from hydroclim.plans import queries


def test_smoothing_window_counts_rows_not_days(spark):
    stats = spark.createDataFrame(
        [(1, 1, 2, 1.0, 1.4142135623730951), (1, 2, 2, 4.0, 2.8284271247461903),
         (1, 3, 0, None, None), (1, 10, 1, 7.0, None)],
        "site_id long, doy int, n_temp_max long, mean_temp_max double, std_temp_max double")
    c = climatology.climatology_wide(stats, ["temp_max"], window=3)
    got = [(r["doy"], round(r["cmean_temp_max"], 6), None if r["cstd_temp_max"] is None else round(r["cstd_temp_max"], 6))
           for r in c.orderBy("doy").collect()]
    assert got == [(1, 2.5, 2.12132), (2, 2.5, 2.12132), (3, 5.5, 2.828427), (10, 7.0, None)]
    assert climatology.smoothing_frame(15) == (-7, 7) and climatology.smoothing_frame(4) == (-2, 1)


def test_classes_and_extremes(spark):
    df = spark.createDataFrame([(1, "v", dt.date(2020, 1, i), 1.0, 0.0, 1.0, 1.0, z)
                                for i, z in enumerate([2.0, -2.0, 1.99, None], start=1)],
                               "site_id long, variable string, date date, value double, cmean double, "
                               "cstd double, anom double, z double")
    assert [r["class"] for r in climatology.classify_anomalies(df).orderBy("date").collect()] == [
        "high", "low", "normal", "normal"]
    assert rows_of(climatology.extreme_days(df), "date") == [(dt.date(2020, 1, 1),), (dt.date(2020, 1, 2),)]


def test_year_month_matrix_has_twelve_columns(spark):
    monthly = spark.createDataFrame([(1, "v", 2020, 3, 1.5, 10)],
                                    "site_id long, variable string, year int, month int, mean_value double, n_days long")
    out = summaries.year_month_matrix(monthly)
    assert out.columns == ["site_id", "variable", "year"] + [f"m{m:02d}" for m in range(1, 13)]
    r = out.collect()[0]
    assert r["m03"] == 1.5 and r["m01"] is None


def test_z_score_of_a_known_climatology(spark):
    clim = spark.createDataFrame([(1, 2, 2.5, 2.121320, True, True)],
                                 "site_id long, doy int, cmean_temp_max double, cstd_temp_max double, elig_temp_max boolean, summ_temp_max boolean")
    m = spark.createDataFrame([(1, dt.date(2021, 1, 2), 6.0)], "site_id long, date date, temp_max double")
    (day,) = climatology.anomalies_wide(m, clim, ["temp_max"]).collect()
    assert (day["temp_max_anom"], round(day["temp_max_z"], 6)) == (3.5, 1.649916)
