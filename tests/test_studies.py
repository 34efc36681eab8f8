import datetime as dt
import math
import random
from statistics import NormalDist, median

import pytest
from pyspark.sql import functions as F

from hydroclim.functions.numbers import normal_quantile
from hydroclim.operators import gauges, studies
from helpers import shuffled_rows


def day(n, start=dt.date(2020, 1, 1)):
    return start + dt.timedelta(days=n - 1)


def test_spells_end_at_normal_days_gaps_and_class_changes(spark):
    classes = {1: "high", 2: "high", 3: "high", 4: "low", 5: "low", 6: "normal", 7: "high", 8: "high", 9: "high", 10: "high",
               12: "high", 13: "high"}
    rows = [(1, "rain", day(n), {"high": 2.0 + n, "low": -3.0, "normal": 0.0}[c], c) for n, c in classes.items()]
    table = spark.createDataFrame(rows, "site_id long, variable string, date date, z double, class string")
    got = sorted(tuple(r) for r in studies.extreme_spells(table).collect())
    assert got == [(1, "rain", day(1), day(3), "high", 3, 5.0), (1, "rain", day(7), day(10), "high", 4, 12.0)]


def test_trend_is_the_median_of_pair_slopes(spark):
    rows = [(1, "et0", 2013, "Melt", 1.0, 61), (1, "et0", 2014, "Melt", 2.0, 60), (1, "et0", 2015, "Melt", 90.0, 54),
            (1, "et0", 2016, "Melt", 7.0, 55), (1, "et0", 2016, "Snow", 7.0, 152)]
    table = spark.createDataFrame(rows, "site_id long, variable string, water_year int, season string, mean_value double, n_days long")
    assert [tuple(r) for r in studies.seasonal_trends(table).collect()] == [(1, "et0", "Melt", 3, 2013, 2016, 2.0)]


def test_normal_quantile(spark):
    shares = [0.0001, 0.01, 0.02425, 0.0243, 0.3, 0.5, 0.8, 0.97575, 0.98, 0.9999]
    table = spark.createDataFrame([(p,) for p in shares], "p double").select("p", normal_quantile(F.col("p")).alias("q"))
    assert all(row.q == pytest.approx(NormalDist().inv_cdf(row.p), abs=1e-7) for row in table.collect())


def test_driest_of_ten_years(spark):
    """January of year n has n mm a day; the two wettest are equal, and one more January has too few days."""
    rows = [(1, dt.date(2010 + year, 1, n), float(min(year, 8)), 0.0) for year in range(10) for n in range(1, 32)]
    rows += [(1, dt.date(2020, 1, n), 99.0, None if n < 5 else 0.0) for n in range(1, 32)]
    table = studies.drought_index(spark.createDataFrame(rows, "site_id long, date date, precip_era5 double, et0 double"), (1, 2))
    got = {row.year: row for row in table.collect()}
    assert len(got) == 10 and (got[2010].balance, got[2010].n_years, got[2010].drought_index) == (0.0, 10, -1.5952)
    assert got[2018].drought_index == got[2019].drought_index == round(NormalDist().inv_cdf((9.5 - 0.44) / 10.12), 4)
    assert studies.drought_index(spark.createDataFrame(rows, "site_id long, date date, precip_era5 double, et0 double"), (1,), min_years=11).first().drought_index is None


def test_return_level_of_four_years(spark):
    rows = [(1, "precip_era5", d, 2015 + n, days, 10.0 * n, None) for n, days in ((1, 365), (2, 366), (3, 340), (4, 329), (5, 328)) for d in (1,)]
    table = spark.createDataFrame(rows, "site_id long, source string, duration int, water_year int, n_runs long, max_total double, end_date date")
    got = {row.return_period: row for row in studies.precip_return_levels(table, min_years=4).collect()}
    assert list(got) == [2, 5, 10, 25, 50, 100] and got[100].n_years == 4 and round(got[100].level, 4) == 73.3656
    assert studies.precip_return_levels(table).count() == 0


def test_doubtful_station_temperatures(spark):
    """B and C lie near A, D does not; A differs from their median by 1, 1, 1 and 5."""
    stations = spark.createDataFrame([("A", 50.0, 0.0), ("B", 50.5, 0.0), ("C", 50.0, 1.0), ("D", 60.0, 0.0)], "station_id string, lat double, lon double")
    rows = [(key, day(n + 1), value + [1.0, 1.0, 1.0, 5.0][n] * (key == "A"), None, None) for n in range(4) for key, value in (("A", 1.0), ("B", 0.0), ("C", 2.0), ("D", 50.0))]
    daily = spark.createDataFrame(rows, "station_key string, date date, temp_mean_eccc double, temp_max_eccc double, temp_min_eccc double")
    got = gauges.station_neighbour_check(daily, stations, threshold=1.5)
    assert {row.station_id for row in got.collect()} == {"A", "B", "C"}
    assert [(row.n_neighbours, row.neighbour_median, row.difference, row.score, row.suspect) for row in got.where("station_id = 'A'").orderBy("date").collect()] == [
        (2, 1.0, 1.0, -0.5, False)] * 3 + [(2, 1.0, 5.0, 1.5, True)]


def test_neighbours_equal_all_pairs_within_the_radius(spark):
    chance = random.Random(5)
    places = [(f"S{n}", chance.choice([chance.uniform(-90, 90), chance.uniform(85, 90)]), chance.uniform(-180, 180)) for n in range(150)]
    stations = spark.createDataFrame(places, "station_id string, lat double, lon double")
    got = {(row.station_id, row.neighbour) for row in gauges.neighbour_pairs(stations, 400.0).collect()}
    def km(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2)))
    assert got == {(a[0], b[0]) for a in places for b in places if a != b and km(a, b) <= 400}


def test_station_values_move_once_for_any_number_of_neighbours(spark):
    """Sixty stations at twenty places, all within the radius of one another."""
    chance = random.Random(7)
    names = [f"S{n}" for n in range(60)]
    stations = spark.createDataFrame([(name, 50.0 + n % 20 / 100, 10.0) for n, name in enumerate(names)], "station_id string, lat double, lon double")
    values = {(name, day(n + 1)): chance.choice([None, float(chance.randint(-3, 3))]) for name in names for n in range(20)}
    daily = spark.createDataFrame([(*key, v, None, 1.0) for key, v in values.items()], "station_key string, date date, temp_mean_eccc double, temp_max_eccc double, temp_min_eccc double")
    checked = gauges.station_neighbour_check(daily, stations)
    assert shuffled_rows(checked) < 5 * len(values)
    got = {(row.station_id, row.date): (row.n_neighbours, row.neighbour_median) for row in checked.where("variable = 'temp_mean_eccc'").collect()}
    others = {key: [v for (name, date), v in values.items() if date == key[1] and name != key[0] and v is not None] for key, own in values.items() if own is not None}
    assert got == {key: (len(found), median(found)) for key, found in others.items()}
