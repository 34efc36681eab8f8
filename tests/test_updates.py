import datetime as dt

import pytest

from helpers import csv_bytes, era5_df, imerg_df, power_df, rows_of, site, sites_df, station_file_df
from hydroclim.operators import satellite
from hydroclim.plans.updates import rerun_sites, update_satellite_series
from hydroclim.plans.workload import Workload
from hydroclim.sources.tables import CATALOG_RESPONSES, SAVED_SERIES

D = [dt.date(2020, 1, day) for day in range(1, 6)]
SAVED_AT = dt.datetime(2020, 2, 1)


def value_body(value):
    return f"precipitation.precipitation[0][0], {value}"


def land(spark, base, **tables):
    for name, table in tables.items():
        table.coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")


@pytest.fixture
def satellite_tables(spark, tmp_path):
    """Four expected days; 1 January is saved, 2 January saved without a value, and a day before the range is saved too."""
    body = "date,precip_imerg\n2019-12-31,4\n2020-01-01,0.0000\n2020-01-02,\n"
    land(spark, tmp_path,
         sites=sites_df(spark, [site(1, lat=50.0605, lon=-122.9597, imerg_start="2020-01-01", imerg_end="2020-01-04")]),
         saved_series=spark.createDataFrame([(1, "IMERG", SAVED_AT, "a.csv", body)], SAVED_SERIES),
         imerg_responses=imerg_df(spark, [(i, 1, D[i], "Final", 200, i, value_body(v)) for i, v in enumerate([5, 3, "NaN"])]))
    return str(tmp_path)


def test_saved_then_landed_then_missing(spark, satellite_tables):
    done = update_satellite_series(Workload(spark, satellite_tables))
    assert rows_of(done.series, "date", "precip_imerg", "origin", "product") == [
        (D[0], 0.0, "saved", None), (D[1], 3.0, "landed", "Final"), (D[2], None, "missing", "Final"), (D[3], None, "missing", "Final")]
    assert rows_of(done.requests, "date", "product", "selector") == [(D[2], "Final", "[0][570][1400]"), (D[3], "Final", "[0][570][1400]")]
    assert rows_of(done.store.read(), "date", "precip_imerg") == [(dt.date(2019, 12, 31), 4.0), (D[0], 0.0), (D[1], 3.0)]


def test_next_run_starts_from_the_stored_series(spark, satellite_tables):
    first = update_satellite_series(Workload(spark, satellite_tables))
    before, cells = rows_of(first.series, "date", "origin"), first.store.cells()
    again = update_satellite_series(Workload(spark, satellite_tables))
    assert rows_of(again.series, "date", "origin") == before and again.store.cells() == cells
    # A missing day lands, another value comes for a day that has one, and the last day is saved.
    land(spark, satellite_tables, imerg_responses=imerg_df(spark, [(8, 1, D[2], "Late", 200, 8, value_body(6)), (9, 1, D[1], "Late", 200, 9, value_body(9))]),
         saved_series=spark.createDataFrame([(1, "IMERG", SAVED_AT, "b.csv", "date,precip_imerg\n2020-01-04,8\n")], SAVED_SERIES))
    last = update_satellite_series(Workload(spark, satellite_tables))
    assert rows_of(last.series, "date", "precip_imerg", "origin", "product") == [
        (D[0], 0.0, "saved", None), (D[1], 3.0, "landed", "Final"), (D[2], 6.0, "landed", "Late"), (D[3], 8.0, "saved", None)]
    assert last.requests.count() == 0
    assert {cell for cell, folder in last.store.cells().items() if cells[cell] != folder} == {"cell_group=0/cell_year=2020"}
    assert rows_of(first.series, "date", "origin") == before


def test_saved_value_replaces_a_landed_one(spark):
    series = lambda rows: spark.createDataFrame(rows, "site_id long, date date, precip_imerg double, origin string, product string, revision int")
    held = series([(1, D[0], 2.0, "landed", "Final", 0), (1, D[1], 3.0, "saved", None, 0), (1, D[2], 4.0, "saved", None, 0)])
    saved = spark.createDataFrame([(1, D[0], 5.0), (1, D[1], None), (1, D[2], 7.0)], "site_id long, date date, precip_imerg double")
    nothing = spark.createDataFrame([], "site_id long, date date, precip_imerg double, product string")
    changes = satellite.series_changes(held.select("site_id", "date"), saved, nothing, held, 1)
    assert rows_of(satellite.series_winners(held.unionByName(changes)), "date", "precip_imerg", "origin") == [
        (D[0], 5.0, "saved"), (D[1], 3.0, "saved"), (D[2], 7.0, "saved")]


@pytest.fixture
def rerun_tables(spark, tmp_path):
    """Site 1 has a usable saved ERA5 file, site 2 only a newer empty one, site 3 asks for reversed years."""
    body = lambda mean: {"daily": {"time": ["2020-01-01", "2020-01-02"], "temperature_2m_max": [4.0, 5.0], "temperature_2m_min": [0.0, 1.0],
                                   "precipitation_sum": [mean, None]}}
    power = {"properties": {"parameter": {"T2M_MAX": {"20200101": 9.0, "20200103": 8.0}, "T2M": {"20200102": 2.5, "20210101": 1.0}}}}
    saved = [(1, "ERA5Land", SAVED_AT, "new.csv", "date,temp_max,other\n2019-12-31,1,1\n2020-01-01,7,1\n2020-01-01,8,1\n2020-01-02,x,1\n"),
             (1, "ERA5Land", dt.datetime(2019, 1, 1), "old.csv", "date,temp_max\n2020-01-03,3\n"),
             (2, "ERA5Land", dt.datetime(2019, 1, 1), "old.csv", "date,temp_max\n2020-01-03,3\n"), (2, "ERA5Land", SAVED_AT, "new.csv", "date,temp_max\n")]
    header = ["Date/Time", "Max Temp (°C)", "Min Temp (°C)", "Mean Temp (°C)", "Total Precip (mm)", "Station Name, long enough for a usable file", "Data Quality"]
    land(spark, tmp_path,
         sites=sites_df(spark, [site(1, start=2020, end=2020, imerg_start="2020-01-01"), site(2, start=2020, end=2020), site(3, start=2021, end=2020)]),
         saved_series=spark.createDataFrame(saved, SAVED_SERIES), era5_responses=era5_df(spark, [(s, s, 200, s, body(s + 0.5)) for s in (1, 2, 3)]),
         power_responses=power_df(spark, [(s, s, 200, s, power) for s in (1, 2, 3)]),
         imerg_responses=imerg_df(spark, [(1, 1, D[0], "Final", 200, 1, value_body(2))]),
         catalog_responses=spark.createDataFrame([], CATALOG_RESPONSES),
         station_files=station_file_df(spark, [(1, "S", 2020, 200, 1, csv_bytes(header, [["2020-01-01", "1", "1", "1", "1", "", ""]]))]))
    return str(tmp_path)


def test_rerun_takes_saved_era5_and_merges_in_the_sites_years(spark, rerun_tables):
    done = rerun_sites(Workload(spark, rerun_tables))
    columns = ["site_id", "date", "temp_max", "temp_mean", "precip_era5", "precip_imerg", "era5_reused"]
    # Site 1: the saved file alone, its first line of a repeated date, POWER where it has nothing. Site 2: its responses, the mean derived.
    expected = [(1, D[0], 7.0, None, None, 2.0, True), (1, D[1], None, 2.5, None, None, True),
                (2, D[0], 4.0, 2.0, 2.5, None, False), (2, D[1], 5.0, 3.0, None, None, False)]
    assert rows_of(done.merged, *columns) == expected
    assert rows_of(spark.read.parquet(done.tables["reused_sites"]), "site_id") == [(1,)]
    without = rerun_sites(Workload(spark, rerun_tables), use_satellite=False, use_stations=False)
    assert [row[5] for row in rows_of(without.merged, *columns)] == [None] * 4


def test_rerun_starts_from_stored_tables(spark, rerun_tables):
    first = rerun_sites(Workload(spark, rerun_tables))
    other = spark.read.parquet(first.tables["era5"]).selectExpr("* except (temp_max)", "temp_max + 100 temp_max")
    other.write.parquet(f"{rerun_tables}/other")
    again = rerun_sites(Workload(spark, rerun_tables), stored=first.tables | {"era5": f"{rerun_tables}/other"})
    assert {name: path for name, path in again.tables.items() if name != "era5"} == {name: path for name, path in first.tables.items() if name != "era5"}
    assert rows_of(again.merged, "site_id", "date", "temp_max") == [(1, D[0], 107.0), (1, D[1], None), (2, D[0], 104.0), (2, D[1], 105.0)]


def test_responses_of_reused_sites_are_left_out_before_decoding(spark, rerun_tables, monkeypatch):
    from hydroclim.plans import updates
    decoded = []
    plain = updates.decode_era5
    monkeypatch.setattr(updates, "decode_era5", lambda responses, markers: decoded.append(responses) or plain(responses, markers))
    rerun_sites(Workload(spark, rerun_tables))
    assert rows_of(decoded[0], "site_id") == [(2,), (3,)]
