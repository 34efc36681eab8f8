import datetime as dt
import math

from pyspark.sql import functions as F

from helpers import (catalog_df, csv_bytes, era5_df, feature, imerg_df, power_df, rows_of,
                     station_file_df)
from hydroclim.functions.calendar import iso_date
from hydroclim.operators import ingest
from hydroclim.sources.catalog import decode_station_catalog, station_dimension
from hydroclim.sources.era5 import decode_era5
from hydroclim.sources.imerg import decode_imerg
from hydroclim.sources.power import decode_power
from hydroclim.sources.station_csv import decode_station_csv, resolved_headers

D1, D2, D3 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)

REDUCED = {"daily": {"time": ["2020-01-01", "2020-01-02"],
                     "temperature_2m_max": [4.0, None], "temperature_2m_min": [-2.0, -6.0],
                     "precipitation_sum": [0.0, 3.5], "wind_speed_10m_max": [5.0, 7.5]}}
FULL = {"daily": {"time": ["2020-02-01"], "temperature_2m_mean": [None],
                  "temperature_2m_max": [1.0], "temperature_2m_min": [-1.0]}}


def test_era5_rows_keep_positions_and_mean_flag(spark):
    df = era5_df(spark, [(1, 7, 200, 10, REDUCED), (2, 7, 200, 11, FULL),
                         (3, 7, 400, 12, {"error": True, "reason": "retry"}), (4, 7, 200, 13, None),
                         (5, 7, 200, 14, "<html>busy</html>")])
    rows = rows_of(decode_era5(df), "response_id", "pos", "date", "temp_max", "temp_mean", "has_mean")
    assert rows == [(1, 0, D1, 4.0, None, False), (1, 1, D2, None, None, False),
                    (2, 0, dt.date(2020, 2, 1), 1.0, None, True)]


def test_era5_mean_derived_only_when_never_delivered(spark):
    alone = ingest.era5_daily(decode_era5(era5_df(spark, [(1, 7, 200, 10, REDUCED)])))
    assert rows_of(alone, "date", "temp_mean") == [(D1, 1.0), (D2, None)]
    mixed = ingest.era5_daily(decode_era5(era5_df(spark, [(1, 7, 200, 10, REDUCED), (2, 7, 200, 11, FULL)])))
    got = dict(rows_of(mixed, "date", "temp_mean"))
    assert got[D1] is None and got[D2] is None


def test_era5_lowest_ingest_seq_wins_whole_row(spark):
    first = {"daily": {"time": ["2020-01-01"], "temperature_2m_max": [None]}}
    later = {"daily": {"time": ["2020-01-01"], "temperature_2m_max": [5.0]}}
    w = ingest.era5_winners(decode_era5(era5_df(spark, [(2, 7, 200, 2, later), (1, 7, 200, 1, first)])))
    assert rows_of(w, "date", "temp_max", "ingest_seq", "n_candidates") == [(D1, None, 1, 2)]


def test_power_sentinel_and_pressure(spark):
    body = {"properties": {"parameter": {"PS": {"20200101": 90.5, "20200102": -999.0},
                                         "T2M": {"20200101": 0.5, "20200102": -3.0, "20200103": 1.0}}}}
    df = power_df(spark, [(1, 7, 200, 1, body), (2, 7, 422, 2, {"messages": ["bad"]}),
                          (3, 7, 503, 3, "<html>down</html>")])
    rows = rows_of(decode_power(df), "date", "pressure", "_pw_temp_mean", "humidity")
    assert rows == [(D1, 905.0, 0.5, None), (D2, None, -3.0, None), (D3, None, 1.0, None)]


def _imerg_value(spark, body, status=200):
    df = imerg_df(spark, [(1, 7, D1, "Final", status, 1, body)])
    return decode_imerg(df).collect()[0]["precip_imerg"]


def test_imerg_value_rules(spark):
    # Response texts below are made up for the test.
    short = "Dataset: example.nc4\nprecipitation.precipitation[0][0], 4.25\n"
    long = ("Dataset: example.nc4\nprecipitation.lat, 50.05\n"
            "precipitation.precipitation[precipitation.time=14610][precipitation.lon=-122.95], 4.25\n")
    assert _imerg_value(spark, short) == 4.25
    assert _imerg_value(spark, long) == 4.25
    assert _imerg_value(spark, short.replace("4.25", "0")) == 0.0
    assert _imerg_value(spark, short.replace("4.25", "-9999.9")) is None
    assert _imerg_value(spark, short.replace("4.25", "NaN")) is None
    assert _imerg_value(spark, short.replace("4.25", "--")) is None
    assert _imerg_value(spark, "<html><body>login</body></html>") is None
    assert _imerg_value(spark, short, status=503) is None
    assert _imerg_value(spark, None) is None
    crlf = "Dataset: x\r\nPrecipitation.precipitation[0][0], -9999.9\r\nprecipitation.precipitation[0][0], 1.5\r\n"
    assert _imerg_value(spark, crlf) == 1.5


def test_catalog_ids_names_and_validity(spark):
    body = {"features": [
        feature(11, 50.1, -123.0, name="NORTH RIDGE", climate_id="A011"),
        feature(0, 50.2, -123.1, climate_id="B022"),
        feature(None, 50.3, -123.2, climate_id=""),
        feature(14, None, -123.3),
        feature(15, 50.5, -123.4, first=None),
        feature(16, 50.6, -123.5, drop=("STATION_NAME", "CLIMATE_ID")),
    ]}
    df = catalog_df(spark, [(1, 7, 150.0, 200, body, dt.datetime(2025, 12, 1)),
                            (2, 7, 150.0, 500, "error", dt.datetime(2025, 12, 1))])
    rows = rows_of(decode_station_catalog(df), "feature_pos", "station_id", "name", "climate_id", "valid")
    assert rows == [(0, "11", "NORTH RIDGE", "A011", True), (1, "B022", "STATION", "B022", True),
                    (2, None, "STATION", "", False), (3, "14", "STATION", "C1", False),
                    (4, "15", "STATION", "C1", False), (5, "16", "Unknown", "", True)]


def test_station_dimension_latest_fetch_wins(spark):
    old = {"features": [feature(11, 50.1, -123.0, name="OLD")]}
    new = {"features": [feature(11, 50.1, -123.0, name="NEW")]}
    df = catalog_df(spark, [(1, 7, 150.0, 200, new, dt.datetime(2025, 12, 5)),
                            (2, 8, 150.0, 200, old, dt.datetime(2025, 12, 1))])
    assert rows_of(station_dimension(decode_station_catalog(df)), "station_id", "name") == [("11", "NEW")]


HEADER = ["Longitude (x)", "Latitude (y)", "Station Name", "Climate ID", "Date/Time", "Year", "Month", "Day",
          "Data Quality", "Max Temp (°C)", "Max Temp Flag", "Min Temp (°C)", "Mean Temp (°C)",
          "Total Precip (mm)", "Snow on Grnd (cm)"]


def _line(date, mx, flag, mn, mean, precip, snow):
    return ["-123.0", "50.0", "NORTH RIDGE", "A011", date, date[:4], date[5:7], date[8:], "", mx, flag, mn,
            mean, precip, snow]


def test_station_csv_values_and_header_resolution(spark):
    lines = [_line("2020-01-01", "3.0", "", "-1.0", "1.0", "2.5", "40"),
             _line("2020-01-02", "1.0", "E", "-5.0", "-2.0", "T", ""),
             _line("2020-01-03", "", "M", "", "", "", "")]
    swapped = ["Date/Time", "Max Temp Date", "Max Temp (C)", "Max Temp Flag", "Mean Temp (C)", "Min Temp (C)",
               "Total Precip (mm)"]
    # Station name bytes below are deliberately invalid UTF-8, made up for the test.
    bad_name = csv_bytes(HEADER, lines[:1], bom=True).replace(b"NORTH RIDGE", b"NORTH \xff RIDGE")
    df = station_file_df(spark, [
        (1, "11", 2020, 200, 1, csv_bytes(HEADER, lines, bom=True)),
        (2, "12", 2020, 200, 2, csv_bytes(swapped, [["2020-01-01", "x", "4.5", "", "2.0", "-1.0", "0.0"]])),
        (3, "13", 2020, 404, 3, b""),
        (4, "14", 2020, 200, 4, b"<html><body>No data available</body></html>"),
        (5, "15", 2020, 200, 5, bad_name),
    ])
    rows = rows_of(decode_station_csv(df), "file_id", "line_no", "date", "precip_eccc", "temp_mean_eccc",
                   "temp_max_eccc", "temp_min_eccc", "snow_ground_eccc")
    assert rows == [(1, 1, D1, 2.5, 1.0, 3.0, -1.0, 40.0), (1, 2, D2, None, -2.0, 1.0, -5.0, None),
                    (1, 3, D3, None, None, None, None, None), (2, 1, D1, 0.0, 2.0, 4.5, -1.0, None),
                    (5, 1, D1, 2.5, 1.0, 3.0, -1.0, 40.0)]
    heads = {r["file_id"]: r for r in resolved_headers(df).collect()}
    assert heads[2]["col_temp_max"] == "Max Temp (C)" and heads[2]["col_snow_ground"] is None
    assert heads[1]["col_temp_max"] == "Max Temp (°C)"


def test_station_daily_newest_download_replaces_older(spark):
    old = csv_bytes(HEADER, [_line("2020-01-01", "3.0", "", "-1.0", "1.0", "2.5", "40"),
                             _line("2020-01-02", "1.0", "", "-5.0", "-2.0", "1.0", "")])
    new = csv_bytes(HEADER, [_line("2020-01-01", "9.0", "", "-1.0", "1.0", "2.5", "40"),
                             _line("2020-01-03", "", "", "", "", "", "")])
    df = station_file_df(spark, [(1, "11", 2020, 200, 1, old), (2, "11", 2020, 200, 2, new),
                                 (3, "11", 2020, 200, 3, b"<html>short</html>")])
    assert rows_of(ingest.station_daily(df), "date", "temp_max_eccc") == [(D1, 9.0)]


def test_imerg_daily_earliest_valid_value(spark):
    body = "Dataset: x\nprecipitation.precipitation[0][0], {}\n"
    df = imerg_df(spark, [(1, 7, D1, "Final", 503, 1, "<html>503</html>"),
                          (2, 7, D1, "Final", 200, 2, body.format("2.5")),
                          (3, 7, D1, "Late", 200, 3, body.format("9.0")),
                          (4, 7, D2, "Late", 502, 4, None), (5, 7, D2, "Final", 502, 5, None)])
    rows = rows_of(ingest.imerg_daily(decode_imerg(df)), "date", "precip_imerg", "product", "n_attempts")
    assert rows == [(D1, 2.5, "Final", 3), (D2, None, "Late", 2)]
    assert not any(math.isnan(r[1]) for r in rows if r[1] is not None)


def test_power_days_match_by_key_when_parameters_list_different_days(spark):
    body = {"properties": {"parameter": {"T2M": {"20200101": 1.0, "20200102": 2.0}, "RH2M": {"20200102": 50.0, "20200103": -999.0}}}}
    alike = {"properties": {"parameter": {"T2M": {"20200101": 1.0, "20200102": 2.0}, "RH2M": {"20200101": 40.0, "20200102": 50.0}}}}
    df = power_df(spark, [(1, 7, 200, 1, body), (2, 8, 200, 2, alike)])
    got = rows_of(decode_power(df), "response_id", "date", "_pw_temp_mean", "humidity", "pressure")
    assert got == [(1, D1, 1.0, None, None), (1, D2, 2.0, 50.0, None), (1, D3, None, None, None), (2, D1, 1.0, 40.0, None), (2, D2, 2.0, 50.0, None)]


def test_iso_dates_are_read_strictly(spark):
    texts = ["2020-02-29", "2021-02-29", "2020-1-1", "2020-01-01\n", " 2020-01-01", "20200101", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_date(F.col("t")).alias("new"), F.try_to_date("t", "yyyy-MM-dd").alias("plain"))
    got = df.collect()
    assert got[0].new == dt.date(2020, 2, 29) and got[1].new is None
    assert all(row.new == row.plain for row in got)
