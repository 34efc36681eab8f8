import datetime as dt
import math


from helpers import catalog_df, feature, rows_of, site, sites_df
from hydroclim.operators import merge, stations
from hydroclim.sources.catalog import decode_station_catalog, station_dimension

T0 = dt.datetime(2025, 12, 1)


def _dim(spark, coords):
    feats = [feature(100 + i, lat, lon) for i, (lat, lon) in enumerate(coords)]
    return station_dimension(decode_station_catalog(catalog_df(spark, [(1, 1, 150.0, 200, {"features": feats}, T0)])))


def test_box_is_a_box(spark):
    s = sites_df(spark, [site(1, 50.0, -123.0)])
    dim = _dim(spark, [(51.3, -121.0), (52.0, -123.0)])
    rows = [(r["station_id"], round(r["dist_km"], 2)) for r in stations.box_candidates(s, dim).collect()]
    assert rows == [("100", 201.92)]


def test_radius_doubles_only_without_candidates(spark):
    s = sites_df(spark, [site(1, 50.0, -123.0), site(2, 10.0, 10.0)])
    dim = _dim(spark, [(52.0, -123.0)])
    rows = rows_of(stations.radius_fallback(s, dim), "site_id", "radius_used", "n_candidates")
    assert rows == [(1, 300.0, 1), (2, None, 0)]
    far = stations.box_candidates(s.where("site_id = 1"), dim, 2.0).collect()[0]
    assert round(far["dist_km"], 2) == 222.39


def test_box_join_equals_brute_force(spark):
    import random
    rnd = random.Random(7)
    site_rows = [site(i, rnd.uniform(-89, 89), rnd.uniform(-180, 180), radius=rnd.choice([50.0, 150.0, 400.0, 5000.0]))
                 for i in range(40)] + [site(99, 89.5, 170.0, radius=300.0), site(98, 0.0, 179.9)]
    coords = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(400)] + [(0.0, -179.9), (89.9, -10.0)]
    s = sites_df(spark, site_rows)
    dim = _dim(spark, coords)
    got = {(r["site_id"], r["station_id"]) for r in stations.box_candidates(s, dim).collect()}
    expected = set()
    for sid, lat, lon, *_rest in site_rows:
        r = _rest[7]
        dlat = r / 111.0
        c = math.cos(math.radians(lat))
        dlon = min(180.0, r / (111.0 * c)) if c > 0 else 180.0
        for j, (tlat, tlon) in enumerate(coords):
            gap = abs(tlon - lon) % 360
            gap = min(gap, 360 - gap)
            if abs(tlat - lat) <= dlat and gap <= dlon:
                expected.add((sid, str(100 + j)))
    assert got == expected


def test_selection_skips_stations_without_data(spark):
    s = sites_df(spark, [site(1, k=3, start=2020, end=2020)])
    ranked = spark.createDataFrame([(1, f"S{r}", float(r), r) for r in range(1, 9)],
                                   "site_id long, station_id string, dist_km double, rank int")
    daily = spark.createDataFrame([(f"S{r}", dt.date(2020, 5, 1), 1.0, None, None, None, None) for r in (2, 5, 7)]
                                  + [("S1", dt.date(2019, 5, 1), 1.0, None, None, None, None)],
                                  "station_key string, date date, precip_eccc double, temp_mean_eccc double, "
                                  "temp_max_eccc double, temp_min_eccc double, snow_ground_eccc double")
    sel = stations.select_stations(s, ranked, daily)
    assert rows_of(sel, "sel_rank", "station_id", "candidate_rank") == [(1, "S2", 2), (2, "S5", 5)]


def test_gap_fill_uses_best_ranked_value_on_primary_days(spark):
    d = {i: dt.date(2020, 1, i) for i in range(1, 5)}
    s = sites_df(spark, [site(1, start=2020, end=2020)])
    selected = spark.createDataFrame([(1, 1, "P", 1, 1.0), (1, 2, "B", 2, 2.0), (1, 3, "C", 3, 3.0)],
                                     "site_id long, sel_rank int, station_id string, candidate_rank int, dist_km double")
    schema = ("station_key string, date date, precip_eccc double, temp_mean_eccc double, temp_max_eccc double, "
              "temp_min_eccc double, snow_ground_eccc double")
    daily = spark.createDataFrame([
        ("P", d[1], 1.0, 0.0, None, None, None), ("P", d[2], None, 0.0, None, None, None),
        ("P", d[3], None, 0.0, None, None, None),
        ("B", d[1], 9.0, None, None, None, None), ("B", d[2], 2.0, None, None, None, None),
        ("B", d[4], 4.0, None, None, None, None),
        ("C", d[2], 8.0, None, None, None, None), ("C", d[3], 3.0, None, None, None, None)], schema)
    detail = stations.station_fill_detail(s, selected, daily)
    assert rows_of(stations.site_station_series(detail), "date", "precip_eccc") == [
        (d[1], 1.0), (d[2], 2.0), (d[3], 3.0)]
    fill = stations.station_gap_fill(detail).where("variable = 'precip_eccc'")
    assert rows_of(fill, "date", "donor_rank", "donor_station_id") == [(d[1], 1, "P"), (d[2], 2, "B"), (d[3], 3, "C")]


def _empty_like(spark, schema):
    return spark.createDataFrame([], schema)


def test_merge_base_dates_and_power_fallback(spark):
    from hydroclim.sources.era5 import ERA5_VARIABLES
    from hydroclim.sources.power import POWER_VARIABLES
    from hydroclim.sources.station_csv import STATION_VARIABLES
    d1, d2, d3 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    e5_schema = "site_id long, date date, " + ", ".join(f"{v} double" for v in ERA5_VARIABLES)
    pw_schema = "site_id long, date date, " + ", ".join(f"{v} double" for v in POWER_VARIABLES)
    e5 = spark.createDataFrame([(1, d1) + tuple(5.0 if v == "temp_max" else None for v in ERA5_VARIABLES),
                                (1, d2) + (None,) * len(ERA5_VARIABLES)], e5_schema)

    def pw_row(sid, d, x):
        return (sid, d) + tuple(x if v == "_pw_temp_max" else None for v in POWER_VARIABLES)
    pw = spark.createDataFrame([pw_row(s, d, x) for s in (1, 2) for d, x in ((d1, 9.0), (d2, 6.0), (d3, 7.0))],
                               pw_schema)
    im = _empty_like(spark, "site_id long, date date, precip_imerg double, product string, n_attempts long")
    st = _empty_like(spark, "site_id long, date date, " + ", ".join(f"{v} double" for v in STATION_VARIABLES))
    detail = merge.merged_detail(e5, pw, im, st)
    assert rows_of(detail, "site_id", "date", "temp_max") == [
        (1, d1, 5.0), (1, d2, 6.0), (2, d1, 9.0), (2, d2, 6.0), (2, d3, 7.0)]
    fills = rows_of(merge.cross_source_fill(detail).where("variable = 'temp_max'"), "site_id", "date", "value")
    assert fills == [(1, d2, 6.0), (2, d1, 9.0), (2, d2, 6.0), (2, d3, 7.0)]
    base = rows_of(merge.base_source_select(e5, pw, im, st), "site_id", "base_source", "n_days", "lost_days")
    assert base == [(1, "ERA5Land", 2, 1), (2, "POWER", 3, 0)]
