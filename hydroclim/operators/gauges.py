"""Ground stations as a yardstick: series corrected towards them, and doubtful values among them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroclim.functions.calendar import SEASON_ORDER, with_calendar
from hydroclim.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE
from hydroclim.operators.stations import box_candidates, located_sites
from hydroclim.operators.studies import GAUGE_PAIRS

TEMPERATURES = ["temp_mean_eccc", "temp_max_eccc", "temp_min_eccc"]


def gauge_corrected_series(merged: DataFrame, min_reference: int = 60) -> DataFrame:
    """Gridded and satellite values moved to the station value of the same rank, per (site, variable, season).

    The ranks are those of the reference days, on which both have a value; up to
    ``min_reference`` of them give no correction. A value outside their range is
    corrected at the nearest end and keeps its distance from it. Precipitation
    stays at 0 or above.
    """
    variables = list(GAUGE_PAIRS)

    def corrected(days: pa.Table) -> pa.Table:
        season = days["season"].to_numpy()
        for v, gauge in GAUGE_PAIRS.items():
            value, measured = (days[c].to_numpy() for c in (v, gauge))
            moved, found = np.full(len(value), np.nan), np.zeros(len(value), "int64")
            for mine in (season == name for name in SEASON_ORDER):
                reference = mine & ~np.isnan(value) & ~np.isnan(measured)
                found[mine] = n = np.count_nonzero(reference)
                if n > min_reference:
                    moved[mine] = _at_same_rank(value[mine], np.sort(value[reference]), np.sort(measured[reference]))
            if v.startswith("precip"):
                moved[moved <= 0] = 0.0
            days = days.append_column(f"corrected_{v}", pa.array(moved, from_pandas=True)).append_column(f"n_{v}", pa.array(found))
        return days.select(["site_id", "date", "season", *variables, *[f"{c}_{v}" for v in variables for c in ("corrected", "n")]])

    # Dealt by site, every day moves once with all its variables; a site's days are bounded by the calendar.
    columns = [F.col(c).cast("double") for c in dict.fromkeys([*variables, *GAUGE_PAIRS.values()])]
    schema = ("site_id long, date date, season string, " + ", ".join(f"{v} double" for v in variables) + ", "
              + ", ".join(f"corrected_{v} double, n_{v} long" for v in variables))
    wide = with_calendar(merged).select("site_id", "date", "season", *columns).groupBy("site_id").applyInArrow(corrected, schema)
    rows = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value"), F.col(f"corrected_{v}").alias("corrected"), F.col(f"n_{v}").alias("n_reference"))
                     for v in variables])
    return (wide.select("site_id", "date", "season", F.inline(rows)).where(F.col("value").isNotNull())
            .select("site_id", "variable", "date", "season", "value", "corrected", "n_reference"))


def _at_same_rank(value: np.ndarray, reference: np.ndarray, measured: np.ndarray) -> np.ndarray:
    """The measured value with the rank that each value has among the reference values, both sorted; outside their range it keeps its distance."""
    inside = np.clip(value, reference[0], reference[-1])
    rank = np.minimum(np.searchsorted(reference, inside), len(reference) - 1)
    return measured[rank] + (value - inside)


def neighbour_pairs(stations: DataFrame, radius_km: float) -> DataFrame:
    """Each station with every other one within ``radius_km`` (station_id, neighbour), found by grid cells."""
    angle = F.lit(radius_km / EARTH_RADIUS_KM)
    # The widest longitude that the circle reaches; a circle around a pole reaches all.
    reach = F.when(F.abs(F.radians("lat")) + angle < 1.57, F.degrees(F.asin(F.least(F.lit(1.0), F.sin(angle) / F.cos(F.radians("lat")))))).otherwise(180.0)
    wide = F.greatest(F.lit(radius_km), reach * KM_PER_DEGREE * F.cos(F.radians("lat")) * (1 + 1e-9))
    circles = stations.select(F.col("station_id").alias("site_id"), "lat", "lon", F.when(reach < 180, wide).otherwise(180 * KM_PER_DEGREE).alias("radius_km"))
    return (box_candidates(circles, stations).where((F.col("dist_km") <= radius_km) & (F.col("site_id") != F.col("station_id")))
            .select(F.col("site_id").alias("station_id"), F.col("station_id").alias("neighbour")))


def _medians_around(days: pa.Table, places: pa.Table) -> pa.Table:
    """``days`` with, for each temperature, the number and the median of the other values at the station's place and the places around it.

    The values around a place are sorted once for all its stations; without one
    of them, the middle of the rest is at the same position or the next.
    """
    station = days["station_id"].combine_chunks().dictionary_encode()
    row_station = station.indices.to_numpy()
    day = days["date"].cast(pa.int32()).to_numpy()
    dates, row_day = np.unique(day, return_inverse=True)
    place_of = np.zeros(len(station.dictionary), "int64")
    place_of[row_station] = pc.index_in(days["place"], value_set=places["place"].combine_chunks()).to_numpy()
    # Stations stand in the order of their places, so each place is a stretch of columns.
    order = np.argsort(place_of, kind="stable")
    column = np.argsort(order)[row_station]
    values = np.full((len(TEMPERATURES), len(dates), len(order)), np.nan)
    for k, v in enumerate(TEMPERATURES):
        values[k, row_day, column] = days[v].to_numpy()
    values = values.reshape(-1, len(order))
    starts = np.searchsorted(place_of[order], np.arange(len(places) + 1))
    around = places["around"].combine_chunks()
    near = pc.index_in(around.flatten(), value_set=places["place"].combine_chunks()).fill_null(-1).to_numpy()
    ends = np.cumsum(pc.list_value_length(around).to_numpy())
    counts, medians = np.zeros(values.shape, "int64"), np.full(values.shape, np.nan)
    for p in np.flatnonzero(np.diff(starts)):
        here = near[ends[p - 1] if p else 0:ends[p]]
        here = np.append(here[here >= 0], p)
        sizes = starts[here + 1] - starts[here]
        members = np.repeat(starts[here] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        if len(members) < 2:
            continue
        all_values = np.sort(values[:, members], axis=1)
        others = np.maximum(np.count_nonzero(~np.isnan(all_values), axis=1) - 1, 0)[:, None]
        own = slice(starts[p], starts[p + 1])
        at = lambda n: np.take_along_axis(all_values, np.minimum(n, len(members) - 1), axis=1)
        without = lambda n: np.where(at(n) < values[:, own], at(n), at(n + 1))
        counts[:, own] = others
        medians[:, own] = (without(np.maximum(others - 1, 0) // 2) + without(others // 2)) / 2
    for k, v in enumerate(TEMPERATURES):
        at_row = (k * len(dates) + row_day, column)
        days = days.append_column(f"n_{v}", pa.array(counts[at_row])).append_column(f"median_{v}", pa.array(medians[at_row], from_pandas=True))
    return days.drop_columns(["quarter", "place"])


def station_neighbour_check(station_daily: DataFrame, stations: DataFrame, radius_km: float = 150.0, threshold: float = 4.0) -> DataFrame:
    """Station temperatures against the median of their neighbours on the same day.

    The difference is scored against all differences of the station and
    variable, so a constant offset such as altitude does not matter.

    Station values move once, dealt by quarter of a year, however many neighbours they
    have. Stations with the same coordinates form one place with one list of
    places around it, which goes to every quarter.
    """
    located = located_sites(stations).join(station_daily.select(F.col("station_key").alias("station_id")).distinct(), "station_id", "left_semi")
    places = located.groupBy("lat", "lon").agg(F.min("station_id").alias("station_id"))
    around = neighbour_pairs(places, radius_km).groupBy(F.col("station_id").alias("place")).agg(F.collect_list("neighbour").alias("around"))
    quarter = F.trunc("date", "quarter").alias("quarter")
    lists = (places.select(F.col("station_id").alias("place")).join(around, "place", "left").withColumn("around", F.coalesce("around", F.array().cast("array<string>")))
             .crossJoin(station_daily.select(quarter).distinct()))
    place_of = located.join(places.withColumnRenamed("station_id", "place"), ["lat", "lon"]).select(F.col("station_id").alias("station_key"), "place")
    daily = station_daily.join(place_of, "station_key").select(quarter, "place", F.col("station_key").alias("station_id"), "date", *TEMPERATURES)
    schema = ("station_id string, date date, " + ", ".join(f"{v} double" for v in TEMPERATURES) + ", "
              + ", ".join(f"n_{v} long, median_{v} double" for v in TEMPERATURES))
    checked = daily.groupBy("quarter").cogroup(lists.groupBy("quarter")).applyInArrow(_medians_around, schema)
    # NULL where the day gives no row: without a value or without a neighbour that has one.
    checked = checked.withColumns({f"difference_{v}": F.when(F.col(f"n_{v}") > 0, F.col(v) - F.col(f"median_{v}")) for v in TEMPERATURES})
    series = Window.partitionBy("station_id")

    def score(v: str):
        difference = F.col(f"difference_{v}")
        varied = F.min(difference).over(series) < F.max(difference).over(series)
        return F.when(varied, F.round((difference - F.avg(difference).over(series)) / F.stddev_samp(difference).over(series), 4))

    rows = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value"), F.col(f"n_{v}").alias("n_neighbours"), F.col(f"median_{v}").alias("neighbour_median"),
                              F.col(f"difference_{v}").alias("difference"), F.col(f"score_{v}").alias("score")) for v in TEMPERATURES])
    return (checked.withColumns({f"score_{v}": score(v) for v in TEMPERATURES})
            .select("station_id", "date", F.inline(rows)).where(F.col("difference").isNotNull())
            .withColumn("suspect", F.coalesce(F.abs("score") >= threshold, F.lit(False)))
            .select("station_id", "variable", "date", "value", "n_neighbours", "neighbour_median", "difference", "score", "suspect"))
