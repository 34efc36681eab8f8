"""Nearby stations per site: search boxes, ranking, selection and gap-filling.

A site's candidates come from its own catalog searches; they are ranked by
great-circle distance (ties by id), the first stations that actually hold
data for the requested years are selected, and one station series per site
is built by taking each measure from the best-ranked selected station that
has it on that day. Days the primary station lacks are never added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydroclim import config
from hydroclim.functions.geo import KM_PER_DEGREE, haversine_km, lon_gap_deg
from hydroclim.sources.station_csv import STATION_VARIABLES

#: The box search joins on grids of square cells: level 0 is one cell of 360
#: degrees, and each further level halves the size.
BOX_LEVELS = 10


def located_sites(sites: DataFrame) -> DataFrame:
    return sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                       & ~F.isnan("lat") & ~F.isnan("lon"))


def station_sites(sites: DataFrame) -> DataFrame:
    """Sites that search for stations and have both coordinates."""
    return located_sites(sites).where(F.col("use_stations"))


# --------------------------------------------------------------------------
# Box search over the whole station dimension (range join on grid cells)
# --------------------------------------------------------------------------

def box_half_widths(lat: Column, radius_km: Column) -> tuple[Column, Column]:
    """Half-sizes of the search box in degrees: latitude, and longitude
    (widened by 1/cos(lat), capped at 180)."""
    dlat = radius_km / KM_PER_DEGREE
    dlon = F.least(F.lit(180.0), F.coalesce(
        F.try_divide(radius_km, F.lit(KM_PER_DEGREE) * F.cos(F.radians(lat))), F.lit(180.0)))
    return dlat, dlon


def _cell_size(level: Column) -> Column:
    return F.lit(360.0) / F.pow(F.lit(2.0), level)


def _cell(degrees: Column, level: Column) -> Column:
    """The cell of a latitude or longitude, both counted from -180."""
    return F.floor((degrees + 180.0) / _cell_size(level)).cast("int")


def box_candidates(sites: DataFrame, stations: DataFrame, radius_factor: float = 1.0) -> DataFrame:
    """Stations inside each site's search box of half-size ``radius_km * radius_factor``.

    The box is a box, not a circle: a corner station may be farther than the
    radius. Longitude differences are taken the short way round the globe.
    The range predicate is evaluated as an equi-join on grid cells, followed by
    the exact test. Each box uses the finest grid whose cells are as large as
    itself, so it covers at most four cells, near a pole and for any radius;
    stations are listed once for each grid.
    """
    r = F.col("radius_km") * radius_factor
    dlat, dlon = box_half_widths(F.col("lat"), r)
    # A little wider than the box, so that rounding cannot move a station on its edge out of the cells.
    wide = lambda half: half * (1 + 1e-9) + 1e-9
    level = F.greatest(F.lit(0), F.least(F.lit(BOX_LEVELS - 1), F.floor(F.log2(F.lit(180.0) / wide(F.greatest(dlat, dlon)))))).cast("int")
    boxes = sites.select("site_id", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), dlat.alias("_dlat"), dlon.alias("_dlon"), level.alias("_level"))
    around = lambda middle, half: F.sequence(_cell(F.col(middle) - wide(F.col(half)), F.col("_level")), _cell(F.col(middle) + wide(F.col(half)), F.col("_level")))
    lon_cells = F.array_distinct(F.transform(around("s_lon", "_dlon"), lambda c: F.pmod(c, F.pow(F.lit(2), F.col("_level")).cast("int"))))
    site_cells = (boxes.select("*", F.explode(around("s_lat", "_dlat")).alias("_lat_cell"), lon_cells.alias("_lon_cells"))
                  .select("*", F.explode("_lon_cells").alias("_lon_cell")).drop("_lon_cells"))
    st = (stations.select("station_id", F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"), F.explode(F.sequence(F.lit(0), F.lit(BOX_LEVELS - 1))).alias("_level"))
          .select("*", _cell(F.col("t_lat"), F.col("_level")).alias("_lat_cell"),
                  F.pmod(_cell(F.col("t_lon"), F.col("_level")), F.pow(F.lit(2), F.col("_level")).cast("int")).alias("_lon_cell")))
    inside = ((F.abs(F.col("t_lat") - F.col("s_lat")) <= F.col("_dlat"))
              & (lon_gap_deg(F.col("t_lon"), F.col("s_lon")) <= F.col("_dlon")))
    return (site_cells.join(st, ["_level", "_lat_cell", "_lon_cell"])
            .where(inside)
            .select("site_id", "station_id",
                    haversine_km(F.col("s_lat"), F.col("s_lon"), F.col("t_lat"), F.col("t_lon")).alias("dist_km")))


def radius_fallback(sites: DataFrame, stations: DataFrame) -> DataFrame:
    """Per searching site: the box size used (r, or 2r when r holds no valid
    station; NULL when neither does) and the number of candidates at it."""
    s = station_sites(sites)
    first = box_candidates(s, stations, 1.0).groupBy("site_id").agg(F.count(F.lit(1)).alias("n"))
    retry_sites = s.join(first, "site_id", "left_anti")
    second = box_candidates(retry_sites, stations, 2.0).groupBy("site_id").agg(F.count(F.lit(1)).alias("n2"))
    return (s.select("site_id", "radius_km")
            .join(first, "site_id", "left").join(second, "site_id", "left")
            .select("site_id",
                    F.when(F.col("n") > 0, F.col("radius_km"))
                    .when(F.col("n2") > 0, F.col("radius_km") * 2).alias("radius_used"),
                    F.coalesce("n", "n2", F.lit(0)).cast("long").alias("n_candidates")))


# --------------------------------------------------------------------------
# Candidates from each site's own catalog searches
# --------------------------------------------------------------------------

def catalog_station_pairs(decoded_catalog: DataFrame, smallest_radius: bool) -> DataFrame:
    """Distinct (site_id, station_id) of valid stations in the site's searches;
    with ``smallest_radius`` only from the smallest box holding a valid one."""
    valid = decoded_catalog.where("valid").select("site_id", "radius_km", "station_id")
    if smallest_radius:
        smallest = valid.groupBy("site_id").agg(F.min("radius_km").alias("radius_km"))
        valid = valid.join(smallest, ["site_id", "radius_km"], "left_semi")
    return valid.select("site_id", "station_id").distinct()


def site_station_distances(sites: DataFrame, pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """Great-circle distance from each site to each paired station."""
    s = sites.select("site_id", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    st = stations.select("station_id", F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"))
    return (pairs.join(s, "site_id").join(st, "station_id")
            .select("site_id", "station_id",
                    haversine_km(F.col("s_lat"), F.col("s_lon"), F.col("t_lat"), F.col("t_lon")).alias("dist_km")))


def ranked_candidates(sites: DataFrame, decoded_catalog: DataFrame, stations: DataFrame) -> DataFrame:
    """Each searching site's candidates ranked by distance, ties by station id.

    A site's candidate list is bounded by what its catalog searches returned,
    so ranking within a site is a small window.
    """
    pairs = catalog_station_pairs(decoded_catalog, smallest_radius=True)
    d = site_station_distances(station_sites(sites), pairs, stations)
    rank = F.row_number().over(Window.partitionBy("site_id").orderBy("dist_km", "station_id"))
    return d.withColumn("rank", rank.cast("int"))


def nearest_stations(ranked: DataFrame, stations: DataFrame, top: int = config.NEAREST_REPORTED) -> DataFrame:
    """The ``top`` nearest candidates per site with their catalog details."""
    return (ranked.where(F.col("rank") <= top)
            .join(stations.select("station_id", "name", "first_date", "last_date"), "station_id")
            .select("site_id", "rank", "station_id", "name", "dist_km", "first_date", "last_date"))


def station_years(station_daily: DataFrame) -> DataFrame:
    """Distinct (station_key, year) that hold at least one station-day."""
    return station_daily.select("station_key", F.year("date").cast("int").alias("year")).distinct()


def select_stations(sites: DataFrame, ranked: DataFrame, station_daily: DataFrame) -> DataFrame:
    """Among each site's first ``2 * max_stations`` candidates, the first
    ``max_stations`` (in rank order) that deliver data in the requested years.

    Record dates are not compared with the years, so closed stations still
    use up slots of the ``2k`` look-ahead.
    """
    s = sites.select("site_id", "start_year", "end_year", "max_stations")
    looked = ranked.join(s, "site_id").where(F.col("rank") <= 2 * F.col("max_stations"))
    yrs = station_years(station_daily)
    with_data = looked.join(
        yrs, (looked["station_id"] == yrs["station_key"])
        & yrs["year"].between(looked["start_year"], looked["end_year"]), "left_semi")
    sel_rank = F.row_number().over(Window.partitionBy("site_id").orderBy("rank"))
    return (with_data.withColumn("sel_rank", sel_rank.cast("int"))
            .where(F.col("sel_rank") <= F.col("max_stations"))
            .select("site_id", "sel_rank", "station_id", F.col("rank").alias("candidate_rank"), "dist_km"))


def station_roles(selected: DataFrame, stations: DataFrame) -> DataFrame:
    """Primary (first selected) or gap-fill, with catalog name and record span."""
    role = F.when(F.col("sel_rank") == 1, F.lit("Primary")).otherwise(F.lit("Gap-fill"))
    return (selected.join(stations.select("station_id", "name", "first_date", "last_date"), "station_id", "left")
            .select("site_id", "sel_rank", role.alias("role"), "station_id", "name", "dist_km",
                    "first_date", "last_date"))


# --------------------------------------------------------------------------
# Gap-filled station series
# --------------------------------------------------------------------------

def _selected_station_days(sites: DataFrame, selected: DataFrame, station_daily: DataFrame) -> DataFrame:
    """Station-days of each site's selected stations within its requested years.

    The join key includes the year, so a station shared by many sites, or
    holding many years, spreads over many tasks.
    """
    years = F.when(F.col("start_year") <= F.col("end_year"),
                   F.sequence(F.col("start_year"), F.col("end_year"))).otherwise(F.array())
    sel_years = (selected.join(sites.select("site_id", "start_year", "end_year"), "site_id")
                 .select("site_id", "station_id", "sel_rank", F.explode(years).alias("year")))
    daily = station_daily.withColumn("year", F.year("date").cast("int"))
    return sel_years.join(daily, (sel_years["station_id"] == daily["station_key"])
                          & (sel_years["year"] == daily["year"])).drop(daily["year"])


def station_fill_detail(sites: DataFrame, selected: DataFrame, station_daily: DataFrame) -> DataFrame:
    """Per (site_id, date) on which the primary station has a row: for each
    measure a struct of (value, donor_rank, donor_station_id) from the
    best-ranked selected station with a non-NULL value that day."""
    days = _selected_station_days(sites, selected, station_daily)
    aggs = [F.min("sel_rank").alias("_min_rank")]
    for v in STATION_VARIABLES:
        donor = F.struct(F.col(v).alias("value"), F.col("sel_rank").alias("donor_rank"),
                         F.col("station_id").alias("donor_station_id"))
        aggs.append(F.min_by(donor, F.when(F.col(v).isNotNull(), F.col("sel_rank"))).alias(v))
    return (days.groupBy("site_id", "date").agg(*aggs)
            .where(F.col("_min_rank") == 1).drop("_min_rank"))


def site_station_series(detail: DataFrame) -> DataFrame:
    """One gap-filled station series per site: the value columns of the detail."""
    return detail.select("site_id", "date", *[F.col(f"{v}.value").alias(v) for v in STATION_VARIABLES])


def station_gap_fill(detail: DataFrame) -> DataFrame:
    """Long form of the detail: which selected station supplied each value."""
    long = detail.select("site_id", "date", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"{v}.*")) for v in STATION_VARIABLES
    ])).alias("_d"))
    return (long.select("site_id", "date", "_d.*")
            .where(F.col("value").isNotNull()))
