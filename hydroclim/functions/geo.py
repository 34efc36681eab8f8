"""Geographic expressions: great-circle distance, satellite grid cells, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

#: Kilometres per degree of latitude used by the station search box.
KM_PER_DEGREE = 111.0

#: The satellite grid: 0.1 degree cells, centres from -89.95 / -179.95.
GRID_STEP = 0.1
GRID_LAT_ORIGIN = -89.95
GRID_LON_ORIGIN = -179.95
GRID_LAT_CELLS = 1800
GRID_LON_CELLS = 3600


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km; the asin argument is clamped at 1."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def lon_gap_deg(lon1: Column, lon2: Column) -> Column:
    """Absolute longitude difference taken the short way round, 0-180."""
    d = F.abs(lon1 - lon2) % 360.0
    return F.least(d, 360.0 - d)


def _grid_index(coord: Column, origin: float, cells: int) -> Column:
    # rint rounds halves to even; NULL coordinates stay NULL instead of being
    # clamped to an edge cell.
    raw = F.rint((coord - F.lit(origin)) / F.lit(GRID_STEP))
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(float(cells - 1)), raw))
    return F.when(coord.isNotNull(), clamped.cast("int"))


def grid_lat_idx(lat: Column) -> Column:
    return _grid_index(lat, GRID_LAT_ORIGIN, GRID_LAT_CELLS)


def grid_lon_idx(lon: Column) -> Column:
    return _grid_index(lon, GRID_LON_ORIGIN, GRID_LON_CELLS)


def cell_centre_lat(lat_idx: Column) -> Column:
    return F.lit(GRID_LAT_ORIGIN) + F.lit(GRID_STEP) * lat_idx


def cell_centre_lon(lon_idx: Column) -> Column:
    return F.lit(GRID_LON_ORIGIN) + F.lit(GRID_STEP) * lon_idx


def _hemispheres(lat: Column, lon: Column):
    ns = F.when(lat >= 0, F.lit("N")).otherwise(F.lit("S"))
    ew = F.when(lon < 0, F.lit("W")).otherwise(F.lit("E"))
    return ns, ew


def location_tag(lat: Column, lon: Column) -> Column:
    """File tag such as ``50.0605N_122.9597W``; zero counts as N and E."""
    ns, ew = _hemispheres(lat, lon)
    return F.concat(F.format_string("%.4f", F.abs(lat)), ns, F.lit("_"),
                    F.format_string("%.4f", F.abs(lon)), ew)


def location_display(lat: Column, lon: Column) -> Column:
    """Display label such as ``50.0605°N, 122.9597°W``."""
    ns, ew = _hemispheres(lat, lon)
    return F.concat(F.format_string("%.4f", F.abs(lat)), F.lit("°"), ns, F.lit(", "),
                    F.format_string("%.4f", F.abs(lon)), F.lit("°"), ew)
