"""Backfill planning and the satellite series: request windows, expected days,
product routing, granule requests, grid lookups, gaps and patches.

Everything is per site and works for the whole site table at once; ``as_of``
stands in for "today" and is always passed explicitly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroclim import config
from hydroclim.functions.geo import cell_centre_lat, cell_centre_lon, grid_lat_idx, grid_lon_idx
from hydroclim.functions.period import (clamp_end_year, clamp_start_year, imerg_end_date,
                                        imerg_start_date)
from hydroclim.operators.stations import located_sites

#: Granule file names per product; ``{D}`` is the day as yyyyMMdd.
GRANULE_NAMES = {
    "Final": "3B-DAY.MS.MRG.3IMERG.{D}-S000000-E235959.V07B.nc4",
    "Late": "3B-DAY-L.MS.MRG.3IMERG.{D}-S000000-E235959.V07B.nc4",
}


def _dec31(year):
    return F.make_date(year, F.lit(12), F.lit(31))


def _jan1(year):
    return F.make_date(year, F.lit(1), F.lit(1))


def _guarded_sequence(start, stop, step):
    return F.when(start <= stop, F.sequence(start, stop, step)).otherwise(F.array())


def backfill_windows(sites: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Reanalysis request windows per site: 5-year ERA5 and 10-year POWER windows.

    Windows are anchored at the site's start year, not at multiples of 5 or
    10. ERA5 ends two days before ``as_of`` and skips windows starting after
    that year; POWER starts no earlier than 1981 and ends at ``as_of``.
    """
    s = sites.where(F.col("start_year") <= F.col("end_year"))
    era5_end = as_of - _dt.timedelta(days=config.ERA5_LAG_DAYS)
    e_step = config.ERA5_WINDOW_YEARS
    era5 = (s.select("site_id", "end_year", F.explode(_guarded_sequence(
                F.col("start_year"), F.col("end_year"), F.lit(e_step))).alias("cs"))
            .where(F.col("cs") <= era5_end.year)
            .withColumn("ce", F.least(F.col("cs") + e_step - 1, F.col("end_year")))
            .select("site_id", F.lit("ERA5Land").alias("source"), _jan1(F.col("cs")).alias("window_start"),
                    F.when(F.col("ce") >= era5_end.year, F.lit(era5_end))
                    .otherwise(_dec31(F.col("ce"))).alias("window_end")))
    p_step = config.POWER_WINDOW_YEARS
    first = F.greatest(F.col("start_year"), F.lit(config.POWER_FIRST_YEAR))
    power = (s.select("site_id", "end_year", F.explode(_guarded_sequence(
                first, F.col("end_year"), F.lit(p_step))).alias("cs"))
             .withColumn("ce", F.least(F.col("cs") + p_step - 1, F.col("end_year")))
             .select("site_id", F.lit("POWER").alias("source"), _jan1(F.col("cs")).alias("window_start"),
                     F.least(_dec31(F.col("ce")), F.lit(as_of)).alias("window_end")))
    return era5.unionByName(power)


def normalize_period(sites: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Clamped years and concrete satellite bounds per site."""
    sy = clamp_start_year(F.col("start_year"))
    ey = clamp_end_year(F.col("end_year"), as_of)
    out = sites.select("site_id", sy.alias("start_year"), ey.alias("end_year"),
                       imerg_start_date(F.col("imerg_start"), sy).alias("imerg_start"),
                       imerg_end_date(F.col("imerg_end"), as_of).alias("imerg_end"))
    valid = (F.col("imerg_start").isNotNull() & F.col("imerg_end").isNotNull()
             & (F.col("start_year") <= F.col("end_year")))
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def imerg_date_spine(sites: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Every day each satellite-enabled site's series should hold.

    Clamped to the product's first day and to the day before ``as_of``; a
    reversed range gives no rows.
    """
    p = normalize_period(sites.where(F.col("use_imerg")), as_of)
    start = F.greatest(F.col("imerg_start"), F.lit(config.IMERG_FIRST_DAY))
    end = F.least(F.col("imerg_end"), F.lit(as_of - _dt.timedelta(days=1)))
    return (p.where(F.col("imerg_start").isNotNull() & F.col("imerg_end").isNotNull())
            .select("site_id", F.explode(_guarded_sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias("date")))


def product_for(date, as_of: _dt.date, latency_days: int = config.IMERG_FINAL_LATENCY_DAYS):
    cutoff = as_of - _dt.timedelta(days=latency_days)
    return F.when(date > F.lit(cutoff), F.lit("Late")).otherwise(F.lit("Final"))


def imerg_product_routing(spine: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF,
                          latency_days: int = config.IMERG_FINAL_LATENCY_DAYS) -> DataFrame:
    """Late for days newer than ``as_of - latency``, else Final."""
    return spine.withColumn("product", product_for(F.col("date"), as_of, latency_days))


def imerg_product_day_counts(routed: DataFrame) -> DataFrame:
    return (routed.groupBy("site_id")
            .agg(F.count_if(F.col("product") == "Final").alias("final_days"),
                 F.count_if(F.col("product") == "Late").alias("late_days"))
            .withColumn("total_days", F.col("final_days") + F.col("late_days")))


def grid_snap(sites: DataFrame) -> DataFrame:
    """The 0.1-degree satellite cell of every located site, with its centre."""
    s = located_sites(sites)
    return (s.select("site_id", grid_lat_idx(F.col("lat")).alias("lat_idx"),
                     grid_lon_idx(F.col("lon")).alias("lon_idx"))
            .withColumn("cell_lat", cell_centre_lat(F.col("lat_idx")))
            .withColumn("cell_lon", cell_centre_lon(F.col("lon_idx"))))


def granule_manifest(routed: DataFrame, sites: DataFrame) -> DataFrame:
    """Product file path and cell selector (longitude index first) per site-day."""
    cells = grid_snap(sites).select("site_id", "lat_idx", "lon_idx")
    d = F.date_format("date", "yyyyMMdd")
    name = None
    for product, pattern in GRANULE_NAMES.items():
        prefix, suffix = pattern.split("{D}")
        expr = F.concat(F.lit(prefix), d, F.lit(suffix))
        cond = F.col("product") == product
        name = F.when(cond, expr) if name is None else name.when(cond, expr)
    path = F.concat(F.date_format("date", "yyyy"), F.lit("/"), F.date_format("date", "MM"), F.lit("/"), name)
    selector = F.format_string("[0][%d][%d]", F.col("lon_idx"), F.col("lat_idx"))
    return (routed.join(cells, "site_id")
            .select("site_id", "date", "product", path.alias("path"), selector.alias("selector")))


def imerg_grid(decoded: DataFrame) -> DataFrame:
    """Shared grid of decoded values: per (date, product, lat_idx, lon_idx), the
    value of the lowest-``ingest_seq`` response with a non-NULL value."""
    return (decoded.where(F.col("precip_imerg").isNotNull())
            .groupBy("date", "product", "lat_idx", "lon_idx")
            .agg(F.min_by("precip_imerg", F.struct("ingest_seq", "response_id")).alias("precip_imerg")))


def imerg_grid_lookup(routed: DataFrame, sites: DataFrame, grid: DataFrame) -> DataFrame:
    """Each located site's expected days read from its own grid cell."""
    cells = grid_snap(sites).select("site_id", "lat_idx", "lon_idx")
    return (routed.join(cells, "site_id")
            .join(grid, ["date", "product", "lat_idx", "lon_idx"], "left")
            .select("site_id", "date", "product", "lat_idx", "lon_idx", "precip_imerg"))


def imerg_missing_days(spine: DataFrame, stored: DataFrame) -> DataFrame:
    """Expected days with no stored non-NULL value (a stored 0.0 counts)."""
    valid = stored.where(F.col("precip_imerg").isNotNull()).select("site_id", "date")
    return spine.join(valid, ["site_id", "date"], "left_anti")


def imerg_patch_missing(saved_long: DataFrame, stored: DataFrame) -> DataFrame:
    """Saved satellite days, missing values replaced by recovered ones; no days added."""
    saved = (saved_long.where((F.col("source") == "IMERG") & (F.col("variable") == "precip_imerg"))
             .select("site_id", "date", F.col("value").alias("_saved")))
    rec = stored.where(F.col("precip_imerg").isNotNull()).select("site_id", "date", F.col("precip_imerg").alias("_rec"))
    j = saved.join(rec, ["site_id", "date"], "left")
    return j.select("site_id", "date", F.coalesce("_saved", "_rec").alias("precip_imerg"),
                    (F.col("_saved").isNull() & F.col("_rec").isNotNull()).alias("patched"))


def series_winners(rows: DataFrame) -> DataFrame:
    """One row per (site_id, date) of satellite series rows: a value before none, a saved one before a landed one, the latest revision first."""
    order = F.struct(F.col("precip_imerg").isNull(), F.col("origin") != "saved", F.negative("revision"))
    return (rows.groupBy("site_id", "date").agg(F.min_by(F.struct("precip_imerg", "origin", "product", "revision"), order).alias("_w"))
            .select("site_id", "date", "_w.*"))


def series_changes(spine: DataFrame, saved: DataFrame, landed: DataFrame, held: DataFrame | None, revision: int) -> DataFrame:
    """What a stored satellite series (``held``) lacks: saved days it does not hold as they are, and landed values for expected days without any.

    Saved days outside the expected range are part of the series too.
    """
    as_saved = saved.select("site_id", "date", "precip_imerg", F.lit("saved").alias("origin"), F.lit(None).cast("string").alias("product"))
    filled = (spine.join(landed.where(F.col("precip_imerg").isNotNull()), ["site_id", "date"])
              .select("site_id", "date", "precip_imerg", F.lit("landed").alias("origin"), "product"))
    rows = as_saved.unionByName(filled)
    if held is not None:
        known = held.select("site_id", "date", F.col("precip_imerg").alias("_held"), F.col("origin").alias("_origin"))
        better = F.when(F.col("origin") == "saved", ~F.col("precip_imerg").eqNullSafe(F.col("_held")) & F.col("precip_imerg").isNotNull()
                        | (F.col("_origin") != "saved") & F.col("precip_imerg").isNotNull() | F.col("_origin").isNull()).otherwise(F.col("_held").isNull())
        rows = rows.join(known, ["site_id", "date"], "left").where(better).drop("_held", "_origin")
    return rows.withColumn("revision", F.lit(revision))


def expected_series(spine: DataFrame, series: DataFrame | None, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Every expected day with its value and where it is from; for missing days the product to request."""
    missing = F.col("precip_imerg").isNull()
    return (spine.join(series, ["site_id", "date"], "left")
            .select("site_id", "date", "precip_imerg", F.when(missing, "missing").otherwise(F.col("origin")).alias("origin"),
                    F.when(missing, product_for(F.col("date"), as_of)).otherwise(F.col("product")).alias("product")))


def retry_candidates(stored: DataFrame) -> DataFrame:
    """A site's still-missing days, only when they are a minority (0 < missing < half)."""
    per_site = (stored.groupBy("site_id")
                .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("precip_imerg").isNull()).alias("_missing"))
                .where((F.col("_missing") > 0) & (F.col("_missing") < 0.5 * F.col("_rows"))))
    return (stored.where(F.col("precip_imerg").isNull())
            .join(per_site.select("site_id"), "site_id", "left_semi")
            .select("site_id", "date"))


def late_final_revisions(best_by_product: DataFrame) -> DataFrame:
    """Days with both a Final and a Late value: both values and Final minus Late."""
    p = (best_by_product.groupBy("site_id", "date")
         .pivot("product", ["Final", "Late"]).agg(F.first("precip_imerg")))
    return (p.where(F.col("Final").isNotNull() & F.col("Late").isNotNull())
            .select("site_id", "date", F.col("Final").alias("final_value"), F.col("Late").alias("late_value"),
                    (F.col("Final") - F.col("Late")).alias("diff")))
