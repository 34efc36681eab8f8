"""Runs that start from what earlier runs saved: the satellite series and whole sites."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroclim.operators import climatology, ingest, merge, satellite
from hydroclim.plans.workload import Workload
from hydroclim.session import run_concurrently
from hydroclim.sources.era5 import ERA5_VARIABLES, decode_era5
from hydroclim.sources.saved_series import newest_usable_files, saved_daily
from hydroclim.sources.tables import file_version, table_bytes
from hydroclim.streaming.ingest import GROUP_BYTES, ingest_all
from hydroclim.streaming.store import CellStore


def _standing_store(w: Workload, job: str, year: Column, reduce: Callable[[DataFrame], DataFrame], tables: list[str]) -> CellStore:
    """The store that runs of ``job`` share as long as none of its tables is replaced under its file name."""
    versions = [file_version(w.spark, w.base, name) for name in tables]
    groups = 1 + sum(table_bytes(w.spark, w.base, name) for name in tables) // GROUP_BYTES
    return CellStore(w.spark, f"{w.standing_folder(job)}/{hashlib.sha256(repr(versions).encode()).hexdigest()[:16]}", "site_id", year, reduce, groups)


class SatelliteUpdate(NamedTuple):
    """The expected days of every site's satellite series, the requests for its missing days, and the stored series."""

    series: DataFrame
    requests: DataFrame
    store: CellStore


def update_satellite_series(w: Workload) -> SatelliteUpdate:
    """Work newly saved and newly landed days into the stored satellite series.

    The series stays in the shared folder between runs, each value with its
    origin, and only the site groups and years that gain values are rewritten.
    Tables that were replaced under their file names start a new series.
    """
    store = _standing_store(w, "satellite_series", F.year("date"), satellite.series_winners, ["saved_series", "imerg_responses"])
    saved = (w.saved_long.where((F.col("source") == "IMERG") & (F.col("variable") == "precip_imerg"))
             .select("site_id", "date", F.col("value").alias("precip_imerg")))
    landed = ingest_all(w.spark, w.base, "imerg_responses", w.standing_folder("imerg_stream"))
    spine = satellite.imerg_date_spine(w.sites, w.as_of)
    number = store.versions.next_number()
    store.upsert(satellite.series_changes(spine, saved, landed, store.read(), number), number)
    held = store.read()
    if held is None:
        held = satellite.series_changes(spine, saved, landed, None, number)
    series = satellite.expected_series(spine, held, w.as_of)
    missing = series.where(F.col("origin") == "missing").select("site_id", "date", "product")
    return SatelliteUpdate(series, w.materialize(satellite.granule_manifest(missing, w.sites), "satellite_requests"), store)


def update_climatology(w: Workload) -> DataFrame:
    """The smoothed climatology of all merged days, from stored moments and the days added since.

    Per site and variable only days after its latest counted value are added.
    Values that arrive later for earlier days count once the tables are read anew.
    """
    tables = ["sites", "era5_responses", "power_responses", "imerg_responses", "catalog_responses", "station_files"]
    store = _standing_store(w, "climatology", F.lit(0), climatology.combined_moments, tables)
    held, merged = store.read(), w.merged
    added = merged if held is None else climatology.later_values(merged, held)
    store.upsert(climatology.doy_moments(added), store.versions.next_number())
    held = store.read()
    stats = climatology.stats_of_moments(climatology.doy_moments(merged) if held is None else held)
    return climatology.smooth_climatology(climatology.climatology_wide(stats))


class Rerun(NamedTuple):
    """The merged daily table and the folder of each stored table, to start a later run from."""

    merged: DataFrame
    tables: dict[str, str]


def rerun_sites(w: Workload, use_satellite: bool = True, use_stations: bool = True, stored: dict[str, str] | None = None) -> Rerun:
    """Every site's merged daily table in its own years, from saved series where usable.

    A site whose newest saved ERA5 file is usable takes its ERA5 days from that
    file alone, and none of its ERA5 responses is decoded. Each source's daily
    table is stored; ``stored`` names tables of an earlier run (its ``tables``)
    that are read instead. Days outside a site's years are left out of all sources.
    """
    tables = dict(stored or {})
    files = newest_usable_files(w.table("saved_series"), "ERA5Land")

    def keep(name: str, build) -> DataFrame:
        if name not in tables:
            path = w.folder(f"rerun_{name}")
            build().write.parquet(path)
            tables[name] = path
        return w.spark.read.parquet(tables[name])

    reused = keep("reused_sites", lambda: files.select("site_id"))

    def era5() -> DataFrame:
        fresh = w.table("era5_responses").join(reused, "site_id", "left_anti")
        return saved_daily(files, ERA5_VARIABLES).unionByName(ingest.era5_daily(decode_era5(fresh, markers=True)))

    builds = {"era5": era5, "power": lambda: ingest.power_daily(w.power_rows)}
    if use_satellite:
        builds["satellite"] = lambda: update_satellite_series(w).series.select("site_id", "date", "precip_imerg")
    if use_stations:
        builds["stations"] = lambda: w.station_series
    daily = run_concurrently({name: (lambda name=name, build=build: keep(name, build)) for name, build in builds.items()})

    years = w.sites.select("site_id", "start_year", "end_year")
    within = {name: table.join(years, "site_id").where(F.year("date").between(F.col("start_year"), F.col("end_year"))).drop("start_year", "end_year")
              for name, table in daily.items()}
    none = daily["power"].limit(0).select("site_id", "date")
    without = lambda *columns: none.select("*", *[F.lit(None).cast("double").alias(c) for c in columns])
    detail = merge.merged_detail(within["era5"], within["power"], within.get("satellite", without("precip_imerg")),
                                 within.get("stations", without(*merge.STATION_VARIABLES)))
    flags = reused.select("site_id", F.lit(True).alias("era5_reused"))
    merged = merge.merge_sources(detail).join(flags, "site_id", "left").withColumn("era5_reused", F.coalesce("era5_reused", F.lit(False)))
    path = w.folder("rerun_merged")
    merged.write.parquet(path)
    return Rerun(w.spark.read.parquet(path), tables)
