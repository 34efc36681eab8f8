"""The shared intermediate tables of one run, built lazily from the landed tables.

``Workload`` names each intermediate table once (decoded responses, daily
source tables, station selection, merged table, climatology). Decoded
responses stay lazy; the daily source tables, the station series and the
merged table are *stored*: written once to the shared folder (the one named
by ``spark.checkpoint.dir``) on first use and read back. Everything after
the decoders therefore reads compact Parquet instead of re-parsing JSON and
CSV in every branch of a plan, and a lost executor costs a re-read of the
stored table, not a re-run of the whole lineage.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hydroclim import config
from hydroclim.functions.geo import location_display, location_tag
from hydroclim.operators import climatology, ingest, merge, stations
from hydroclim.session import checkpoint_root, run_concurrently, run_folder
from hydroclim.sources.catalog import decode_station_catalog, station_dimension
from hydroclim.sources.era5 import decode_era5
from hydroclim.sources.imerg import decode_imerg
from hydroclim.sources.power import decode_power
from hydroclim.sources.saved_series import saved_series_long
from hydroclim.sources.tables import read_table
from hydroclim.streaming.store import Versions


class Workload:
    """Lazy intermediate tables for the landed tables under ``base``."""

    def __init__(self, spark: SparkSession, base: str, as_of: _dt.date = config.DEFAULT_AS_OF):
        self.spark = spark
        self.base = base
        self.as_of = as_of

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def folder(self, job: str) -> str:
        return run_folder(self.spark, job)

    def standing_folder(self, job: str) -> str:
        """The same folder for the same landed tables, so that a later run of ``job`` resumes where the last one ended."""
        return f"{checkpoint_root(self.spark)}/hydroclim/{job}/{hashlib.sha256(self.base.rstrip('/').encode()).hexdigest()[:16]}"

    def materialize(self, df: DataFrame, job: str) -> DataFrame:
        """Write ``df`` to a new folder under the shared folder and read it back."""
        path = self.folder(job)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def publish_export(self, job: str, path: str) -> None:
        """Name ``path`` as the latest complete export of ``job``; call it when all its files are written."""
        versions = Versions(self.spark, f"{self.standing_folder(job)}/versions")
        versions.publish(versions.next_number(), {"folder": path})

    def latest_export(self, job: str) -> str | None:
        """The folder of the latest complete export of ``job``; one that stopped halfway is never named."""
        latest = Versions(self.spark, f"{self.standing_folder(job)}/versions").read()
        return latest and latest["folder"]

    def prefetch(self, *names: str) -> None:
        """Build the named stored tables at once.

        The names must not depend on one another (each is its own job from
        the landed tables); ones already built are skipped.
        """
        todo = [n for n in names if n not in self.__dict__]
        run_concurrently({n: (lambda n=n: getattr(self, n)) for n in todo})

    def prefetch_sources(self) -> None:
        """Build the daily source tables and the station dimension at once."""
        self.prefetch("era5_daily", "power_daily", "imerg_daily", "stations", "station_daily")

    # ---- landed tables -------------------------------------------------
    @cached_property
    def sites(self) -> DataFrame:
        return self.table("sites")

    @cached_property
    def site_tags(self) -> DataFrame:
        s = stations.located_sites(self.sites)
        return s.select("site_id", location_tag(s["lat"], s["lon"]).alias("tag"),
                        location_display(s["lat"], s["lon"]).alias("display"))

    # ---- decoded responses ----------------------------------------------
    @cached_property
    def era5_rows(self) -> DataFrame:
        return decode_era5(self.table("era5_responses"))

    @cached_property
    def power_rows(self) -> DataFrame:
        return decode_power(self.table("power_responses"))

    @cached_property
    def imerg_rows(self) -> DataFrame:
        return decode_imerg(self.table("imerg_responses"), keep=("lat_idx", "lon_idx"))

    @cached_property
    def catalog_rows(self) -> DataFrame:
        return decode_station_catalog(self.table("catalog_responses"))

    @cached_property
    def saved_long(self) -> DataFrame:
        return saved_series_long(self.table("saved_series"))

    # ---- daily source tables --------------------------------------------
    @cached_property
    def era5_daily(self) -> DataFrame:
        return self.materialize(ingest.era5_daily(decode_era5(self.table("era5_responses"), markers=True)), "era5_daily")

    @cached_property
    def power_daily(self) -> DataFrame:
        return self.materialize(ingest.power_daily(self.power_rows), "power_daily")

    @cached_property
    def imerg_daily(self) -> DataFrame:
        return self.materialize(ingest.imerg_daily(self.imerg_rows), "imerg_daily")

    @cached_property
    def stations(self) -> DataFrame:
        return self.materialize(station_dimension(self.catalog_rows), "stations")

    @cached_property
    def station_daily(self) -> DataFrame:
        return self.materialize(ingest.station_daily(self.table("station_files")), "station_daily")

    # ---- station selection and series -----------------------------------
    @cached_property
    def ranked_stations(self) -> DataFrame:
        return stations.ranked_candidates(self.sites, self.catalog_rows, self.stations)

    @cached_property
    def selected_stations(self) -> DataFrame:
        self.prefetch("stations", "station_daily")
        selected = stations.select_stations(self.sites, self.ranked_stations, self.station_daily)
        return self.materialize(selected, "selected_stations")

    @cached_property
    def station_detail(self) -> DataFrame:
        return stations.station_fill_detail(self.sites, self.selected_stations, self.station_daily)

    @cached_property
    def station_series(self) -> DataFrame:
        return self.materialize(stations.site_station_series(self.station_detail), "station_series")

    # ---- merge and climatology ------------------------------------------
    @cached_property
    def merged_detail(self) -> DataFrame:
        self.prefetch_sources()
        detail = merge.merged_detail(self.era5_daily, self.power_daily, self.imerg_daily, self.station_series)
        return self.materialize(detail, "merged_detail")

    @cached_property
    def merged(self) -> DataFrame:
        return merge.merge_sources(self.merged_detail)

    @cached_property
    def base_sources(self) -> DataFrame:
        return merge.base_source_select(self.era5_daily, self.power_daily, self.imerg_daily,
                                        self.station_series)

    @cached_property
    def eligible(self) -> DataFrame:
        return climatology.eligibility(self.merged)

    @cached_property
    def doy_stats_wide(self) -> DataFrame:
        return climatology.doy_stats_wide(self.merged)

    @cached_property
    def climatology_wide(self) -> DataFrame:
        return climatology.climatology_wide(self.doy_stats_wide)

    @cached_property
    def anomalies_wide(self) -> DataFrame:
        return climatology.anomalies_wide(self.merged, self.climatology_wide)

    @cached_property
    def anomalies(self) -> DataFrame:
        return climatology.daily_anomalies(self.anomalies_wide)
