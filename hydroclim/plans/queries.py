"""The named queries of the workload, each a function of (spark, base folder).

``base`` is the folder holding the landed tables (``sites``,
``era5_responses``, ``power_responses``, ``imerg_responses``,
``catalog_responses``, ``station_files``, ``saved_series``). Every function
returns a DataFrame; jobs that write tables or files do so under the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroclim import config
from hydroclim.functions.calendar import with_calendar
from hydroclim.operators import climatology, gauges, ingest, merge, quality, satellite, stations, studies, summaries
from hydroclim.plans import updates
from hydroclim.plans.workload import Workload
from hydroclim.session import run_concurrently
from hydroclim.sources import era5
from hydroclim.sources.era5 import ERA5_VARIABLES
from hydroclim.sources.power import POWER_VARIABLES
from hydroclim.sources.saved_series import snapshot_health as _snapshot_health
from hydroclim.sources.station_csv import STATION_VARIABLES, decode_station_csv as _decode_station_csv
from hydroclim.sources.station_csv import resolved_headers
from hydroclim.streaming import ingest as stream_ingest

# ---------------------------------------------------------------- decoding

def decode_era5(spark: SparkSession, base: str) -> DataFrame:
    """ERA5 responses as one row per response and array position."""
    return Workload(spark, base).era5_rows


def decode_power(spark: SparkSession, base: str) -> DataFrame:
    """POWER responses as one row per response and day."""
    return Workload(spark, base).power_rows


def decode_imerg(spark: SparkSession, base: str) -> DataFrame:
    """Satellite responses as one row each, with the value or NULL."""
    return Workload(spark, base).imerg_rows.drop("lat_idx", "lon_idx")


def decode_station_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Catalog features as rows with derived station id and validity."""
    return Workload(spark, base).catalog_rows.drop("fetched_at")


def decode_station_csv(spark: SparkSession, base: str) -> DataFrame:
    """Station CSV data lines with the five measures resolved per file."""
    return _decode_station_csv(Workload(spark, base).table("station_files"))


def station_column_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Which header each measure was read from, per usable station file."""
    return resolved_headers(Workload(spark, base).table("station_files"))


def saved_series_reload(spark: SparkSession, base: str) -> DataFrame:
    """Saved daily series as a long table, latest save winning."""
    return Workload(spark, base).saved_long


def snapshot_health(spark: SparkSession, base: str) -> DataFrame:
    """Rows, rows with data and head check per saved series file."""
    return _snapshot_health(Workload(spark, base).table("saved_series"))


def payload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Responses that yield no data, with the first failing reason, written as a side table."""
    w = Workload(spark, base)
    q = quality.payload_quarantine(w.table("era5_responses"), w.table("power_responses"),
                                   w.table("imerg_responses"), w.table("catalog_responses"),
                                   w.table("station_files"))
    return w.materialize(q, "payload_quarantine")


def valid_stations(spark: SparkSession, base: str) -> DataFrame:
    """Valid and failing features per catalog search."""
    return quality.valid_stations(Workload(spark, base).table("catalog_responses"))


# --------------------------------------------------------------- ingestion

def era5_daily_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The ERA5 daily table, written to the shared folder."""
    return Workload(spark, base).era5_daily


def power_daily_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The POWER daily table, written to the shared folder."""
    return Workload(spark, base).power_daily


def station_daily_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The station daily table, written to the shared folder."""
    return Workload(spark, base).station_daily


def station_catalog_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The validated station dimension, written to the shared folder."""
    return Workload(spark, base).stations


def dedupe_by_date(spark: SparkSession, base: str) -> DataFrame:
    """The winning ERA5 response per site and day, with the number of candidates."""
    return (ingest.era5_winners(Workload(spark, base).era5_rows)
            .select("site_id", "date", "response_id", "ingest_seq", F.col("n_candidates").cast("long")))


def era5_mean_temp_source(spark: SparkSession, base: str) -> DataFrame:
    """Whether each site's ERA5 mean temperature was delivered or derived."""
    rows = ingest.era5_table(ingest.era5_winners(era5.decode_era5(Workload(spark, base).table("era5_responses"), markers=True)))
    return rows.groupBy("site_id").agg(F.bool_or("mean_delivered").alias("mean_delivered"), F.count(F.lit(1)).alias("n_rows"),
                                       F.count("temp_mean").alias("n_mean"))


def _streamed(spark: SparkSession, base: str, table: str, job: str) -> DataFrame:
    return stream_ingest.ingest_all(spark, base, table, Workload(spark, base).standing_folder(job))


def imerg_resumable_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Satellite responses ingested as a restartable stream; earliest valid value per day."""
    t = _streamed(spark, base, "imerg_responses", "imerg_stream")
    return t.select("site_id", "date", "precip_imerg", "product", "n_attempts")


def era5_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The ERA5 daily table maintained from a restartable stream of responses."""
    t = _streamed(spark, base, "era5_responses", "era5_stream")
    return t.select("site_id", "date", *ERA5_VARIABLES)


def power_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The POWER daily table maintained from a restartable stream of responses."""
    t = _streamed(spark, base, "power_responses", "power_stream")
    return t.select("site_id", "date", *POWER_VARIABLES)


def station_file_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The station daily table maintained from a restartable stream of downloads."""
    t = _streamed(spark, base, "station_files", "station_stream")
    return t.select("station_key", "date", *STATION_VARIABLES)


# ----------------------------------------------------- periods and satellite

def backfill_windows(spark: SparkSession, base: str) -> DataFrame:
    """ERA5 and POWER request windows per site."""
    w = Workload(spark, base)
    return satellite.backfill_windows(w.sites, w.as_of)


def normalize_period(spark: SparkSession, base: str) -> DataFrame:
    """Clamped years and concrete satellite bounds per site."""
    w = Workload(spark, base)
    return satellite.normalize_period(w.sites, w.as_of)


def imerg_date_spine(spark: SparkSession, base: str) -> DataFrame:
    """Expected satellite days per site."""
    w = Workload(spark, base)
    return satellite.imerg_date_spine(w.sites, w.as_of)


def _routed(w: Workload) -> DataFrame:
    return satellite.imerg_product_routing(satellite.imerg_date_spine(w.sites, w.as_of), w.as_of)


def imerg_product_routing(spark: SparkSession, base: str) -> DataFrame:
    """Final or Late product per expected satellite day."""
    return _routed(Workload(spark, base))


def imerg_product_day_counts(spark: SparkSession, base: str) -> DataFrame:
    """Expected days per product and site."""
    return satellite.imerg_product_day_counts(_routed(Workload(spark, base)))


def granule_manifest(spark: SparkSession, base: str) -> DataFrame:
    """File path and cell selector per expected satellite day."""
    w = Workload(spark, base)
    return satellite.granule_manifest(_routed(w), w.sites)


def grid_snap(spark: SparkSession, base: str) -> DataFrame:
    """Satellite grid cell of each located site."""
    return satellite.grid_snap(Workload(spark, base).sites)


def location_labels(spark: SparkSession, base: str) -> DataFrame:
    """File tag and display label of each located site."""
    return Workload(spark, base).site_tags


def imerg_grid_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each site's expected days read from a shared grid of decoded values."""
    w = Workload(spark, base)
    return satellite.imerg_grid_lookup(_routed(w), w.sites, satellite.imerg_grid(w.imerg_rows))


def imerg_missing_days(spark: SparkSession, base: str) -> DataFrame:
    """Expected satellite days with no stored valid value."""
    w = Workload(spark, base)
    return satellite.imerg_missing_days(satellite.imerg_date_spine(w.sites, w.as_of), w.imerg_daily)


def imerg_patch_missing(spark: SparkSession, base: str) -> DataFrame:
    """Saved satellite series patched with recovered values."""
    w = Workload(spark, base)
    return satellite.imerg_patch_missing(w.saved_long, w.imerg_daily)


def retry_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Still-missing satellite days of sites where they are a minority."""
    return satellite.retry_candidates(Workload(spark, base).imerg_daily)


def satellite_series_update(spark: SparkSession, base: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Every expected satellite day with its saved or newly landed value, or the product to request.

    The series is kept in the shared folder and the next run starts from it;
    the requests for missing days are written beside it.
    """
    return updates.update_satellite_series(Workload(spark, base, as_of)).series


def imerg_late_final_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Final minus Late satellite values where both exist."""
    return satellite.late_final_revisions(ingest.imerg_best_by_product(Workload(spark, base).imerg_rows))


# ------------------------------------------------------------------ stations

def haversine_distance(spark: SparkSession, base: str) -> DataFrame:
    """Distance from each located site to each valid station of its searches."""
    w = Workload(spark, base)
    pairs = stations.catalog_station_pairs(w.catalog_rows, smallest_radius=False)
    return stations.site_station_distances(stations.located_sites(w.sites), pairs, w.stations)


def station_bbox_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Catalogued stations inside each searching site's box."""
    w = Workload(spark, base)
    return stations.box_candidates(stations.station_sites(w.sites), w.stations)


def station_radius_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Box size used per searching site, doubled when the first finds nothing."""
    w = Workload(spark, base)
    return stations.radius_fallback(w.sites, w.stations)


def nearest_stations(spark: SparkSession, base: str) -> DataFrame:
    """The nearest eight candidate stations per site."""
    w = Workload(spark, base)
    return stations.nearest_stations(w.ranked_stations, w.stations)


def select_stations(spark: SparkSession, base: str) -> DataFrame:
    """The first stations in distance order that deliver data for the requested years."""
    return Workload(spark, base).selected_stations


def station_roles(spark: SparkSession, base: str) -> DataFrame:
    """Primary and gap-fill stations per site with catalog details."""
    w = Workload(spark, base)
    return stations.station_roles(w.selected_stations, w.stations)


def site_station_series(spark: SparkSession, base: str) -> DataFrame:
    """One gap-filled station series per site and day."""
    return Workload(spark, base).station_series


def station_gap_fill(spark: SparkSession, base: str) -> DataFrame:
    """Which selected station supplied each station value."""
    return stations.station_gap_fill(Workload(spark, base).station_detail)


# --------------------------------------------------------------------- merge

def base_source_select(spark: SparkSession, base: str) -> DataFrame:
    """Base source per site, its days and the days other sources would add."""
    return Workload(spark, base).base_sources


def merge_sources(spark: SparkSession, base: str) -> DataFrame:
    """The merged daily table: 27 variables on the base source's dates."""
    return Workload(spark, base).merged


def site_rerun(spark: SparkSession, base: str, use_satellite: bool = True, use_stations: bool = True,
               stored: dict[str, str] | None = None) -> DataFrame:
    """The merged daily table of every site in its own years, from saved ERA5 series where usable.

    ``stored`` names daily tables of an earlier run to start from instead of building them.
    """
    return updates.rerun_sites(Workload(spark, base), use_satellite, use_stations, stored).merged


def cross_source_fill(spark: SparkSession, base: str) -> DataFrame:
    """ERA5 values that came from POWER in the merge."""
    return merge.cross_source_fill(Workload(spark, base).merged_detail)


def fill_audit(spark: SparkSession, base: str) -> DataFrame:
    """Values filled per donor station and by POWER."""
    w = Workload(spark, base)
    return summaries.fill_audit(stations.station_gap_fill(w.station_detail),
                                merge.cross_source_fill(w.merged_detail))


def hydro_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Month, year, day of year, season and water year per merged site-day."""
    return with_calendar(Workload(spark, base).merged.select("site_id", "date"))


def chronological_series(spark: SparkSession, base: str) -> DataFrame:
    """Each merged site-day numbered in date order within its site.

    The numbering is a count of the site's earlier days; a site's merged days
    are bounded by its calendar span, so the per-site window stays small.
    """
    m = Workload(spark, base).merged.select("site_id", "date")
    return m.withColumn("seq", F.row_number().over(Window.partitionBy("site_id").orderBy("date")).cast("int"))


# ---------------------------------------------------------------- climatology

def eligible_variables(spark: SparkSession, base: str) -> DataFrame:
    """Per site and variable: values, and usability for summaries and anomalies."""
    return Workload(spark, base).eligible


def doy_stats(spark: SparkSession, base: str) -> DataFrame:
    """Day-of-year mean and sample deviation per eligible site-variable."""
    w = Workload(spark, base)
    return climatology.doy_stats(w.doy_stats_wide, w.climatology_wide)


def smooth_climatology(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed day-of-year climatology per eligible site-variable."""
    return climatology.smooth_climatology(Workload(spark, base).climatology_wide)


def climatology_update(spark: SparkSession, base: str) -> DataFrame:
    """The smoothed climatology, brought up to date from stored moments: days counted by an earlier run are not counted again."""
    return updates.update_climatology(Workload(spark, base))


def daily_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly and z-score per site, eligible variable and day."""
    return Workload(spark, base).anomalies


def attach_climatology(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed climatology attached to each merged site-day and eligible variable."""
    return climatology.attach_climatology(Workload(spark, base).anomalies_wide)


def extreme_days(spark: SparkSession, base: str, threshold: float = config.Z_THRESHOLD) -> DataFrame:
    """Days with |z| at or above the threshold."""
    return climatology.extreme_days(Workload(spark, base).anomalies, threshold)


def anomaly_class(spark: SparkSession, base: str, threshold: float = config.Z_THRESHOLD) -> DataFrame:
    """high / low / normal per scored day."""
    return climatology.classify_anomalies(Workload(spark, base).anomalies, threshold)


def anomaly_class_counts(spark: SparkSession, base: str, threshold: float = config.Z_THRESHOLD) -> DataFrame:
    """Class counts per site, variable, water year and season."""
    return climatology.anomaly_class_counts(Workload(spark, base).anomalies_wide, threshold)


# ----------------------------------------------------------------- summaries

def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset, site and value column: counts, range and moments."""
    w = Workload(spark, base)
    w.prefetch_sources()
    return summaries.column_profile({
        "ERA5Land": (w.era5_daily, ERA5_VARIABLES),
        "POWER": (w.power_daily, POWER_VARIABLES),
        "IMERG": (w.imerg_daily, ["precip_imerg"]),
        "ECCC": (w.station_series, STATION_VARIABLES),
    })


def seasonal_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean, max and total per site, variable, water year and season."""
    w = Workload(spark, base)
    return summaries.seasonal_summary(w.merged, w.eligible)


def monthly_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean per site, variable, calendar year and month."""
    w = Workload(spark, base)
    return summaries.monthly_mean(w.merged, w.eligible)


def year_month_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Monthly means as a year-by-month matrix."""
    w = Workload(spark, base)
    return summaries.year_month_matrix(summaries.monthly_mean(w.merged, w.eligible))


def freeze_thaw_days(spark: SparkSession, base: str) -> DataFrame:
    """Freeze-thaw days per site, water year and season."""
    w = Workload(spark, base)
    return summaries.freeze_thaw_days(w.merged, w.eligible)


def temperature_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Daily max / min temperature with the freeze-thaw flag."""
    w = Workload(spark, base)
    return summaries.temperature_envelope(w.merged, w.eligible)


def water_year_precip_totals(spark: SparkSession, base: str) -> DataFrame:
    """Precipitation totals per site, source and water year."""
    w = Workload(spark, base)
    return summaries.water_year_precip_totals(w.merged, w.eligible)


def precip_source_diff(spark: SparkSession, base: str) -> DataFrame:
    """Daily primary-minus-other precipitation differences."""
    w = Workload(spark, base)
    return summaries.precip_source_diff(w.merged, w.eligible)


def source_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Days covered per usable variable with registry details."""
    return summaries.source_coverage(Workload(spark, base).eligible)


def series_panel(spark: SparkSession, base: str, group: str = "COMBINED") -> DataFrame:
    """Daily values and climatology of a variable group (default: the combined overview)."""
    return summaries.series_panel(Workload(spark, base).anomalies_wide, group)


def soil_layer_panel(spark: SparkSession, base: str) -> DataFrame:
    """Daily soil moisture per usable layer."""
    w = Workload(spark, base)
    return summaries.soil_layer_panel(w.merged, w.eligible)


def extreme_spells(spark: SparkSession, base: str, min_days: int = 3) -> DataFrame:
    """Heat waves, cold and wet spells: runs of consecutive extreme days."""
    return studies.extreme_spells(anomaly_class(spark, base), min_days)


def gauge_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Gridded and satellite values scored against the ground stations."""
    return studies.gauge_comparison(Workload(spark, base).merged)


def seasonal_trends(spark: SparkSession, base: str, min_share: float = 0.9) -> DataFrame:
    """How fast each variable changes over the years, season by season."""
    return studies.seasonal_trends(seasonal_summary(spark, base), min_share)


def precip_accumulation_maxima(spark: SparkSession, base: str, durations: tuple[int, ...] = (1, 3, 7, 30)) -> DataFrame:
    """Each water year's largest precipitation totals over runs of days."""
    return studies.precip_accumulation_maxima(Workload(spark, base).merged, durations)


def precip_return_levels(spark: SparkSession, base: str, min_share: float = 0.9, min_years: int = 10,
                         return_periods: tuple[int, ...] = (2, 5, 10, 25, 50, 100)) -> DataFrame:
    """Design precipitation: the totals reached once in so many years on average."""
    return studies.precip_return_levels(precip_accumulation_maxima(spark, base), min_share, min_years, return_periods)


def drought_index(spark: SparkSession, base: str, n_months: tuple[int, ...] = (1, 3, 6, 12), min_share: float = 0.9,
                  min_years: int = 10) -> DataFrame:
    """How dry or wet each month was for its time of year, over 1 to 12 months."""
    return studies.drought_index(Workload(spark, base).era5_daily, n_months, min_share, min_years)


def snow_seasons(spark: SparkSession, base: str, min_depth: float = 1.0) -> DataFrame:
    """When each winter's lasting snow cover began, peaked and melted out."""
    return studies.snow_seasons(Workload(spark, base).merged, min_depth)


def gauge_corrected_series(spark: SparkSession, base: str) -> DataFrame:
    """Gridded and satellite series distributed like the measured ones."""
    return gauges.gauge_corrected_series(Workload(spark, base).merged)


def station_neighbour_check(spark: SparkSession, base: str, radius_km: float = 150.0, threshold: float = 4.0) -> DataFrame:
    """Station temperatures that do not fit those of the stations around."""
    w = Workload(spark, base)
    w.prefetch("stations", "station_daily")
    return gauges.station_neighbour_check(w.station_daily, w.stations, radius_km, threshold)
