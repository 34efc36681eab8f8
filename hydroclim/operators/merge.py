"""Merging the four daily sources of each site onto one base source's dates.

The base is the first source, in the order ERA5, POWER, IMERG, stations,
that has any row for the site; the merged table holds exactly the base's
dates. Other sources attach by (site_id, date); five ERA5 variables fall
back to POWER's equivalents where ERA5 has nothing. Precipitation columns
are never blended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroclim.sources.era5 import ERA5_VARIABLES
from hydroclim.sources.power import POWER_MAIN_VARIABLES
from hydroclim.sources.registry import MERGED_VARIABLES, registry_lookup
from hydroclim.sources.station_csv import STATION_VARIABLES

#: Source names in base-priority order.
SOURCE_ORDER = ["ERA5Land", "POWER", "IMERG", "ECCC"]

#: ERA5 variable -> POWER fallback column.
POWER_FALLBACK = {
    "temp_mean": "_pw_temp_mean",
    "temp_max": "_pw_temp_max",
    "temp_min": "_pw_temp_min",
    "wind_max": "_pw_wind_max",
    "solar_rad": "_pw_solar_rad",
}


def stacked_days(era5: DataFrame, power: DataFrame, imerg: DataFrame, station: DataFrame) -> DataFrame:
    """One row per (site_id, date) found in any source, with the columns of all.

    The sources are stacked and reduced together, so each is scanned once and
    all rows move once, dealt by site; a site's rows are bounded by the calendar
    here. ``priority`` is the site's base source (1-4), ``day_priority`` the
    first source that has the day: where they are equal, the base has it.
    """
    fallback = [F.col(v).alias(f"_era5_{v}") if v in POWER_FALLBACK else F.col(v) for v in ERA5_VARIABLES]
    columns = [fallback, [*POWER_MAIN_VARIABLES, *POWER_FALLBACK.values()], ["precip_imerg"], STATION_VARIABLES]
    parts = [df.select("site_id", "date", F.lit(place).alias("day_priority"), *own)
             for place, (df, own) in enumerate(zip([era5, power, imerg, station], columns), 1)]
    stacked = reduce(lambda done, part: done.unionByName(part, allowMissingColumns=True), parts)
    # A source has one row per key, so the largest value is its only one.
    values = [F.max(c).alias(c) for c in stacked.columns if c not in ("site_id", "date", "day_priority")]
    days = stacked.repartition("site_id").groupBy("site_id", "date").agg(F.min("day_priority").alias("day_priority"), *values)
    return days.withColumn("priority", F.min("day_priority").over(Window.partitionBy("site_id")))


def source_name(priority) -> F.Column:
    return registry_lookup(priority, {i + 1: n for i, n in enumerate(SOURCE_ORDER)})


def base_source_select(era5: DataFrame, power: DataFrame, imerg: DataFrame, station: DataFrame) -> DataFrame:
    """Per site: base source, its day count, and days other sources hold that the base lacks."""
    from_base = F.col("day_priority") == F.col("priority")
    stats = (stacked_days(era5, power, imerg, station).groupBy("site_id")
             .agg(F.count_if(from_base).alias("n_days"), F.count_if(~from_base).alias("lost_days"), F.min("priority").alias("priority")))
    return stats.select("site_id", source_name(F.col("priority")).alias("base_source"),
                        F.col("n_days").cast("long"), F.col("lost_days").cast("long"))


def merged_detail(era5: DataFrame, power: DataFrame, imerg: DataFrame, station: DataFrame) -> DataFrame:
    """Merged rows with the 27 variables plus the raw ERA5 values and POWER
    fallbacks of the five filled variables (``_era5_<v>``, ``_pw_*``)."""
    days = stacked_days(era5, power, imerg, station).where(F.col("day_priority") == F.col("priority"))
    filled = {v: F.coalesce(F.col(f"_era5_{v}"), F.col(pw_col)) for v, pw_col in POWER_FALLBACK.items()}
    return days.drop("day_priority", "priority").withColumns(filled)


def merge_sources(detail: DataFrame) -> DataFrame:
    """The merged daily table: one row per (site_id, date), 27 variables."""
    return detail.select("site_id", "date", *MERGED_VARIABLES)


def cross_source_fill(detail: DataFrame) -> DataFrame:
    """Merged values of the five fallback variables that came from POWER."""
    rows = detail.select("site_id", "date", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"_era5_{v}").alias("_era5"), F.col(pw).alias("value"))
        for v, pw in POWER_FALLBACK.items()])).alias("_f"))
    return (rows.where(F.col("_f._era5").isNull() & F.col("_f.value").isNotNull())
            .select("site_id", "date", "_f.variable", "_f.value"))
