"""Daily source tables from decoded responses: one row per key, winner by landing order.

Responses overlap (re-fetched windows, retried days), so every daily table is
made in two steps. The first reduces decoded rows to the *winner* of each key,
with its place in the landing order. Winners can be reduced again together with
rows that landed later, so a stored table of them is brought up to date without
the responses behind it. Aggregating on ``(site_id, date)`` spreads even a hot
site over many tasks, and the partial (map-side) aggregation keeps the shuffle
small. The second step applies the rules that look at all days of a site or
station, which are bounded by the calendar by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroclim.sources.era5 import ERA5_VARIABLES
from hydroclim.sources.power import POWER_VARIABLES
from hydroclim.sources.station_csv import STATION_VARIABLES, decode_station_csv


def era5_winners(rows: DataFrame) -> DataFrame:
    """The winning decoded ERA5 row per (site_id, date), with its provenance,
    the number of candidates and whether any candidate's response delivered
    the mean temperature. Rows that only mark a response lose to all others."""
    winner = F.min_by(F.struct(*ERA5_VARIABLES, "response_id", "ingest_seq", "pos"),
                      F.struct(F.col("pos") < 0, "ingest_seq", "response_id", "pos"))
    return (rows.groupBy("site_id", "date")
            .agg(winner.alias("_w"), F.count_if(F.col("pos") >= 0).alias("n_candidates"),
                 F.bool_or("has_mean").alias("has_mean"))
            .select("site_id", "date", "_w.*", "n_candidates", "has_mean"))


def era5_table(winners: DataFrame) -> DataFrame:
    """One row per (site_id, date) with ``mean_delivered``: whether any usable response of the site has the mean temperature.

    When none has, ``temp_mean`` is derived as ``(temp_max + temp_min) / 2`` on
    all of the site's rows; otherwise it is never derived, so days from
    responses without the field stay NULL (and are filled from POWER in the merge).
    """
    delivered = F.bool_or("has_mean").over(Window.partitionBy("site_id"))
    derived = (F.col("temp_max") + F.col("temp_min")) / 2
    return (winners.withColumn("mean_delivered", delivered).where(F.col("pos") >= 0)
            .withColumn("temp_mean", F.when(F.col("mean_delivered"), F.col("temp_mean")).otherwise(derived))
            .select("site_id", "date", *ERA5_VARIABLES, "mean_delivered"))


def era5_daily(decoded: DataFrame) -> DataFrame:
    """The ERA5 daily table: one row per (site_id, date), from one scan of the responses."""
    return era5_table(era5_winners(decoded)).drop("mean_delivered")


def power_winners(rows: DataFrame) -> DataFrame:
    """The POWER row of the lowest ``ingest_seq`` per (site_id, date), with its provenance."""
    winner = F.min_by(F.struct(*POWER_VARIABLES, "response_id", "ingest_seq"), F.struct("ingest_seq", "response_id"))
    return rows.groupBy("site_id", "date").agg(winner.alias("_w")).select("site_id", "date", "_w.*")


def power_daily(decoded: DataFrame) -> DataFrame:
    """The POWER daily table: one row per (site_id, date)."""
    return power_winners(decoded).select("site_id", "date", *POWER_VARIABLES)


def _has_value():
    return F.coalesce(*STATION_VARIABLES).isNotNull() & F.col("date").isNotNull()


def station_winners(lines: DataFrame) -> DataFrame:
    """Per (station_key, year), the lines of the newest usable file, one per date, and the file's header row.

    Lines come with their header rows, so a newer file replaces an older one
    even on days it no longer holds. An empty line gives way to a later line of
    the same date. Every date is reduced first, so a station-year downloaded
    many times costs a year of rows per task.
    """
    winner = F.min_by(F.struct(*STATION_VARIABLES, "ingest_seq", "file_id", "line_no"),
                      F.struct(F.negative("ingest_seq"), ~_has_value(), "file_id", "line_no"))
    newest = F.max("ingest_seq").over(Window.partitionBy("station_key", "year"))
    days = lines.groupBy("station_key", "year", "date").agg(winner.alias("_w")).select("station_key", "year", "date", "_w.*")
    # Dealt by station, the rows also serve the rule of the whole station below.
    return days.repartition("station_key").withColumn("_newest", newest).where(F.col("ingest_seq") == F.col("_newest")).drop("_newest")


def station_table(winners: DataFrame) -> DataFrame:
    """One row per (station_key, date) with any value; the first line counts where files of several years hold a date."""
    place = F.row_number().over(Window.partitionBy("station_key", "date").orderBy("year", "file_id", "line_no"))
    return winners.where(_has_value()).withColumn("_place", place).where("_place = 1").select("station_key", "date", *STATION_VARIABLES)


def station_daily(files: DataFrame) -> DataFrame:
    """The station daily table, from one scan of the files."""
    return station_table(station_winners(decode_station_csv(files, headers=True)))


def imerg_attempts(decoded: DataFrame) -> DataFrame:
    """Decoded satellite responses as rows that ``imerg_winners`` reduces."""
    order = ["ingest_seq", "response_id"]
    valid = F.when(F.col("precip_imerg").isNotNull(), F.struct(*order, "precip_imerg", "product"))
    return decoded.select("site_id", "date", valid.alias("valid"), F.struct(*order, "product").alias("first"), F.array("response_id").alias("responses"))


def imerg_winners(attempts: DataFrame) -> DataFrame:
    """Per (site_id, date): the earliest valid response, the earliest of all, and the ids of all, each once."""
    return (attempts.groupBy("site_id", "date")
            .agg(F.min("valid").alias("valid"), F.min("first").alias("first"),
                 F.array_distinct(F.flatten(F.collect_list("responses"))).alias("responses")))


def imerg_table(winners: DataFrame) -> DataFrame:
    """The stored satellite series, as ``imerg_daily`` gives it."""
    return winners.select("site_id", "date", F.col("valid.precip_imerg").alias("precip_imerg"),
                          F.coalesce("valid.product", "first.product").alias("product"), F.size("responses").cast("long").alias("n_attempts"))


def imerg_daily(decoded: DataFrame) -> DataFrame:
    """The stored satellite series: one row per (site_id, date).

    ``precip_imerg`` is the value of the lowest-``ingest_seq`` response of
    the day with a non-NULL value; ``product`` is that response's, or when
    every attempt failed, the first attempt's; ``n_attempts`` counts the
    day's responses.
    """
    order = F.struct("ingest_seq", "response_id")
    best_valid = F.min_by(F.struct("precip_imerg", "product"),
                          F.when(F.col("precip_imerg").isNotNull(), order))
    return (decoded.groupBy("site_id", "date")
            .agg(best_valid.alias("_v"), F.min_by("product", order).alias("_first_product"), F.count(F.lit(1)).alias("n_attempts"))
            .select("site_id", "date", F.col("_v.precip_imerg").alias("precip_imerg"),
                    F.coalesce(F.col("_v.product"), F.col("_first_product")).alias("product"),
                    "n_attempts"))


def imerg_best_by_product(decoded: DataFrame) -> DataFrame:
    """Per (site_id, date, product): the value of the lowest-``ingest_seq``
    response with a non-NULL value (rows without one are absent)."""
    return (decoded.where(F.col("precip_imerg").isNotNull())
            .groupBy("site_id", "date", "product")
            .agg(F.min_by("precip_imerg", F.struct("ingest_seq", "response_id")).alias("precip_imerg")))
