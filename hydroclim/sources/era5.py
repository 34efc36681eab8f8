"""ERA5-Land reanalysis responses: parallel daily arrays to daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroclim.functions.calendar import iso_date
from hydroclim.functions.numbers import nan_to_null

#: Provider field -> canonical variable, in registry order.
ERA5_FIELDS = {
    "precipitation_sum": "precip_era5",
    "rain_sum": "rain",
    "snowfall_sum": "snowfall",
    "temperature_2m_mean": "temp_mean",
    "temperature_2m_max": "temp_max",
    "temperature_2m_min": "temp_min",
    "wind_speed_10m_max": "wind_max",
    "wind_gusts_10m_max": "wind_gust",
    "shortwave_radiation_sum": "solar_rad",
    "et0_fao_evapotranspiration": "et0",
}
ERA5_VARIABLES = list(ERA5_FIELDS.values())
MEAN_FIELD = "temperature_2m_mean"

_DAILY = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(f, T.ArrayType(T.DoubleType())) for f in ERA5_FIELDS]
)
ERA5_BODY_SCHEMA = T.StructType([T.StructField("daily", _DAILY)])


def _has_mean(daily_struct):
    # The cheap tests come first; the key lookup re-parses the body and runs
    # only for a null field whose name still appears in the text.
    keys = F.from_json(F.get_json_object("body", "$.daily"),
                       T.MapType(T.StringType(), T.StringType()))
    return (daily_struct[MEAN_FIELD].isNotNull()
            | (F.col("body").contains(f'"{MEAN_FIELD}"')
               & F.coalesce(F.array_contains(F.map_keys(keys), MEAN_FIELD), F.lit(False))))


def parse_era5(responses: DataFrame) -> DataFrame:
    """Add ``_daily`` (the parsed arrays, NULL when the body has no ``daily``
    object) and ``has_mean`` (``daily`` holds the mean-temperature field, even
    if all its values are null) to responses with status 200."""
    return (responses.where(F.col("status") == 200)
            .withColumn("_daily", F.from_json("body", ERA5_BODY_SCHEMA)["daily"])
            .withColumn("has_mean", _has_mean(F.col("_daily"))))


def decode_era5(responses: DataFrame, markers: bool = False) -> DataFrame:
    """One row per usable response and position of ``daily.time``.

    Usable: status 200 and a body that is a JSON object holding a ``daily``
    object. Values are the fields' entries at that position; a JSON null,
    NaN or an absent field gives NULL. Nothing is merged or derived here:
    ``temp_mean`` is only the delivered field. With ``markers`` each usable
    response adds a row of its own (``pos`` -1, no date, no values), so that what
    holds for whole responses is known from the same scan.
    """
    u = parse_era5(responses)
    daily = F.col("_daily")

    # One small struct per position, built inside the row; exploding it keeps
    # each output row to its own day instead of dragging the response's
    # arrays along. A missing ``time`` array yields no rows, so unusable
    # bodies drop out without a second parse for a filter.
    def day(t, i):
        values = [nan_to_null(F.get(daily[f], i)).alias(v) for f, v in ERA5_FIELDS.items()]
        return F.struct(i.cast("int").alias("pos"),
                        iso_date(t).alias("date"), *values)

    found = F.transform(daily["time"], day)
    if markers:
        marker = F.struct(F.lit(-1).alias("pos"), F.lit(None).cast("date").alias("date"),
                          *[F.lit(None).cast("double").alias(v) for v in ERA5_VARIABLES])
        found = F.when(daily.isNotNull(), F.concat(F.array(marker), F.coalesce(found, F.array())))
    days = u.select("response_id", "site_id", "ingest_seq", "has_mean", F.inline(found))
    return days.select("response_id", "pos", "site_id", "ingest_seq", "date", *ERA5_VARIABLES, "has_mean")
