"""NASA POWER responses: ``{parameter: {yyyyMMdd: value}}`` maps to daily rows.

The per-parameter maps of one response are zipped inside the row, so a response
becomes its daily rows without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroclim import config
from hydroclim.functions.numbers import nan_to_null

#: Provider parameter -> canonical variable. The last five feed the ERA5
#: fallback in the merge and are dropped afterwards.
POWER_PARAMETERS = {
    "PRECTOTCORR": "precip_power",
    "SNODP": "snow_depth",
    "GWETTOP": "soil_moist_sfc",
    "GWETROOT": "soil_moist_root",
    "GWETPROF": "soil_moist_prof",
    "RH2M": "humidity",
    "T2MDEW": "dewpoint",
    "PS": "pressure",
    "CLOUD_AMT": "cloud_cover",
    "WS10M": "wind_mean",
    "T2M_RANGE": "temp_range",
    "T2M": "_pw_temp_mean",
    "T2M_MAX": "_pw_temp_max",
    "T2M_MIN": "_pw_temp_min",
    "WS10M_MAX": "_pw_wind_max",
    "ALLSKY_SFC_SW_DWN": "_pw_solar_rad",
}
POWER_VARIABLES = list(POWER_PARAMETERS.values())
POWER_MAIN_VARIABLES = POWER_VARIABLES[:11]
POWER_FALLBACK_VARIABLES = POWER_VARIABLES[11:]

#: Unit conversions applied on decode: surface pressure kPa -> hPa.
UNIT_FACTORS = {"pressure": 10.0}

POWER_BODY_SCHEMA = T.StructType([T.StructField("properties", T.StructType([
    T.StructField("parameter", T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType())))
]))])


def parse_power(responses: DataFrame) -> DataFrame:
    """Add ``_param`` (NULL unless the body holds ``properties.parameter``) to
    responses with status 200."""
    return (responses.where(F.col("status") == 200)
            .withColumn("_param", F.from_json("body", POWER_BODY_SCHEMA)["properties"]["parameter"]))


def _days(param):
    """The response's days as an array of structs: day key, then a value per parameter.

    Parameters nearly always list the same days in the same order; their values
    are then taken by position. Only other responses are matched key by key.
    """
    names = list(POWER_PARAMETERS)
    days = F.coalesce(*[F.map_keys(param[p]) for p in names])
    alike = reduce(and_, [F.coalesce(F.map_keys(param[p]) == days, F.lit(True)) for p in names])
    none = F.array().cast(T.ArrayType(T.DoubleType()))
    by_place = F.arrays_zip(days.alias("day"), *[F.coalesce(F.map_values(param[p]), none).alias(p) for p in names])
    schema = T.ArrayType(T.StructType([T.StructField("day", T.StringType())] + [T.StructField(p, T.DoubleType()) for p in names]))
    by_key = F.transform(F.map_entries(_by_day(param)), lambda e: F.struct(e["key"].alias("day"), *[e["value"][p].alias(p) for p in names]))
    return F.when(alike, by_place.cast(schema)).otherwise(by_key.cast(schema))


def _by_day(param):
    """Zip the parameters' day maps into one map: day key -> struct of values."""
    empty = F.create_map().cast(T.MapType(T.StringType(), T.DoubleType()))
    names = list(POWER_PARAMETERS)
    maps = [F.coalesce(param[p], empty) for p in names]
    acc = F.transform_values(maps[0], lambda k, v: F.struct(v.alias(names[0])))
    for i in range(1, len(names)):
        acc = F.map_zip_with(acc, maps[i], _append_field(names[:i], names[i]))
    return acc


def _append_field(prev, name):
    def merge(key, acc, value):
        return F.struct(*[acc[n].alias(n) for n in prev], value.alias(name))
    return merge


def _clean(value, variable):
    v = nan_to_null(F.when(value != config.POWER_SENTINEL, value))
    factor = UNIT_FACTORS.get(variable)
    return v * factor if factor else v


def decode_power(responses: DataFrame) -> DataFrame:
    """One row per usable response and day key found under any parameter.

    Exactly -999.0 and NaN are NULL, a parameter the response lacks is NULL,
    and pressure is converted to hPa. No deduplication across responses.
    """
    u = parse_power(responses)
    # A missing map yields no rows: unusable bodies drop out here.
    exploded = u.select("response_id", "site_id", "ingest_seq", F.inline(_days(F.col("_param"))))
    cols = [F.col("response_id"), F.col("site_id"), F.col("ingest_seq"),
            F.try_to_date(F.col("day"), "yyyyMMdd").alias("date")]
    cols += [_clean(F.col(p), v).alias(v) for p, v in POWER_PARAMETERS.items()]
    return exploded.select(*cols)
