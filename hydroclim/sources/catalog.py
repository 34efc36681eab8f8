"""Station catalog search responses (GeoJSON feature collections)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Properties are read as raw text per key: that keeps key presence (an absent
# name becomes 'Unknown', a present null stays NULL) and reads numeric ids
# whatever their JSON type.
CATALOG_BODY_SCHEMA = T.StructType([T.StructField("features", T.ArrayType(T.StructType([
    T.StructField("properties", T.MapType(T.StringType(), T.StringType()))
])))])


def record_date(text: Column) -> Column:
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def station_id_of(props: Column) -> Column:
    """STATION_ID as text when present, not NULL and not 0, else a non-empty CLIMATE_ID."""
    sid = F.trim(props["STATION_ID"])
    cid = props["CLIMATE_ID"]
    sid_ok = sid.isNotNull() & (sid != "") & (F.coalesce(sid.try_cast("double"), F.lit(1.0)) != 0)
    return F.when(sid_ok, sid).when(cid.isNotNull() & (cid != ""), cid)


def parse_catalog(responses: DataFrame) -> DataFrame:
    """Add ``_features`` (NULL unless the body holds a ``features`` array) to status-200 responses."""
    return (responses.where(F.col("status") == 200)
            .withColumn("_features", F.from_json("body", CATALOG_BODY_SCHEMA)["features"]))


def decode_station_catalog(responses: DataFrame) -> DataFrame:
    """One row per returned feature with the derived station id and a validity flag.

    Valid means both record dates, both coordinates and a station id exist.
    """
    feats = parse_catalog(responses).select(
        "response_id", "site_id", "radius_km", "fetched_at",
        F.posexplode("_features").alias("feature_pos", "_f"))
    p = F.col("_f.properties")
    lat = p["LATITUDE"].try_cast("double")
    lon = p["LONGITUDE"].try_cast("double")
    out = feats.select(
        "response_id", F.col("feature_pos").cast("int").alias("feature_pos"), "site_id", "radius_km",
        station_id_of(p).alias("station_id"),
        F.when(F.map_contains_key(p, "STATION_NAME"), p["STATION_NAME"]).otherwise(F.lit("Unknown")).alias("name"),
        F.when(F.map_contains_key(p, "CLIMATE_ID"), p["CLIMATE_ID"]).otherwise(F.lit("")).alias("climate_id"),
        lat.alias("lat"), lon.alias("lon"),
        record_date(p["DLY_FIRST_DATE"]).alias("first_date"),
        record_date(p["DLY_LAST_DATE"]).alias("last_date"),
        "fetched_at")
    valid = (F.col("first_date").isNotNull() & F.col("last_date").isNotNull()
             & F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("station_id").isNotNull())
    return out.withColumn("valid", valid)


def station_dimension(decoded: DataFrame) -> DataFrame:
    """Valid stations, one row per station id; the latest fetched feature wins."""
    best = F.max_by(F.struct("name", "climate_id", "lat", "lon", "first_date", "last_date"),
                    F.struct("fetched_at", "response_id", F.negative("feature_pos")))
    return (decoded.where("valid")
            .groupBy("station_id").agg(best.alias("s"))
            .select("station_id", "s.*"))
