"""Payload validation: which landed responses yield no data, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroclim.sources.catalog import CATALOG_BODY_SCHEMA, record_date, station_id_of
from hydroclim.sources.era5 import ERA5_BODY_SCHEMA
from hydroclim.sources.imerg import imerg_value, is_html
from hydroclim.sources.power import POWER_BODY_SCHEMA
from hydroclim.sources.station_csv import body_text, is_usable_text


def _reason(status, body, is_json, has_data):
    return (F.when(status.isNull() | body.isNull(), F.lit("no_response"))
            .when(status != 200, F.lit("http_status"))
            .when(is_html(body), F.lit("html"))
            .when(~is_json, F.lit("not_json"))
            .when(~has_data, F.lit("no_data")))


def _json_object(body):
    return F.json_object_keys(body).isNotNull()


def payload_quarantine(era5: DataFrame, power: DataFrame, imerg: DataFrame,
                       catalog: DataFrame, station_files: DataFrame) -> DataFrame:
    """Every landed response that yields no data, with the first failing reason."""
    st, b = F.col("status"), F.col("body")
    parts = [
        era5.select(F.lit("era5").alias("source"), F.col("response_id").alias("id"), "site_id", "status",
                    _reason(st, b, _json_object(b),
                            F.from_json(b, ERA5_BODY_SCHEMA)["daily"].isNotNull()).alias("reason")),
        power.select(F.lit("power").alias("source"), F.col("response_id").alias("id"), "site_id", "status",
                     _reason(st, b, _json_object(b),
                             F.from_json(b, POWER_BODY_SCHEMA)["properties"]["parameter"].isNotNull()).alias("reason")),
        catalog.select(F.lit("catalog").alias("source"), F.col("response_id").alias("id"), "site_id", "status",
                       _reason(st, b, _json_object(b),
                               F.from_json(b, CATALOG_BODY_SCHEMA)["features"].isNotNull()).alias("reason")),
        imerg.select(F.lit("imerg").alias("source"), F.col("response_id").alias("id"), "site_id", "status",
                     _reason(st, b, F.lit(True), imerg_value(st, b).isNotNull()).alias("reason")),
    ]
    text = body_text(b)
    parts.append(station_files.select(
        F.lit("station_file").alias("source"), F.col("file_id").alias("id"),
        F.lit(None).cast("long").alias("site_id"), "status",
        (F.when(st.isNull() | b.isNull(), F.lit("no_response"))
         .when(st != 200, F.lit("http_status"))
         .when(is_html(text), F.lit("html"))
         .when(~is_usable_text(text), F.lit("no_data"))).alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("reason").isNotNull())


def valid_stations(catalog: DataFrame) -> DataFrame:
    """Per catalog search with a features array: features, valid ones, and why
    the others fail (missing record date, then coordinate, then id).

    Counted inside each response's feature array, so no shuffle is needed.
    """
    feats = F.from_json(F.col("body"), CATALOG_BODY_SCHEMA)["features"]
    r = catalog.where(F.col("status") == 200).withColumn("_f", feats).where(F.col("_f").isNotNull())

    def dates_ok(f):
        p = f["properties"]
        return record_date(p["DLY_FIRST_DATE"]).isNotNull() & record_date(p["DLY_LAST_DATE"]).isNotNull()

    def coords_ok(f):
        p = f["properties"]
        return p["LATITUDE"].try_cast("double").isNotNull() & p["LONGITUDE"].try_cast("double").isNotNull()

    def id_ok(f):
        return station_id_of(f["properties"]).isNotNull()

    def count(pred):
        return F.size(F.filter(F.col("_f"), pred)).cast("long")

    return r.select(
        "response_id", "site_id", F.size("_f").cast("long").alias("n_features"),
        count(lambda f: dates_ok(f) & coords_ok(f) & id_ok(f)).alias("n_valid"),
        count(lambda f: ~dates_ok(f)).alias("n_no_dates"),
        count(lambda f: dates_ok(f) & ~coords_ok(f)).alias("n_no_coords"),
        count(lambda f: dates_ok(f) & coords_ok(f) & ~id_ok(f)).alias("n_no_id"))
