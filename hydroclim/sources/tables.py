"""Reading the landed tables by name, as batches or as streams.

A table ``name`` under a folder ``base`` is either one Parquet file
``base/name.parquet`` or a folder of Parquet files at that path. Schemas are
explicit so that a stream never has to infer one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("label", T.StringType()),
    T.StructField("start_year", T.IntegerType()),
    T.StructField("end_year", T.IntegerType()),
    T.StructField("imerg_start", T.StringType()),
    T.StructField("imerg_end", T.StringType()),
    T.StructField("use_imerg", T.BooleanType()),
    T.StructField("use_stations", T.BooleanType()),
    T.StructField("radius_km", T.DoubleType()),
    T.StructField("max_stations", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

_REANALYSIS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("chunk_start", T.DateType()),
    T.StructField("chunk_end", T.DateType()),
    T.StructField("variant", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("body", T.StringType()),
])
ERA5_RESPONSES = _REANALYSIS
POWER_RESPONSES = _REANALYSIS

IMERG_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("product", T.StringType()),
    T.StructField("lat_idx", T.IntegerType()),
    T.StructField("lon_idx", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("body", T.StringType()),
])

CATALOG_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("radius_km", T.DoubleType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

STATION_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("station_key", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("body", T.BinaryType()),
])

SAVED_SERIES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("saved_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "sites": SITES,
    "era5_responses": ERA5_RESPONSES,
    "power_responses": POWER_RESPONSES,
    "imerg_responses": IMERG_RESPONSES,
    "catalog_responses": CATALOG_RESPONSES,
    "station_files": STATION_FILES,
    "saved_series": SAVED_SERIES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of a landed table with its explicit schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def _located(spark: SparkSession, base: str, name: str):
    """The file system that holds a table, and the table's path in it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def table_bytes(spark: SparkSession, base: str, name: str) -> int:
    """The size of a landed table's files."""
    files, path = _located(spark, base, name)
    return files.getContentSummary(path).getLength()


def file_version(spark: SparkSession, base: str, name: str) -> str | None:
    """Modification time and length of a single-file table; None for a folder table."""
    files, path = _located(spark, base, name)
    status = files.getFileStatus(path)
    return f"{status.getModificationTime()}-{status.getLen()}" if status.isFile() else None


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table: new files are picked up as they land.

    A folder table is watched as a whole; a single-file table is watched
    through its parent folder with a file-name filter.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
