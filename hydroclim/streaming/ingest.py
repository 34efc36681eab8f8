"""Structured Streaming ingestion of landed responses into daily tables.

Each stream reads a landed table incrementally (new Parquet files as they
land), decodes every micro-batch and works its rows into a stored table of
winners by the key rules of the batch ingestion. Only the cells (site group
and year) that a batch touches are rewritten. A batch is one version of the
table: replayed after a failure it is published once, and a response delivered
twice changes nothing. Results of earlier runs stay readable.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroclim.operators import ingest
from hydroclim.sources.era5 import decode_era5
from hydroclim.sources.imerg import decode_imerg
from hydroclim.sources.power import decode_power
from hydroclim.sources.station_csv import decode_station_csv
from hydroclim.sources.tables import SCHEMAS, file_version, stream_table, table_bytes
from hydroclim.streaming.store import CellStore

#: Landed bytes behind one group of sites or stations.
GROUP_BYTES = 16 << 30


class Source(NamedTuple):
    """How a landed table becomes a daily table; ``year`` is an expression on decoded rows."""

    decode: Callable[[DataFrame], DataFrame]
    winners: Callable[[DataFrame], DataFrame]
    table: Callable[[DataFrame], DataFrame]
    entity: str = "site_id"
    year: str = "year(date)"


SOURCES = {
    "era5_responses": Source(lambda batch: decode_era5(batch, markers=True), lambda rows: ingest.era5_winners(rows).drop("n_candidates"),
                             lambda winners: ingest.era5_table(winners).drop("mean_delivered")),
    "power_responses": Source(decode_power, ingest.power_winners, lambda winners: winners.drop("response_id", "ingest_seq")),
    "imerg_responses": Source(lambda batch: ingest.imerg_attempts(decode_imerg(batch)), ingest.imerg_winners, ingest.imerg_table),
    "station_files": Source(lambda batch: decode_station_csv(batch, headers=True), ingest.station_winners, ingest.station_table,
                            "station_key", "year"),
}


def daily_store(spark: SparkSession, table: str, folder: str, groups: int = 1) -> CellStore:
    """The stored winners that the stream of ``table`` keeps under ``folder``."""
    source = SOURCES[table]
    return CellStore(spark, f"{folder}/store", source.entity, F.expr(source.year), source.winners, groups)


def run_ingest_stream(spark: SparkSession, base: str, table: str, folder: str, max_files_per_trigger: int | None = None,
                      once: bool = False, groups: int | None = None) -> CellStore:
    """Process every file of ``table`` that the checkpoint under ``folder`` does not record yet.

    With ``once`` only the next micro-batch is processed (used to exercise
    restarts); otherwise the stream runs until all landed files are done.
    """
    store = daily_store(spark, table, folder, groups or 1 + table_bytes(spark, base, table) // GROUP_BYTES)
    writer = (stream_table(spark, base, table, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, number: store.upsert(SOURCES[table].decode(batch), number))
              .option("checkpointLocation", f"{folder}/checkpoint"))
    (writer.trigger(once=True) if once else writer.trigger(availableNow=True)).start().awaitTermination()
    return store


def daily_table(store: CellStore, table: str) -> DataFrame:
    """The daily table as of the store's latest version."""
    winners = store.read()
    if winners is None:
        winners = SOURCES[table].winners(SOURCES[table].decode(store.spark.createDataFrame([], SCHEMAS[table])))
    return SOURCES[table].table(winners)


def ingest_all(spark: SparkSession, base: str, table: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream for ``table`` to completion under ``folder`` and return the daily table.

    A stream knows files by path alone, so it would skip a single-file table
    that was replaced under its name: each version of the file has a folder of
    its own."""
    version = file_version(spark, base, table)
    folder = f"{folder}/{version}" if version else folder
    return daily_table(run_ingest_stream(spark, base, table, folder, max_files_per_trigger), table)
