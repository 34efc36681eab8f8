import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest

from helpers import imerg_df
from hydroclim.plans import queries
from hydroclim.plans.workload import Workload
from hydroclim.operators import ingest
from hydroclim.sources.era5 import decode_era5
from hydroclim.sources.imerg import decode_imerg
from hydroclim.sources.tables import read_table
from hydroclim.streaming import ingest as stream_ingest


def _land(table, folder, name, parts):
    """Write row ranges of ``table`` as separate files of a folder table."""
    path = os.path.join(folder, f"{name}.parquet")
    os.makedirs(path, exist_ok=True)
    for i, (lo, hi) in enumerate(parts):
        pq.write_table(table.slice(lo, hi - lo), os.path.join(path, f"part-{i:03d}.parquet"))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_imerg_stream_restart_and_redelivery_equal_batch(spark, small_dir, tmp_path):
    src = pq.read_table(os.path.join(small_dir, "imerg_responses.parquet"))
    n = src.num_rows
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(src, landing, "imerg_responses", [(0, n // 3)])
    store = stream_ingest.run_ingest_stream(spark, landing, "imerg_responses", work)
    first = stream_ingest.daily_table(store, "imerg_responses").count()
    assert first > 0
    # More files land, one of them a redelivery of rows already processed.
    pq.write_table(src.slice(n // 3, n - n // 3), os.path.join(landing, "imerg_responses.parquet", "part-101.parquet"))
    pq.write_table(src.slice(0, 50), os.path.join(landing, "imerg_responses.parquet", "part-102.parquet"))
    stream_ingest.run_ingest_stream(spark, landing, "imerg_responses", work, max_files_per_trigger=1, once=True)
    store = stream_ingest.run_ingest_stream(spark, landing, "imerg_responses", work, max_files_per_trigger=1)
    streamed = stream_ingest.daily_table(store, "imerg_responses")
    batch = ingest.imerg_daily(decode_imerg(read_table(spark, small_dir, "imerg_responses")))
    assert _sorted(streamed) == _sorted(batch)


def test_era5_stream_equals_batch(spark, small_dir, tmp_path):
    src = pq.read_table(os.path.join(small_dir, "era5_responses.parquet"))
    landing = str(tmp_path / "landing")
    _land(src, landing, "era5_responses", [(0, 2), (2, src.num_rows), (0, 1)])
    out = stream_ingest.ingest_all(spark, landing, "era5_responses", str(tmp_path / "work"), max_files_per_trigger=1)
    batch = ingest.era5_daily(decode_era5(read_table(spark, small_dir, "era5_responses"), markers=True))
    assert _sorted(out) == _sorted(batch)


def test_station_stream_newer_download_replaces_older(spark, small_dir, tmp_path):
    src = pq.read_table(os.path.join(small_dir, "station_files.parquet"))
    order = src.sort_by("ingest_seq")
    landing = str(tmp_path / "landing")
    half = order.num_rows // 2
    _land(order, landing, "station_files", [(0, half), (half, order.num_rows)])
    out = stream_ingest.ingest_all(spark, landing, "station_files", str(tmp_path / "work"), max_files_per_trigger=1)
    batch = ingest.station_daily(read_table(spark, small_dir, "station_files"))
    assert _sorted(out) == _sorted(batch)


def test_new_file_rewrites_only_its_cells_and_earlier_results_stay(spark, tmp_path):
    def response(number, site_id, day, value):
        return (number, site_id, day, "Final", 200, number, f"precipitation.precipitation[0][0], {value}")

    old, late = dt.date(2019, 5, 1), dt.date(2020, 5, 1)
    rows = [response(4 * site + i, site, day, site) for site in range(8) for i, day in enumerate((old, late))]
    work = str(tmp_path / "work")
    os.makedirs(tmp_path / "imerg_responses.parquet")
    files = iter(range(9))

    def run(rows):
        part = str(tmp_path / f"landing-{next(files)}")
        imerg_df(spark, rows).coalesce(1).write.parquet(part)
        (name,) = glob.glob(f"{part}/*.parquet")
        os.rename(name, os.path.join(tmp_path, "imerg_responses.parquet", os.path.basename(name)))
        return stream_ingest.run_ingest_stream(spark, str(tmp_path), "imerg_responses", work, groups=4)

    store = run(rows)
    first, cells = stream_ingest.daily_table(store, "imerg_responses"), store.cells()
    before = _sorted(first)
    assert len(cells) == 2 * len({cell.split("/")[0] for cell in cells}) > 2
    store = run([response(100, 3, late, 7.5), response(101, 3, late + dt.timedelta(1), 2.5)])
    changed = [cell for cell, folder in store.cells().items() if cells[cell] != folder]
    assert len(changed) == 1 and changed[0].endswith("cell_year=2020")
    assert _sorted(first) == before
    after = _sorted(stream_ingest.daily_table(store, "imerg_responses"))
    assert sorted(set(after) ^ set(before)) == [(3, late, 3.0, "Final", 1), (3, late, 3.0, "Final", 2), (3, late + dt.timedelta(1), 2.5, "Final", 1)]
    # The same batch again, as after a failure between its publication and its checkpoint.
    store.upsert(spark.createDataFrame([], "site_id long"), store.versions.numbers()[-1])
    assert _sorted(stream_ingest.daily_table(store, "imerg_responses")) == after


def test_second_run_of_a_registered_stream_reads_only_new_files(spark, small_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(small_dir, "power_responses.parquet"))
    landed = str(tmp_path / "power_responses.parquet")
    rows.where("response_id % 2 = 0").coalesce(1).write.parquet(landed)
    first = queries.power_stream_ingest(spark, str(tmp_path)).count()
    batches = lambda: len(glob.glob(Workload(spark, str(tmp_path)).standing_folder("power_stream").removeprefix("file:") + "/checkpoint/commits/[0-9]*"))
    done = batches()
    assert queries.power_stream_ingest(spark, str(tmp_path)).count() == first and batches() == done
    rows.where("response_id % 2 = 1").coalesce(1).write.mode("append").parquet(landed)
    result = queries.power_stream_ingest(spark, str(tmp_path))
    assert batches() == done + 1
    assert result.count() == queries.power_daily_ingest(spark, str(tmp_path)).count()


@pytest.mark.parametrize("table, stream, batch", [
    ("power_responses", queries.power_stream_ingest, queries.power_daily_ingest),
    ("station_files", queries.station_file_stream_ingest, queries.station_daily_ingest),
])
def test_replaced_single_file_table_is_read_anew(spark, small_dir, tmp_path, table, stream, batch):
    rows = pq.read_table(os.path.join(small_dir, f"{table}.parquet"))
    landed = str(tmp_path / f"{table}.parquet")
    pq.write_table(rows.slice(0, rows.num_rows // 2), landed)
    first = stream(spark, str(tmp_path)).count()
    pq.write_table(rows, landed)
    result = stream(spark, str(tmp_path)).count()
    assert result > first and result == batch(spark, str(tmp_path)).count()
