"""Session helpers: unique run folders and concurrent submission of independent jobs."""

import pytest

from hydroclim.plans.workload import Workload
from hydroclim.session import run_concurrently, run_folder


def test_run_folders_are_unique(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.rsplit("/", 1)[0] == b.rsplit("/", 1)[0]


def test_run_concurrently_keeps_names_and_results(spark):
    frames = {n: spark.range(n * 10) for n in range(1, 6)}
    counts = run_concurrently({str(n): (lambda df=df: df.count()) for n, df in frames.items()})
    assert counts == {str(n): n * 10 for n in range(1, 6)}


def test_run_concurrently_raises_the_failure():
    def boom():
        raise ValueError("failed job")

    with pytest.raises(ValueError, match="failed job"):
        run_concurrently({"ok": lambda: 1, "bad": boom})


def test_prefetch_matches_one_by_one(spark, small_dir):
    together = Workload(spark, small_dir)
    together.prefetch_sources()
    alone = Workload(spark, small_dir)
    for name in ("era5_daily", "power_daily", "imerg_daily", "stations", "station_daily"):
        a = sorted(map(tuple, getattr(together, name).collect()))
        b = sorted(map(tuple, getattr(alone, name).collect()))
        assert a == b, name
