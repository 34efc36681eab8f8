"""Session settings and the shared folder that jobs write to.

Jobs that write tables (ingests, exports, streams) put them under the folder
the cluster names in ``spark.checkpoint.dir``. That folder must be visible to
every executor, so nothing here falls back to a machine-local folder unless
the session runs in local mode and no folder was configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

#: Settings for a session that runs these jobs well; cluster values belong in
#: the deployment, these are the ones the jobs depend on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "hydroclim",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    When it is unset and the session is local (tests, a laptop), a fresh
    folder is created and registered as the checkpoint folder. On a cluster
    an unset folder is an error: a machine-local path would not be seen by
    the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="hydroclim-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{checkpoint_root(spark)}/hydroclim/{job}/{uuid.uuid4().hex}"


T = TypeVar("T")

#: How many independent jobs are submitted at once. Small jobs (one site
#: table, one report) then share the executors instead of queueing.
CONCURRENT_JOBS = 4


def run_concurrently(tasks: dict[str, Callable[[], T]], workers: int = CONCURRENT_JOBS) -> dict[str, T]:
    """Run independent Spark actions from driver threads; results by name."""
    if len(tasks) <= 1 or workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
