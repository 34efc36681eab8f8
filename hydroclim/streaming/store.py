"""Stored tables that are brought up to date cell by cell.

A table is divided into cells: a group of its entities (sites or stations) in
one year. An update rewrites the cells that it touches, each to a new folder,
and then publishes a new version: a small file that lists the folder of every
cell. Folders are never changed afterwards, so whoever reads an earlier version
can go on reading it, and an update that stops halfway changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CELL = ["cell_group", "cell_year"]


class Versions:
    """Numbered small files under ``path`` that say which folders belong together; the highest number holds."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm, self.path = spark._jvm, path
        self.files = self._path().getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def _path(self, name: str = ""):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def numbers(self) -> list[int]:
        """The numbers of all published versions, in order."""
        if not self.files.exists(self._path()):
            return []
        names = [status.getPath().getName() for status in self.files.listStatus(self._path())]
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def read(self, number: int | None = None) -> dict | None:
        """The content of a version, or of the latest one; None while there is none."""
        known = self.numbers()
        if not known:
            return None
        stream = self.files.open(self._path(f"{known[-1] if number is None else number}.json"))
        try:
            return json.loads(self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, number: int, content: dict) -> None:
        """Write a version under another name first, so that it is seen whole or not at all."""
        draft = self._path(f"draft-{uuid.uuid4().hex}")
        stream = self.files.create(draft, False)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        if not self.files.rename(draft, self._path(f"{number}.json")):
            raise RuntimeError(f"version {number} in {self.path} was published by another run")


class CellStore:
    """The table under ``path``; ``entity`` and ``year`` tell the cell of a row.

    ``reduce`` maps rows to the rows to keep, one per key, and accepts rows that
    it returned earlier. ``groups`` counts when the first version is written.
    """

    def __init__(self, spark: SparkSession, path: str, entity: str, year: Column,
                 reduce: Callable[[DataFrame], DataFrame], groups: int = 1):
        self.spark, self.path, self.reduce = spark, path, reduce
        self.entity, self.year, self.groups = entity, year, groups
        self.versions = Versions(spark, f"{path}/versions")

    def cells(self, version: int | None = None) -> dict[str, str]:
        """Folder of each cell in ``version``, or in the latest one."""
        return (self.versions.read(version) or {"cells": {}})["cells"]

    def _read(self, cells: dict[str, str]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}/{cell}" for cell, folder in sorted(cells.items())]
        return self.spark.read.option("basePath", f"{self.path}/data").parquet(*paths).drop("run", *CELL)

    def read(self, version: int | None = None) -> DataFrame | None:
        """All rows of ``version``, or of the latest one; None while the store is empty."""
        cells = self.cells(version)
        return self._read(cells) if cells else None

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Publish ``version``: the latest one with ``changes`` worked in. A version already published is left as it is."""
        if version in self.versions.numbers():
            return
        latest = self.versions.read() or {"groups": self.groups, "cells": {}}
        group = F.pmod(F.xxhash64(self.entity), F.lit(latest["groups"])).cast("int")

        def written(rows: DataFrame) -> dict[str, str]:
            """Write rows, already one per key, and tell the folder of each cell that they lie in."""
            run = f"run={uuid.uuid4().hex}"
            placed = rows.withColumns({"cell_group": group, "cell_year": self.year.cast("int")})
            placed.hint("rebalance", *CELL).write.partitionBy(*CELL).parquet(f"{self.path}/data/{run}")
            below = lambda folder: [status.getPath() for status in self.versions.files.listStatus(folder) if status.isDirectory()]
            groups = below(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/data/{run}"))
            return {f"{one.getName()}/{cell.getName()}": run for one in groups for cell in below(one)}

        # Cells that the changes open are done once written; those that exist are joined with what they held.
        cells = written(self.reduce(changes))
        held = {cell: folder for cell, folder in latest["cells"].items() if cell in cells}
        if held:
            both = self._read(held).unionByName(self._read({cell: cells[cell] for cell in held}))
            cells |= written(self.reduce(both))
        self.versions.publish(version, {"groups": latest["groups"], "cells": latest["cells"] | cells})
