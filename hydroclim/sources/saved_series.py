"""Daily series saved as CSV text by earlier runs (resume files and caches)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroclim.functions.numbers import DECIMAL_WITH_EXPONENT, parse_decimal

#: Leading data rows inspected by the health check.
HEAD_ROWS = 20

_FILE_KEY = ["site_id", "source", "file_name", "saved_at"]


def _distinct_files(saved: DataFrame) -> DataFrame:
    # Repeated identical rows count once.
    return saved.groupBy(*_FILE_KEY).agg(F.min("body").alias("body"))


def _data_lines(files: DataFrame) -> DataFrame:
    """Data lines (after the header) in file order, with their fields split."""
    lines = files.select(*_FILE_KEY, F.split("body", r"\r?\n").alias("_lines"))
    return (lines.select(*_FILE_KEY, F.split(F.get(F.col("_lines"), 0), ",").alias("_header"),
                         F.posexplode("_lines").alias("line_no", "_line"))
            .where((F.col("line_no") > 0) & (F.col("_line") != ""))
            .withColumn("_fields", F.split("_line", ",")))


def saved_series_long(saved: DataFrame) -> DataFrame:
    """One value per (site_id, source, date, variable).

    The first column of each file is ``date``; every other column is a
    variable named as written. Empty or non-numeric fields give NULL values
    (kept). When several files of a site and source hold a date, the file
    saved last owns it: variables that only older files have are left out.
    """
    lines = _data_lines(_distinct_files(saved)).withColumn(
        "date", F.try_to_date(F.trim(F.get(F.col("_fields"), 0)), "yyyy-MM-dd"))
    latest = F.max_by(F.struct("_header", "_fields"), F.struct("saved_at", "file_name", F.negative("line_no")))
    owned = lines.where(F.col("date").isNotNull()).groupBy("site_id", "source", "date").agg(latest.alias("_line"))
    cells = owned.select("site_id", "source", "date", F.posexplode("_line._header").alias("_i", "variable"), "_line._fields")
    return (cells.where(F.col("_i") > 0)
            .select("site_id", "source", "date", F.trim("variable").alias("variable"),
                    parse_decimal(F.get(F.col("_fields"), F.col("_i")), DECIMAL_WITH_EXPONENT).alias("value")))


def snapshot_health(saved: DataFrame) -> DataFrame:
    """Per saved file: rows, rows with any data, and whether the head has data."""
    files = _distinct_files(saved)
    lines = _data_lines(files).withColumn(
        "_has_data", F.exists(F.slice("_fields", F.lit(2), F.size("_fields")), lambda f: F.trim(f) != ""))
    stats = (lines.groupBy(*_FILE_KEY)
             .agg(F.count("*").alias("n_rows"),
                  F.count_if("_has_data").alias("n_with_data"),
                  F.bool_or(F.when(F.col("line_no") <= HEAD_ROWS, F.col("_has_data"))).alias("head_has_data")))
    out = (files.select(*_FILE_KEY).join(stats, _FILE_KEY, "left")
           .select(*_FILE_KEY,
                   F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                   F.coalesce("n_with_data", F.lit(0)).cast("long").alias("n_with_data"),
                   F.coalesce("head_has_data", F.lit(False)).alias("head_has_data")))
    return out.withColumn("usable", (F.col("n_rows") > 0) & F.col("head_has_data"))


def newest_usable_files(saved: DataFrame, source: str) -> DataFrame:
    """Per site, the newest saved file of ``source``, if its first rows hold any data."""
    newest = (saved.where(F.col("source") == source).groupBy("site_id", "source")
              .agg(F.max_by(F.struct("file_name", "saved_at", "body"), F.struct("saved_at", "file_name", "body")).alias("_f"))
              .select("site_id", "source", "_f.*"))
    head = F.slice(F.split("body", r"\r?\n"), 2, HEAD_ROWS)
    return newest.where(F.exists(head, lambda line: line.rlike(r"^[^,]*,.*[^,\s]")))


def saved_daily(files: DataFrame, variables: list[str]) -> DataFrame:
    """Daily rows of saved files, one per (site_id, date), with ``variables`` found by name in each file's header.

    A variable that the file lacks and a field that is no number give NULL; a repeated date keeps its first line.
    """
    names = F.transform("_header", lambda name: F.trim(name))
    value = lambda v: parse_decimal(F.get(F.col("_fields"), F.array_position(names, v).cast("int") - 1), DECIMAL_WITH_EXPONENT)
    rows = _data_lines(files).select("site_id", F.try_to_date(F.trim(F.get(F.col("_fields"), 0)), "yyyy-MM-dd").alias("date"),
                                     "line_no", *[value(v).alias(v) for v in variables])
    return (rows.where(F.col("date").isNotNull()).groupBy("site_id", "date")
            .agg(F.min_by(F.struct(*variables), "line_no").alias("_w")).select("site_id", "date", "_w.*"))
