"""Satellite point responses: the precipitation value out of ASCII text.

A response body looks like ``Dataset: NAME`` followed by a value line
``precipitation.precipitation[0][0], 4.25``, optionally preceded by
coordinate lines (``precipitation.lat, 50.05``). Failed requests come back as
HTML pages or with fill values (-9999.9, NaN, ``--``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroclim.functions.numbers import DECIMAL_WITH_EXPONENT, nan_to_null, parse_decimal

#: Coordinate lines that carry a number but are not the measurement.
COORDINATE_MARKERS = (".lat,", ".lon,", ".time,")


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _qualifies(line: Column) -> Column:
    cond = (~line.startswith("Dataset")) & F.lower(line).contains("precipitation") & line.contains(",")
    for marker in COORDINATE_MARKERS:
        cond = cond & ~line.contains(marker)
    return cond


def is_html(body: Column) -> Column:
    """``<html`` (any case) within the first 200 characters."""
    return F.lower(F.substring(body, 1, 200)).contains("<html")


def imerg_value(status: Column, body: Column) -> Column:
    """Precipitation of one response, NULL when it holds no valid value.

    Lines are scanned in order; the first qualifying line whose text after
    the last comma reads as a number >= 0 gives the value (0 counts).
    Unreadable, NaN and negative numbers are skipped.
    """
    lines = F.transform(F.split(body, r"\r?\n"), _strip)
    values = F.transform(F.filter(lines, _qualifies),
                         lambda l: nan_to_null(parse_decimal(F.substring_index(l, ",", -1),
                                                             DECIMAL_WITH_EXPONENT)))
    first = F.get(F.filter(values, lambda v: v >= 0), 0)
    return F.when((status == 200) & body.isNotNull() & ~is_html(body), first).cast("double")


def decode_imerg(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per response, failed ones included; ``date`` is the request date.

    ``keep`` names extra response columns to carry along (e.g. the grid cell).
    """
    return responses.select(
        "response_id", "site_id", F.col("request_date").alias("date"), "product", "ingest_seq", *keep,
        imerg_value(F.col("status"), F.col("body")).alias("precip_imerg"))
