"""Station yearly daily-data CSV downloads.

Each file carries its own quoted header; columns vary between files (unit
suffixes, swapped order, an extra ``Max Temp Date`` column, an absent snow
column), so every measure is resolved from the header of the file it is read
from, never by position across files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroclim.functions.calendar import iso_date
from hydroclim.functions.numbers import parse_decimal

#: Header substring -> measure, in output order.
STATION_MEASURES = {
    "Total Precip": "precip_eccc",
    "Mean Temp": "temp_mean_eccc",
    "Max Temp": "temp_max_eccc",
    "Min Temp": "temp_min_eccc",
    "Snow on Grnd": "snow_ground_eccc",
}
STATION_VARIABLES = list(STATION_MEASURES.values())
DATE_HEADER = "Date/Time"
MIN_BODY_CHARS = 100

# A comma outside double quotes: followed by an even number of quotes.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def body_text(body: Column) -> Column:
    """Bytes as UTF-8 text: invalid sequences become U+FFFD, a leading BOM is dropped."""
    text = F.make_valid_utf8(body.cast("string"))
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def is_usable_text(text: Column) -> Column:
    return (F.length(text) >= MIN_BODY_CHARS) & text.contains(DATE_HEADER)


# A line whose fields are all quoted and hold no quotes or separators of their own.
_ALL_QUOTED = r'^"[^"]*"(,"[^"]*")*$'


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line: split on commas outside quotes, quotes removed
    and doubled quotes unescaped.

    Lines whose fields are all plainly quoted (the usual layout) are split on
    ``","`` in linear time; any other line takes the general split.
    """
    general = F.transform(F.split(line, _FIELD_SEPARATOR),
                          lambda f: F.regexp_replace(F.regexp_replace(f, r'^"|"$', ""), '""', '"'))
    plain = F.split(F.substring(line, 2, F.length(line) - 2), '","')
    return F.when(line.rlike(_ALL_QUOTED), plain).otherwise(general)


def header_position(header: Column, pattern: str) -> Column:
    """1-based position of the first header containing ``pattern`` and neither
    ``Flag`` nor ``Date``; 0 when none."""
    hits = F.transform(header, lambda h: h.contains(pattern) & ~h.contains("Flag") & ~h.contains("Date"))
    return F.array_position(hits, True).cast("int")


def parse_station_files(files: DataFrame) -> DataFrame:
    """Usable files with their text split into lines and the header resolved.

    Adds ``_lines`` (data lines follow the header), ``_header`` and, per
    measure, ``_pos_<measure>`` (0 when the file lacks it) and ``_pos_date``.
    """
    text = body_text(F.col("body"))
    u = (files.where(F.col("status") == 200)
         .withColumn("_text", text)
         .where(is_usable_text(F.col("_text")))
         .withColumn("_lines", F.split(F.replace("_text", F.lit("\r\n"), F.lit("\n")), "\n"))
         .withColumn("_header", csv_fields(F.get(F.col("_lines"), 0))))
    positions = {f"_pos_{v}": header_position(F.col("_header"), pat) for pat, v in STATION_MEASURES.items()}
    positions["_pos_date"] = F.array_position(F.col("_header"), DATE_HEADER).cast("int")
    return u.withColumns(positions).drop("_text")


def resolved_headers(files: DataFrame) -> DataFrame:
    """Per usable file, the header text each measure is read from (NULL when none)."""
    p = parse_station_files(files)
    cols = {v: F.when(F.col(f"_pos_{v}") > 0, F.get(F.col("_header"), F.col(f"_pos_{v}") - 1))
            for v in STATION_VARIABLES}
    return p.select("file_id", "station_key", "year",
                    cols["precip_eccc"].alias("col_precip"),
                    cols["temp_mean_eccc"].alias("col_temp_mean"),
                    cols["temp_max_eccc"].alias("col_temp_max"),
                    cols["temp_min_eccc"].alias("col_temp_min"),
                    cols["snow_ground_eccc"].alias("col_snow_ground"))


def decode_station_csv(files: DataFrame, headers: bool = False) -> DataFrame:
    """One row per data line of every usable file, with the five measures.

    A plain decimal number (optional sign) becomes a double; anything else
    (empty, ``T`` for trace, ``M``) is NULL. Lines whose measures are all
    NULL are kept; flags are ignored. With ``headers`` the header line gives a
    row too (``line_no`` 0, all NULL), so that every usable file is known from the same scan.
    """
    p = parse_station_files(files)
    keep = ["file_id", "station_key", "year", "ingest_seq", "_pos_date"] + [f"_pos_{v}" for v in STATION_VARIABLES]
    # Each line is split once, inside the generator; later filters cannot be
    # pushed below it, so the split is never repeated per measure.
    rows = (p.select(*keep, F.posexplode(F.transform(
                F.col("_lines"), lambda l: F.struct(l.alias("text"), csv_fields(l).alias("fields"))))
                .alias("line_no", "_l"))
            .where((F.col("line_no") == 0) | (F.col("_l.text") != "") if headers else (F.col("line_no") > 0) & (F.col("_l.text") != ""))
            .withColumn("_f", F.when(F.col("line_no") > 0, F.col("_l.fields"))))

    def field(pos_col: str) -> Column:
        return F.when(F.col(pos_col) > 0, F.get(F.col("_f"), F.col(pos_col) - 1))

    return rows.select(
        "file_id", F.col("line_no").cast("int").alias("line_no"), "station_key", "year", "ingest_seq",
        iso_date(field("_pos_date")).alias("date"),
        *[parse_decimal(field(f"_pos_{v}")).alias(v) for v in STATION_VARIABLES])
