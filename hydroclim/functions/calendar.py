"""Hydrological calendar: month, year, day of year, season and water year.

Seasons follow the snow-dominated basins the workload comes from: ``Snow``
from November to March, ``Melt`` in April and May, ``Rainfall`` from June to
October. The water year starts in October, so October is Rainfall *and* the
first month of the next water year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months of each hydrological season, and the display order of the seasons.
SEASON_MONTHS = {
    "Snow": [11, 12, 1, 2, 3],
    "Melt": [4, 5],
    "Rainfall": [6, 7, 8, 9, 10],
}
SEASON_ORDER = ["Snow", "Melt", "Rainfall"]

#: First month of the water year.
WATER_YEAR_START_MONTH = 10


def hydro_season(month: Column) -> Column:
    """Season name of a month number (1-12); NULL for anything else."""
    expr = None
    for name in SEASON_ORDER:
        cond = month.isin(SEASON_MONTHS[name])
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def water_year(date: Column) -> Column:
    """Calendar year, plus one from October on."""
    return (F.year(date) + (F.month(date) >= WATER_YEAR_START_MONTH).cast("int")).cast("int")


def day_of_year(date: Column) -> Column:
    """Raw day of year 1-366: Feb 29 is 60 in leap years, Mar 1 is 60 otherwise."""
    return F.dayofyear(date).cast("int")


def iso_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date, else NULL; four plain digits of the year take the cheaper cast."""
    return (F.when(text.rlike(r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
            .otherwise(F.try_to_date(text, "yyyy-MM-dd")))


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add month, year, doy, season and water_year columns for ``date_col``."""
    d = F.col(date_col)
    return df.withColumns({
        "month": F.month(d).cast("int"),
        "year": F.year(d).cast("int"),
        "doy": day_of_year(d),
        "season": hydro_season(F.month(d)),
        "water_year": water_year(d),
    })
