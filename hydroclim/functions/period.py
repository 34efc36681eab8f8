"""Per-site request periods: clamped years and typed satellite bounds as dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydroclim import config

_YEAR_ONLY = r"^[0-9]{4}$"
_YEAR_MONTH_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def clamp_start_year(start_year: Column) -> Column:
    return F.greatest(start_year, F.lit(config.EARLIEST_YEAR)).cast("int")


def clamp_end_year(end_year: Column, as_of: _dt.date) -> Column:
    return F.least(end_year, F.lit(as_of.year)).cast("int")


def typed_date(text: Column, year_month: int, year_day: int, blank: Column) -> Column:
    """Read a bound typed by a user.

    Blank (NULL or empty after trimming) gives ``blank``; four digits give
    the given month/day of that year; ``YYYY-M-D`` with one- or two-digit
    month and day gives that date when it exists; anything else is NULL.
    """
    t = F.trim(text)
    return (F.when(t.isNull() | (t == ""), blank)
            .when(t.rlike(_YEAR_ONLY),
                  F.try_to_date(F.concat(t, F.lit(f"-{year_month:02d}-{year_day:02d}")), "yyyy-MM-dd"))
            .when(t.rlike(_YEAR_MONTH_DAY), F.try_to_date(t, "yyyy-M-d")))


def imerg_start_date(text: Column, start_year: Column) -> Column:
    blank = F.make_date(F.greatest(start_year, F.lit(config.IMERG_FIRST_DAY.year)), F.lit(6), F.lit(1))
    return typed_date(text, 1, 1, blank)


def imerg_end_date(text: Column, as_of: _dt.date) -> Column:
    blank = F.date_sub(F.lit(as_of), 1)
    return typed_date(text, 12, 31, blank)
