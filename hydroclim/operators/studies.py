"""Studies over the merged table: lasting extremes, agreement with ground
stations, changes over the years, largest precipitation totals and how rare
they are, droughts and snow covers.

Windows and year pairs run within one site and variable, so they are bounded
by the calendar span of the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroclim.functions.calendar import with_calendar
from hydroclim.functions.numbers import normal_quantile
from hydroclim.sources.registry import PRECIP_SOURCES

#: Gridded or satellite variable -> the ground-station variable it is scored against.
GAUGE_PAIRS = {
    "precip_era5": "precip_eccc",
    "precip_power": "precip_eccc",
    "precip_imerg": "precip_eccc",
    "temp_mean": "temp_mean_eccc",
    "temp_max": "temp_max_eccc",
    "temp_min": "temp_min_eccc",
}


#: Snow variable -> factor that turns it into centimetres.
SNOW_SOURCES = {"snow_depth": 100.0, "snow_ground_eccc": 1.0}

EULER_GAMMA = 0.5772157


def extreme_spells(classified: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days of one class, high or low.

    A normal day, a day without a row and a change of class end a run.
    ``peak_z`` is the z-score furthest from zero.
    """
    order = Window.partitionBy("site_id", "variable", "class").orderBy("date")
    # Within a run the date and the row number grow together.
    runs = (classified.where(F.col("class") != "normal")
            .withColumn("_run", F.unix_date("date") - F.row_number().over(order)))
    return (runs.groupBy("site_id", "variable", "class", "_run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).alias("n_days"), F.max_by("z", F.abs("z")).alias("peak_z"))
            .where(F.col("n_days") >= min_days)
            .select("site_id", "variable", "start_date", "end_date", "class", "n_days", "peak_z"))


def gauge_comparison(merged: DataFrame) -> DataFrame:
    """Bias, errors and correlation against the station value per (site, variable, season).

    Only days with both values count. The correlation is NULL when either side is constant.
    """
    pairs = with_calendar(merged).select("site_id", "season", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("x"), F.col(gauge).alias("y"))
        for v, gauge in GAUGE_PAIRS.items()])).alias("_p")).select("site_id", "season", "_p.*")
    d = F.col("x") - F.col("y")
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return (pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull())
            .groupBy("site_id", "variable", "season")
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg(d).alias("bias"), F.avg(F.abs(d)).alias("mae"),
                 F.sqrt(F.avg(d * d)).alias("rmse"), F.when(varied, correlation).alias("correlation")))


def seasonal_trends(seasonal: DataFrame, min_share: float = 0.9) -> DataFrame:
    """Median yearly change of the seasonal means per (site, variable, season).

    Takes the rows of ``seasonal_summary`` that hold at least ``min_share`` of
    the season's days. The slope is the median over all pairs of water years.
    """
    leap = F.dayofmonth(F.last_day(F.make_date("water_year", F.lit(2), F.lit(1)))) == 29
    days = (F.when(F.col("season") == "Melt", 61).when(F.col("season") == "Rainfall", 153)
            .when(leap, 152).otherwise(151))
    keys = ["site_id", "variable", "season"]
    years = (seasonal.where(F.col("n_days") >= min_share * days).groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("n_years"), F.min("water_year").alias("first_year"),
                  F.max("water_year").alias("last_year"),
                  F.collect_list(F.struct("water_year", "mean_value")).alias("_years"))
             .where("n_years > 1"))
    pairs = (years.withColumn("_a", F.explode("_years")).withColumn("_b", F.explode("_years"))
             .where("_a.water_year < _b.water_year"))
    slope = (F.col("_b.mean_value") - F.col("_a.mean_value")) / (F.col("_b.water_year") - F.col("_a.water_year"))
    return pairs.groupBy(*keys, "n_years", "first_year", "last_year").agg(F.median(slope).alias("slope_per_year"))


def precip_accumulation_maxima(merged: DataFrame, durations: tuple[int, ...] = (1, 3, 7, 30)) -> DataFrame:
    """Largest precipitation total over runs of each duration per (site, source, water year).

    A run is that many consecutive days that all have a value; it belongs to
    the water year of its last day. Of equal totals the earliest run is named.
    """
    daily = (merged.unpivot(["site_id", "date"], PRECIP_SOURCES, "source", "value").where(F.col("value").isNotNull())
             .withColumn("_day", F.unix_date("date")))
    by_day = Window.partitionBy("site_id", "source").orderBy("_day")
    totals = [F.struct(F.lit(n).alias("duration"), F.count("value").over(by_day.rangeBetween(1 - n, 0)).alias("days"),
                       F.sum("value").over(by_day.rangeBetween(1 - n, 0)).alias("total")) for n in durations]
    runs = (with_calendar(daily.withColumn("_t", F.array(*totals)))
            .select("site_id", "source", "water_year", "date", "_day", F.explode("_t").alias("_t"))
            .where("_t.days = _t.duration"))
    return (runs.groupBy("site_id", "source", "_t.duration", "water_year")
            .agg(F.count(F.lit(1)).alias("n_runs"), F.max("_t.total").alias("max_total"),
                 F.max_by("date", F.struct("_t.total", -F.col("_day"))).alias("end_date")))


def precip_return_levels(maxima: DataFrame, min_share: float = 0.9, min_years: int = 10,
                         return_periods: tuple[int, ...] = (2, 5, 10, 25, 50, 100)) -> DataFrame:
    """Precipitation totals reached once in so many years on average, per (site, source, duration).

    Takes ``precip_accumulation_maxima`` with duration 1, which tells on how
    many days a water year has values: years under ``min_share`` of their days
    are left out. A Gumbel distribution is fitted to the yearly maxima by
    L-moments; fewer than ``min_years`` years give no rows.
    """
    year_days = F.datediff(F.make_date("water_year", F.lit(10), F.lit(1)), F.make_date(F.col("water_year") - 1, F.lit(10), F.lit(1)))
    by_year = Window.partitionBy("site_id", "source", "water_year")
    key = ["site_id", "source", "duration"]
    place = F.row_number().over(Window.partitionBy(*key).orderBy("max_total"))
    years = (maxima.withColumn("_days", F.max(F.when(F.col("duration") == 1, F.col("n_runs"))).over(by_year))
             .where(F.col("_days") >= min_share * year_days).withColumn("_place", place))
    # The sum of all differences between two maxima, from their places in order.
    n = F.count(F.lit(1))
    differences = 2 * F.sum(F.col("_place") * F.col("max_total")) - (n + 1) * F.sum("max_total")
    fitted = (years.groupBy(*key).agg(n.alias("n_years"), F.avg("max_total").alias("_mean"), (differences / (n * (n - 1)) / F.log(F.lit(2.0))).alias("_b"))
              .where(F.col("n_years") >= min_years))
    level = F.col("_mean") - EULER_GAMMA * F.col("_b") - F.col("_b") * F.log(-F.log(1 - 1 / F.col("return_period")))
    return (fitted.withColumn("return_period", F.explode(F.array(*map(F.lit, return_periods))))
            .select(*key, "return_period", "n_years", level.alias("level")))


def drought_index(era5: DataFrame, n_months: tuple[int, ...] = (1, 3, 6, 12), min_share: float = 0.9, min_years: int = 10) -> DataFrame:
    """How dry or wet each month was for its time of year: precipitation minus evapotranspiration, ranked over the years.

    A month counts if at least ``min_share`` of its days have both values; a row
    needs all of its ``n_months`` months. The index is the normal quantile of
    the balance's rank, NULL under ``min_years`` years; negative means dry.
    """
    month_days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    months = (era5.select("site_id", F.year("date").alias("year"), F.month("date").alias("month"), (F.col("precip_era5") - F.col("et0")).alias("_day"))
              .where(F.col("_day").isNotNull()).groupBy("site_id", "year", "month")
              .agg(F.count(F.lit(1)).alias("_n"), F.avg("_day").alias("_mean"))
              .where(F.col("_n") >= min_share * month_days).withColumn("_total", F.col("_mean") * month_days)
              .withColumn("_at", F.col("year") * 12 + F.col("month")))
    by_month = Window.partitionBy("site_id").orderBy("_at")
    sums = [F.struct(F.lit(n).alias("n_months"), F.count("_total").over(by_month.rangeBetween(1 - n, 0)).alias("found"),
                     F.round(F.sum("_total").over(by_month.rangeBetween(1 - n, 0)), 4).alias("balance")) for n in n_months]
    rows = months.withColumn("_s", F.array(*sums)).select("site_id", "year", "month", F.inline("_s")).where("found = n_months")
    season = ["site_id", "n_months", "month"]
    # Equal balances share the mean of their ranks.
    rank = F.rank().over(Window.partitionBy(*season).orderBy("balance")) + (F.count(F.lit(1)).over(Window.partitionBy(*season, "balance")) - 1) / 2
    ranked = rows.withColumns({"n_years": F.count(F.lit(1)).over(Window.partitionBy(*season)), "_rank": rank})
    index = F.round(normal_quantile((F.col("_rank") - 0.44) / (F.col("n_years") + 0.12)), 4)
    return ranked.select("site_id", "n_months", "year", "month", "balance", "n_years", F.when(F.col("n_years") >= min_years, index).alias("drought_index"))


def snow_seasons(merged: DataFrame, min_depth: float = 1.0) -> DataFrame:
    """Days with snow and the longest snow cover per (site, source, water year), depths in centimetres.

    A cover lasts until a smaller depth than ``min_depth`` is reported or the
    water year ends; days without a value do not end it. Of covers that span
    equally many days the earliest counts.
    """
    depths = F.array(*[F.struct(F.lit(v).alias("source"), (F.col(v) * factor).alias("depth")) for v, factor in SNOW_SOURCES.items()])
    key = ["site_id", "source", "water_year"]
    snow = F.col("depth") >= min_depth
    days = with_calendar(merged).select("site_id", "date", "water_year", F.inline(depths)).where(F.col("depth").isNotNull())
    covers = (days.withColumn("_cover", F.count_if(~snow).over(Window.partitionBy(*key).orderBy("date"))).groupBy(*key, "_cover")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(snow).alias("snow"), F.min(F.when(snow, F.col("date"))).alias("cover_start"),
                   F.max(F.when(snow, F.col("date"))).alias("cover_end"), F.max(F.when(snow, F.col("depth"))).alias("peak_cm"),
                   F.max_by("date", F.when(snow, F.struct("depth", -F.unix_date("date")))).alias("peak_date")))
    longest = F.when(F.col("snow") > 0, F.struct(F.datediff("cover_end", "cover_start"), -F.unix_date("cover_start")))
    return (covers.groupBy(*key).agg(F.sum("n").alias("n_days"), F.sum("snow").alias("snow_days"),
                                     F.max_by(F.struct("cover_start", "cover_end", "peak_cm", "peak_date"), longest).alias("_c"))
            .select(*key, "n_days", "snow_days", "_c.*"))
