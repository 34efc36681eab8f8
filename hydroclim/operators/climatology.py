"""Day-of-year climatology, anomalies, z-scores and extremes.

The climatology is built in wide form: one aggregation of the merged table
by (site_id, doy) computes count, mean and sample deviation of all
variables at once, each site's (at most 366) day-of-year rows are smoothed
together, and one join on (site_id, doy) attaches them back to every
day. Long (site, variable, ...) tables are produced only at the end.

Semantics kept on purpose:

* the baseline is the whole loaded period, including the day being scored;
* the key is the raw day of year (60 is Feb 29 in leap years, Mar 1 otherwise);
* the smoothing frame counts rows, not days, and does not wrap at New Year;
  a day of year whose values are all missing still takes a row in the frame;
* ``cstd`` is the smoothed mean of per-day sample deviations; zero becomes
  missing after smoothing, so a constant series has no z-scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydroclim import config
from hydroclim.functions.calendar import day_of_year, with_calendar
from hydroclim.sources.registry import MERGED_VARIABLES, SOURCE_LABEL, registry_lookup


def smoothing_frame(window: int = config.SMOOTH_WINDOW) -> tuple[int, int]:
    """Row offsets of a centred moving window of ``window`` rows."""
    return -(window // 2), (window - 1) // 2


def long_form(wide: DataFrame, variables: list[str] = MERGED_VARIABLES,
              keys: tuple[str, ...] = ("site_id", "date")) -> DataFrame:
    """(keys..., variable, value) with one row per input row and variable; NULLs kept."""
    return wide.unpivot(list(keys), variables, "variable", "value")


def eligibility(merged: DataFrame, variables: list[str] = MERGED_VARIABLES) -> DataFrame:
    """Per site and variable: non-null count and whether it supports summaries
    (more than 10 values) and anomalies (more than 60).

    Counted in one wide, partially aggregated pass by site, then unpivoted.
    """
    counts = merged.groupBy("site_id").agg(*[F.count(v).alias(v) for v in variables])
    return (counts.unpivot(["site_id"], variables, "variable", "n_non_null")
            .withColumn("n_non_null", F.col("n_non_null").cast("long"))
            .withColumn("for_summary", F.col("n_non_null") > config.MIN_SUMMARY_VALUES)
            .withColumn("for_anomaly", F.col("n_non_null") > config.MIN_ANOMALY_VALUES))


def doy_stats_wide(merged: DataFrame, variables: list[str] = MERGED_VARIABLES) -> DataFrame:
    """(site_id, doy) with ``n_<v>``, ``mean_<v>``, ``std_<v>`` for every variable."""
    aggs = []
    for v in variables:
        aggs += [F.count(v).alias(f"n_{v}"), F.avg(v).alias(f"mean_{v}"), F.stddev_samp(v).alias(f"std_{v}")]
    return merged.withColumn("doy", day_of_year(F.col("date"))).groupBy("site_id", "doy").agg(*aggs)


def doy_moments(merged: DataFrame, variables: list[str] = MERGED_VARIABLES) -> DataFrame:
    """(site_id, doy) with count, mean and sum of squared deviations of every variable, and the date of its latest value.

    Unlike deviations, these can be combined with those of other days.
    """
    aggs = []
    for v in variables:
        aggs += [F.count(v).alias(f"n_{v}"), F.avg(v).alias(f"mean_{v}"), (F.coalesce(F.var_pop(v), F.lit(0.0)) * F.count(v)).alias(f"squares_{v}"),
                 F.max(F.when(F.col(v).isNotNull(), F.col("date"))).alias(f"last_{v}")]
    return merged.withColumn("doy", day_of_year(F.col("date"))).groupBy("site_id", "doy").agg(*aggs)


def combined_moments(parts: DataFrame, variables: list[str] = MERGED_VARIABLES) -> DataFrame:
    """One row per (site_id, doy) for the moments of all parts together.

    Deviations are moved to the common mean, which loses no accuracy to the size of the values.
    """
    key = Window.partitionBy("site_id", "doy")
    common = {f"_mean_{v}": F.try_divide(F.sum(F.col(f"n_{v}") * F.col(f"mean_{v}")).over(key), F.sum(f"n_{v}").over(key)) for v in variables}
    aggs = []
    for v in variables:
        apart = F.col(f"mean_{v}") - F.col(f"_mean_{v}")
        aggs += [F.sum(f"n_{v}").alias(f"n_{v}"), F.max(f"_mean_{v}").alias(f"mean_{v}"),
                 F.sum(F.col(f"squares_{v}") + F.coalesce(F.col(f"n_{v}") * apart * apart, F.lit(0.0))).alias(f"squares_{v}"),
                 F.max(f"last_{v}").alias(f"last_{v}")]
    return parts.withColumns(common).groupBy("site_id", "doy").agg(*aggs)


def later_values(merged: DataFrame, moments: DataFrame, variables: list[str] = MERGED_VARIABLES) -> DataFrame:
    """The merged days with values after the latest that ``moments`` counts for their site and variable; others are NULL."""
    last = moments.groupBy("site_id").agg(*[F.max(f"last_{v}").alias(f"last_{v}") for v in variables])
    new = {v: F.when(F.coalesce(F.col("date") > F.col(f"last_{v}"), F.lit(True)), F.col(v)) for v in variables}
    # No variable has a new value on a day before the earliest of its site's latest ones.
    since = F.least(*[F.coalesce(f"last_{v}", F.lit("0001-01-01").cast("date")) for v in variables])
    return merged.join(last, "site_id", "left").where(F.col("date") > since).withColumns(new).select(*merged.columns)


def stats_of_moments(moments: DataFrame, variables: list[str] = MERGED_VARIABLES) -> DataFrame:
    """The columns of ``doy_stats_wide`` from stored moments."""
    std = lambda v: F.when(F.col(f"n_{v}") > 1, F.sqrt(F.col(f"squares_{v}") / (F.col(f"n_{v}") - 1)))
    return moments.select("site_id", "doy", *[c for v in variables for c in (f"n_{v}", f"mean_{v}", std(v).alias(f"std_{v}"))])


def climatology_wide(stats: DataFrame, variables: list[str] = MERGED_VARIABLES,
                     window: int = config.SMOOTH_WINDOW) -> DataFrame:
    """Smoothed climatology per (site_id, doy): ``cmean_<v>``, ``cstd_<v>``,
    ``elig_<v>`` (the site's variable has more than 60 values) and ``summ_<v>``
    (more than 10).

    Each group is one site's day-of-year rows, at most 366, smoothed for all variables at once.
    """
    lo, hi = smoothing_frame(window)
    kinds = {"cmean": "double", "cstd": "double", "elig": "boolean", "summ": "boolean"}
    names = [f"{kind}_{v}" for kind in ("mean", "std") for v in variables]

    def smoothed(days: pa.Table) -> pa.Table:
        days = days.take(pc.sort_indices(days, sort_keys=[("doy", "ascending")], null_placement="at_start"))
        raw = np.pad(np.column_stack([days[c].to_numpy() for c in names]), ((-lo, hi), (0, 0)), constant_values=np.nan)
        total, found = np.zeros((len(days), len(names))), np.zeros((len(days), len(names)))
        for k in range(hi - lo + 1):
            part = raw[k:k + len(days)]
            total += np.nan_to_num(part, nan=0.0)
            found += ~np.isnan(part)
        means = np.divide(total, found, out=np.full_like(total, np.nan), where=found > 0)
        for k, v in enumerate(variables):
            cmean, cstd, n = means[:, k], means[:, len(variables) + k], pc.sum(days[f"n_{v}"]).as_py()
            for kind, values in (("cmean", cmean), ("cstd", np.where(cstd == 0, np.nan, cstd)), ("elig", np.full(len(days), n > config.MIN_ANOMALY_VALUES)),
                                 ("summ", np.full(len(days), n > config.MIN_SUMMARY_VALUES))):
                days = days.append_column(f"{kind}_{v}", pa.array(values, from_pandas=True))
        return days

    added = ", ".join(f"{kind}_{v} {of}" for v in variables for kind, of in kinds.items())
    own = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stats.schema)
    return stats.groupBy("site_id").applyInArrow(smoothed, f"{own}, {added}")


def doy_stats(stats_wide: DataFrame, clim_wide: DataFrame,
              variables: list[str] = MERGED_VARIABLES) -> DataFrame:
    """Long doy statistics for anomaly-eligible variables (before smoothing)."""
    rows = clim_wide.select("site_id", "doy", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"n_{v}").cast("long").alias("n"),
                 F.col(f"mean_{v}").alias("mean"), F.col(f"std_{v}").alias("std"),
                 F.col(f"elig_{v}").alias("_elig"))
        for v in variables])).alias("_s"))
    return (rows.where("_s._elig")
            .select("site_id", "_s.variable", "doy", "_s.n", "_s.mean", "_s.std"))


def smooth_climatology(clim_wide: DataFrame, variables: list[str] = MERGED_VARIABLES) -> DataFrame:
    """Long smoothed climatology for anomaly-eligible variables."""
    rows = clim_wide.select("site_id", "doy", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"cmean_{v}").alias("cmean"),
                 F.col(f"cstd_{v}").alias("cstd"), F.col(f"elig_{v}").alias("_elig"))
        for v in variables])).alias("_s"))
    return rows.where("_s._elig").select("site_id", "_s.variable", "doy", "_s.cmean", "_s.cstd")


def anomalies_wide(merged: DataFrame, clim_wide: DataFrame,
                   variables: list[str] = MERGED_VARIABLES) -> DataFrame:
    """Merged rows with calendar columns and, per variable, ``<v>_cmean``,
    ``<v>_cstd``, ``<v>_anom``, ``<v>_z`` (NULL where the site's variable is
    not anomaly-eligible), plus the flags ``<v>_elig`` (anomalies) and
    ``<v>_summ`` (summaries).

    One join on (site_id, doy) attaches all variables' climatology at once.
    """
    clim_cols = ["site_id", "doy"] + [c for v in variables
                                      for c in (f"cmean_{v}", f"cstd_{v}", f"elig_{v}", f"summ_{v}")]
    m = with_calendar(merged).join(clim_wide.select(*clim_cols), ["site_id", "doy"], "left")
    cols = {}
    for v in variables:
        elig = F.coalesce(F.col(f"elig_{v}"), F.lit(False))
        cmean = F.when(elig, F.col(f"cmean_{v}"))
        cstd = F.when(elig, F.col(f"cstd_{v}"))
        anom = F.col(v) - cmean
        cols[f"{v}_cmean"] = cmean
        cols[f"{v}_cstd"] = cstd
        cols[f"{v}_anom"] = anom
        cols[f"{v}_z"] = F.try_divide(anom, cstd)
        cols[f"{v}_elig"] = elig
        cols[f"{v}_summ"] = F.coalesce(F.col(f"summ_{v}"), F.lit(False))
    out = m.withColumns(cols)
    return out.drop(*[c for c in clim_cols if c not in ("site_id", "doy")])


def daily_anomalies(anoms_wide: DataFrame, variables: list[str] = MERGED_VARIABLES,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Long anomalies: one row per (site_id, variable, date) for eligible variables."""
    # Unlike an array of structs, UNPIVOT computes only the columns that are used later.
    parts = {v: [v, *[f"{v}_{part}" for part in ("cmean", "cstd", "anom", "z", "elig")]] for v in variables}
    groups = ", ".join(f"({', '.join(columns)}) AS {v}" for v, columns in parts.items())
    wide = anoms_wide.select("site_id", "date", *extra, *[c for columns in parts.values() for c in columns])
    rows = anoms_wide.sparkSession.sql(
        f"SELECT * FROM {{wide}} UNPIVOT INCLUDE NULLS ((value, cmean, cstd, anom, z, _elig) FOR variable IN ({groups}))", wide=wide)
    return rows.where("_elig").select("site_id", "variable", "date", *extra, "value", "cmean", "cstd", "anom", "z")


def attach_climatology(anoms_wide: DataFrame, variables: list[str] = MERGED_VARIABLES) -> DataFrame:
    """Each merged site-day's doy with the smoothed climatology of every eligible variable."""
    return (daily_anomalies(anoms_wide, variables, extra=("doy",))
            .select("site_id", "variable", "date", "doy", "cmean", "cstd"))


def extreme_days(anomalies: DataFrame, threshold: float = config.Z_THRESHOLD) -> DataFrame:
    """Days whose z reaches the threshold in either direction (NULL z never does)."""
    return (anomalies.where(F.abs(F.col("z")) >= threshold)
            .select("site_id", "variable", "date", "value", "cmean", "z"))


def anomaly_class(z: Column, threshold: float = config.Z_THRESHOLD) -> Column:
    """high / low / normal, counting a missing z as zero."""
    zz = F.coalesce(z, F.lit(0.0))
    return (F.when(zz >= threshold, F.lit("high"))
            .when(zz <= -threshold, F.lit("low"))
            .otherwise(F.lit("normal")))


def classify_anomalies(anomalies: DataFrame, threshold: float = config.Z_THRESHOLD) -> DataFrame:
    return anomalies.select("site_id", "variable", "date", "z",
                            anomaly_class(F.col("z"), threshold).alias("class"))


def anomaly_class_counts(anoms_wide: DataFrame, threshold: float = config.Z_THRESHOLD,
                         variables: list[str] = MERGED_VARIABLES) -> DataFrame:
    """Days per (site, variable, water year, season, class)."""
    a = daily_anomalies(anoms_wide, variables, extra=("water_year", "season"))
    return (a.withColumn("class", anomaly_class(F.col("z"), threshold))
            .groupBy("site_id", "variable", "water_year", "season", "class")
            .agg(F.count(F.lit(1)).alias("n_days")))


def ranked_extremes(anoms_wide: DataFrame, threshold: float = config.Z_THRESHOLD,
                    variables: list[str] = MERGED_VARIABLES) -> DataFrame:
    """Extremes with season, water year, source label and rank by z descending.

    Ranking happens within one site-variable's extreme days, which are
    bounded by the calendar span of the site's record.
    """
    a = daily_anomalies(anoms_wide, variables, extra=("season", "water_year"))
    ext = a.where(F.abs(F.col("z")) >= threshold)
    rank = F.row_number().over(Window.partitionBy("site_id", "variable")
                               .orderBy(F.desc("z"), "date"))
    return ext.select("site_id", "variable", "date", "season", "water_year", "value", "cmean", "z",
                      registry_lookup(F.col("variable"), SOURCE_LABEL).alias("source"),
                      rank.cast("int").alias("rank_in_variable"))
