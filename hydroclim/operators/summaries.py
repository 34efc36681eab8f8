"""Report tables: profiles, seasonal and monthly summaries, freeze-thaw,
precipitation comparison, coverage, site summaries and dashboard panels.

Aggregations run in wide form (all variables in one pass, partially
aggregated per task) and are unpivoted afterwards; eligibility filters are
applied to the small aggregated results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroclim import config
from hydroclim.functions.calendar import with_calendar
from hydroclim.sources.registry import (GROUPS, POSITION, PRECIP_SOURCES, RECOMMENDED, SOIL_LAYERS,
                                        SOURCE, SOURCE_LABEL, SUMMARY_VARIABLES, UNIT, registry_lookup)


def _explode_structs(df: DataFrame, keys: list[str], structs: list) -> DataFrame:
    return df.select(*keys, F.explode(F.array(*structs)).alias("_x")).select(*keys, "_x.*")


def summary_sites(eligible: DataFrame, variables: list[str]) -> DataFrame:
    """Sites where every one of ``variables`` supports summaries."""
    e = eligible.where(F.col("variable").isin(variables) & F.col("for_summary"))
    return (e.groupBy("site_id").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == len(variables)).select("site_id"))


def column_profile(datasets: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per dataset, site and value column: rows, date range, non-null / null
    counts, mean, min and max (over non-null values)."""
    out = None
    for name, (df, cols) in datasets.items():
        aggs = [F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"),
                F.max("date").alias("last_date")]
        for c in cols:
            aggs += [F.count(c).alias(f"nn_{c}"), F.avg(c).alias(f"mean_{c}"),
                     F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
        per_site = df.groupBy("site_id").agg(*aggs)
        rows = _explode_structs(per_site, ["site_id", "n_rows", "first_date", "last_date"], [
            F.struct(F.lit(c).alias("variable"), F.col(f"nn_{c}").alias("n_non_null"),
                     F.col(f"mean_{c}").cast("double").alias("mean"),
                     F.col(f"min_{c}").cast("double").alias("min_value"),
                     F.col(f"max_{c}").cast("double").alias("max_value"))
            for c in cols])
        rows = rows.select(F.lit(name).alias("dataset"), "site_id", "variable", "n_rows", "first_date",
                           "last_date", F.col("n_non_null").cast("long"),
                           (F.col("n_rows") - F.col("n_non_null")).cast("long").alias("n_null"),
                           "mean", "min_value", "max_value")
        out = rows if out is None else out.unionByName(rows)
    return out


def seasonal_summary(merged: DataFrame, eligible: DataFrame,
                     variables: list[str] = SUMMARY_VARIABLES) -> DataFrame:
    """Mean, max, total and count per (site, variable, water year, season).

    Missing values are ignored, so groups without values vanish; partial
    water years are reported as they are.
    """
    aggs = []
    for v in variables:
        aggs += [F.avg(v).alias(f"mean_{v}"), F.max(v).alias(f"max_{v}"), F.sum(v).alias(f"sum_{v}"),
                 F.count(v).alias(f"n_{v}")]
    g = with_calendar(merged).groupBy("site_id", "water_year", "season").agg(*aggs)
    rows = _explode_structs(g, ["site_id", "water_year", "season"], [
        F.struct(F.lit(v).alias("variable"), F.col(f"mean_{v}").alias("mean_value"),
                 F.col(f"max_{v}").alias("max_value"), F.col(f"sum_{v}").alias("total_value"),
                 F.col(f"n_{v}").cast("long").alias("n_days"))
        for v in variables])
    ok = eligible.where("for_summary").select("site_id", "variable")
    return (rows.where(F.col("n_days") > 0).join(ok, ["site_id", "variable"], "left_semi")
            .select("site_id", "variable", "water_year", "season", "mean_value", "max_value",
                    "total_value", "n_days"))


def monthly_mean(merged: DataFrame, eligible: DataFrame,
                 variables: list[str] = SUMMARY_VARIABLES) -> DataFrame:
    """Mean per (site, variable, calendar year, month); empty groups vanish."""
    aggs = []
    for v in variables:
        aggs += [F.avg(v).alias(f"mean_{v}"), F.count(v).alias(f"n_{v}")]
    g = (merged.withColumns({"year": F.year("date").cast("int"), "month": F.month("date").cast("int")})
         .groupBy("site_id", "year", "month").agg(*aggs))
    rows = _explode_structs(g, ["site_id", "year", "month"], [
        F.struct(F.lit(v).alias("variable"), F.col(f"mean_{v}").alias("mean_value"),
                 F.col(f"n_{v}").cast("long").alias("n_days"))
        for v in variables])
    ok = eligible.where("for_summary").select("site_id", "variable")
    return (rows.where(F.col("n_days") > 0).join(ok, ["site_id", "variable"], "left_semi")
            .select("site_id", "variable", "year", "month", "mean_value", "n_days"))


def year_month_matrix(monthly: DataFrame) -> DataFrame:
    """Monthly means laid out with one column per month, m01 ... m12 (always all twelve)."""
    p = (monthly.groupBy("site_id", "variable", "year")
         .pivot("month", list(range(1, 13))).agg(F.first("mean_value")))
    return p.select("site_id", "variable", "year",
                    *[F.col(str(m)).cast("double").alias(f"m{m:02d}") for m in range(1, 13)])


def freeze_thaw_flag(tmin, tmax):
    """Below zero at night and above zero by day; a missing value makes it false."""
    return F.coalesce((tmin < 0) & (tmax > 0), F.lit(False))


def freeze_thaw_days(merged: DataFrame, eligible: DataFrame) -> DataFrame:
    """Freeze-thaw days and all days per (site, water year, season), zero groups kept."""
    ok = summary_sites(eligible, ["temp_max", "temp_min"])
    ft = freeze_thaw_flag(F.col("temp_min"), F.col("temp_max"))
    g = (with_calendar(merged).groupBy("site_id", "water_year", "season")
         .agg(F.count_if(ft).cast("long").alias("ft_days"), F.count(F.lit(1)).cast("long").alias("n_days")))
    return g.join(ok, "site_id", "left_semi").select("site_id", "water_year", "season", "ft_days", "n_days")


def temperature_envelope(merged: DataFrame, eligible: DataFrame) -> DataFrame:
    """Daily max / min temperature with the freeze-thaw flag, for eligible sites."""
    ok = summary_sites(eligible, ["temp_max", "temp_min"])
    return (merged.join(ok, "site_id", "left_semi")
            .select("site_id", "date", "temp_max", "temp_min",
                    freeze_thaw_flag(F.col("temp_min"), F.col("temp_max")).alias("freeze_thaw")))


def precip_usage(eligible: DataFrame) -> DataFrame:
    """Per site with at least two usable precipitation sources: a usable flag
    per source and the primary (first usable) source."""
    e = (eligible.where(F.col("variable").isin(PRECIP_SOURCES))
         .groupBy("site_id").pivot("variable", PRECIP_SOURCES).agg(F.first("for_summary")))
    flags = {f"use_{v}": F.coalesce(F.col(v), F.lit(False)) for v in PRECIP_SOURCES}
    e = e.select("site_id", *[c.alias(k) for k, c in flags.items()])
    n = sum(F.col(f"use_{v}").cast("int") for v in PRECIP_SOURCES)
    primary = None
    for v in PRECIP_SOURCES:
        primary = (F.when(F.col(f"use_{v}"), F.lit(v)) if primary is None
                   else primary.when(F.col(f"use_{v}"), F.lit(v)))
    return e.where(n >= 2).withColumn("primary_source", primary)


def water_year_precip_totals(merged: DataFrame, eligible: DataFrame) -> DataFrame:
    """Total (missing as 0) and non-null count per site, usable source and water year."""
    aggs = []
    for v in PRECIP_SOURCES:
        aggs += [F.sum(F.coalesce(F.col(v), F.lit(0.0))).alias(f"t_{v}"), F.count(v).alias(f"n_{v}")]
    g = with_calendar(merged).groupBy("site_id", "water_year").agg(*aggs)
    rows = _explode_structs(g, ["site_id", "water_year"], [
        F.struct(F.lit(v).alias("source"), F.col(f"t_{v}").alias("total"),
                 F.col(f"n_{v}").cast("long").alias("n_days"))
        for v in PRECIP_SOURCES])
    ok = (eligible.where(F.col("variable").isin(PRECIP_SOURCES) & F.col("for_summary"))
          .join(precip_usage(eligible).select("site_id"), "site_id", "left_semi")
          .select("site_id", F.col("variable").alias("source")))
    return (rows.join(ok, ["site_id", "source"], "left_semi")
            .select("site_id", "source", "water_year", "total", "n_days"))


def precip_source_diff(merged: DataFrame, eligible: DataFrame) -> DataFrame:
    """Per merged day and other usable source: primary minus other, missing as 0."""
    usage = precip_usage(eligible)
    m = merged.select("site_id", "date", *PRECIP_SOURCES).join(usage, "site_id")
    primary_value = None
    for v in PRECIP_SOURCES:
        cond = F.col("primary_source") == v
        primary_value = (F.when(cond, F.col(v)) if primary_value is None
                         else primary_value.when(cond, F.col(v)))
    m = m.withColumn("_pv", primary_value)
    rows = _explode_structs(m, ["site_id", "date", "primary_source", "_pv"], [
        F.struct(F.lit(v).alias("other_source"), F.col(v).alias("_ov"),
                 (F.col(f"use_{v}") & (F.col("primary_source") != v)).alias("_keep"))
        for v in PRECIP_SOURCES])
    return (rows.where("_keep")
            .select("site_id", "date", "primary_source", "other_source",
                    (F.coalesce(F.col("_pv"), F.lit(0.0)) - F.coalesce(F.col("_ov"), F.lit(0.0))).alias("diff"),
                    (F.col("_pv").isNotNull() & F.col("_ov").isNotNull()).alias("both_present")))


def source_coverage(eligible: DataFrame) -> DataFrame:
    """Days covered by each usable variable, with registry details."""
    v = F.col("variable")
    return (eligible.where("for_summary")
            .select("site_id", "variable",
                    registry_lookup(v, POSITION).cast("int").alias("position"),
                    F.col("n_non_null").alias("n_days"),
                    registry_lookup(v, SOURCE).alias("source"),
                    registry_lookup(v, SOURCE_LABEL).alias("source_label"),
                    registry_lookup(v, UNIT).alias("unit"),
                    registry_lookup(v, RECOMMENDED).alias("recommended")))


def site_summary(merged: DataFrame, base: DataFrame, variables: list[str]) -> DataFrame:
    """One line per merged site: days, span, variables with data, base source,
    and whether satellite and station data are usable."""
    aggs = [F.count(F.lit(1)).alias("n_days"), F.min("date").alias("first_date"),
            F.max("date").alias("last_date")] + [F.count(v).alias(f"n_{v}") for v in variables]
    g = merged.groupBy("site_id").agg(*aggs)
    limit = config.MIN_SUMMARY_VALUES
    n_vars = sum((F.col(f"n_{v}") > 0).cast("int") for v in variables)
    return (g.join(base, "site_id", "left")
            .select("site_id", F.col("n_days").cast("long"), "first_date", "last_date",
                    n_vars.cast("int").alias("n_variables"), "base_source",
                    (F.col("n_precip_imerg") > limit).alias("has_imerg"),
                    ((F.col("n_precip_eccc") > limit) | (F.col("n_temp_mean_eccc") > limit)).alias("has_eccc")))


def series_panel(anoms_wide: DataFrame, group: str) -> DataFrame:
    """Daily value and climatology of a named group's usable variables."""
    variables = GROUPS[group]
    rows = _explode_structs(anoms_wide, ["site_id", "date"], [
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("value"), F.col(f"{v}_cmean").alias("cmean"),
                 F.col(f"{v}_summ").alias("_ok"))
        for v in variables])
    v = F.col("variable")
    return (rows.where("_ok")
            .select("site_id", "variable", "date", "value", "cmean",
                    registry_lookup(v, UNIT).alias("unit"),
                    registry_lookup(v, RECOMMENDED).alias("recommended")))


def soil_layer_panel(merged: DataFrame, eligible: DataFrame) -> DataFrame:
    """Daily soil moisture per usable layer (values as delivered, 0-1)."""
    flags = (eligible.where(F.col("variable").isin(SOIL_LAYERS))
             .groupBy("site_id").pivot("variable", SOIL_LAYERS).agg(F.first("for_summary")))
    flags = flags.select("site_id", *[F.coalesce(F.col(v), F.lit(False)).alias(f"ok_{v}") for v in SOIL_LAYERS])
    any_ok = F.lit(False)
    for v in SOIL_LAYERS:
        any_ok = any_ok | F.col(f"ok_{v}")
    m = merged.select("site_id", "date", *SOIL_LAYERS).join(flags.where(any_ok), "site_id")
    rows = _explode_structs(m, ["site_id", "date"], [
        F.struct(F.lit(v).alias("layer"), F.col(v).alias("value"), F.col(f"ok_{v}").alias("_ok"))
        for v in SOIL_LAYERS])
    return rows.where("_ok").select("site_id", "date", "layer", "value")


def fill_audit(gap_fill: DataFrame, power_fill: DataFrame) -> DataFrame:
    """Values filled per (site, variable, donor): secondary stations and POWER."""
    st = (gap_fill.where(F.col("donor_rank") > 1)
          .groupBy("site_id", "variable", F.col("donor_station_id").alias("donor"))
          .agg(F.count(F.lit(1)).alias("n_filled")))
    pw = (power_fill.groupBy("site_id", "variable")
          .agg(F.count(F.lit(1)).alias("n_filled")).withColumn("donor", F.lit("POWER")))
    return st.unionByName(pw).select("site_id", "variable", "donor", F.col("n_filled").cast("long"))
