"""Monthly views: anomaly grids per scope and metric, rainfall grids per geo.

Monthly means and totals are grouped aggregates. The monthly climatology of a
month is the mean and floored population deviation of the same calendar
month in all earlier years, a window over (scope, param, calendar month)
ordered by month. Grids densify onto a fixed month list (a literal of at
most a few dozen months) so that gaps become rows with null cells.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropsignal.functions.calendar import days_in_month, month_list, month_start
from cropsignal.functions.signals import floored_spread, rainfall_bucket
from cropsignal.functions.text import fixed
from cropsignal.operators.scopes import ALL

SCOPE_SERIES = ("scope", "param")
ISSUE_MONTHS = 15
RAINFALL_MONTHS = 18


def monthly_mean(series: DataFrame) -> DataFrame:
    """Mean of actual daily values per scope, metric and month."""
    return (series.where(F.col("period") == "actual")
            .groupBy(*SCOPE_SERIES, month_start(F.col("date")).alias("month_start"))
            .agg(F.count("*").cast("int").alias("day_count"),
                 F.avg("value").alias("monthly_mean")))


def monthly_climatology(monthly: DataFrame) -> DataFrame:
    """Same-month statistics of all earlier years for each monthly row."""
    earlier = (Window.partitionBy(*SCOPE_SERIES, F.month("month_start"))
               .orderBy("month_start")
               .rowsBetween(Window.unboundedPreceding, -1))
    n = F.count("monthly_mean").over(earlier)
    return monthly.select(
        *SCOPE_SERIES, "month_start",
        n.cast("int").alias("prior_years"),
        F.avg("monthly_mean").over(earlier).alias("clim_mean"),
        floored_spread(F.stddev_pop("monthly_mean").over(earlier), n).alias("clim_std"))


def monthly_issue_matrix(series: DataFrame, as_of: dt.date,
                         months: int = ISSUE_MONTHS) -> DataFrame:
    """Scope × metric × month grid of anomalies and z-scores.

    Rows for every listed month and every metric with an actual row in the
    scope; climatology comes from all earlier years' monthly means, also for
    listed months without data.
    """
    listed = month_list(as_of.replace(day=1), months)
    monthly = monthly_mean(series)
    keys = (series.where(F.col("period") == "actual")
            .select(*SCOPE_SERIES).distinct())
    # Densify onto the listed months: a literal array of at most `months`
    # dates per key, exploded in place (no join).
    grid = keys.withColumn("month_start", F.explode(F.array(*[F.lit(m) for m in listed])))
    first_listed = listed[0]
    # Each grid month meets only the same calendar month of earlier years:
    # an equi-join on (scope, param, month of year), at most one row per year.
    prior = (monthly.select(*SCOPE_SERIES, F.col("month_start").alias("prior_month"),
                            F.col("monthly_mean").alias("prior_mean"),
                            F.month("month_start").alias("_moy"))
             .where(F.col("prior_month") < F.lit(listed[-1])))
    clim = (grid.withColumn("_moy", F.month("month_start"))
            .join(prior, [*SCOPE_SERIES, "_moy"])
            .where(F.col("prior_month") < F.col("month_start"))
            .groupBy(*SCOPE_SERIES, "month_start")
            .agg(F.count("prior_mean").alias("n"), F.avg("prior_mean").alias("clim_mean"),
                 F.stddev_pop("prior_mean").alias("std")))
    current = monthly.where(F.col("month_start") >= F.lit(first_listed))
    anomaly = F.col("monthly_mean") - F.col("clim_mean")
    spread = floored_spread(F.col("std"), F.coalesce(F.col("n"), F.lit(0)))
    return (grid.join(current, [*SCOPE_SERIES, "month_start"], "left")
            .join(clim, [*SCOPE_SERIES, "month_start"], "left")
            .select(*SCOPE_SERIES, "month_start",
                    anomaly.alias("anomaly"),
                    (anomaly / spread).alias("zscore"),
                    F.coalesce(fixed(anomaly, 2, signed=True), F.lit("")).alias("display_value")))


def matrix_pivot(matrix: DataFrame, value_col: str, months: list[dt.date],
                 prefix: str, keys: tuple[str, ...]) -> DataFrame:
    """Long grid to wide: one column per listed month, oldest first."""
    names = {m: f"{prefix}{i + 1:02d}" for i, m in enumerate(months)}
    return (matrix.groupBy(*keys)
            .pivot("month_start", months)
            .agg(F.first(value_col))
            .select(*keys, *[F.col(f"`{m.isoformat()}`").alias(names[m]) for m in months]))


def rainfall_rows(country_daily: DataFrame, geo_daily: DataFrame, param: str) -> DataFrame:
    """Daily rows of the rainfall metric: countries (from country_daily) and regions."""
    countries = (country_daily.where(F.col("param") == param)
                 .select(F.col("country_code").alias("geo"), "date", "value"))
    regions = (geo_daily.where((F.col("param") == param) & (F.col("geo_level") == "region"))
               .select("geo", "date", "value"))
    return countries.unionByName(regions)


def complete_month_totals(rows: DataFrame) -> DataFrame:
    """Totals per geo and month, kept only when every day of the month is present."""
    return (rows.groupBy("geo", month_start(F.col("date")).alias("month_start"))
            .agg(F.sum("value").alias("total_mm"),
                 F.count_distinct("date").cast("int").alias("obs_days"))
            .withColumn("days_in_month", days_in_month(F.col("month_start")))
            .where(F.col("obs_days") == F.col("days_in_month")))


def rainfall_scope_geos(geo_regions: DataFrame, producer_countries: DataFrame) -> DataFrame:
    """Row geographies of each rainfall scope: countries for 'all', a
    country's regions for that country."""
    countries = producer_countries.select(F.lit(ALL).alias("scope"),
                                          F.col("country_code").alias("geo"),
                                          F.col("position").cast("bigint").alias("position"))
    regions = geo_regions.select(F.col("country_code").alias("scope"), "geo",
                                 F.col("position").cast("bigint").alias("position"))
    return countries.unionByName(regions)


def latest_complete_months(totals: DataFrame, scope_geos: DataFrame,
                           months: int = RAINFALL_MONTHS) -> DataFrame:
    """The latest N months complete for at least one geography of each scope."""
    if months < 1:
        raise ValueError("months must be at least 1")
    per_scope = (totals.select("geo", "month_start")
                 .join(scope_geos.select("scope", "geo"), "geo")
                 .select("scope", "month_start").distinct())
    rank = F.row_number().over(Window.partitionBy("scope").orderBy(F.desc("month_start")))
    return (per_scope.withColumn("month_rank", rank.cast("int"))
            .where(F.col("month_rank") <= months))


def rainfall_threshold_matrix(totals: DataFrame, scope_geos: DataFrame,
                              listed: DataFrame) -> DataFrame:
    """Scope × geo × listed month grid of complete-month totals and buckets."""
    # Each scope's listed months (at most N) travel as one array per scope,
    # joined many-to-one onto the scope's geographies and exploded.
    months_per_scope = (listed.groupBy("scope")
                        .agg(F.collect_list("month_start").alias("_months")))
    grid = (scope_geos.select("scope", "geo").join(months_per_scope, "scope")
            .select("scope", "geo", F.explode("_months").alias("month_start")))
    total = F.col("total_mm")
    return (grid.join(totals, ["geo", "month_start"], "left")
            .select("scope", "geo", "month_start", "total_mm", "obs_days", "days_in_month",
                    rainfall_bucket(total).alias("bucket"),
                    F.coalesce(F.concat(fixed(total, 0), F.lit(" mm")),
                               F.lit("No complete month")).alias("hover_value")))


def rainfall_bucket_pivot(matrix: DataFrame, listed: DataFrame,
                          months: int = RAINFALL_MONTHS) -> DataFrame:
    """Rainfall grid wide: b01 (oldest listed) … bNN (newest) per scope and geo."""
    slot = (F.lit(months + 1) - F.col("month_rank")).cast("int")
    slotted = matrix.join(listed.select("scope", "month_start", "month_rank"),
                          ["scope", "month_start"]).withColumn("slot", slot)
    slots = list(range(1, months + 1))
    return (slotted.groupBy("scope", "geo").pivot("slot", slots).agg(F.first("bucket"))
            .select("scope", "geo", *[F.col(f"`{s}`").cast("int").alias(f"b{s:02d}")
                                      for s in slots]))
