"""Daily context around the as-of date: history and forecast with a baseline.

For every scope series (see :mod:`cropsignal.operators.scopes`) the daily
view shows the days ``[as_of - lookback, as_of + forward]`` with a reference:

``same_period_last_year``
    the value observed on the same date one calendar year earlier (history
    from years before ``year(as_of)`` shifted forward 12 months, so 28 Feb
    after a leap year matches twice and 29 Feb never), plus the P10–P90
    climatology band;
``seasonal_normal``
    the climatological mean of the calendar day and its P10–P90 band;
``previous_window``
    the mean of the W rows before the day (by rows, gaps bridged), no band.

Baselines use the whole history; the date slice is applied last, and as a
literal range it prunes every input it can.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropsignal.functions.calendar import month_day, month_days_between, shift_years

SCOPE_SERIES = ("scope", "param")
LOOKBACK_DAYS = 120
FORWARD_DAYS = 15


def daily_climatology(series: DataFrame, as_of: dt.date,
                      month_days: list[str] | None = None) -> DataFrame:
    """Mean and interpolated P10/P90 per scope, metric and 'MM-dd'.

    Uses rows of years before ``year(as_of)``, actual and forecast. The exact
    ``percentile`` interpolates linearly between sorted values; each group
    holds one value per earlier year, so its buffer stays small.
    """
    history = series.where(F.year("date") < as_of.year).withColumn(
        "month_day", month_day(F.col("date")))
    if month_days is not None:
        history = history.where(F.col("month_day").isin(month_days))
    return (history.groupBy(*SCOPE_SERIES, "month_day")
            .agg(F.count("*").alias("sample_count"),
                 F.avg("value").alias("clim_mean"),
                 F.percentile("value", F.lit(0.1)).alias("clim_p10"),
                 F.percentile("value", F.lit(0.9)).alias("clim_p90")))


def last_year_daily(series: DataFrame, as_of: dt.date,
                    date_range: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Every series day with the value one calendar year earlier (left join)."""
    rows = series.select(*SCOPE_SERIES, "date", "value")
    history = (series.where(F.year("date") < as_of.year)
               .select(*SCOPE_SERIES, F.col("date").alias("last_year_date"),
                       F.col("value").alias("last_year_value"),
                       shift_years(F.col("date"), 1).alias("date")))
    if date_range is not None:
        lo, hi = date_range
        rows = rows.where(F.col("date").between(F.lit(lo), F.lit(hi)))
        history = history.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    return rows.join(history, [*SCOPE_SERIES, "date"], "left")


def lagged_rolling_mean(series: DataFrame, window_days: int = 7) -> DataFrame:
    """Mean of the W rows before each day; null until W rows precede it."""
    w = max(int(window_days), 1)
    frame = Window.partitionBy(*SCOPE_SERIES).orderBy("date").rowsBetween(-w, -1)
    return series.select(
        "*",
        F.when(F.count("value").over(frame) == w, F.avg("value").over(frame))
        .alias("lagged_mean"))


def recent_context(series: DataFrame, as_of: dt.date, mode: str = "same_period_last_year",
                   lookback_days: int = LOOKBACK_DAYS, forward_days: int = FORWARD_DAYS,
                   window_days: int = 7) -> DataFrame:
    """Daily rows of every scope and metric around ``as_of`` with a reference."""
    lo = as_of - dt.timedelta(days=lookback_days)
    hi = as_of + dt.timedelta(days=forward_days)
    base_cols = [*SCOPE_SERIES, "date", "value", "period"]
    out_cols = [*base_cols, "month_day", "reference_mean", "reference_low", "reference_high"]
    in_slice = F.col("date").between(F.lit(lo), F.lit(hi))
    if mode == "previous_window":
        lagged = lagged_rolling_mean(series.select(*base_cols), window_days)
        return (lagged.where(in_slice)
                .select(*base_cols, month_day(F.col("date")).alias("month_day"),
                        F.col("lagged_mean").alias("reference_mean"),
                        F.lit(None).cast("double").alias("reference_low"),
                        F.lit(None).cast("double").alias("reference_high")))
    if mode not in ("same_period_last_year", "seasonal_normal"):
        raise ValueError(f"unknown comparison mode: {mode}")
    days = month_days_between(lo, hi)
    clim = daily_climatology(series, as_of, days)
    sliced = (series.where(in_slice).select(*base_cols)
              .withColumn("month_day", month_day(F.col("date"))))
    with_band = sliced.join(clim, [*SCOPE_SERIES, "month_day"], "left")
    if mode == "seasonal_normal":
        return with_band.select(*base_cols, "month_day",
                                F.col("clim_mean").alias("reference_mean"),
                                F.col("clim_p10").alias("reference_low"),
                                F.col("clim_p90").alias("reference_high"))
    history = (series.where(F.year("date") < as_of.year)
               .select(*SCOPE_SERIES, F.col("value").alias("reference_mean"),
                       shift_years(F.col("date"), 1).alias("date"))
               .where(in_slice))
    return (with_band.join(history, [*SCOPE_SERIES, "date"], "left")
            .select(*base_cols, "month_day", "reference_mean",
                    F.col("clim_p10").alias("reference_low"),
                    F.col("clim_p90").alias("reference_high"))
            .select(*out_cols))
