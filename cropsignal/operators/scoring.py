"""Trailing-window signals: score every series against a baseline.

A series is one (geo, param). Its window ends at its own last actual date
``L`` (a stale series still signals) and spans ``W`` calendar days
``[L-W+1, L]``; gaps are allowed. The window value is the window's total for
``sum`` metrics and its mean otherwise. Three baselines:

``previous_window``
    the window value of ``[L-2W+1, L-W]`` (null with fewer than W rows);
    spread and percentile come from every full run of W consecutive rows
    before the window (counted by rows, so gaps are bridged).
``same_period_last_year``
    the window value of the same range moved back one calendar year
    (29 Feb becomes 28 Feb; null with fewer than W rows); spread and
    percentile come from the yearly samples below.
``seasonal_normal``
    the unweighted mean of the yearly samples.

A yearly sample aggregates, for each calendar year before ``year(L)``, the
rows whose 'MM-dd' occurs among the window's rows. The spread is the
population deviation of the samples floored at 0.18, the z-score is the
anomaly over the spread, and the percentile is the share of samples strictly
below the window value.

Plan shape: every step is a grouped aggregate or a join on the series key,
so there is no per-series loop. Only rows that can fall in a window (the
last ``2W`` days and the same days a year earlier) are exploded per window
length, and the yearly samples join history to the window's month-days; all
aggregates combine map-side. Several window lengths and all three baselines
come out of one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropsignal.functions import params as P
from cropsignal.functions.calendar import month_day, shift_years
from cropsignal.functions.signals import (floored_spread, issue_flag,
                                          window_agg_value)
from cropsignal.session import cut_lineage, spread

MODES = ("previous_window", "same_period_last_year", "seasonal_normal")
DEFAULT_MODE = "same_period_last_year"
OFFERED_WINDOWS = (7, 14, 30, 60, 90)
SERIES = ("geo", "param")
DAYS_A_YEAR = 365.2425
DESCRIPTIVE = ("geo_label", "geo_level", "geo_weight", "country_code", "country_label",
               "iso_alpha3")


def check_modes(modes: Sequence[str]) -> None:
    unknown = [m for m in modes if m not in MODES]
    if unknown:
        raise ValueError(f"unknown comparison modes: {unknown}")


def clamp_windows(windows: Sequence[int]) -> list[int]:
    return sorted({max(int(w), 1) for w in windows})


def baseline_label(mode: str, window_days: int) -> str:
    if mode == "previous_window":
        return f"previous {window_days} days"
    if mode == "seasonal_normal":
        return "historical normal"
    return "same dates last year"


def actual_rows(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("period") == "actual")


def series_anchor(actual: DataFrame, descriptive: Sequence[str] = ()) -> DataFrame:
    """Each series' last actual date and its value that day.

    Descriptive columns (constant per geography) are attached from a
    distinct per-geography table rather than aggregated, so the series
    aggregate stays a hash aggregate with fixed-width buffers.
    """
    anchor = (actual.groupBy(*SERIES)
              .agg(F.max("date").alias("last_date"),
                   F.max_by("value", "date").alias("latest_value")))
    if not descriptive:
        return anchor
    attrs = actual.select("geo", *descriptive).distinct()
    return anchor.join(attrs, "geo")


def anchored(actual: DataFrame, anchor: DataFrame) -> DataFrame:
    """Actual rows with their series' last date and days before it (``age``).

    The anchor has one row for years of daily rows and goes to every task, so the
    history stays where it is and no task has to sort it.
    """
    return (actual.select(*SERIES, "date", "value")
            .join(F.broadcast(anchor.select(*SERIES, "last_date")), list(SERIES))
            .withColumn("age", F.datediff("last_date", "date"))
            .withColumn("stat", P.statistic_code(F.col("param"))))


def _explode_windows(df: DataFrame, windows: Sequence[int]) -> DataFrame:
    return df.withColumn("window_days", F.explode(F.array(*[F.lit(w) for w in windows])))


def _last_year_range(w: Column) -> tuple[Column, Column]:
    start = shift_years(F.date_sub(F.col("last_date"), w - 1), -1)
    end = shift_years(F.col("last_date"), -1)
    return start, end


def window_stats(rows: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Per series and window length: the current, previous and last-year windows.

    Only rows that can fall in one of these windows are expanded.
    """
    wmax = max(windows)
    ly_start_max, ly_end = _last_year_range(F.lit(wmax))
    near = rows.where((F.col("age") < 2 * wmax)
                      | F.col("date").between(ly_start_max, ly_end))
    w = F.col("window_days")
    ly_start, _ = _last_year_range(w)
    in_win = F.col("age") < w
    in_prev = (F.col("age") >= w) & (F.col("age") < 2 * w)
    in_ly = F.col("date").between(ly_start, ly_end)

    def total(flag: Column) -> Column:
        return F.sum(F.when(flag, F.col("value")))

    def rows_in(flag: Column) -> Column:
        return F.count_if(flag).cast("int")

    stats = (_explode_windows(near, windows)
             .groupBy(*SERIES, "window_days")
             .agg(F.max("last_date").alias("last_date"),
                  total(in_win).alias("win_total"), rows_in(in_win).alias("window_rows"),
                  total(in_prev).alias("prev_total"), rows_in(in_prev).alias("prev_rows"),
                  total(in_ly).alias("ly_total"), rows_in(in_ly).alias("ly_rows"))
             # The statistic code is a function of the metric label; deriving it
             # after the aggregate keeps every buffer fixed-width (hash aggregate).
             .withColumn("stat", P.statistic_code(F.col("param"))))
    stat = F.col("stat")
    wd = F.col("window_days")
    prior_start, prior_end = _last_year_range(wd)
    return stats.select(
        *SERIES, "window_days", "last_date", "stat",
        F.date_sub("last_date", wd - 1).alias("window_start"),
        "window_rows",
        window_agg_value(F.col("win_total"), F.col("window_rows"), stat).alias("window_value"),
        "prev_rows",
        F.when(F.col("prev_rows") >= wd,
               window_agg_value(F.col("prev_total"), F.col("prev_rows"), stat))
        .alias("prev_reference"),
        prior_start.alias("prior_start"), prior_end.alias("prior_end"),
        F.col("ly_rows").alias("prior_rows"),
        F.when(F.col("ly_rows") >= wd,
               window_agg_value(F.col("ly_total"), F.col("ly_rows"), stat))
        .alias("ly_reference"))


def seasonal_samples(rows: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Per series, window length and earlier calendar year: the yearly sample."""
    wmax = max(windows)
    keyed = rows.withColumn("month_day", month_day(F.col("date")))
    # One row per month-day, with its latest day: a window of a year or more
    # holds month-days twice, and belonging to the window is what counts.
    window_days_keys = (keyed.where(F.col("age") < wmax).groupBy(*SERIES, "month_day")
                        .agg(F.min("age").alias("win_age")))
    # Few calendar days can match. Most others go before the join: a day of the window
    # is whole years back, give or take what leap days add up to.
    near = F.pmod(F.col("age") + 4, F.lit(DAYS_A_YEAR)) < wmax + 8
    history = keyed.where((F.year("date") < F.year("last_date")) & near)
    matched = history.join(window_days_keys, [*SERIES, "month_day"], "inner")
    return (_explode_windows(matched, windows)
            .where(F.col("win_age") < F.col("window_days"))
            .groupBy(*SERIES, "window_days", F.year("date").alias("year"))
            .agg(F.count("*").cast("int").alias("matched_rows"),
                 F.sum("value").alias("_total"))
            .withColumn("stat", P.statistic_code(F.col("param")))
            .select(*SERIES, "window_days", "year", "matched_rows",
                    window_agg_value(F.col("_total"), F.col("matched_rows"), F.col("stat"))
                    .alias("sample")))


def _rolling_runs(rows: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Every row with the run of W rows that it ends, as ``_start{W}`` and ``_sample{W}``.

    Runs are counted by rows in date order, so gaps are bridged. A sample is
    kept when its run is full and ends before the current window starts, which is
    the same as running over the rows before the window only; others are null.
    """
    order = Window.partitionBy(*SERIES).orderBy("date")
    framed = []
    for w in windows:
        framed += [F.lag("date", w - 1).over(order).alias(f"_start{w}"),
                   F.sum("value").over(order.rowsBetween(-(w - 1), Window.currentRow)).alias(f"_total{w}")]

    def sample(w: int) -> Column:
        full = F.col(f"_start{w}").isNotNull() & (F.col("date") < F.date_sub("last_date", w - 1))
        return F.when(full, window_agg_value(F.col(f"_total{w}"), F.lit(w), F.col("stat")))

    # All frames share one partitioning and ordering, so Spark evaluates them
    # in a single window pass over each series.
    return spread(rows, *SERIES).select("*", *framed).withColumns({f"_sample{w}": sample(w) for w in windows})


def rolling_samples(rows: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Per series and window length: every full run of W rows before the window."""
    runs_per_w = F.array(*[
        F.struct(F.lit(w).alias("window_days"), F.col(f"_start{w}").alias("run_start"),
                 F.col("date").alias("run_end"), F.col(f"_sample{w}").alias("sample"))
        for w in windows])
    return (_rolling_runs(rows, windows).select(*SERIES, F.explode(runs_per_w).alias("r"))
            .select(*SERIES, "r.*").where(F.col("sample").isNotNull()))


def rolling_summary(rows: DataFrame, stats: DataFrame, windows: Sequence[int]) -> DataFrame:
    """:func:`sample_summary` of the rolling samples, with prefix ``roll``.

    The samples of all window lengths are summed up side by side where the window
    pass left them, so the history is sent around once and never multiplied.
    """
    current = stats.groupBy(*SERIES).agg(*[
        F.max(F.when(F.col("window_days") == w, F.col("window_value"))).alias(f"_value{w}") for w in windows])
    runs = _rolling_runs(rows.join(F.broadcast(current), list(SERIES)), windows)
    summed = runs.groupBy(*SERIES).agg(*[c for w in windows for c in (
        F.count(f"_sample{w}").cast("int").alias(f"_n{w}"), F.avg(f"_sample{w}").alias(f"_mean{w}"),
        F.stddev_pop(f"_sample{w}").alias(f"_std{w}"),
        F.avg(F.when(F.col(f"_sample{w}") < F.col(f"_value{w}"), 1.0)
              .when(F.col(f"_sample{w}").isNotNull(), 0.0)).alias(f"_below{w}"))])
    per_window = F.array(*[
        F.struct(F.lit(w).alias("window_days"),
                 *[F.col(f"_{c}{w}").alias(f"roll_{c}") for c in ("n", "mean", "std", "below")])
        for w in windows])
    return summed.select(*SERIES, F.explode(per_window).alias("s")).select(*SERIES, "s.*")


def sample_summary(samples: DataFrame, stats: DataFrame, prefix: str) -> DataFrame:
    """Count, mean, population deviation and share below the window value."""
    keys = [*SERIES, "window_days"]
    joined = samples.join(stats.select(*keys, "window_value"), keys)
    below = F.when(F.col("sample") < F.col("window_value"), 1.0).otherwise(0.0)
    return (joined.groupBy(*keys)
            .agg(F.count("sample").cast("int").alias(f"{prefix}_n"),
                 F.avg("sample").alias(f"{prefix}_mean"),
                 F.stddev_pop("sample").alias(f"{prefix}_std"),
                 F.avg(below).alias(f"{prefix}_below")))


def _mode_struct(mode: str) -> Column:
    if mode == "previous_window":
        ref, src = F.col("prev_reference"), "roll"
    elif mode == "same_period_last_year":
        ref, src = F.col("ly_reference"), "seas"
    else:
        ref, src = F.col(f"seas_mean"), "seas"
    n = F.coalesce(F.col(f"{src}_n"), F.lit(0))
    return F.struct(
        F.lit(mode).alias("comparison_mode"),
        ref.alias("reference_mean"),
        n.alias("history_years"),
        floored_spread(F.col(f"{src}_std"), n).alias("spread"),
        F.when(n > 0, F.col(f"{src}_below") * 100.0).alias("percentile"))


def score(daily: DataFrame, windows: Sequence[int] = (7,),
          modes: Sequence[str] = (DEFAULT_MODE,)) -> DataFrame:
    """Score every series under each window length and comparison mode.

    ``daily`` needs date, geo, param, value, period and the descriptive
    geography columns; only its actual rows are used. One output row per
    (window_days, comparison_mode, geo, param).
    """
    check_modes(modes)
    windows = clamp_windows(windows)
    actual = actual_rows(daily)
    descriptive = [c for c in DESCRIPTIVE if c in daily.columns]
    # The two tables with a row per series feed several branches and are
    # stored; the history itself is read again from its columnar source.
    anchor = cut_lineage(series_anchor(actual, descriptive))
    rows = anchored(actual, anchor)
    stats = cut_lineage(window_stats(rows, windows))
    keys = [*SERIES, "window_days"]
    joined = stats
    if any(m != "previous_window" for m in modes):
        joined = joined.join(sample_summary(seasonal_samples(rows, windows), stats, "seas"),
                             keys, "left")
    if "previous_window" in modes:
        joined = joined.join(rolling_summary(rows, stats, windows), keys, "left")
    scored = (joined.join(anchor.drop("last_date"), list(SERIES))
              .select("*", F.explode(F.array(*[_mode_struct(m) for m in modes])).alias("m")))
    decoded = P.decode_columns(F.col("param"), strict=False)
    anomaly = F.col("window_value") - F.col("m.reference_mean")
    zscore = anomaly / F.col("m.spread")
    label = F.when(F.col("m.comparison_mode") == "previous_window",
                   F.concat(F.lit("previous "), F.col("window_days").cast("string"),
                            F.lit(" days"))).otherwise(
        F.when(F.col("m.comparison_mode") == "seasonal_normal", F.lit("historical normal"))
        .otherwise(F.lit("same dates last year")))
    out = scored.select(
        F.col("window_days").cast("int").alias("window_days"),
        F.col("m.comparison_mode").alias("comparison_mode"),
        *SERIES, *descriptive,
        decoded["short_label"].alias("metric_label"),
        "last_date", "latest_value",
        F.col("window_value").alias("window_mean"),
        F.col("m.reference_mean").alias("reference_mean"),
        label.alias("reference_label"),
        anomaly.alias("anomaly"),
        zscore.alias("zscore"),
        F.abs(zscore).alias("abs_zscore"),
        F.col("m.percentile").alias("percentile"),
        F.col("m.history_years").cast("int").alias("history_years"),
        issue_flag(zscore, decoded["signal_family"]).alias("issue_flag"),
        decoded["signal_family"].alias("signal_family"),
        decoded["unit_label"].alias("unit_label"),
        P.statistic_order(decoded["statistic_code"]).alias("stat_order"),
        F.col("m.spread").alias("spread"),
    )
    if "geo_level" in descriptive:
        out = out.withColumn("level_order",
                             F.when(F.col("geo_level") == "country", 0).otherwise(1))
    return out


SNAPSHOT_COLUMNS = ("geo", "param", "geo_level", "country_code", "geo_weight",
                    "latest_value", "window_mean", "window_days", "reference_mean",
                    "anomaly", "zscore", "abs_zscore", "percentile", "history_years",
                    "issue_flag")


def snapshot(daily: DataFrame, window_days: int = 7,
             comparison_mode: str = DEFAULT_MODE) -> DataFrame:
    """The signal snapshot for one window length and comparison mode."""
    return score(daily, [window_days], [comparison_mode]).drop("comparison_mode")
