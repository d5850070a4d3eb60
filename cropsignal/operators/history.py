"""Signals of other days: past stress spells, coming ones, a backtest without hindsight, similar years.

All of them score a series as the snapshot does (7 days against the same dates
last year), but at many past days at once. A day's signal needs few rows: its
window, the same range a year earlier and the window's calendar days in earlier
years. Where every day is scored, one task adds these up for all days of a series at
once; month ends carry them along as short arrays. So the work grows with the
history and not with its square.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropsignal.functions import params as P
from cropsignal.functions.calendar import month_day, shift_years
from cropsignal.functions.signals import floored_spread, issue_flag, window_agg_value
from cropsignal.operators.release import KEY
from cropsignal.operators.scoring import DAYS_A_YEAR, SERIES
from cropsignal.session import scratch_location, share_package

WINDOW_DAYS = 7
STRESS_FLAGS = ("Wet stress", "Dry stress", "Heat stress", "Cool stress")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _scored(days: DataFrame) -> DataFrame:
    """``days`` plus the snapshot's measures.

    Each row needs ``total`` and ``n_rows`` of its window, ``last_total`` and
    ``last_rows`` of the same range a year earlier, and of its yearly samples their
    number ``history_years``, their mean deviation ``deviation`` and ``below``, how
    many are less than the window's value.
    """
    stat = P.statistic_code(F.col("param"))
    n = F.col("history_years")
    family = P.decode_columns(F.col("param"), strict=False)["signal_family"]
    return (days
            .withColumn("window_mean", window_agg_value(F.col("total"), F.col("n_rows"), stat))
            .withColumn("reference_mean", F.when(F.col("last_rows") >= WINDOW_DAYS, window_agg_value(
                F.col("last_total"), F.col("last_rows"), stat)))
            .withColumn("anomaly", F.col("window_mean") - F.col("reference_mean"))
            .withColumn("zscore", F.col("anomaly") / floored_spread(F.col("deviation"), n))
            .withColumn("percentile", F.when(n > 0, 100.0 * F.col("below") / n))
            .withColumn("issue_flag", issue_flag(F.col("zscore"), family))
            .drop("total", "n_rows", "last_total", "last_rows", "deviation", "below"))


def _summed(days: DataFrame) -> DataFrame:
    """What :func:`_scored` needs, from ``last_year`` (the values of the same range a year
    earlier) and ``past`` (year and value of the window's calendar days in earlier years)."""
    stat = P.statistic_code(F.col("param"))

    def sample(year: Column) -> Column:
        values = F.transform(F.filter("past", lambda x: x.year == year), lambda x: x.value)
        return window_agg_value(_sum(values), F.size(values), stat)

    n = F.size("samples")
    spread = F.sqrt(_sum(F.transform("samples", lambda x: (x - F.col("_mean")) * (x - F.col("_mean")))) / n)
    value = window_agg_value(F.col("total"), F.col("n_rows"), stat)
    return (days
            .withColumn("samples", F.transform(F.array_distinct("past.year"), sample))
            .withColumn("_mean", F.when(n > 0, _sum(F.col("samples")) / n))
            .withColumns({"last_total": _sum(F.col("last_year")), "last_rows": F.size("last_year"),
                          "deviation": F.when(n > 0, spread), "history_years": n, "_value": value})
            .withColumn("below", F.size(F.filter("samples", lambda x: x < F.col("_value"))))
            .drop("samples", "_mean", "_value", "past", "last_year"))


_SUMS = ("geo string, param string, date date, total double, n_rows int, last_total double, last_rows int, "
         "history_years int, deviation double, below int")


def _series_sums(series: pa.Table) -> pa.Table:
    """What :func:`_scored` needs for every day of one series (``_SUMS``)."""
    series = series.sort_by("day")
    day, year, value = (series.column(c).to_numpy() for c in ("day", "year", "value"))
    calendar, total_counts = series.column("calendar").to_numpy(), series.column("is_total")[0].as_py()

    def on(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each wanted day, and whether there is one."""
        row = np.minimum(np.searchsorted(day, wanted), len(day) - 1)
        return row, day[row] == wanted

    years, of_year = np.unique(year, return_inverse=True)
    keys, of_calendar = np.unique(calendar, return_inverse=True)
    figures, known = np.zeros((len(years), len(keys))), np.zeros((len(years), len(keys)), np.int32)
    figures[of_year, of_calendar], known[of_year, of_calendar] = value, 1

    total, n_rows = np.zeros(len(day)), np.zeros(len(day), np.int32)
    sums, counts = np.zeros((len(years), len(day))), np.zeros((len(years), len(day)), np.int32)
    for back in range(WINDOW_DAYS - 1, -1, -1):
        row, there = on(day - back)
        total += np.where(there, value[row], 0.0)
        n_rows += there
        sums += np.where(there, figures[:, of_calendar[row]], 0.0)
        counts += np.where(there, known[:, of_calendar[row]], 0)
    first, last = series.column("first").to_numpy(), series.column("last").to_numpy()
    last_total, last_rows = np.zeros(len(day)), np.zeros(len(day), np.int32)
    for ahead in range(int((last - first).max()) + 1):
        row, there = on(first + ahead)
        there &= first + ahead <= last
        last_total += np.where(there, value[row], 0.0)
        last_rows += there

    sampled = (counts > 0) & (years[:, None] < year)
    samples = np.where(sampled, sums if total_counts else sums / np.maximum(counts, 1), 0.0)
    n = sampled.sum(axis=0)
    mean = samples.sum(axis=0) / np.maximum(n, 1)
    deviation = np.sqrt((np.where(sampled, samples - mean, 0.0) ** 2).sum(axis=0) / np.maximum(n, 1))
    below = (sampled & (samples < (total if total_counts else total / n_rows))).sum(axis=0)
    found = [total, n_rows, last_total, last_rows, n.astype(np.int32), deviation, below.astype(np.int32)]
    return pa.table([series.column("geo"), series.column("param"), series.column("date"), *map(pa.array, found)],
                    names=[field.split()[0] for field in _SUMS.split(", ")])


def daily_signals(actual: DataFrame) -> DataFrame:
    """For every actual row, the signal its series would have had if it ended that day."""
    # A series has one row a day, so no series is too large for one task.
    share_package(actual.sparkSession)
    date = F.col("date")
    rows = actual.select(
        *SERIES, "date", "value", F.unix_date(date).alias("day"), F.year(date).alias("year"),
        (F.month(date) * 32 + F.dayofmonth(date)).alias("calendar"),
        F.unix_date(shift_years(F.date_sub(date, WINDOW_DAYS - 1), -1)).alias("first"),
        F.unix_date(shift_years(date, -1)).alias("last"),
        F.coalesce(P.statistic_code(F.col("param")) == "sum", F.lit(False)).alias("is_total"))
    return _scored(rows.groupBy(*SERIES).applyInArrow(_series_sums, _SUMS))


def signal_outlook(daily: DataFrame, snapshot: DataFrame, as_of: dt.date | None) -> DataFrame:
    """For every forecast row, the signal of its series if the forecasts up to that day come true.

    The first windows mix observed and forecast days; ``forecast_days`` counts the latter.
    ``current_flag`` is the flag in ``snapshot``, null for a series without observed rows.
    """
    forecast = daily.where("period = 'forecast'").select(*SERIES, "date")
    # Only these calendar days can count, at most 366; a leap day also moves the range a year earlier.
    near = (forecast.select("date").distinct()
            .select(F.explode(F.sequence(F.date_sub("date", WINDOW_DAYS - 1), F.col("date"))).alias("day"))
            .select(F.explode(F.array(month_day(F.col("day")), F.lit("02-28"), F.lit("02-29"))).alias("month_day"))
            .distinct())
    relevant = (daily.withColumn("month_day", month_day(F.col("date")))
                .join(F.broadcast(near), "month_day", "left_semi"))
    window = Window.partitionBy(*SERIES).orderBy(F.unix_date("date")).rangeBetween(1 - WINDOW_DAYS, 0)
    ahead = forecast.withColumn("forecast_days", F.count("*").over(window).cast("int"))
    flags = snapshot.select(*SERIES, F.col("issue_flag").alias("current_flag"))
    return (daily_signals(relevant).join(ahead, [*SERIES, "date"]).join(flags, list(SERIES), "left")
            .select(*SERIES, "date", F.datediff("date", F.lit(as_of).cast("date")).alias("lead_days"), "forecast_days",
                    "window_mean", "reference_mean", "zscore", "issue_flag", "current_flag"))


def stress_episodes(actual: DataFrame) -> DataFrame:
    """Every spell of successive rows with the same stress flag, its length and its peak.

    Rows are neighbours in date order, so a gap in the data does not end a spell.
    ``ongoing`` marks the spells that reach the last actual day of their series.
    """
    order = Window.partitionBy(*SERIES).orderBy("date")
    new = F.when(F.col("issue_flag") == F.lag("issue_flag").over(order), 0).otherwise(1)
    spells = (daily_signals(actual).select(*SERIES, "date", "zscore", "issue_flag").withColumn("_new", new)
              .withColumn("_spell", F.sum("_new").over(order))
              .withColumn("_last", F.max("date").over(Window.partitionBy(*SERIES))))
    return (spells.where(F.col("issue_flag").isin(*STRESS_FLAGS))
            .groupBy(*SERIES, "_spell", "issue_flag")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count("*").cast("int").alias("day_count"),
                 F.max_by("zscore", F.abs("zscore")).alias("peak_zscore"), F.max("_last").alias("_last"))
            .select(*SERIES, "start_date", "end_date", "day_count", "issue_flag", "peak_zscore",
                    (F.col("end_date") == F.col("_last")).alias("ongoing")))


def _month_ends(normalized: DataFrame) -> list[tuple[dt.date, dt.date, dt.date | None]]:
    """(cut, newest release known then, newest release known at the cut before) of each month end.

    One row per calendar month with releases comes to the driver.
    """
    newest = {r["cut"]: r["newest"] for r in normalized.groupBy(F.last_day("date_release").alias("cut"))
              .agg(F.max("date_release").alias("newest")).collect()}
    cuts, known = [], None
    cut, as_of = min(newest, default=None), max(newest.values(), default=None)
    while cut is not None and cut <= as_of:
        before, known = known, newest.get(cut, known)
        cuts.append((cut, known, before))
        after = (cut + dt.timedelta(days=1)).replace(day=28) + dt.timedelta(days=4)
        cut = after - dt.timedelta(days=after.day)
    return cuts


def _figures(normalized: DataFrame) -> DataFrame:
    """The values in force at month ends, from the month end ``since`` to that of ``until``.

    A series stays in one task and in order, which keeps the files small and lets
    later sums over a series combine where its rows lie.
    """
    by_key = Window.partitionBy(*SERIES, "date").orderBy("since")
    return (normalized.groupBy(*KEY, F.last_day("date_release").alias("since"))
            .agg(F.max(F.struct("date_release", "value")).alias("w"))
            .select(*KEY, "since", F.col("w.value").alias("value")).repartition(*SERIES)
            .select(*KEY, "since", F.lead("since").over(by_key).alias("until"), "value"))


def signal_backtest(normalized: DataFrame, known_geos: DataFrame) -> DataFrame:
    """The default snapshot at every past month end, from the figures released by then.

    Figures replaced since are in force again, and later revisions do not show.
    ``normalized`` is the cleaned feed with all its releases; ``known_geos`` lists
    the configured geographies. Without a whole month of releases there is no row.
    """
    spark = normalized.sparkSession
    found = _month_ends(normalized)
    last_cut = F.lit(found[-1][0] if found else None).cast("date")
    cuts = spark.createDataFrame(found, "cut_date date, known_as_of date, before date")
    # The first cut at which a day is no forecast any more; earlier days than any release join the first.
    opened = F.broadcast(cuts.where("before is null or known_as_of > before").select(
        F.col("cut_date").alias("opened"), F.col("known_as_of").alias("upto"),
        F.explode(F.sequence(F.coalesce(F.date_add("before", 1), "known_as_of"), "known_as_of")).alias("_day")))
    first_known = F.lit(found[0][1] if found else None).cast("date")

    path = scratch_location(spark, "figures")
    _figures(normalized.where(F.col("date_release") <= last_cut).join(known_geos, "geo", "left_semi")).write.parquet(path)
    figures = spark.read.parquet(path)

    by_cut = Window.partitionBy(*SERIES).orderBy("cut")
    ends = (figures.join(opened, F.greatest("date", first_known) == F.col("_day"))
            .groupBy(*SERIES, F.greatest("since", "opened").alias("cut"))
            .agg(F.max("date").alias("last_date"), F.min("date").alias("first_date"))
            .withColumn("last_date", F.max("last_date").over(by_cut))
            .withColumn("first_date", F.min("first_date").over(by_cut))
            .withColumn("_stop", F.coalesce(F.add_months(F.lead("cut").over(by_cut), -1), last_cut))
            .withColumn("_month", F.explode(F.sequence(
                F.trunc("cut", "month"), F.trunc("_stop", "month"), F.expr("interval 1 month"))))
            .select(*SERIES, F.last_day("_month").alias("cut_date"), "last_date", "first_date"))

    def same_day(year: Column, day: Column) -> Column:
        """29 February gives no day in other years than leap years."""
        moved = F.add_months(day, 12 * (year - F.year(day)))
        return F.when(F.dayofmonth(moved) == F.dayofmonth(day), moved)

    days = F.sequence(F.date_sub("last_date", WINDOW_DAYS - 1), "last_date")
    in_window = F.flatten(F.transform(days, lambda day: F.transform(
        F.sequence(F.least(F.year("first_date"), F.year(day)), F.year(day)),
        lambda year: F.struct(day.alias("day"), same_day(year, day).alias("date")))))
    year_ago = F.transform(
        F.sequence(shift_years(F.date_sub("last_date", WINDOW_DAYS - 1), -1), shift_years(F.col("last_date"), -1)),
        lambda date: F.struct(F.lit(None).cast("date").alias("day"), date.alias("date")))
    wanted = ends.select(*SERIES, "cut_date", "last_date", F.inline(F.concat(in_window, year_ago)))

    keys = [*SERIES, "cut_date", "last_date"]
    past = F.when(F.col("day").isNotNull() & (F.year("date") < F.year("last_date")),
                  F.struct(F.year("date").alias("year"), "value"))
    per_day = (wanted.join(figures, list(KEY))
               .where((F.col("since") <= F.col("cut_date"))
                      & (F.col("until").isNull() | (F.col("until") > F.col("cut_date"))))
               # Both groupings below need no more than this.
               .select(*keys, "day", "date", "value").repartition(*keys)
               .groupBy(*keys, "day")
               .agg(F.max(F.when(F.col("date") == F.col("day"), F.col("value"))).alias("value"),
                    F.collect_list(past).alias("past"),
                    F.collect_list(F.when(F.col("day").isNull(), F.col("value"))).alias("last_year"))
               .where("day is null or value is not null"))
    per_cut = per_day.groupBy(*keys).agg(
        F.sum("value").alias("total"), F.count("value").alias("n_rows"),
        F.flatten(F.collect_list("past")).alias("past"), F.flatten(F.collect_list("last_year")).alias("last_year"))
    return (_scored(_summed(per_cut)).join(F.broadcast(cuts.select("cut_date", "known_as_of")), "cut_date")
            .select("cut_date", "known_as_of", *SERIES, "last_date", "window_mean", "reference_mean", "anomaly",
                    "zscore", "percentile", "history_years", "issue_flag"))


def analog_years(series: DataFrame, window_days: int = 90, least_pairs: int = 45,
                 following_days: int = 30) -> DataFrame:
    """Earlier years by how closely their weather matched the last days of each series.

    Each day of the window is paired with the same date ``years_back`` years
    earlier (29 February with the 28th where there is none). ``following_mean``
    tells how the matched year went on. Years with too few pairs are left out.
    """
    keys = ["scope", "param"]
    rows = series.where(F.col("period") == "actual").select(*keys, "date", "value")
    # One row per series goes to every task, so that only days that can count are sent around.
    span = rows.groupBy(*keys).agg(F.max("date").alias("last_date"))
    age = F.datediff("last_date", "date")
    # A day that counts is whole years before the window or the days after it, give or take leap days.
    near = F.pmod(age + following_days + 4, F.lit(DAYS_A_YEAR)) < window_days + following_days + 8
    first_day = F.date_sub("last_date", window_days - 1)

    def partners(year: Column) -> Column:
        """Days of the window in ``year`` that are paired with this one; the 28th of February may have two."""
        back = year - F.year("date")
        same = F.add_months("date", 12 * back)
        return F.transform(F.filter(F.array(same, F.date_add(same, 1)), lambda day: (
            (back > 0) & day.between(first_day, F.col("last_date")) & (F.add_months(day, -12 * back) == F.col("date")))),
            lambda day: F.struct(day.alias("day"), back.alias("years_back")))

    def follows(back: Column) -> Column:
        end = F.add_months("last_date", -12 * back)
        return (back > 0) & F.col("date").between(F.date_add(end, 1), F.date_add(end, following_days))

    years = F.year("last_date") - F.year("date")
    paired = F.flatten(F.transform(F.sequence(F.year(first_day), F.year("last_date")), partners))
    following = F.transform(F.filter(F.sequence(years, years + 1 + following_days // 365), follows),
                            lambda back: F.struct(F.lit(None).cast("date").alias("day"), back.alias("years_back")))
    current = F.when(age < window_days, F.array(F.struct(F.col("date").alias("day"), F.lit(0).alias("years_back"))))
    days = (rows.join(F.broadcast(span), keys).where(near)
            .select(*keys, "value", F.inline(F.concat(paired, following, F.coalesce(current, F.array()))))
            .repartition(*keys))
    now = F.max(F.when(F.col("years_back") == 0, F.col("value"))).over(Window.partitionBy(*keys, "day"))
    gap = F.col("value") - F.col("_now")
    matches = (days.withColumn("_now", now).where("years_back > 0").groupBy(*keys, "years_back")
               .agg(F.count("_now").cast("int").alias("pair_count"), F.sqrt(F.avg(gap * gap)).alias("distance"),
                    F.avg(F.when(F.col("day").isNull(), F.col("value"))).alias("following_mean"))
               .where(F.col("pair_count") >= least_pairs))
    # A series has one row per earlier year here.
    order = Window.partitionBy(*keys).orderBy("distance", "years_back")
    return (matches.withColumn("rank", F.row_number().over(order))
            .select(*keys, "years_back", "pair_count", "distance", "following_mean", "rank"))
