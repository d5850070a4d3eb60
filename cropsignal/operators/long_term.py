"""What many years of monthly figures tell: trends, lasting shifts, and how unusual a month's rain was.

Each series has at most one figure a month, so its whole history is a short
list that one task holds with ease; series are spread over all tasks.
"""

from __future__ import annotations

import datetime as dt
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropsignal.functions.calendar import month_start
from cropsignal.session import share_package

LEAST_YEARS = 4
#: Beyond this standard score a trend is taken as real: 5 % of steady series exceed it by chance.
TREND_SCORE = 1.96
LEAST_RUN = 12
INDEX_LIMIT = 3.0
_SERIES = ["scope", "param"]


def _before(monthly: DataFrame, as_of: dt.date) -> DataFrame:
    """The months that are over."""
    return monthly.where(F.col("month_start") < month_start(F.lit(as_of)))


# ---------------------------------------------------------------------------
# trends
# ---------------------------------------------------------------------------
def _pairs(values: str, join) -> Column:
    """``join(earlier, later)`` of all pairs of an array's elements."""
    return F.flatten(F.transform(values, lambda later, i: F.transform(
        F.slice(values, F.lit(1), i), lambda earlier: join(earlier, later))))


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, ((n - 1) / 2).cast("int")) + F.get(ordered, (n / 2).cast("int"))) / 2


def seasonal_trends(monthly: DataFrame, as_of: dt.date) -> DataFrame:
    """Rank-based trend test and median yearly change of every calendar month of every series.

    ``monthly`` holds (scope, param, month_start, monthly_mean). Series of fewer
    than four years have no row.
    """
    years = (_before(monthly, as_of)
             .select(*_SERIES, F.month("month_start").alias("calendar_month"), F.struct(
                 F.year("month_start").alias("year"), F.round("monthly_mean", 9).alias("value")).alias("x"))
             .groupBy(*_SERIES, "calendar_month").agg(F.sort_array(F.collect_list("x")).alias("x"))
             .where(F.size("x") >= LEAST_YEARS))
    n = F.size("x")
    rising = F.aggregate(_pairs("x", lambda a, b: F.signum(b.value - a.value).cast("int")), F.lit(0), lambda s, x: s + x)
    # Every member of a group of t equal values adds (t - 1)(2t + 5).
    alike = lambda x: F.size(F.filter("x", lambda y: y.value == x.value))
    ties = F.aggregate(F.transform("x", lambda x: (alike(x) - 1) * (2 * alike(x) + 5)), F.lit(0), lambda s, x: s + x)
    found = years.select(*_SERIES, "calendar_month", n.alias("year_count"),
                         _pairs("x", lambda a, b: (b.value - a.value) / (b.year - a.year)).alias("slopes"),
                         rising.alias("mk_s"), ((n * (n - 1) * (2 * n + 5) - ties) / 18).alias("spread"))
    score = F.when(F.col("mk_s") == 0, 0.0).otherwise(
        (F.col("mk_s") - F.signum("mk_s")) / F.sqrt("spread"))
    return found.select(
        *_SERIES, "calendar_month", "year_count", _median(F.col("slopes")).alias("slope_per_year"), "mk_s",
        score.alias("mk_z")).withColumn(
        "trend", F.when(F.col("mk_z") >= TREND_SCORE, "rising").when(F.col("mk_z") <= -TREND_SCORE, "falling")
        .otherwise("none"))


# ---------------------------------------------------------------------------
# lasting shifts
# ---------------------------------------------------------------------------
def split_runs(values: np.ndarray, least: int = LEAST_RUN) -> list[int]:
    """Where the runs of the best split begin.

    The best split has the least squared deviation from the runs' means plus
    three times the variance times ln(n) for every change. Of equals it is the
    one with the fewest runs, then with the earliest changes. Fewer than twice
    ``least`` values are one run.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    values = values - values.mean()
    upto, squares = (np.append(0, np.cumsum(x)) for x in (values, values ** 2))
    start, end = np.arange(n)[:, None], np.arange(1, n + 1)
    size = end - start
    with np.errstate(invalid="ignore", divide="ignore"):
        cost = squares[end] - squares[start] - (upto[end] - upto[start]) ** 2 / size
    cost[size < least] = np.inf
    change, slack = 3 * squares[-1] / n * math.log(n), 1e-12 * squares[-1]
    # rest[i]: the least cost of the values from i on in so many runs; first[i]: where their second run begins.
    rest, paths = np.append(cost[:, -1], np.inf), []
    best, chosen = rest[0], 0
    for changes in range(1, n // least):
        total = cost + rest[1:]
        least_cost = total.min(axis=1)
        first = np.argmax(total <= least_cost[:, None] + slack, axis=1) + 1
        rest = np.append(least_cost, np.inf)
        paths.append(first)
        if rest[0] + changes * change < best - slack:
            best, chosen = rest[0] + changes * change, changes
    starts = [0]
    for first in paths[:chosen][::-1]:
        starts.append(int(first[starts[-1]]))
    return starts


def weather_change_points(monthly: DataFrame, as_of: dt.date) -> DataFrame:
    """Runs of months between lasting shifts in the level of every series.

    Figures are taken as deviations from their calendar month's mean.
    """
    rows = (_before(monthly, as_of).dropna(subset=_SERIES)
            .select(*_SERIES, "month_start", F.month("month_start").alias("calendar_month"), "monthly_mean"))
    share_package(monthly.sparkSession)

    def runs(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month_start", ignore_index=True)
        normal = series.groupby("calendar_month")["monthly_mean"].transform("mean")
        series["deviation"] = series["monthly_mean"] - normal
        starts = split_runs(series["deviation"].to_numpy())
        ends = [*starts[1:], len(series)]
        level = np.array([series["deviation"][a:b].mean() for a, b in zip(starts, ends)])
        level[np.abs(level) <= 1e-9] = 0
        return pd.DataFrame({
            "scope": series["scope"][0], "param": series["param"][0],
            "start_month": [series["month_start"][a] for a in starts],
            "end_month": [series["month_start"][b - 1] for b in ends],
            "month_count": np.subtract(ends, starts), "level": level, "shift": [None, *np.diff(level)]})

    return rows.groupBy(*_SERIES).applyInPandas(
        runs, "scope string, param string, start_month date, end_month date, month_count int, level double, "
              "shift double")


# ---------------------------------------------------------------------------
# precipitation index
# ---------------------------------------------------------------------------
_log_gamma = np.frompyfunc(math.lgamma, 1, 1)
_normal_score = np.frompyfunc(NormalDist().inv_cdf, 1, 1)


def gamma_shape(log_gap: np.ndarray) -> np.ndarray:
    """The likeliest shape of gamma distributions, from ln(mean) less the mean logarithm.

    Solves ln(k) - digamma(k) = gap by Newton's method from a close start.
    """
    k = (3 - log_gap + np.sqrt((log_gap - 3) ** 2 + 24 * log_gap)) / (12 * log_gap)
    for _ in range(6):
        # Both functions by their series for large arguments, reached by steps of one.
        x, psi, slope = k.copy(), np.zeros_like(k), np.zeros_like(k)
        for _ in range(8):
            low = x < 8
            psi -= np.where(low, 1 / x, 0)
            slope += np.where(low, 1 / x ** 2, 0)
            x = np.where(low, x + 1, x)
        y = 1 / x ** 2
        gap = np.log(k / x) + 1 / (2 * x) + y * (1 / 12 - y * (1 / 120 - y * (1 / 252 - y * (1 / 240 - y / 132)))) - psi
        slope += 1 / x + y / 2 + y / x * (1 / 6 - y * (1 / 30 - y * (1 / 42 - y * (1 / 30 - y * 5 / 66))))
        k = np.maximum(k - (gap - log_gap) / (1 / k - slope), k / 10)
    return k


def gamma_cdf(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The share of a gamma distribution of scale 1 that lies below ``x`` > 0."""
    front = np.exp(shape * np.log(x) - x - _log_gamma(shape).astype(float))
    below = x < shape + 1
    # Below the mean a power series, above it a continued fraction (Lentz).
    term = 1 / shape
    total, step = term.copy(), shape.copy()
    tiny = 1e-300
    b = x + 1 - shape
    c, d = np.full_like(x, 1 / tiny), 1 / np.where(b == 0, tiny, b)
    fraction = d.copy()
    for i in range(1, 100_000):
        step += 1
        term = np.where(below, term * x / step, 0)
        total += term
        b += 2
        weight = -i * (i - shape)
        d = weight * d + b
        c = b + weight / c
        d, c = 1 / np.where(np.abs(d) < tiny, tiny, d), np.where(np.abs(c) < tiny, tiny, c)
        change = np.where(below, 1, d * c)
        fraction *= change
        if np.all(term <= total * 1e-16) and np.all(np.abs(change - 1) < 1e-15):
            break
    return np.clip(np.where(below, front * total, 1 - front * fraction), 0, 1)


def index_scores(total: np.ndarray, dry: np.ndarray, mean: np.ndarray, log_mean: np.ndarray) -> np.ndarray:
    """Standard normal scores of rainfall totals under their samples' distributions."""
    share, wet = dry.astype(float), total > 0
    if wet.any():
        shape = gamma_shape(np.maximum(np.log(mean[wet]) - log_mean[wet], 1e-9))
        share[wet] += (1 - share[wet]) * gamma_cdf(shape, total[wet] * shape / mean[wet])
    score = np.where(share <= 0, -INDEX_LIMIT, INDEX_LIMIT)
    inside = (share > 0) & (share < 1)
    score[inside] = _normal_score(share[inside]).astype(float)
    return np.clip(score, -INDEX_LIMIT, INDEX_LIMIT)


def precipitation_index(totals: DataFrame) -> DataFrame:
    """Each month's rainfall against the same calendar month of all years.

    ``totals`` holds (geo, month_start, total_mm). A gamma distribution is
    fitted to the wet months; dry ones count with their share. Samples of fewer
    than four months, or of fewer than two different wet totals, give no index.
    """
    share_package(totals.sparkSession)
    season = F.month("month_start")
    rain = F.when(F.col("total_mm") > 0, F.col("total_mm"))
    samples = totals.groupBy("geo", season.alias("season")).agg(
        F.count("total_mm").alias("sample_count"), F.avg((F.col("total_mm") <= 0).cast("double")).alias("dry_share"),
        F.avg(rain).alias("mean"), F.avg(F.log(rain)).alias("log_mean"),
        (F.min(rain) < F.max(rain)).alias("varied"))

    @F.pandas_udf("double")
    def score(total: pd.Series, dry: pd.Series, mean: pd.Series, log_mean: pd.Series) -> pd.Series:
        return pd.Series(index_scores(*(x.to_numpy(float) for x in (total, dry, mean, log_mean))))

    usable = (F.col("sample_count") >= LEAST_YEARS) & F.col("varied")
    only = lambda name: F.when(usable, F.col(name)).otherwise(F.lit(1.0))
    return (totals.withColumn("season", season).join(samples, ["geo", "season"])
            .withColumn("scored", score(only("total_mm"), only("dry_share"), only("mean"), only("log_mean")))
            .select("geo", "month_start", "total_mm", "sample_count", "dry_share",
                    F.when(usable, F.col("scored")).alias("spi")))
