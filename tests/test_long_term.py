"""Trends, shifts and rainfall indices against plain formulas and exhaustive search (made-up figures)."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics

import numpy as np
import pytest

from builders import d
from cropsignal.operators import long_term
from cropsignal.plans import jobs

MONTHLY = "scope string, param string, month_start date, monthly_mean double"


def months(first: int, n: int) -> list[dt.date]:
    return [dt.date(first + k // 12, k % 12 + 1, 1) for k in range(n)]


def test_trends_equal_the_textbook_formula(spark):
    draw = random.Random(2)
    rows = [(scope, "t", month, float(step(month.year, draw))) for scope, step in {
        "up": lambda y, r: y + r.random(), "down": lambda y, r: -2 * y + r.random(), "ties": lambda y, r: r.randint(0, 2),
        "flat": lambda y, r: 7.0, "noise": lambda y, r: r.random()}.items()
        for month in months(2010, 150) if draw.random() < 0.8]
    rows += [("short", "t", dt.date(y, 5, 1), 1.0) for y in (2011, 2012, 2013)]
    got = {(r.scope, r.calendar_month): r for r in long_term.seasonal_trends(
        spark.createDataFrame(rows, MONTHLY), d("2022-03-15")).collect()}
    series: dict = {}
    for scope, _, month, value in rows:
        if month < d("2022-03-01"):
            series.setdefault((scope, month.month), []).append((month.year, value))
    series = {key: sorted(x) for key, x in series.items() if len(x) >= 4}
    assert got.keys() == series.keys()
    for key, x in series.items():
        pairs, n = list(itertools.combinations(x, 2)), len(x)
        s = sum((b > a) - (b < a) for (_, a), (_, b) in pairs)
        groups = [sum(v == w for _, v in x) for w in {v for _, v in x}]
        spread = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in groups)) / 18
        z = 0 if s == 0 else (s - (1 if s > 0 else -1)) / math.sqrt(spread)
        r = got[key]
        assert (r.year_count, r.mk_s) == (n, s)
        assert r.mk_z == pytest.approx(z)
        assert r.slope_per_year == pytest.approx(statistics.median((b - a) / (v - u) for (u, a), (v, b) in pairs))
        assert r.trend == ("rising" if z >= 1.96 else "falling" if z <= -1.96 else "none")
    assert got["up", 1].trend == "rising" and got["flat", 1].mk_z == 0


def exhaustive(values: np.ndarray, least: int) -> list[int]:
    n = len(values)
    change = 3 * values.var() * math.log(n)
    found = []
    for runs in range(1, max(n // least, 1) + 1):
        for inner in itertools.combinations(range(1, n), runs - 1):
            starts = [0, *inner]
            parts = np.split(values, inner)
            if runs == 1 or min(map(len, parts)) >= least:
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + change * (runs - 1)
                found.append((round(cost, 9), runs, starts))
    return min(found)[2]


def test_best_split_equals_exhaustive_search():
    draw = np.random.default_rng(5)
    for _ in range(150):
        least, n = int(draw.integers(2, 5)), int(draw.integers(4, 15))
        values = draw.integers(0, 3, n) + 4.0 * (np.arange(n) >= draw.integers(0, n)) * draw.integers(0, 2)
        assert long_term.split_runs(values, least) == exhaustive(values, least), (values, least)
    assert long_term.split_runs(np.zeros(40)) == [0]
    assert long_term.split_runs(np.append(np.zeros(11), np.ones(12))) == [0]


def test_change_points_of_a_table(spark):
    season = [3.0 * math.sin(m) for m in range(12)]
    rows = [(s, "t", month, season[month.month - 1] + (5.0 if s == "moved" and k >= 30 else 0.0))
            for s in ("moved", "same") for k, month in enumerate(months(2015, 60))]
    got = long_term.weather_change_points(spark.createDataFrame(rows, MONTHLY), d("2019-12-20")).collect()
    found = {s: sorted((r.start_month, r.end_month, r.month_count) for r in got if r.scope == s) for s in ("moved", "same")}
    assert found["same"] == [(d("2015-01-01"), d("2019-11-01"), 59)]
    assert found["moved"] == [(d("2015-01-01"), d("2017-06-01"), 30), (d("2017-07-01"), d("2019-11-01"), 29)]
    runs = sorted((r for r in got if r.scope == "moved"), key=lambda r: r.start_month)
    assert runs[0].shift is None and runs[1].shift == pytest.approx(runs[1].level - runs[0].level)
    assert [r.level for r in got if r.scope == "same"] == [0]


def plain_index(sample: list[float], total: float) -> float:
    """The index by a search for the likeliest shape and a numeric integral."""
    wet = [x for x in sample if x > 0]
    mean, logs = statistics.fmean(wet), statistics.fmean(map(math.log, wet))
    likelihood = lambda k: (k - 1) * logs - k - k * math.log(mean / k) - math.lgamma(k)
    low, high = 1e-3, 1e5
    for _ in range(300):
        a, b = low * (high / low) ** 0.382, low * (high / low) ** 0.618
        low, high = (low, b) if likelihood(a) > likelihood(b) else (a, high)
    k = math.sqrt(low * high)
    dry = 1 - len(wet) / len(sample)
    share = dry
    if total > 0:
        # With x = u ** (1 / k) the density has no pole at 0.
        end = (total * k / mean) ** k
        u = (np.arange(400_000) + 0.5) * end / 400_000
        share += (1 - dry) * float(np.exp(-u ** (1 / k)).sum()) * end / 400_000 / math.gamma(k + 1)
    return -3.0 if share <= 0 else max(-3.0, min(3.0, statistics.NormalDist().inv_cdf(min(share, 1 - 1e-12))))


def test_precipitation_index_equals_a_plain_fit(spark):
    draw = random.Random(9)
    samples = {"wet": [draw.gammavariate(4, 40) for _ in range(12)], "dry": [0.0] * 5 + [draw.gammavariate(0.7, 9) for _ in range(8)],
               "steady": [100 + draw.random() for _ in range(9)], "once": [0.0, 0.0, 0.0, 8.0, 8.0], "few": [1.0, 2.0, 3.0]}
    rows = [(g, dt.date(2010 + i, 7, 1), x * f) for g, xs in samples.items() for i, x in enumerate(xs) for f in (1,)]
    rows += [("wet-inches", m, x / 25.4) for g, m, x in rows if g == "wet"]
    got = long_term.precipitation_index(spark.createDataFrame(rows, "geo string, month_start date, total_mm double"))
    found: dict = {}
    for r in got.collect():
        found.setdefault(r.geo, []).append((r.total_mm, r.spi, r.sample_count, r.dry_share))
    assert {g: len(x) for g, x in found.items()} == {**{g: len(x) for g, x in samples.items()}, "wet-inches": 12}
    for geo in ("wet", "dry"):
        for total, spi, n, dry in found[geo]:
            assert spi == pytest.approx(plain_index(samples[geo], total), abs=2e-4)
            assert n == len(samples[geo]) and dry == pytest.approx(samples[geo].count(0) / n)
    assert all(spi is None for g in ("once", "few") for _, spi, *_ in found[g])
    for rows in found.values():
        scores = [spi for _, spi, *_ in sorted(rows)]
        assert None in scores or scores == sorted(scores)
    assert [x[1] for x in sorted(found["wet"])] == pytest.approx([x[1] for x in sorted(found["wet-inches"])], abs=1e-9)


def test_jobs_on_the_small_tables(spark, data_dir):
    base = str(data_dir / "sf0.001")
    assert not jobs.precipitation_index(spark, base).where("abs(spi) <= 3").isEmpty()
    assert jobs.seasonal_trends(spark, base).where("trend not in ('rising', 'falling', 'none')").isEmpty()
    runs = jobs.weather_change_points(spark, base)
    assert runs.where("shift is null").count() == runs.select("scope", "param").distinct().count()
