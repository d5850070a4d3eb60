"""Signals at past days equal the snapshot of what was known, and small cases worked by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import builders as b
from compare import same_rows
from cropsignal.operators import history, scoring
from cropsignal.operators.enrich import geo_enrich
from cropsignal.operators.release import latest_release
from cropsignal.plans import jobs
from cropsignal.plans.dataset import build_dataset
from cropsignal.sources.feed import as_of_date, known_geo_codes

MEASURES = ["window_mean", "reference_mean", "anomaly", "zscore", "percentile", "history_years", "issue_flag"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def _tuples(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_backtest_equals_the_snapshot_of_the_releases_known_then(spark, folder):
    ds = build_dataset(spark, folder)
    known = known_geo_codes(ds.tables.geo_regions, ds.tables.producer_countries)
    replay = history.signal_backtest(ds.normalized, known).cache()
    assert replay.groupBy("cut_date", "geo", "param").count().where("count > 1").isEmpty()
    # A window that ends on a leap day, and later ones.
    for cut in ("2024-02-29", "2026-01-31", "2026-09-30"):
        then = ds.normalized.where(F.col("date_release") <= F.lit(cut).cast("date"))
        daily = geo_enrich(latest_release(then), ds.lookup, as_of_date(then))
        expected = _tuples(scoring.snapshot(daily), ["geo", "param", "last_date", *MEASURES])
        found = _tuples(replay.where(F.col("cut_date") == cut), ["geo", "param", "last_date", *MEASURES])
        assert expected
        ok, message = same_rows(expected, found)
        assert ok, (cut, message)


def test_backtest_of_an_empty_feed_is_empty(spark):
    rows = spark.createDataFrame([], "date date, date_release date, year_market double, param string, "
                                     "geo string, value double, country_code string")
    assert history.signal_backtest(rows, b.regions(spark).select("geo")).isEmpty()


def test_daily_signals_equal_the_snapshot_of_a_series_that_ends_that_day(spark, folder):
    actual = scoring.actual_rows(jobs.stored_dataset(spark, folder).geo_daily)
    signals = history.daily_signals(actual).cache()
    for day in ("2025-03-03", "2024-02-29", "2026-01-03"):
        ended = actual.where(F.col("date") <= F.lit(day).cast("date"))
        expected = _tuples(scoring.snapshot(ended).where(F.col("last_date") == day), ["geo", "param", *MEASURES])
        found = _tuples(signals.where(F.col("date") == day), ["geo", "param", *MEASURES])
        assert expected
        ok, message = same_rows(expected, found)
        assert ok, (day, message)


def test_daily_signals_gather_no_lists_for_each_day(spark):
    """Lists of earlier values beside every day made long histories slow."""
    daily = b.daily(spark, [(day, "idn-riau", b.TMEAN, 20.0) for day in b.days("2025-01-01", "2025-01-31")], b.d("2025-01-31"))
    plan = history.daily_signals(scoring.actual_rows(daily))._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan and "Window" not in plan


def test_outlook_equals_the_snapshot_once_the_forecasts_have_come_true(spark, folder):
    ds = jobs.stored_dataset(spark, folder)
    outlook = jobs.signal_outlook(spark, folder).cache()
    forecast = ds.geo_daily.where("period = 'forecast'")
    assert outlook.count() == forecast.count() > 0
    dates = sorted(r.date for r in forecast.select("date").distinct().collect())
    columns = ["geo", "param", "window_mean", "reference_mean", "zscore", "issue_flag"]
    for day in (dates[0], dates[-1]):
        come_true = ds.geo_daily.where(F.col("date") <= F.lit(day)).withColumn("period", F.lit("actual"))
        expected = _tuples(scoring.snapshot(come_true).where(F.col("last_date") == F.lit(day)), columns)
        ok, message = same_rows(expected, _tuples(outlook.where(F.col("date") == F.lit(day)), columns))
        assert expected and ok, (day, message)


def test_outlook_counts_forecast_days_across_a_leap_day(spark):
    """20 degrees for years, then forecasts of 30 from 29 February on; another series has forecasts only."""
    as_of = b.d("2024-02-28")
    ahead = b.days("2024-02-29", "2024-03-08")
    rows = [(day, "idn-riau", b.TMEAN, 30.0 if day > as_of else 20.0) for day in b.days("2022-01-01", "2024-03-08")]
    rows += [(day, "idn-jambi", b.TMEAN, 25.0) for day in ahead]
    daily = b.daily(spark, rows, as_of)
    now = scoring.snapshot(daily)
    found = {(r.geo, r.date): r for r in history.signal_outlook(daily, now, as_of).collect()}
    assert len(found) == 2 * len(ahead)
    for lead, day in enumerate(ahead, 1):
        r, alone = found["idn-riau", day], found["idn-jambi", day]
        hot = min(lead, 7)
        assert (r.lead_days, r.forecast_days, r.current_flag) == (lead, hot, "Normal")
        assert r.window_mean == pytest.approx(20 + 10 * hot / 7)
        # The year before has one day less for a window that holds the leap day, unless it begins with it.
        assert (r.reference_mean, r.issue_flag) == ((None, "No signal") if lead < 7 else (20.0, "Heat stress"))
        assert (alone.forecast_days, alone.reference_mean, alone.issue_flag, alone.current_flag) == (
            hot, None, "No signal", None)
    assert history.signal_outlook(daily.where("period = 'actual'"), now, as_of).isEmpty()


def test_ongoing_episodes_are_the_series_under_stress_now(spark, folder):
    episodes = jobs.stress_episodes(spark, folder).cache()
    now = jobs.snapshot_same_period_last_year(spark, folder).where(F.col("issue_flag").isin(*history.STRESS_FLAGS))
    assert (sorted(_tuples(episodes.where("ongoing"), ["geo", "param", "issue_flag"]))
            == sorted(_tuples(now, ["geo", "param", "issue_flag"])))
    assert episodes.where("day_count < 1 or end_date < start_date or abs(peak_zscore) < 1.8").isEmpty()


def test_an_episode_bridges_gaps_and_ends_with_another_flag(spark):
    """Constant 20 degrees for two years, then five days of 40 around a missing day, then 20 again."""
    warm = [b.d(f"2026-06-{n:02d}") for n in (10, 11, 13, 14, 15)]
    rows = [(day, "idn-riau", b.TMEAN, 40.0 if day in warm else 20.0)
            for day in b.days("2024-01-01", "2026-07-31") if day != b.d("2026-06-12")]
    found = history.stress_episodes(scoring.actual_rows(b.daily(spark, rows, b.d("2026-07-31")))).collect()
    # The mean of seven days stays 1.8 × 0.18 degrees above normal while any warm day is in the window.
    assert [(r.start_date, r.end_date, r.day_count, r.issue_flag, r.ongoing) for r in found] == [
        (b.d("2026-06-10"), b.d("2026-06-21"), 11, "Heat stress", False)]
    # 13 June to 18 June: five warm days of six or seven rows; at most 5 of 6 rows are warm.
    assert found[0].peak_zscore == pytest.approx((20 * 5 / 6) / 0.18)


def test_analog_years_pair_by_date_and_rank_by_distance(spark):
    """Each year is constant, so distances are plain differences; 2023 has too few days to count."""
    level = {2022: 3.0, 2023: 9.0, 2024: 5.0, 2025: 1.0, 2026: 4.0}
    rows = [(day.isoformat(), b.TMEAN, level[day.year]) for day in b.days("2022-01-01", "2026-06-30")
            if day.year != 2023 or day > b.d("2023-06-01")]
    found = history.analog_years(b.series(spark, rows, b.d("2026-06-30"))).orderBy("rank").collect()
    assert [(r.years_back, r.pair_count, r.distance, r.following_mean, r["rank"]) for r in found] == [
        (2, 90, 1.0, 5.0, 1), (4, 90, 1.0, 3.0, 2), (1, 90, 3.0, 1.0, 3)]


def test_one_snapshot_of_all_scopes_agrees_with_the_separate_ones(spark, folder):
    everything = jobs.region_snapshot_all_scopes(spark, folder).cache()
    columns = ["param", "latest_value", *MEASURES]
    for level, alone in (("region", jobs.snapshot_same_period_last_year(spark, folder).where("geo_level = 'region'")),
                         ("country", jobs.country_snapshot(spark, folder).withColumn("geo", F.col("country_code")))):
        ok, message = same_rows(_tuples(alone, ["geo", *columns]),
                                _tuples(everything.where(F.col("scope_level") == level), ["scope", *columns]))
        assert ok, (level, message)
    assert not everything.where("scope = 'all'").isEmpty()


def test_issue_details_and_rankings_order_each_group_without_gaps(spark, folder):
    details = jobs.metric_issue_details(spark, folder).collect()
    views = jobs.region_ranking_views(spark, folder).collect()
    snapshot = {(r.geo, r.param): r for r in jobs.snapshot_same_period_last_year(spark, folder).collect()}
    assert len(details) == jobs.scope_snapshot(spark, folder).count()

    def grouped(rows, *keys):
        groups = {}
        for r in sorted(rows, key=lambda r: r["rank"]):
            groups.setdefault(tuple(r[k] for k in keys), []).append(r)
        return groups

    down = lambda x: math.inf if x is None else -x
    for group in grouped(details, "scope", "param").values():
        assert [r["rank"] for r in group] == list(range(1, len(group) + 1))
        order = [(r.geo_level != "country", down(None if r.zscore is None else abs(r.zscore)),
                  down(r.geo_weight), r.geo) for r in group]
        assert order == sorted(order)
    for (_, param, mode), group in grouped(views, "country_code", "param", "display_mode").items():
        assert [r["rank"] for r in group] == list(range(1, len(group) + 1))
        order = [(math.inf if r.display_value is None else r.display_value,
                  down(snapshot[r.geo, param].geo_weight), r.geo) for r in group]
        assert order == sorted(order)
        if mode == "signal_zscore":
            assert {(r.range_low, r.range_high, r.reference_line) for r in group} == {(-2.5, 2.5, 0.0)}
        if mode == "pct_normal":
            assert all(r.color_value is None or r.color_value == r.display_value - 100 for r in group)
            assert all(r.range_high >= 10 and r.range_low == -r.range_high for r in group)


def test_analog_years_pair_leap_days(spark):
    # Made-up figures, with gaps, whose windows hold a leap day, the turn of a year or more than a year.
    for last, window_days, following in (("2024-03-05", 90, 30), ("2023-03-05", 90, 30), ("2025-01-20", 90, 30), ("2024-06-30", 500, 400)):
        end = dt.date.fromisoformat(last)
        values = {end - dt.timedelta(i): float(i * i % 101) for i in range(2600) if i == 0 or i % 17}
        back = lambda day, k: day.replace(year=day.year - k, day=28) if (day.month, day.day) == (2, 29) and (day.year - k) % 4 else day.replace(year=day.year - k)
        expected = {}
        for k in range(1, 9):
            days = [end - dt.timedelta(i) for i in range(window_days)]
            gaps = [values[back(day, k)] - values[day] for day in days if day in values and back(day, k) in values]
            after = [values[day] for i in range(following) if (day := back(end, k) + dt.timedelta(i + 1)) in values]
            if len(gaps) >= 45:
                expected[k] = (len(gaps), round((sum(g * g for g in gaps) / len(gaps)) ** 0.5, 6), round(sum(after) / len(after), 6) if after else None)
        rows = spark.createDataFrame([("mys", "palmoil-t2m_mean-degree_c", day, value, "actual") for day, value in values.items()],
                                     "scope string, param string, date date, value double, period string")
        found = history.analog_years(rows, window_days, following_days=following).collect()
        assert {r.years_back: (r.pair_count, round(r.distance, 6), r.following_mean and round(r.following_mean, 6)) for r in found} == expected
