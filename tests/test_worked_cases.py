"""Worked cases on small hand-built inputs.

Each test states the input and the expected figure worked out by hand.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import (RAIN, TMEAN, TMIN, countries, d, daily, days, feed, metrics, regions,
                      series)
from cropsignal.functions.signals import issue_flag, percent_of_normal, rainfall_bucket
from cropsignal.operators import context, monthly, rollups, scoring
from cropsignal.operators.scoring import baseline_label
from cropsignal.plans.dataset import CropDataset
from cropsignal.sources.feed import read_feed_csv
from cropsignal.sources.tables import CropTables


def dataset(spark, rows):
    return CropDataset(CropTables(feed(spark, rows), regions(spark), countries(spark),
                                  metrics(spark)))


def test_reported_country_beats_rollup(spark):
    ds = dataset(spark, [("2026-04-13", "2026-04-13", TMEAN, "idn", 28.4),
                         ("2026-04-13", "2026-04-13", TMEAN, "idn-riau", 27.1)])
    rows = ds.country_daily.collect()
    assert [(r.geo, r.value) for r in rows] == [("idn", 28.4)]


def test_weighted_country_fallback(spark):
    ds = dataset(spark, [("2026-04-13", "2026-04-13", TMEAN, "mys-sabah", 27.0),
                         ("2026-04-13", "2026-04-13", TMEAN, "mys-sarawak", 26.0)])
    rows = ds.country_daily.collect()
    assert len(rows) == 1 and rows[0].geo == "mys"
    assert rows[0].value == pytest.approx((27 * 25.25 + 26 * 22.72) / (25.25 + 22.72))
    assert rows[0].value > 26.5


def test_csv_load_and_as_of(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text("date,date_release,year_market,param,geo,value,extra\n"
                    f"2026-04-12,2026-04-12,2026,{TMEAN},idn,28.1,x\n"
                    f"2026-04-12,2026-04-12,2026,{TMEAN},idn-riau,28.4,x\n"
                    f"2026-04-12,2026-04-12,2026,{TMEAN},mys,27.0,x\n")
    scanned = read_feed_csv(spark, str(path))
    assert scanned.columns == ["date", "date_release", "year_market", "param", "geo", "value"]
    ds = CropDataset(CropTables(scanned, regions(spark), countries(spark), metrics(spark)))
    assert ds.as_of == d("2026-04-12")
    assert ds.geo_daily.count() == 3 and ds.country_daily.count() == 2


def test_csv_missing_column_fails(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text("date,date_release,param,geo,value\n2026-04-12,2026-04-12,p,idn,1\n")
    with pytest.raises(ValueError):
        read_feed_csv(spark, str(path))


def test_missing_feed_raises(spark, tmp_path):
    with pytest.raises(Exception):
        read_feed_csv(spark, str(tmp_path / "absent.csv"))


def test_as_of_from_country_row(spark):
    ds = dataset(spark, [("2026-04-13", "2026-04-13", TMIN, "mys-sabah", 23.9),
                         ("2026-04-13", "2026-04-13", TMIN, "mys", 23.7)])
    assert ds.as_of == d("2026-04-13")


def test_belt_weights(spark):
    rows = spark.createDataFrame(
        [(d("2026-04-13"), d("2026-04-13"), TMEAN, "idn", 28.0),
         (d("2026-04-13"), d("2026-04-13"), TMEAN, "mys", 26.0)],
        "date date, date_release date, param string, country_code string, value double")
    out = rollups.belt_rollup(rows, countries(spark), d("2026-04-13")).collect()
    assert len(out) == 1 and out[0].value == pytest.approx(27.24)


def test_precipitation_flags(spark):
    df = spark.createDataFrame([(2.0,), (1.1,), (-1.1,), (-2.0,), (1.0,), (-1.8,), (None,)],
                               "z double")
    got = [r.f for r in df.select(issue_flag(F.col("z"), F.lit("precipitation"))
                                  .alias("f")).collect()]
    assert got == ["Wet stress", "Wet watch", "Dry watch", "Dry stress", "Wet watch",
                   "Dry stress", "No signal"]
    temp = [r.f for r in df.select(issue_flag(F.col("z"), F.lit("other")).alias("f")).collect()]
    assert temp[:4] == ["Heat stress", "Warm watch", "Cool watch", "Cool stress"]


def test_rainfall_grid_buckets(spark):
    jan, feb = days("2026-01-01", "2026-01-31"), days("2026-02-01", "2026-02-28")
    rows = ([(x, "idn", RAIN, 18.0) for x in jan] + [(x, "mys", RAIN, 2.0) for x in jan]
            + [(x, "idn", RAIN, 10.0) for x in feb])
    as_of = d("2026-02-28")
    geo_daily = daily(spark, rows, as_of, geo_level="country", geo_weight=100.0)
    country = rollups.country_daily(geo_daily, countries(spark), as_of)
    totals = monthly.complete_month_totals(
        monthly.rainfall_rows(country, geo_daily, RAIN))
    scope_geos = monthly.rainfall_scope_geos(regions(spark), countries(spark))
    listed = monthly.latest_complete_months(totals, scope_geos, 2)
    grid = {(r.geo, r.month_start.month): (r.bucket, r.hover_value) for r in
            monthly.rainfall_threshold_matrix(totals, scope_geos, listed)
            .where("scope = 'all'").collect()}
    assert grid == {("idn", 1): (1, "558 mm"), ("mys", 1): (-1, "62 mm"),
                    ("idn", 2): (0, "280 mm"), ("mys", 2): (None, "No complete month")}


def test_bucket_edges(spark):
    df = spark.createDataFrame([(100.0,), (400.0,), (99.99,), (400.01,), (None,)], "t double")
    assert [r.b for r in df.select(rainfall_bucket(F.col("t")).alias("b")).collect()] == [
        0, 0, -1, 1, None]


def test_context_last_year(spark):
    rows = [("2025-04-01", TMEAN, 25), ("2025-04-02", TMEAN, 26), ("2025-04-03", TMEAN, 27),
            ("2026-04-01", TMEAN, 28), ("2026-04-02", TMEAN, 29), ("2026-04-03", TMEAN, 30)]
    as_of = d("2026-04-03")
    out = context.recent_context(series(spark, rows, as_of), as_of, "same_period_last_year",
                                 lookback_days=5, forward_days=0, window_days=3)
    last = out.where(F.col("date") == F.lit(as_of)).collect()
    assert len(last) == 1
    assert last[0].reference_mean == 27 and last[0].reference_low == pytest.approx(27)
    assert last[0].reference_high == pytest.approx(27)


def test_context_previous_window(spark):
    dates = days("2026-03-29", "2026-04-04")
    rows = [(x.isoformat(), TMEAN, 24 + i) for i, x in enumerate(dates)]
    as_of = d("2026-04-04")
    out = context.recent_context(series(spark, rows, as_of), as_of, "previous_window",
                                 lookback_days=6, forward_days=0, window_days=3)
    last = out.where(F.col("date") == F.lit(as_of)).first()
    assert last.reference_mean == pytest.approx(28)
    assert last.reference_low is None and last.reference_high is None


def test_context_seasonal_normal(spark):
    rows = [("2024-04-03", TMEAN, 24), ("2025-04-03", TMEAN, 28), ("2026-04-03", TMEAN, 30)]
    as_of = d("2026-04-03")
    out = context.recent_context(series(spark, rows, as_of), as_of, "seasonal_normal",
                                 lookback_days=1, forward_days=0).where(
        F.col("date") == F.lit(as_of)).first()
    assert out.reference_mean == pytest.approx(26)
    assert out.reference_low == pytest.approx(24.4)
    assert out.reference_high == pytest.approx(27.6)


def test_baseline_label():
    assert baseline_label("seasonal_normal", 14) == "historical normal"
    assert baseline_label("previous_window", 14) == "previous 14 days"


def _snapshot_rain(spark):
    rows = [("2025-04-01", "idn-riau", RAIN, 1), ("2025-04-02", "idn-riau", RAIN, 2),
            ("2025-04-03", "idn-riau", RAIN, 3), ("2026-04-01", "idn-riau", RAIN, 4),
            ("2026-04-02", "idn-riau", RAIN, 5), ("2026-04-03", "idn-riau", RAIN, 6)]
    return daily(spark, rows, d("2026-04-03"))


def test_snapshot_uses_totals_for_sum_metrics(spark):
    row = scoring.snapshot(_snapshot_rain(spark), 3).first()
    assert row.window_mean == 15 and row.reference_mean == 6 and row.anomaly == 9
    assert row.zscore == pytest.approx(50) and row.percentile == 100
    assert row.history_years == 1 and row.latest_value == 6
    assert row.issue_flag == "Wet stress"


def test_previous_window_mode(spark):
    dates = days("2026-04-01", "2026-04-07")
    rows = [(x, "idn-riau", TMEAN, 24 + i) for i, x in enumerate(dates)]
    row = scoring.snapshot(daily(spark, rows, d("2026-04-07")), 3, "previous_window").first()
    assert row.window_mean == pytest.approx(29) and row.reference_mean == pytest.approx(26)
    assert row.zscore == pytest.approx(6) and row.history_years == 2


def _leap_rows(spark, as_of):
    dates = days("2023-01-01", as_of)
    return daily(spark, [(x, "idn-riau", RAIN, 1.0) for x in dates], d(as_of))


def test_leap_day_last_year(spark):
    row = scoring.snapshot(_leap_rows(spark, "2025-03-01"), 3).first()
    assert row.window_mean == 3 and row.reference_mean == 4


def test_leap_day_this_year(spark):
    row = scoring.snapshot(_leap_rows(spark, "2024-03-01"), 3).first()
    assert row.reference_mean is None and row.issue_flag == "No signal"


def test_leap_duplicate_in_daily_context(spark):
    as_of = d("2025-03-01")
    rows = [(x.isoformat(), RAIN, 1.0) for x in days("2023-01-01", "2025-03-01")]
    out = context.recent_context(series(spark, rows, as_of), as_of, "same_period_last_year",
                                 lookback_days=5, forward_days=0, window_days=3)
    assert out.where(F.col("date") == F.lit(d("2025-02-28"))).count() == 2


def test_new_year_window_seasonal(spark):
    rows = [("2025-12-31", "idn-riau", RAIN, 5), ("2026-01-01", "idn-riau", RAIN, 7)]
    row = scoring.snapshot(daily(spark, rows, d("2026-01-01")), 2, "seasonal_normal").first()
    assert row.window_mean == 12 and row.reference_mean == 5


def test_zero_baseline_gives_no_percent(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, 1e-12), (5.0, 2.0), (None, 2.0)],
                               "v double, r double")
    got = [r.p for r in df.select(percent_of_normal(F.col("v"), F.col("r")).alias("p"))
           .collect()]
    assert got == [None, None, 250.0, None]


def test_revision_null_keeps_older_value(spark):
    ds = dataset(spark, [("2026-04-10", "2026-04-10", TMEAN, "idn", 10.0),
                         ("2026-04-10", "2026-04-11", TMEAN, "idn", 12.0),
                         ("2026-04-10", "2026-04-12", TMEAN, "idn", None),
                         ("2026-04-10", "2026-04-13", TMEAN, "idn", float("nan"))])
    assert [r.value for r in ds.prepared.collect()] == [12.0]


def test_unknown_geo_sets_as_of_but_is_dropped(spark):
    ds = dataset(spark, [("2026-04-10", "2026-04-10", TMEAN, "idn", 10.0),
                         ("2026-04-10", "2026-04-20", TMEAN, "zzz-nowhere", 1.0)])
    assert ds.as_of == d("2026-04-20")
    assert [r.geo for r in ds.geo_daily.collect()] == ["idn"]


def test_dates_with_clock_time_and_case(spark):
    ds = dataset(spark, [("2026-04-10 06:00:00", "2026-04-10", TMEAN, "IDN-RIAU", 1.0,
                          "2026.0"),
                         ("2026-04-11", "2026-04-11 00:00:00", TMEAN, "idn-riau ", 2.0,
                          "2025/2026")])
    rows = sorted(ds.normalized.collect(), key=lambda r: r.date)
    assert [r.date for r in rows] == [d("2026-04-10"), d("2026-04-11")]
    assert [r.geo for r in rows] == ["idn-riau", "idn-riau "]
    assert [r.year_market for r in rows] == [2026.0, None]
    assert ds.geo_daily.count() == 1


def test_bad_date_fails(spark):
    ds = dataset(spark, [("2026-13-40", "2026-04-10", TMEAN, "idn", 1.0)])
    with pytest.raises(Exception):
        ds.normalized.collect()
