"""Laws the jobs must keep whatever the input order, partitioning or scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import RAIN, TMEAN, countries, d, daily, days, feed, metrics, regions
from compare import same_rows
from cropsignal.operators import rollups, scoring
from cropsignal.operators.release import latest_release
from cropsignal.plans.dataset import CropDataset
from cropsignal.sources.feed import feed_normalize, feed_scan
from cropsignal.sources.tables import CropTables


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def odd_feed(spark, data_dir):
    path = data_dir / "odd"
    if not path.exists():
        path = data_dir.parent / "odd"
    return spark.read.parquet(str(path / "weather_feed.parquet"))


def test_latest_release_is_idempotent_and_order_free(spark, odd_feed):
    cleaned = feed_normalize(feed_scan(odd_feed))
    once = latest_release(cleaned)
    twice = latest_release(once)
    shuffled = latest_release(cleaned.repartition(7, F.rand(3)).orderBy(F.rand(5)))
    repeated = latest_release(cleaned.unionByName(cleaned))
    base = _rows(once)
    for other in (twice, shuffled, repeated):
        ok, msg = same_rows(base, _rows(other))
        assert ok, msg
    assert once.groupBy("date", "geo", "param").count().where("count > 1").count() == 0


def test_geo_case_does_not_matter(spark):
    rows = [("2026-04-10", "2026-04-10", TMEAN, "IDN-RIAU", 1.0),
            ("2026-04-10", "2026-04-11", TMEAN, "idn-riau", 2.0)]
    out = latest_release(feed_normalize(feed_scan(feed(spark, rows)))).collect()
    assert [(r.geo, r.value) for r in out] == [("idn-riau", 2.0)]


def test_equal_releases_take_greatest_value_then_year(spark):
    rows = [("2026-04-10", "2026-04-10", TMEAN, "idn", 3.0, "2025"),
            ("2026-04-10", "2026-04-10", TMEAN, "idn", 5.0, None),
            ("2026-04-10", "2026-04-10", TMEAN, "idn", 5.0, "2026")]
    out = latest_release(feed_normalize(feed_scan(feed(spark, rows)))).collect()
    assert [(r.value, r.year_market) for r in out] == [(5.0, 2026.0)]


def _country_feed(spark, scale=1.0):
    dates = days("2026-03-01", "2026-03-10")
    rows = []
    for i, x in enumerate(dates):
        rows.append((x.isoformat(), x.isoformat(), TMEAN, "mys-sabah", 20.0 + i))
        rows.append((x.isoformat(), x.isoformat(), TMEAN, "mys-sarawak", 30.0 - i))
    regs = regions(spark).withColumn("region_weight", F.col("region_weight") * scale)
    return CropDataset(CropTables(feed(spark, rows), regs, countries(spark), metrics(spark)))


def test_weighted_mean_within_members_and_scale_free(spark):
    base = _country_feed(spark)
    scaled = _country_feed(spark, scale=7.5)
    a = {r.date: r.value for r in rollups.country_rollup(base.geo_daily).collect()}
    b = {r.date: r.value for r in rollups.country_rollup(scaled.geo_daily).collect()}
    assert a.keys() == b.keys()
    for i, key in enumerate(sorted(a)):
        lo, hi = sorted((20.0 + i, 30.0 - i))
        assert lo - 1e-9 <= a[key] <= hi + 1e-9
        assert a[key] == pytest.approx(b[key])


def test_zero_weights_fall_back_to_plain_mean(spark):
    ds = _country_feed(spark, scale=0.0)
    row = rollups.country_rollup(ds.geo_daily).orderBy("date").first()
    assert row.value == pytest.approx(25.0)


def test_forecasts_never_change_the_snapshot(spark):
    as_of = d("2026-04-10")
    history = [(x, "idn-riau", RAIN, float(i % 5)) for i, x in
               enumerate(days("2024-01-01", "2026-04-10"))]
    forecast = [(x, "idn-riau", RAIN, 99.0) for x in days("2026-04-11", "2026-04-25")]
    a = scoring.snapshot(daily(spark, history, as_of), 7)
    b = scoring.snapshot(daily(spark, history + forecast, as_of), 7)
    ok, msg = same_rows(_rows(a), _rows(b))
    assert ok, msg


def test_partitioning_never_changes_the_snapshot(spark):
    as_of = d("2026-04-10")
    rows = [(x, g, TMEAN, float((i * 7 + len(g)) % 11)) for g in ("idn-riau", "mys-sabah")
            for i, x in enumerate(days("2023-06-01", "2026-04-10"))]
    base = daily(spark, rows, as_of)
    a = scoring.score(base, [7, 30], scoring.MODES)
    b = scoring.score(base.repartition(13, F.rand(1)), [7, 30], scoring.MODES)
    ok, msg = same_rows(_rows(a), _rows(b))
    assert ok, msg


def test_all_variants_equal_single_mode_runs(spark):
    as_of = d("2026-04-10")
    rows = [(x, "idn-riau", RAIN, float((i * 3) % 7)) for i, x in
            enumerate(days("2023-01-01", "2026-04-10")) if i % 9]
    base = daily(spark, rows, as_of)
    together = scoring.score(base, scoring.OFFERED_WINDOWS, scoring.MODES)
    cols = ["geo", "param", "window_mean", "reference_mean", "anomaly", "zscore",
            "percentile", "history_years", "issue_flag"]
    for w in (7, 90):
        for mode in scoring.MODES:
            alone = scoring.snapshot(base, w, mode).select(*cols)
            part = together.where((F.col("window_days") == w)
                                  & (F.col("comparison_mode") == mode)).select(*cols)
            ok, msg = same_rows(_rows(alone), _rows(part))
            assert ok, (w, mode, msg)


def test_unknown_mode_is_rejected(spark):
    with pytest.raises(ValueError):
        scoring.score(daily(spark, [("2026-04-10", "idn", TMEAN, 1.0)], d("2026-04-10")),
                      [7], ["last_decade"])
