"""Revisions as validity periods: worked by hand, and read back as of past days (made-up figures)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import TMEAN, d, feed
from cropsignal.operators.release import latest_release, release_history
from cropsignal.plans import jobs
from cropsignal.plans.dataset import build_dataset
from cropsignal.sources.feed import feed_normalize, feed_scan


def test_periods_of_one_figure(spark):
    values = [("2026-01-02", 1.0), ("2026-01-03", 1.0), ("2026-01-03", 0.5), ("2026-01-05", 2.0), ("2026-01-09", 1.0),
              ("2026-01-09", 1.0)]
    rows = feed(spark, [("2026-01-01", release, TMEAN, geo, v) for release, v in values for geo in ("vel", "VEL")])
    got = sorted(tuple(r)[3:] for r in release_history(feed_normalize(feed_scan(rows))).collect())
    assert got == [(0, 1.0, d("2026-01-02"), d("2026-01-04"), 2), (1, 2.0, d("2026-01-05"), d("2026-01-08"), 1),
                   (2, 1.0, d("2026-01-09"), None, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_give_the_feed_as_known_on_a_day(spark, data_dir, folder):
    base = data_dir / folder
    if not base.exists():
        base = data_dir.parent / folder
    history = jobs.release_history(spark, str(base))
    normalized = build_dataset(spark, str(base)).normalized
    for day in ("2016-05-01", "2025-12-31", "2026-10-20"):
        on = F.lit(day).cast("date")
        known = latest_release(normalized.where(F.col("date_release") <= on)).select("date", "geo", "param", "value")
        back = history.where((F.col("valid_from") <= on) & (F.coalesce("valid_to", on) >= on)).select(*known.columns)
        assert known.exceptAll(back).isEmpty() and back.exceptAll(known).isEmpty()
    assert not history.where("revision > 0").isEmpty()
