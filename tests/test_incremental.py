"""Incremental merge and the keyed table: stops, restarts and replays."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import TMEAN, feed
from compare import same_rows
from cropsignal.operators.release import latest_release
from cropsignal.plans.incremental import incremental_feed_merge, landed, prepared_table
from cropsignal.sources.feed import feed_normalize, feed_scan


def _late_feed(spark):
    # Made-up rows: revisions, a late row with an older release, re-sends
    # and a null revision, landing over three years.
    t = dt.datetime
    rows = [
        ("2024-01-01", "2024-01-01", TMEAN, "idn", 10.0, "2024", t(2024, 1, 1)),
        ("2024-01-01", "2024-01-03", TMEAN, "idn", 11.0, "2024", t(2024, 1, 3)),
        ("2024-01-02", "2024-01-02", TMEAN, "idn", 20.0, "2024", t(2024, 1, 2)),
        ("2025-06-01", "2025-06-01", TMEAN, "idn", 30.0, "2025", t(2025, 6, 1)),
        ("2024-01-01", "2024-01-02", TMEAN, "idn", 99.0, "2024", t(2025, 7, 1)),
        ("2025-06-01", "2025-06-05", TMEAN, "idn", None, "2025", t(2025, 6, 5)),
        ("2025-06-01", "2025-06-01", TMEAN, "idn", 30.0, "2025", t(2026, 1, 1)),
        ("2026-02-01", "2026-02-01", TMEAN, "IDN", 40.0, "2026", t(2026, 2, 1)),
    ]
    return feed(spark, rows)


def _rows(df):
    cols = ["date", "geo", "param", "date_release", "value", "year_market", "country_code"]
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_merge_equals_batch_after_stops(spark, tmp_path, monkeypatch):
    raw = _late_feed(spark)
    expected = _rows(latest_release(feed_normalize(feed_scan(raw))))
    for _ in range(2):
        # Each run merges one batch and then fails; a new handle on the same
        # folder resumes from the committed checkpoint.
        table = prepared_table(spark, str(tmp_path / "prepared"))
        upsert, calls = table.upsert, []

        def stopping(*args, **kwargs):
            if calls:
                raise RuntimeError("stopped")
            calls.append(1)
            return upsert(*args, **kwargs)

        monkeypatch.setattr(table, "upsert", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental_feed_merge(raw, table)
    final = incremental_feed_merge(raw, prepared_table(spark, str(tmp_path / "prepared")))
    ok, msg = same_rows(expected, _rows(final))
    assert ok, msg
    assert len(prepared_table(spark, str(tmp_path / "prepared")).state()["batches"]) == 3


def test_batch_size_does_not_matter(spark, tmp_path):
    raw = _late_feed(spark)
    by_year = incremental_feed_merge(raw, prepared_table(spark, str(tmp_path / "a")), "year")
    by_day = incremental_feed_merge(raw, prepared_table(spark, str(tmp_path / "b")), "day")
    ok, msg = same_rows(_rows(by_year), _rows(by_day))
    assert ok, msg


def test_replayed_batch_changes_nothing(spark, tmp_path):
    raw = _late_feed(spark)
    table = prepared_table(spark, str(tmp_path / "t"))
    cleaned = feed_normalize(feed_scan(raw))
    assert table.upsert(cleaned, 0) is True
    before = _rows(table.read())
    assert table.upsert(cleaned.limit(1), 0) is False
    table.compact()
    ok, msg = same_rows(before, _rows(table.read()))
    assert ok, msg


def test_landing_time_reaches_the_scan(spark, tmp_path):
    _late_feed(spark).write.parquet(str(tmp_path / "feed"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    rows = landed(spark.read.parquet(str(tmp_path / "feed")), 1_700_000_000_000_000, 1_800_000_000_000_000)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(ingested_at" in plan and "GreaterThan(ingested_at" in plan


def test_compaction_bounds_the_deltas(spark, tmp_path):
    raw = _late_feed(spark)
    table = prepared_table(spark, str(tmp_path / "t"))
    final = incremental_feed_merge(raw, table, "day", compact_every=2)
    state = prepared_table(spark, str(tmp_path / "t")).state()
    assert len(state["batches"]) < 2 and state["last_batch"] == 7 and state["checkpoint"] is not None
    ok, msg = same_rows(_rows(latest_release(feed_normalize(feed_scan(raw)))), _rows(final))
    assert ok, msg
    assert not table.upsert(feed_normalize(feed_scan(raw)), 3)
