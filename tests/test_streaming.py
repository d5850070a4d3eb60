"""Streaming jobs: restart from the checkpoint as new files land."""

from __future__ import annotations

import datetime as dt

from builders import RAIN, TMEAN, countries, feed, regions
from compare import same_rows
from cropsignal.operators import rollups
from cropsignal.operators.enrich import geo_enrich
from cropsignal.operators.release import latest_release
from cropsignal.sources.feed import as_of_date, feed_normalize, feed_scan
from cropsignal.sources.geography import geo_lookup
from cropsignal.streaming import feed_stream


def _batches(spark):
    # Made-up rows in three landings: revisions, a late older release,
    # a national figure arriving after its regions, and a moved as-of date.
    t = dt.datetime
    first = [("2026-04-10", "2026-04-10", TMEAN, "mys-sabah", 27.0, "2026", t(2026, 4, 10)),
             ("2026-04-10", "2026-04-10", TMEAN, "mys-sarawak", 26.0, "2026", t(2026, 4, 10)),
             ("2026-04-10", "2026-04-10", RAIN, "idn-riau", 5.0, "2026", t(2026, 4, 10))]
    second = [("2026-04-10", "2026-04-11", TMEAN, "mys-sabah", 28.0, "2026", t(2026, 4, 11)),
              ("2026-04-11", "2026-04-11", TMEAN, "idn", 29.0, "2026", t(2026, 4, 11))]
    third = [("2026-04-10", "2026-04-09", TMEAN, "mys-sabah", 1.0, "2026", t(2026, 4, 12)),
             ("2026-04-10", "2026-04-12", TMEAN, "mys", 30.0, "2026", t(2026, 4, 12)),
             ("2026-04-13", "2026-04-12", RAIN, "idn-riau", 7.0, "2026", t(2026, 4, 12))]
    return [feed(spark, rows) for rows in (first, second, third)]


def _land(batch, folder, i):
    batch.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")


def _cols(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_latest_release_stream_restarts(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    batches = _batches(spark)
    schema = batches[0].schema
    _land(batches[0], landing, 0)
    feed_stream.stream_latest_release(spark, landing, schema, state)
    _land(batches[1], landing, 1)
    _land(batches[2], landing, 2)
    # Same state folder: the query resumes after the files it already read.
    got = feed_stream.stream_latest_release(spark, landing, schema, state)
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    expected = latest_release(feed_normalize(feed_scan(everything)))
    cols = expected.columns
    ok, msg = same_rows(_cols(expected, cols), _cols(got, cols))
    assert ok, msg


def test_country_stream_overrides_and_moves_as_of(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed_stream, "COMPACT_EVERY", 2)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    batches = _batches(spark)
    schema = batches[0].schema
    run = lambda: feed_stream.stream_country_daily(spark, landing, schema, state, regions(spark), countries(spark))
    _land(batches[0], landing, 0)
    run()
    for i, b in enumerate(batches[1:], 1):
        _land(b, landing, i)
    got = run()  # goes on after the file that it already read
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    normalized = feed_normalize(feed_scan(everything))
    as_of = as_of_date(normalized)
    daily = geo_enrich(latest_release(normalized), geo_lookup(regions(spark), countries(spark)),
                       as_of)
    expected = rollups.country_daily(daily, countries(spark), as_of)
    cols = ["date", "country_code", "param", "geo", "value", "date_release", "period"]
    ok, msg = same_rows(_cols(expected, cols), _cols(got, cols))
    assert ok, msg
    mys = [r for r in got.collect() if r.country_code == "mys"]
    assert [r.value for r in mys] == [30.0]


def test_snapshot_stream_restarts(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    batches = _batches(spark)
    run = lambda: feed_stream.stream_snapshot(spark, landing, batches[0].schema, state, regions(spark), countries(spark))
    _land(batches[0], landing, 0)
    assert {r.geo: r.window_mean for r in run().collect()} == {"mys-sabah": 27.0, "mys-sarawak": 26.0, "idn-riau": 5.0}
    _land(batches[1], landing, 1)
    _land(batches[2], landing, 2)
    # 13 April is still a forecast, and the late older release of Sabah does not count.
    assert {r.geo: r.window_mean for r in run().collect()} == {
        "mys-sabah": 28.0, "mys-sarawak": 26.0, "idn-riau": 5.0, "idn": 29.0, "mys": 30.0}


def test_a_backlog_of_small_files_is_one_batch(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    batches = _batches(spark)
    for i, batch in enumerate(batches):
        _land(batch, landing, i)
    got = feed_stream.stream_latest_release(spark, landing, batches[0].schema, state)
    assert len(list((tmp_path / "state" / "prepared" / "deltas").glob("batch=*"))) == 1
    one_by_one = feed_stream.stream_latest_release(spark, landing, batches[0].schema, f"{state}-files", files_per_trigger=1)
    assert len(list((tmp_path / "state-files" / "prepared" / "deltas").glob("batch=*"))) == 3
    ok, message = same_rows([tuple(r) for r in one_by_one.collect()], [tuple(r) for r in got.collect()])
    assert ok, message


def test_a_table_of_one_batch_is_read_without_comparing_its_rows(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    batches = _batches(spark)
    _land(batches[0], landing, 0)
    run = lambda: feed_stream.stream_latest_release(spark, landing, batches[0].schema, state)
    aggregated = lambda df: "Aggregate" in df._jdf.queryExecution().executedPlan().toString()
    assert not aggregated(run())
    _land(batches[1], landing, 1)
    assert aggregated(run())
