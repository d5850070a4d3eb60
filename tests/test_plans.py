"""Plan checks: no Python evaluation, filters reach the scan, windows are partitioned."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cropsignal import session
from cropsignal.operators import scoring
from cropsignal.operators.enrich import geo_enrich
from cropsignal.plans import jobs
from cropsignal.session import SMALL_TASKS, small_tasks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_core_plan(spark, data_dir):
    sf = str(data_dir / "sf0.001")
    for name in ("latest_release", "country_daily", "snapshot_previous_window",
                 "snapshot_all_variants", "recent_context_same_period_last_year",
                 "monthly_issue_matrix", "rainfall_threshold_matrix", "kpi_summary",
                 "issue_table", "boundary_extent", "param_dictionary"):
        plan = _plan(getattr(jobs, name)(spark, sf))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_country_rollups_read_the_feed_once(spark, data_dir):
    for name in ("country_daily", "country_gap_fill", "belt_rollup"):
        plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
        assert plan.count("ingested_at") == 0 and plan.count("weather_feed.parquet") == 1, name


def test_metric_filter_prunes_stored_partitions(spark, data_dir):
    ds = jobs.stored_dataset(spark, str(data_dir / "sf0.001"))
    plan = _plan(ds.geo_daily.where("param = 'palmoil-tp_sum-mm'"))
    assert "PartitionFilters: [isnotnull(param" in plan


def test_context_slice_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.recent_context_seasonal_normal(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date" in plan


def test_series_windows_are_partitioned(spark, data_dir):
    plan = _plan(jobs.rolling_distribution(spark, str(data_dir / "sf0.001")))
    assert "Window [" in plan
    assert "Exchange SinglePartition" not in plan


def test_history_stays_where_it_is_for_window_figures(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many series
    try:
        for name in ("trailing_window", "baseline_previous", "baseline_last_year"):
            assert "SortMergeJoin" not in _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001"))), name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_sorted_rows_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 10)
    rows = spark.range(95).withColumn("series", F.col("id") % 40)
    assert session.spread(rows, "series").rdd.getNumPartitions() == 10


def test_daily_rows_stay_where_they_are_when_labels_are_added(spark, data_dir):
    ds = jobs.stored_dataset(spark, str(data_dir / "sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the lookup were large
    try:
        plan = _plan(geo_enrich(ds.prepared, ds.lookup, ds.as_of))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan.split("BroadcastExchange")[0]
    assert "SortMergeJoin" not in plan.split("BroadcastExchange")[0]


def test_small_tasks_hold_only_inside(spark):
    before = {key: spark.conf.get(key, None) for key in SMALL_TASKS}
    with small_tasks(spark):
        assert {key: spark.conf.get(key) for key in SMALL_TASKS} == SMALL_TASKS
    assert {key: spark.conf.get(key, None) for key in SMALL_TASKS} == before


def test_yearly_samples_find_every_calendar_day(spark):
    # A made-up series over two centuries: a leap day's window and one across the new year.
    for last in ("2096-02-29", "2101-01-03"):
        rows = spark.range(75_000).select(F.lit("mys").alias("geo"), F.lit("palmoil-tp_sum-mm").alias("param"),
                                          F.date_sub(F.lit(last).cast("date"), F.col("id").cast("int")).alias("date"),
                                          F.lit(1.0).alias("value"))
        samples = scoring.seasonal_samples(scoring.anchored(rows, scoring.series_anchor(rows)), [7])
        found = {r["year"]: r["matched_rows"] for r in samples.collect()}
        leap = lambda year: year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)
        year = int(last[:4])
        full = range(year - 200, year)
        expected = {y: 6 + leap(y) if last.endswith("29") else 7 for y in full}
        assert {y: found[y] for y in full} == expected


def test_feed_quality_sends_the_feed_around_once(spark, data_dir):
    plan = _plan(jobs.feed_quality_summary(spark, str(data_dir / "sf0.001")))
    # The configured geographies, the feed's rows and the weekly sums.
    assert plan.count("hashpartitioning(") == 3


def test_backtest_reads_stored_figures_and_groups_each_cut_once(spark, data_dir):
    plan = _plan(jobs.signal_backtest(spark, str(data_dir / "sf0.001")))
    assert "/figures/" in plan
    assert len(re.findall(r"hashpartitioning\(geo#\d+, param#\d+, cut_date#\d+", plan)) == 1


def test_newest_releases_come_in_stored_order(spark, data_dir):
    prepared = jobs.latest_release(spark, str(data_dir / "sf0.001"))
    assert _plan(prepared.sortWithinPartitions("param", "geo", "date")).count("Sort [") == _plan(prepared).count("Sort [")


def test_change_points_join_nothing(spark, data_dir):
    assert "Join" not in _plan(jobs.weather_change_points(spark, str(data_dir / "sf0.001")))


def test_neighbours_read_stored_outlines(spark, data_dir):
    plan = _plan(jobs.region_neighbours(spark, str(data_dir / "sf0.001")))
    assert "/polygons/" in plan and "region_boundaries.parquet" not in plan


def test_analog_years_send_only_matching_days_around(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many series
    try:
        plan = _plan(jobs.analog_years(spark, str(data_dir / "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
