"""Hand-worked report figures, long windows, bad days and stored builds (made-up inputs)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import RAIN, TMEAN, countries, d, daily, days, feed, metrics, regions, series
from cropsignal.operators import monthly, reports, scopes, scoring
from cropsignal.plans import jobs
from cropsignal.sources import boundaries
from cropsignal.sources.feed import feed_normalize, feed_scan

SCORED = ("scope string, geo string, geo_level string, country_code string, param string, geo_weight double, "
          "zscore double, abs_zscore double, anomaly double, issue_flag string, signal_family string")


def scored(spark):
    rows = [("mys", "mys", "country", "mys", TMEAN, 100.0, -1.0, "Cool watch"),
            ("mys", "mys-a", "region", "mys", TMEAN, 30.0, 2.0, "Heat stress"),
            ("mys", "mys-b", "region", "mys", TMEAN, 10.0, -2.0, "Cool stress"),
            ("idn", "idn-a", "region", "idn", TMEAN, 0.0, None, "No signal"),
            ("idn", "idn-b", "region", "idn", TMEAN, 0.0, 2.0, "Heat stress"),
            ("idn", "idn-a", "region", "idn", RAIN, 5.0, 0.5, "Normal")]
    return spark.createDataFrame(
        [(s, g, lv, c, p, w, z, None if z is None else abs(z), z, f,
          "precipitation" if p == RAIN else "temperature") for s, g, lv, c, p, w, z, f in rows], SCORED)


def test_metric_kpis(spark):
    got = {(r.scope, r.param): tuple(r)[2:] for r in reports.metric_kpis(scored(spark)).collect()}
    assert got == {("mys", TMEAN): (3, 1, 2, "Warm / Cool", "mys-a", "Heat stress", 2.0),
                   ("idn", TMEAN): (2, 1, 0, "Warm / Cool", "idn-b", "Heat stress", 2.0),
                   ("idn", RAIN): (1, 0, 0, "Wet / Dry", "idn-a", "Normal", 0.5)}


def test_stress_exposure(spark):
    got = {(r.scope, r.param, r.issue_flag): (r.region_count, round(r.weight_share, 6))
           for r in reports.stress_exposure(scored(spark), countries(spark)).collect()}
    # Malaysia: 30 and 10 of 40. Indonesia has no weights, so its two regions count alike.
    assert got == {("mys", TMEAN, "Heat stress"): (1, 75.0), ("mys", TMEAN, "Cool stress"): (1, 25.0),
                   ("idn", TMEAN, "No signal"): (1, 50.0), ("idn", TMEAN, "Heat stress"): (1, 50.0),
                   ("idn", RAIN, "Normal"): (1, 100.0), ("all", RAIN, "Normal"): (1, 100.0),
                   ("all", TMEAN, "Heat stress"): (2, 59.5), ("all", TMEAN, "Cool stress"): (1, 9.5),
                   ("all", TMEAN, "No signal"): (1, 31.0)}


def test_top_signal_prefers_size_then_name(spark):
    got = {r.scope: r.geo for r in reports.top_signal(scored(spark)).collect()}
    assert got == {"mys": "mys-a", "idn": "idn-b"}


def test_display_range(spark):
    values = spark.createDataFrame(
        [("m", 1.0, float(x), 100.0 + 2 * x, 10.0) for x in range(21)] + [("n", None, None, None, None)],
        "map_group string, zscore double, anomaly double, pct_normal double, window_mean double")
    got = {(r.map_group, r.display_mode): (r.range_low, r.range_high) for r in reports.display_range(values).collect()}
    assert got == {("m", "signal_zscore"): (-2.5, 2.5), ("m", "anomaly"): (-19.0, 19.0),
                   ("m", "pct_normal"): (-38.0, 38.0), ("m", "actual_level"): (10.0, 11.0),
                   ("n", "signal_zscore"): (-2.5, 2.5), ("n", "anomaly"): (-1.0, 1.0),
                   ("n", "pct_normal"): (-25.0, 25.0), ("n", "actual_level"): (0.0, 1.0)}


def test_region_map_scope(spark):
    shown = spark.createDataFrame([("mys", "mys-sabah"), ("all", "mys-sabah")], "scope string, geo string")
    extra = regions(spark).unionByName(regions(spark).limit(1).withColumn("geo", F.lit("x-1"))
                                       .withColumn("country_code", F.lit("x")))
    got = {tuple(r) for r in scopes.region_map_scope(extra, countries(spark), shown).collect()}
    assert got == {("idn-riau", "idn", False, 0), ("mys-sabah", "mys", True, 1), ("mys-sarawak", "mys", False, 1),
                   ("x-1", None, False, 0)}


@pytest.mark.parametrize("window", [366, 400])
def test_yearly_samples_of_long_windows(spark, window):
    # Every day is worth 1, so a year's total is its number of days.
    rows = [(day, "idn-a", RAIN, 1.0) for day in days("2022-01-01", "2026-01-01")]
    actual = scoring.actual_rows(daily(spark, rows, d("2026-01-01")))
    samples = scoring.seasonal_samples(scoring.anchored(actual, scoring.series_anchor(actual)), [window])
    # The window from early 2025 on holds every month-day but 29 February.
    expected = {2022: 365.0, 2023: 365.0, 2024: 365.0, 2025: 365.0}
    assert {r.year: r.sample for r in samples.collect()} == expected


@pytest.mark.parametrize("day", ["2026-04", "2026", "2026-13-01", "01/02/2026"])
def test_a_text_that_is_no_day_fails(spark, day):
    with pytest.raises(Exception, match="invalid date"):
        feed_normalize(feed_scan(feed(spark, [(day, "2026-05-01", TMEAN, "idn", 1.0)]))).collect()


def write_inputs(spark, folder, rows):
    feed(spark, rows).write.mode("overwrite").parquet(f"{folder}/weather_feed.parquet")
    for name, table in (("geo_regions", regions(spark)), ("producer_countries", countries(spark)),
                        ("crop_metrics", metrics(spark))):
        table.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], "file_name string, type string, features array<struct<type:string,properties:struct<"
                              "shapeName:string,shapeGroup:string,shapeType:string>,geometry:struct<type:string,"
                              "coordinates:string>>>").write.mode("overwrite").parquet(f"{folder}/region_boundaries.parquet")


def test_builds_are_reused_until_the_feed_changes(spark, tmp_path):
    rows = [("2026-01-01", "2026-01-02", TMEAN, "idn", 1.0), ("2026-01-01", "2026-01-02", TMEAN, "idn-riau", 2.0)]
    write_inputs(spark, tmp_path, rows)
    build = lambda: jobs.stored_dataset(spark, str(tmp_path)).prepared.inputFiles()
    first = build()
    assert build() == first
    write_inputs(spark, tmp_path, rows + [("2026-01-02", "2026-01-03", TMEAN, "idn", 3.0)])
    assert not set(build()) & set(first)
    counts = {r.table_name: r.row_count for r in jobs.dataset_materialize(spark, str(tmp_path)).collect()}
    assert counts["prepared"] == 3 and len(counts) == 6


def test_an_empty_label_of_a_configured_geography_fails(spark, tmp_path):
    write_inputs(spark, tmp_path, [("2026-01-01", "2026-01-02", "", "idn", 1.0)])
    with pytest.raises(Exception, match="label"):
        jobs.dataset_materialize(spark, str(tmp_path))


def test_merge_job_resumes(spark, tmp_path):
    rows = [("2026-01-01", "2026-01-02", TMEAN, "idn", 1.0)]
    write_inputs(spark, tmp_path, rows)
    assert jobs.incremental_feed_merge(spark, str(tmp_path)).count() == 1
    write_inputs(spark, tmp_path, rows + [("2026-01-02", "2026-01-03", TMEAN, "idn", 3.0)])
    assert jobs.incremental_feed_merge(spark, str(tmp_path)).count() == 2


def test_matrix_pivot(spark):
    grid = spark.createDataFrame([("mys", TMEAN, d("2026-01-01"), 1.5), ("mys", TMEAN, d("2026-02-01"), None)],
                                 "scope string, param string, month_start date, zscore double")
    got = monthly.matrix_pivot(grid, "zscore", [d("2026-01-01"), d("2026-02-01")], "z", ("scope", "param"))
    assert got.columns == ["scope", "param", "z01", "z02"]
    assert [tuple(r) for r in got.collect()] == [("mys", TMEAN, 1.5, None)]


def test_boundary_extent_of_mixed_shapes(spark):
    shapes = spark.createDataFrame(
        [("mys-sabah", "a", "Polygon", "[[[1,2],[5,2],[5,8],[1,2]]]"),
         ("mys-sarawak", "a", "MultiPolygon", "[[[[-3,0.5],[0,1],[-3,0.5]]],[[[2,9],[3,7],[2,9]]]]")],
        "geo string, file_name string, geometry_type string, coordinates string")
    got = {r.scope: tuple(r)[1:] for r in boundaries.boundary_extent(shapes, regions(spark), countries(spark)).collect()}
    west, east, south, north = boundaries.FALLBACK_EXTENT
    assert got == {"all": (-3.0, 5.0, 0.5, 9.0, 1.0, 4.75), "mys": (-3.0, 5.0, 0.5, 9.0, 1.0, 4.75),
                   "idn": (west, east, south, north, (west + east) / 2, (south + north) / 2)}


def test_region_map_table_needs_a_boundary(spark):
    shown = spark.createDataFrame([("mys", "mys-a", TMEAN), ("mys", "mys-b", TMEAN), ("all", "mys-a", TMEAN),
                                   ("mys", "mys-a", RAIN)], "scope string, geo string, param string")
    snapshot = spark.createDataFrame(
        [("mys-a", TMEAN, "A", 1.5, 3.0, 30.0, 24.0), ("mys-b", TMEAN, "B", 0.0, 0.0, 20.0, 20.0)],
        "geo string, param string, geo_label string, zscore double, anomaly double, window_mean double, reference_mean double")
    drawn = spark.createDataFrame([("mys-a",)], "geo string")
    got = sorted(tuple(r) for r in reports.region_map_table(shown, snapshot, drawn, TMEAN).collect())
    assert got == [(scope, "mys-a", "A", 1.5, 3.0, 30.0, 125.0) for scope in ("all", "mys")]


def test_monthly_issue_matrix(spark):
    # Januaries of 10 and 14 average 12 and deviate by 2, so 15 lies 3 above, at 1.5 deviations.
    rows = [("2024-01-05", TMEAN, 9), ("2024-01-06", TMEAN, 11), ("2025-01-05", TMEAN, 14), ("2026-01-05", TMEAN, 15),
            ("2026-01-20", TMEAN, 99)]
    grid = monthly.monthly_issue_matrix(series(spark, rows, d("2026-01-10")), d("2026-01-10"))
    got = {str(r.month_start): (r.anomaly, r.zscore, r.display_value) for r in grid.collect()}
    assert len(got) == 15 and min(got) == "2024-11-01"
    assert got["2026-01-01"] == (3.0, 1.5, "+3.00") and got["2025-12-01"] == (None, None, "")


def test_kpi_summary(spark):
    rows = scored(spark).where("param = 'palmoil-t2m_mean-degree_c'").withColumn("geo_label", F.upper("geo"))
    focus = spark.createDataFrame([("mys", "Malaysia")], "scope string, focus_label string")
    got = [tuple(r)[1:] for r in reports.kpi_summary(reports.signal_balance(rows), reports.top_signal(rows), focus,
                                                    d("2026-04-05")).where("scope = 'mys'").orderBy("rank").collect()]
    assert [g[0] for g in got] == list(range(1, 8))
    assert got[0][1:] == ("Geo Focus", "Malaysia", "3 geo cuts")
    assert got[4][1:] == ("Current Cut", "05 Apr 2026", "latest release date")
    assert got[5][1:] == ("Warm / Cool", "1 / 2", "z-score beyond +/-1.0")
    assert got[6][1:3] == ("Top Signal", "Heat stress") and got[6][3].startswith("MYS-A +2.00 ")
