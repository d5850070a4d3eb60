"""CSV and GeoJSON files as sources, forecast skill and feed health, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import builders as b
from cropsignal.operators import feed_health
from cropsignal.plans import jobs
from cropsignal.sources.feed import feed_normalize, feed_scan


def test_csv_feed_is_read_by_header_and_verbatim(spark, tmp_path):
    text = ('note,value,geo,param,date_release,date,year_market\n'
            'x,0.1,IDN ,"a ""b"", c\nd",2026-01-02,2026-01-01,2026.0\n'
            'x,7.5,idn ,"a ""b"", c\nd",2026-01-03,2026-01-01 06:00:00,2025/2026\n'
            'x,much,idn,p,2026-01-02,2026-01-01,2026\n'
            'x,,idn,p,2026-01-02,2026-01-01,2026\n'
            'x,1,"",p,2026-01-02,2026-01-01,2026\n')
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(text)
    rows = jobs.csv_feed_load(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in rows] == [
        (b.d("2026-01-01"), b.d("2026-01-03"), None, 'a "b", c\nd', "idn ", 7.5, "idn")]


def test_csv_feed_without_a_required_column_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,geo,value\n2026-01-01,idn,1\n")
    with pytest.raises(ValueError, match="missing required columns"):
        jobs.csv_feed_load(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"))


def test_csv_files_with_different_headers_fail_instead_of_mixing_columns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    head = "date,date_release,year_market,param,geo,value"
    (tmp_path / "in" / "a.csv").write_text(f"{head}\n2026-01-01,2026-01-02,2026,p,idn,1\n")
    (tmp_path / "in" / "b.csv").write_text(f"{head.replace('param,geo', 'geo,param')}\n"
                                           "2026-01-01,2026-01-02,2026,idn,p,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        jobs.csv_feed_load(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_geojson_files_are_measured_by_feature(spark, tmp_path):
    square = [[0, 0], [4, 0], [4, 3.5], [0, 0]]
    hole = [[1, 1], [2, 1], [1, 1]]
    shapes = [("Riau", {"type": "Polygon", "coordinates": [square, hole]}),
              ("Sabah", {"type": "MultiPolygon", "coordinates": [[square], [[[-9.25, 8], [1, 1], [-9.25, 8]]]]}),
              ("Sabah", None), ("Riau", {"type": "Polygon", "coordinates": []}), ("riau", None)]
    for n, part in enumerate((shapes[:2], shapes[2:])):
        (tmp_path / f"{n}.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": [
            {"type": "Feature", "properties": {"shapeName": name}, "geometry": shape} for name, shape in part]},
            indent=1))
    found = [tuple(r) for r in jobs.geojson_boundary_load(spark, str(tmp_path), b.regions(spark)).collect()]
    nothing = (0, 0, 0, None, None, None, None)
    assert sorted(found, key=str) == sorted([
        ("idn-riau", "Polygon", 1, 2, 7, 0.0, 4.0, 0.0, 3.5),
        ("mys-sabah", "MultiPolygon", 2, 2, 7, -9.25, 4.0, 0.0, 8.0),
        ("mys-sabah", None, *nothing), ("idn-riau", "Polygon", *nothing)], key=str)


def test_forecasts_are_scored_against_the_newest_observed_figure(spark):
    rows = [("2026-01-10", "2026-01-08", "p", "idn", 4.0), ("2026-01-10", "2026-01-08", "p", "IDN", 5.0),
            ("2026-01-11", "2026-01-09", "p", "idn", 1.0),
            ("2026-01-10", "2026-01-10", "p", "idn", 9.0), ("2026-01-10", "2026-01-12", "p", "idn", 3.0),
            ("2026-01-11", "2026-01-11", "p", "idn", 5.0),
            # Never observed, and of an unknown geography.
            ("2026-01-20", "2026-01-12", "p", "idn", 1.0), ("2026-01-10", "2026-01-08", "p", "xyz", 1.0)]
    cleaned = feed_normalize(feed_scan(b.feed(spark, rows)))
    known = spark.createDataFrame([("idn",)], "geo string")
    found = [tuple(r) for r in feed_health.forecast_skill(cleaned, known).collect()]
    assert found == [("idn", "p", 2, 2, -1.0, 3.0, pytest.approx(10 ** 0.5))]


def test_feed_rows_are_counted_once_as_rejected_revised_or_resent(spark):
    soon, late = dt.datetime(2026, 1, 7), dt.datetime(2026, 2, 20)
    rows = [("2026-01-01", "2026-01-05", "p", "idn", 1.0, "2026", soon),   # first
            ("2026-01-01", "2026-01-05", "p", "IDN", 1.0, "2026", late),   # re-sent within its release, late
            ("2026-01-01", "2026-01-06", "p", "idn", 2.0, "2026", soon),   # revised
            ("2026-01-01", "2026-01-07", "p", "idn", 1.0, "2026", soon),   # re-sent
            ("2026-01-01", "2026-01-12", "p", "idn", None, "2026", soon),  # rejected, in the next week
            (None, "2026-01-12", "p", "idn", 1.0, "2026", late),           # rejected and late
            ("2026-01-01", "2026-01-05", "p", "xyz", 1.0, "2026", soon),   # rejected: unknown geography
            ("2026-01-01", None, None, None, 1.0, "2026", late)]           # a group of nulls
    known = spark.createDataFrame([("idn",)], "geo string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in
             feed_health.feed_quality_summary(b.feed(spark, rows), known).collect()}
    assert found == {("idn", "p", b.d("2026-01-05")): (4, 0, 1, 2, 1), ("idn", "p", b.d("2026-01-12")): (2, 2, 0, 0, 1),
                     ("xyz", "p", b.d("2026-01-05")): (1, 1, 0, 0, 0), (None, None, None): (1, 1, 0, 0, 0)}
