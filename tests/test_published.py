"""Published row orders, exported files, and the grids of one scope (made-up figures)."""

from __future__ import annotations

import csv
from pathlib import Path

from builders import RAIN, TMEAN, countries, d, daily, days, regions
from cropsignal.operators import grids, monthly
from cropsignal.plans import jobs


def test_export_writes_every_row_in_order(spark, data_dir, tmp_path):
    base = str(data_dir / "sf0.001")
    listed = jobs.dataset_export(spark, base, str(tmp_path / "out")).collect()
    ds = jobs.stored_dataset(spark, base)
    for name, df in (("country_daily", ds.country_daily), ("param_dictionary", ds.param_dictionary),
                     ("snapshot", ds.default_snapshot)):
        rows = sorted((r for r in listed if r.table_name == name), key=lambda r: r.row_number)
        assert [r.row_number for r in rows] == list(range(1, df.count() + 1))
        written = []
        for file in sorted(Path(tmp_path, "out", name).glob("part-*.csv")):
            with open(file, newline="", encoding="utf-8") as lines:
                written += csv.DictReader(lines)
        key = "raw_param" if name == "param_dictionary" else "param"
        assert [(w.get("date"), w.get("geo"), w[key]) for w in written] == [
            (r.date and str(r.date), r.geo, r.param) for r in rows]


def test_rainfall_grid_marks_the_chosen_region(spark):
    geos = ("mys-sabah", "mys-sarawak", "idn-riau", "mys")
    rows = monthly.rainfall_rows(*[daily(spark, [(day, g, RAIN, 3.0) for g in geos for day in days("2026-01-01", "2026-02-28")
                                                 if g != "mys-sarawak" or day.month == 1], d("2026-03-01"), level)
                                   for level in ("country", "region")], RAIN).where("geo in ('mys-sabah', 'mys-sarawak')").distinct()
    grid = lambda scope: sorted(tuple(r)[1:] for r in grids.rainfall_grid(rows, regions(spark), countries(spark), scope).collect())
    jan, feb = d("2026-01-01"), d("2026-02-01")
    assert grid("mys-sarawak") == [
        ("mys-sabah", jan, 1, "Sabah", -1.0, "93 mm", False), ("mys-sabah", feb, 1, "Sabah", -1.0, "84 mm", False),
        ("mys-sarawak", jan, 2, "Sarawak *", -1.0, "93 mm", True), ("mys-sarawak", feb, 2, "Sarawak *", None, "No complete month", True)]
    assert [r[3:4] + r[-1:] for r in grid("mys")] == [("Sabah", False)] * 2 + [("Sarawak", False)] * 2
    assert grid("idn-riau") == [] and grid("all") == []


def test_grids_of_each_kind_of_scope(spark, data_dir):
    base = str(data_dir / "sf0.01")
    region = spark.read.parquet(f"{base}/geo_regions.parquet").orderBy("position").first()
    for scope in (None, "all", region.country_code):
        rows = jobs.dashboard_grids(spark, base, scope).collect()
        marked = {r.row_key for r in rows if r.highlighted}
        assert marked == ({region.geo} if scope is None else set())
        for grid in ("monthly", "rainfall"):
            places = {(r.row_position, r.row_key) for r in rows if r.grid == grid}
            assert sorted(p for p, _ in places) == list(range(1, len(places) + 1))
