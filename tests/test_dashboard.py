"""The one-call view follows its selection."""

from __future__ import annotations

import json

from cropsignal.plans import jobs


def _views(frame):
    found = {}
    for row in frame.collect():
        found.setdefault(row["view"], []).append(json.loads(row["payload"]))
    return found


def test_metric_display_mode_and_region_reach_every_view(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    region = (jobs.region_ranking_views(spark, folder).where("display_mode = 'actual_level'")
              .orderBy("param", "country_code", "rank").first())
    views = _views(jobs.dashboard_view(spark, folder, region.geo, region.param, display_mode="actual_level"))
    snapshot = {(r.geo, r.param): r for r in jobs.snapshot_same_period_last_year(spark, folder).collect()}
    chosen = [r for r in views["region_ranking"] if r["chosen"]]
    assert [r["geo"] for r in chosen] == [region.geo]
    assert chosen[0]["display_value"] == snapshot[region.geo, region.param].window_mean
    assert [(r["geo"], r["param"]) for r in views["issue_details"]] == [(region.geo, region.param)]
    assert len(views["issue_table"]) == 1 and len(views["kpi"]) == 7


def test_the_belt_shows_its_countries_for_one_metric(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    views = _views(jobs.dashboard_view(spark, folder, "all"))
    assert {r["geo_level"] for r in views["issue_details"]} == {"country"}
    assert len({r["param"] for r in views["issue_details"]}) == 1
