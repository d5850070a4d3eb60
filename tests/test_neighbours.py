"""Neighbouring regions against a comparison of all pairs of regions."""

from __future__ import annotations

import itertools
import json

import numpy as np
import pytest

from cropsignal.operators import neighbours
from cropsignal.plans import jobs


def box(x, y, w, h, turned=False):
    ring = [[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]
    return ring[::-1] if turned else ring


def areas(features):
    """The polygons of every region: lists of rings."""
    found: dict = {}
    for geo, kind, text in features:
        shape = json.loads(text) if text else []
        found.setdefault(geo, []).extend([shape] if kind == "Polygon" else shape)
    return {g: [p for p in shapes if p and p[0]] for g, shapes in found.items()}


def side_list(polygon):
    return np.array([[*a[:2], *b[:2]] for ring in polygon for a, b in zip(ring, ring[1:] + ring[:1])], float)


def gap(left, right):
    """Distance of two regions by all their edges, and by corners that lie inside."""
    least = np.inf
    for p, q in itertools.product(left, right):
        for inner, outer in ((p, q), (q, p)):
            x, y = inner[0][0][:2]
            x1, y1, x2, y2 = side_list(outer).T
            with np.errstate(all="ignore"):
                if (((y1 > y) != (y2 > y)) & (x < x1 + (x2 - x1) * (y - y1) / (y2 - y1))).sum() % 2:
                    return 0.0
        a, b = side_list(p)[:, None], side_list(q)[None]
        turn = lambda s, x, y: np.sign((s[..., 2] - s[..., 0]) * (y - s[..., 1]) - (s[..., 3] - s[..., 1]) * (x - s[..., 0]))
        if ((turn(a, b[..., 0], b[..., 1]) * turn(a, b[..., 2], b[..., 3]) < 0)
                & (turn(b, a[..., 0], a[..., 1]) * turn(b, a[..., 2], a[..., 3]) < 0)).any():
            return 0.0
        for s, t in ((a, b), (b, a)):
            d = s[..., 2:] - s[..., :2]
            for point in (t[..., :2], t[..., 2:]):
                with np.errstate(all="ignore"):
                    along = np.clip(np.nan_to_num(((point - s[..., :2]) * d).sum(-1) / (d * d).sum(-1)), 0, 1)
                least = min(least, np.hypot(*np.moveaxis(point - s[..., :2] - along[..., None] * d, -1, 0)).min())
    return least


def by_all_pairs(features, country):
    shapes = {g: s for g, s in areas(features).items() if s}
    found = {}
    for a, b in itertools.combinations(sorted(shapes), 2):
        apart = gap(shapes[a], shapes[b])
        if apart <= neighbours.REACH:
            found[a, b] = (pytest.approx(0 if apart < 1e-9 else apart, abs=1e-12), country[a] == country[b])
    return found


def test_made_up_shapes(spark):
    shapes = {
        "a": ("Polygon", [box(0, 0, 10, 10), box(4, 4, 2, 2)]),  # with a hole
        "b": ("Polygon", [box(4.5, 4.5, 1, 1)]),  # in the hole, far from its edges
        "c": ("Polygon", [box(1, 1, 1, 1, turned=True)]),  # inside a
        "d": ("Polygon", [box(10, 2, 3, 3)]),  # touches a
        "e": ("MultiPolygon", [[box(13.005, 3, 1, 1)], [box(-5, -5, 1, 1)]]),  # nearly meets d
        "f": ("Polygon", [box(13.02, 2, 0.5, 0.99)]),  # too far from d, but not from e
        "g": ("Polygon", [[[-6, -4.5], [-3, -4.4], [-3, -4.45], [-6, -4.55]]]),  # a sliver across e, not closed
        "h": ("Polygon", []), "i": ("Polygon", None)}
    features = [(g, kind, None if s is None else json.dumps(s)) for g, (kind, s) in shapes.items()]
    regions = spark.createDataFrame([(g, "x" if g < "e" else "y") for g in shapes], "geo string, country_code string")
    scanned = spark.createDataFrame(features, "geo string, geometry_type string, coordinates string")
    got = {(r.geo_a, r.geo_b): (r.gap_degrees, r.same_country) for r in neighbours.region_neighbours(scanned, regions).collect()}
    assert got == by_all_pairs(features, {g: "x" if g < "e" else "y" for g in shapes})
    assert set(got) == {("a", "c"), ("a", "d"), ("d", "e"), ("e", "f"), ("e", "g")}


def test_every_region_of_the_tables(spark, data_dir):
    base = str(data_dir / "sf0.1")
    features = [(r.geo, r.geometry_type, r.coordinates) for r in jobs.boundary_scan(spark, base).collect()]
    country = {r.geo: r.country_code for r in spark.read.parquet(f"{base}/geo_regions.parquet").collect()}
    got = {(r.geo_a, r.geo_b): (r.gap_degrees, r.same_country) for r in jobs.region_neighbours(spark, base).collect()}
    assert got == by_all_pairs(features, country) and got


def zones_by_search(stressed, pairs):
    """(param, geo) to zone figures, by walking from region to region."""
    found = {}
    for param, geo, flag, _, _ in stressed:
        alike = {g: (c, z) for p, g, f, c, z in stressed if (p, f) == (param, flag)}
        zone, open_regions = {geo}, [geo]
        while open_regions:
            here = open_regions.pop()
            new = {b for a, b in [*pairs, *((b, a) for a, b in pairs)] if a == here and b in alike} - zone
            zone |= new
            open_regions += new
        found[param, geo] = (flag, min(zone), len(zone), len({alike[g][0] for g in zone}),
                             max((alike[g][1] for g in zone), key=abs))
    return found


def test_stress_zones(spark):
    draw = np.random.default_rng(8)
    chain = [f"r{i:02d}" for i in draw.permutation(40)]
    pairs = sorted(tuple(sorted(p)) for p in [*zip(chain, chain[1:]), ("r03", "x1"), ("x1", "x2")])
    rows = [("t", g, "Heat stress" if i != 25 else "Normal", f"c{i // 15}", 1.6 + i / 40) for i, g in enumerate(chain)]
    rows += [("t", "x2", "Heat stress", "c9", 2.0), ("t", "x1", "Cool stress", "c9", -2.5), ("p", "x1", "Dry stress", "c9", -3.0),
             ("p", "x2", "Dry stress", "c8", -1.6), ("p", "alone", "Wet stress", "c8", 1.7)]
    snapshot = spark.createDataFrame([(*r, "region") for r in rows] + [("t", "c0", "Heat stress", "c0", 9.0, "country")],
                                     "param string, geo string, issue_flag string, country_code string, zscore double, geo_level string")
    got = neighbours.stress_zones(snapshot, spark.createDataFrame(pairs, "geo_a string, geo_b string")).collect()
    want = zones_by_search([r for r in rows if r[2] != "Normal"], pairs)
    assert len(got) == len(want) and {(r.param, r.geo): tuple(r)[2:] for r in got} == want
    assert neighbours.stress_zones(snapshot.limit(0), spark.createDataFrame(pairs, "geo_a string, geo_b string")).isEmpty()


def test_stress_zones_of_the_tables(spark, data_dir):
    base = str(data_dir / "sf0.01")
    stressed = [(r.param, r.geo, r.issue_flag, r.country_code, r.zscore)
                for r in jobs.stored_dataset(spark, base).default_snapshot.collect()
                if r.geo_level == "region" and r.issue_flag in neighbours.STRESS]
    pairs = [(r.geo_a, r.geo_b) for r in jobs.region_neighbours(spark, base).collect()]
    assert {(r.param, r.geo): tuple(r)[2:] for r in jobs.stress_zones(spark, base).collect()} == zones_by_search(stressed, pairs)
