"""Which regions lie side by side, from their boundaries.

Boundary edges are dealt to the cells of a grid that they come near, so only
edges of the same cell are measured against each other, and no region is held
against all others. A region that lies inside another without coming near its
edges is found by a corner of it: a ray from there crosses the other's rings an
odd number of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropsignal.session import cut_lineage, scratch_location
from cropsignal.sources.boundaries import feature_polygons

#: Gaps up to this many degrees count: slivers between separately drawn files are narrower.
REACH = 0.01
#: Grid cells for edges and for whole polygons, in degrees.
EDGE_CELL, POLYGON_CELL = 0.05, 1.0
TOUCHING = 1e-9
STRESS = ("Wet stress", "Dry stress", "Heat stress", "Cool stress")


def polygons(scanned: DataFrame) -> DataFrame:
    """(geo, polygon, rings) of all polygons of scanned boundary features."""
    return (scanned.select("geo", F.explode(feature_polygons()).alias("rings")).where(F.size("rings") > 0)
            .select("geo", F.xxhash64("rings").alias("polygon"), "rings").dropDuplicates(["geo", "polygon"]))


def edges(areas: DataFrame) -> DataFrame:
    """(geo, polygon, x1, y1, x2, y2) of all edges, the closing one of each ring included."""
    step = lambda ring, i: F.struct(ring[i].alias("a"), ring[(i + 1) % F.size(ring)].alias("b"))
    return (areas.select("geo", "polygon", F.explode("rings").alias("ring")).where(F.size("ring") > 0)
            .select("geo", "polygon", F.explode(F.transform(
                F.sequence(F.lit(0), F.size("ring") - 1), lambda i: step(F.col("ring"), i))).alias("e"))
            .select("geo", "polygon", F.col("e.a")[0].alias("x1"), F.col("e.a")[1].alias("y1"),
                    F.col("e.b")[0].alias("x2"), F.col("e.b")[1].alias("y2")))


def _cells(low: Column, high: Column, size: float, margin: float = 0.0) -> Column:
    return F.explode(F.sequence(F.floor((low - margin) / size), F.floor((high + margin) / size)))


def _to_edge(x: str, y: str, edge: str) -> Column:
    """Squared distance of a point from an edge, whose columns begin with ``edge``."""
    x1, y1, x2, y2 = (F.col(f"{edge}.{c}") for c in ("x1", "y1", "x2", "y2"))
    dx, dy, px, py = x2 - x1, y2 - y1, F.col(x), F.col(y)
    along = F.coalesce(F.try_divide((px - x1) * dx + (py - y1) * dy, dx * dx + dy * dy), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.pow(px - x1 - along * dx, 2) + F.pow(py - y1 - along * dy, 2)


def _side(x: str, y: str, edge: str) -> Column:
    """On which side of an edge a point lies, by sign."""
    x1, y1, x2, y2 = (F.col(f"{edge}.{c}") for c in ("x1", "y1", "x2", "y2"))
    return F.signum((x2 - x1) * (F.col(y) - y1) - (y2 - y1) * (F.col(x) - x1))


def _near_edges(sides: DataFrame, reach: float) -> DataFrame:
    """(geo_a, geo_b, gap) of regions with edges within reach of each other."""
    columns = [F.greatest("x1", "x2"), F.least("x1", "x2"), F.greatest("y1", "y2"), F.least("y1", "y2")]
    dealt = (sides.select("geo", "x1", "y1", "x2", "y2", *[c.alias(n) for c, n in zip(columns, ("right", "left", "top", "low"))])
             .withColumn("cx", _cells(F.col("left"), F.col("right"), EDGE_CELL, reach / 2))
             .withColumn("cy", _cells(F.col("low"), F.col("top"), EDGE_CELL, reach / 2)))
    a, b = dealt.alias("a"), dealt.alias("b")
    close = ((F.col("a.left") <= F.col("b.right") + reach) & (F.col("b.left") <= F.col("a.right") + reach)
             & (F.col("a.low") <= F.col("b.top") + reach) & (F.col("b.low") <= F.col("a.top") + reach))
    crossing = ((_side("a.x1", "a.y1", "b") * _side("a.x2", "a.y2", "b") < 0)
                & (_side("b.x1", "b.y1", "a") * _side("b.x2", "b.y2", "a") < 0))
    apart = F.sqrt(F.least(_to_edge("a.x1", "a.y1", "b"), _to_edge("a.x2", "a.y2", "b"),
                           _to_edge("b.x1", "b.y1", "a"), _to_edge("b.x2", "b.y2", "a")))
    return (a.join(b, (F.col("a.cx") == F.col("b.cx")) & (F.col("a.cy") == F.col("b.cy"))
                   & (F.col("a.geo") < F.col("b.geo")) & close)
            .groupBy(F.col("a.geo").alias("geo_a"), F.col("b.geo").alias("geo_b"))
            .agg(F.min(F.when(crossing, 0.0).otherwise(apart)).alias("gap")))


def _inside(areas: DataFrame, sides: DataFrame) -> DataFrame:
    """(geo_a, geo_b, gap) of regions of which one holds a corner of the other; the gap is 0."""
    corners = areas.select(F.col("geo").alias("inner"), F.col("rings")[0][0][0].alias("px"),
                           F.col("rings")[0][0][1].alias("py")).where("px is not null and py is not null")
    boxes = (sides.groupBy("geo", "polygon")
             .agg(F.min("x1").alias("left"), F.max("x1").alias("right"), F.min("y1").alias("low"), F.max("y1").alias("top"))
             .withColumn("cx", _cells(F.col("left"), F.col("right"), POLYGON_CELL))
             .withColumn("cy", _cells(F.col("low"), F.col("top"), POLYGON_CELL)))
    within = (corners.withColumn("cx", F.floor(F.col("px") / POLYGON_CELL)).withColumn("cy", F.floor(F.col("py") / POLYGON_CELL))
              .join(boxes, ["cx", "cy"]).where("inner <> geo and px between left and right and py between low and top")
              .select("inner", "px", "py", "geo", "polygon").distinct())
    crossed = F.count_if(((F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py"))) & (
        F.col("px") < F.col("x1") + F.try_divide((F.col("x2") - F.col("x1")) * (F.col("py") - F.col("y1")),
                                                 F.col("y2") - F.col("y1"))))
    return (within.join(sides, ["geo", "polygon"]).groupBy("inner", "px", "py", "geo", "polygon").agg(crossed.alias("n"))
            .where("n % 2 = 1")
            .select(F.least("inner", "geo").alias("geo_a"), F.greatest("inner", "geo").alias("geo_b"), F.lit(0.0).alias("gap")))


def region_neighbours(scanned: DataFrame, geo_regions: DataFrame, reach: float = REACH) -> DataFrame:
    """Pairs of regions at most ``reach`` degrees apart, with their gap and whether they share a country.

    Longitude and latitude count as plane coordinates. A region covers all
    polygons of its features without their holes; regions that touch or overlap
    have a gap of 0. Each pair comes once, the smaller code first.
    """
    # Stored, as several steps below start from the outlines.
    path = scratch_location(scanned.sparkSession, "polygons")
    polygons(scanned).write.parquet(path)
    areas = scanned.sparkSession.read.parquet(path)
    sides = edges(areas)
    gaps = (_near_edges(sides, reach).unionByName(_inside(areas, sides)).groupBy("geo_a", "geo_b")
            .agg(F.min("gap").alias("gap")).where(F.col("gap") <= reach))
    country = lambda side: geo_regions.select(F.col("geo").alias(f"geo_{side}"), F.col("country_code").alias(f"country_{side}"))
    return (gaps.join(country("a"), "geo_a").join(country("b"), "geo_b")
            .select("geo_a", "geo_b", F.when(F.col("gap") < TOUCHING, 0.0).otherwise(F.col("gap")).alias("gap_degrees"),
                    (F.col("country_a") == F.col("country_b")).alias("same_country")))


def _zones(regions: DataFrame, links: DataFrame, keys: list[str]) -> DataFrame:
    """``regions`` (keys, geo) plus ``zone``, the least geo that ``links`` (keys, geo, other) lead to.

    Each round takes the least zone next door, then that zone's own zone, so that a
    chain shrinks by more than a step a round.
    """
    zones = cut_lineage(regions.select(*keys, "geo", F.col("geo").alias("zone")))
    while True:
        beside = (links.join(zones.withColumnRenamed("geo", "other"), [*keys, "other"])
                  .groupBy(*keys, "geo").agg(F.min("zone").alias("beside")))
        least = zones.join(beside, [*keys, "geo"], "left").withColumn("next", F.least("zone", "beside"))
        above = zones.select(*keys, F.col("geo").alias("next"), F.col("zone").alias("above"))
        moved = cut_lineage(least.join(above, [*keys, "next"])
                            .select(*keys, "geo", "zone", F.least("next", "above").alias("next")))
        zones = moved.select(*keys, "geo", F.col("next").alias("zone"))
        if moved.where("next <> zone").isEmpty():
            return zones


def stress_zones(snapshot: DataFrame, pairs: DataFrame) -> DataFrame:
    """Stressed regions grouped into zones of neighbours under the same weather stress.

    ``snapshot`` holds scored series, ``pairs`` the neighbouring regions. A zone
    may cross borders, and is named after its first region; a region without a
    stressed neighbour is a zone of its own.
    """
    keys = ["param", "issue_flag"]
    stressed = cut_lineage(snapshot.where((F.col("geo_level") == "region") & F.col("issue_flag").isin(*STRESS))
                           .select(*keys, "geo", "country_code", "zscore"))
    both = pairs.select(F.col("geo_a").alias("geo"), F.col("geo_b").alias("other")).unionByName(
        pairs.select(F.col("geo_b").alias("geo"), F.col("geo_a").alias("other")))
    there = stressed.select(*keys, F.col("geo").alias("other"))
    links = cut_lineage(stressed.select(*keys, "geo").join(both, "geo").join(there, [*keys, "other"]))
    zoned = stressed.join(_zones(stressed, links, keys), [*keys, "geo"])
    sizes = zoned.groupBy(*keys, "zone").agg(
        F.count("*").alias("region_count"), F.count_distinct("country_code").alias("country_count"),
        F.max_by("zscore", F.abs("zscore")).alias("peak_zscore"))
    return zoned.join(sizes, [*keys, "zone"]).select(
        "param", "geo", "issue_flag", F.col("zone").alias("zone_id"), "region_count", "country_count", "peak_zscore")
