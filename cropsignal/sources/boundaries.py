"""Region boundary files (GeoJSON feature collections) as tables.

Each input row is one file with an array of features. Features are matched to
regions by ``properties.shapeName`` = ``geo_regions.boundary_name`` (exact).
Coordinates are kept as the GeoJSON text; vertices are read from it with a
regular expression that finds every innermost ``[lon, lat]`` pair, which
works alike for Polygon and MultiPolygon nesting, entirely inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsignal.operators.scopes import ALL

# Map extent used when a scope has no boundary vertex: lon 95 to 141.5,
# lat -9.5 to 6.5.
FALLBACK_EXTENT = (95.0, 141.5, -9.5, 6.5)
_NUM = r"-?[0-9]+(?:\.[0-9]*)?(?:[eE][-+]?[0-9]+)?"
# An innermost position: '[' lon ',' lat (',' more numbers) ']'.
VERTEX_PATTERN = rf"\[\s*({_NUM})\s*,\s*({_NUM})(?:\s*,\s*{_NUM})*\s*\]"


_RINGS = "array<array<array<double>>>"
#: Read as text, the coordinates keep their nesting, which differs by geometry type.
GEOJSON_SCHEMA = ("type string, features array<struct<type: string, "
                  "properties: struct<shapeName: string, shapeGroup: string, shapeType: string>, "
                  "geometry: struct<type: string, coordinates: string>>>")


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON feature collections as published, one row per file; a file that is no JSON fails the job."""
    return (spark.read.schema(GEOJSON_SCHEMA).json(path, multiLine=True, mode="FAILFAST")
            .select(F.col("_metadata.file_name").alias("file_name"), "type", "features"))


def feature_polygons() -> Column:
    """The polygons of a scanned feature, each a list of rings; null without coordinates."""
    return (F.when(F.col("geometry_type") == "Polygon", F.array(F.from_json("coordinates", _RINGS)))
            .when(F.col("geometry_type") == "MultiPolygon", F.from_json("coordinates", f"array<{_RINGS}>")))


def boundary_measures(scanned: DataFrame) -> DataFrame:
    """Polygons, rings, vertices and extent of each matched feature.

    Holes count as rings, and a ring's closing vertex counts too. A feature
    without coordinates has counts of 0 and no extent.
    """
    filled = F.filter(F.coalesce(feature_polygons(), F.array().cast(f"array<{_RINGS}>")), lambda x: F.size(x) > 0)
    rings, vertices = F.flatten("polygons"), F.flatten("rings")
    axis = lambda k: F.transform("vertices", lambda x: x[k])
    return (scanned.withColumn("polygons", filled).withColumn("rings", rings).withColumn("vertices", vertices)
            .select("geo", "geometry_type", *[F.size(c).cast("bigint").alias(name) for c, name in (
                ("polygons", "polygon_count"), ("rings", "ring_count"), ("vertices", "vertex_count"))],
                    F.array_min(axis(0)).alias("lon_min"), F.array_max(axis(0)).alias("lon_max"),
                    F.array_min(axis(1)).alias("lat_min"), F.array_max(axis(1)).alias("lat_max")))


def boundary_scan(region_boundaries: DataFrame, geo_regions: DataFrame) -> DataFrame:
    """One row per feature whose shape name is some region's boundary name."""
    features = region_boundaries.select(
        "file_name", F.explode("features").alias("f")).select(
        "file_name",
        F.col("f.properties.shapeName").alias("shape_name"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"))
    names = geo_regions.where(F.col("boundary_name").isNotNull()).select(
        "geo", F.col("boundary_name").alias("shape_name"))
    return (features.join(names, "shape_name", "inner")
            .select("geo", "file_name", "geometry_type", "coordinates"))


def mappable_regions(scanned: DataFrame) -> DataFrame:
    """Regions with at least one matching feature, with counts by geometry type."""
    return (scanned.groupBy("geo")
            .agg(F.count("*").alias("feature_count"),
                 F.count_if(F.col("geometry_type") == "Polygon").alias("polygon_features"),
                 F.count_if(F.col("geometry_type") == "MultiPolygon")
                 .alias("multipolygon_features")))


def _axis(coordinates: Column, group: int) -> Column:
    found = F.regexp_extract_all(coordinates, F.lit(VERTEX_PATTERN), group)
    return F.transform(found, lambda x: x.cast("double"))


def feature_extent(scanned: DataFrame) -> DataFrame:
    """Per feature: the min and max longitude and latitude of its vertices."""
    lon = _axis(F.col("coordinates"), 1)
    lat = _axis(F.col("coordinates"), 2)
    return scanned.select("geo",
                          F.array_min(lon).alias("lon_min"), F.array_max(lon).alias("lon_max"),
                          F.array_min(lat).alias("lat_min"), F.array_max(lat).alias("lat_max"))


def boundary_extent(scanned: DataFrame, geo_regions: DataFrame,
                    producer_countries: DataFrame,
                    fallback: tuple[float, float, float, float] = FALLBACK_EXTENT) -> DataFrame:
    """Bounding box and centre per map scope ('all' and each country)."""
    per_feature = feature_extent(scanned).join(
        geo_regions.select("geo", "country_code"), "geo")
    aggs = [F.min("lon_min").alias("lon_min"), F.max("lon_max").alias("lon_max"),
            F.min("lat_min").alias("lat_min"), F.max("lat_max").alias("lat_max")]
    by_country = per_feature.groupBy(F.col("country_code").alias("scope")).agg(*aggs)
    by_all = per_feature.agg(*aggs).withColumn("scope", F.lit(ALL))
    spark = producer_countries.sparkSession
    scopes = (spark.createDataFrame([(ALL,)], "scope string")
              .unionByName(producer_countries.select(F.col("country_code").alias("scope"))))
    boxes = by_all.unionByName(by_country)
    lo_lon, hi_lon, lo_lat, hi_lat = fallback
    has = F.col("lon_min").isNotNull() & F.col("lat_min").isNotNull()

    def pick(c: str, d: float) -> Column:
        return F.when(has, F.col(c)).otherwise(F.lit(d))

    out = scopes.join(boxes, "scope", "left").select(
        "scope", pick("lon_min", lo_lon).alias("lon_min"),
        pick("lon_max", hi_lon).alias("lon_max"),
        pick("lat_min", lo_lat).alias("lat_min"), pick("lat_max", hi_lat).alias("lat_max"))
    return out.select("*", ((F.col("lon_min") + F.col("lon_max")) / 2).alias("lon_center"),
                      ((F.col("lat_min") + F.col("lat_max")) / 2).alias("lat_center"))
