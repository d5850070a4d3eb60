"""Scopes: which series, snapshot rows and regions each view looks at.

A scope is ``'all'`` (the producing belt / every country), a country code or
a region code. Every view is computed for all scopes at once, tagged with a
``scope`` column, so one job serves every selection; a single selection is a
filter on that column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = "all"


def scope_series(core_belt_daily: DataFrame, country_daily: DataFrame,
                 geo_daily: DataFrame) -> DataFrame:
    """Daily rows of every scope: the belt, each country, each region."""
    cols = ["date", "param", "value", "period", "date_release"]
    belt = core_belt_daily.select(F.lit(ALL).alias("scope"), F.lit("all").alias("scope_level"),
                                  *cols)
    countries = country_daily.select(F.col("country_code").alias("scope"),
                                     F.lit("country").alias("scope_level"), *cols)
    regions = (geo_daily.where(F.col("geo_level") == "region")
               .select(F.col("geo").alias("scope"), F.lit("region").alias("scope_level"), *cols))
    return belt.unionByName(countries).unionByName(regions)


def scope_snapshot(snapshot: DataFrame, geo_regions: DataFrame,
                   producer_countries: DataFrame) -> DataFrame:
    """Snapshot rows per scope: countries for 'all', a country with its
    regions, or a single region."""
    s = snapshot.alias("s")
    # Each scope kind is an equi-join (or a plain filter), never a join on a
    # disjunction, which Spark could only run as a nested loop.
    by_all = (s.where(F.col("geo_level") == "country")
              .withColumn("scope", F.lit(ALL)))
    by_country = (s.join(F.broadcast(producer_countries.select(
        F.col("country_code").alias("scope"))), F.col("s.country_code") == F.col("scope")))
    by_region = s.join(geo_regions.select(F.col("geo").alias("scope")),
                       F.col("s.geo") == F.col("scope"))
    return by_all.unionByName(by_country.select(by_all.columns)).unionByName(
        by_region.select(by_all.columns))


def map_regions(snapshot: DataFrame, producer_countries: DataFrame) -> DataFrame:
    """Region rows per map: every region for 'all', and each country's regions.

    A region is shown on its country's map; see :func:`region_map_scope`.
    """
    regions = snapshot.where(F.col("geo_level") == "region")
    by_all = regions.withColumn("scope", F.lit(ALL))
    by_country = regions.join(
        F.broadcast(producer_countries.select(F.col("country_code").alias("scope"))),
        F.col("country_code") == F.col("scope"))
    return by_all.unionByName(by_country.select(by_all.columns))


def region_map_scope(geo_regions: DataFrame, producer_countries: DataFrame,
                     map_table: DataFrame) -> DataFrame:
    """The map that shows each region, whether it is drawn there, and how many regions are.

    ``map_table`` holds the (scope, geo) rows of the regional maps.
    """
    countries = producer_countries.select(F.col("country_code").alias("map_scope"))
    drawn = map_table.select(F.col("scope").alias("map_scope"), "geo", F.lit(True).alias("_drawn"))
    sizes = drawn.groupBy("map_scope").agg(F.count("*").alias("_n"))
    return (geo_regions.select("geo", "country_code")
            .join(F.broadcast(countries), F.col("country_code") == F.col("map_scope"), "left")
            .join(drawn, ["map_scope", "geo"], "left")
            # One row per map, so five countries and the belt at any size.
            .join(F.broadcast(sizes), "map_scope", "left")
            .select("geo", "map_scope", F.coalesce("_drawn", F.lit(False)).alias("on_map"),
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("map_region_count")))


def report_labels(geo_regions: DataFrame, producer_countries: DataFrame,
                  country_daily: DataFrame, geo_daily: DataFrame,
                  crop_label: str) -> DataFrame:
    """The four scope wordings of the reports, one row per scope."""
    spark = producer_countries.sparkSession
    everything = spark.createDataFrame(
        [(ALL, f"{crop_label} countries", f"{crop_label} countries", "Whole countries",
          f"{crop_label} regions")],
        "scope string, focus_label string, series_label string, rainfall_label string, "
        "map_label string")
    has_country_rows = country_daily.select(
        F.col("country_code").alias("_cc")).distinct().withColumn("_has", F.lit(True))
    countries = (producer_countries
                 .join(has_country_rows, F.col("country_code") == F.col("_cc"), "left")
                 .select(F.col("country_code").alias("scope"),
                         F.col("country_label").alias("focus_label"),
                         F.when(F.col("_has"), F.col("country_label"))
                         .otherwise(F.upper("country_code")).alias("series_label"),
                         F.col("country_label").alias("rainfall_label"),
                         F.col("country_label").alias("map_label")))
    has_geo_rows = geo_daily.select(F.col("geo").alias("_g")).distinct().withColumn(
        "_has", F.lit(True))
    labels = F.broadcast(producer_countries.select(F.col("country_code").alias("_pc"),
                                                   "country_label"))
    regions = (geo_regions.join(labels, F.col("country_code") == F.col("_pc"), "left")
               .join(has_geo_rows, F.col("geo") == F.col("_g"), "left")
               .select(F.col("geo").alias("scope"),
                       F.concat(F.col("country_label"), F.lit(" / "), F.col("geo_label"))
                       .alias("focus_label"),
                       F.when(F.col("_has"), F.col("geo_label")).otherwise(F.col("geo"))
                       .alias("series_label"),
                       F.concat(F.col("country_label"), F.lit(" regions")).alias("rainfall_label"),
                       F.col("country_label").alias("map_label")))
    return everything.unionByName(countries).unionByName(regions)
