"""The crop's geography as a table: producing countries and their regions.

Geography is data, not code, so a crop with two countries and a grid of a
million cells run through the same plans. ``producer_countries`` has a small
fixed size (one row per producing country); ``geo_regions`` grows with the
data and is joined by Spark's size-checked strategy choice (broadcast when
its measured size is under the threshold, sort-merge otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTRY_WEIGHT = 100.0


def geo_dimension(geo_regions: DataFrame, producer_countries: DataFrame) -> DataFrame:
    """One row per configured country and region with its parent's labels.

    Countries are their own parent with weight 100; regions carry their
    production weight. A region whose country is missing keeps only its
    country code.
    """
    countries = producer_countries.select(
        "country_code", "country_label", "iso_alpha3", "country_weight",
        F.col("position").cast("bigint").alias("country_position"))
    country_rows = countries.select(
        F.col("country_code").alias("geo"),
        F.col("country_label").alias("geo_label"),
        F.lit("country").alias("geo_level"),
        F.lit(COUNTRY_WEIGHT).alias("geo_weight"),
        "country_code", "country_label", "iso_alpha3", "country_weight",
        F.col("country_position").alias("position"))
    region_rows = (geo_regions.select(
        "geo", "geo_label", F.lit("region").alias("geo_level"),
        F.col("region_weight").cast("double").alias("geo_weight"),
        "country_code", F.col("position").cast("bigint").alias("position"))
        .join(F.broadcast(countries.drop("country_position")), "country_code", "left")
        .select("geo", "geo_label", "geo_level", "geo_weight", "country_code",
                "country_label", "iso_alpha3", "country_weight", "position"))
    return country_rows.unionByName(region_rows)


def geo_lookup(geo_regions: DataFrame, producer_countries: DataFrame) -> DataFrame:
    """Enrichment columns keyed by geography code.

    Country label and map code are those of the country named by the code's
    first three characters, which is how feed rows carry their country.
    """
    countries = F.broadcast(producer_countries.select(
        F.col("country_code").alias("_cc"), "country_label", "iso_alpha3"))
    regions = geo_regions.select(
        "geo", "geo_label", F.lit("region").alias("geo_level"),
        F.col("region_weight").cast("double").alias("geo_weight"))
    nations = producer_countries.select(
        F.col("country_code").alias("geo"), F.col("country_label").alias("geo_label"),
        F.lit("country").alias("geo_level"), F.lit(COUNTRY_WEIGHT).alias("geo_weight"))
    return (regions.unionByName(nations)
            .join(countries, F.substring("geo", 1, 3) == F.col("_cc"), "left")
            .drop("_cc"))
