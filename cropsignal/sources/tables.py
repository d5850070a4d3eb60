"""Readers for the input tables.

The crop is described by five tables: the raw ``weather_feed``, the producing
regions (``geo_regions``), the producing countries (``producer_countries``),
the configured metrics (``crop_metrics``) and the region boundary files
(``region_boundaries``). Each lives as Parquet under one folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("weather_feed", "geo_regions", "producer_countries",
               "crop_metrics", "region_boundaries")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class CropTables:
    """The input tables of one crop, as lazily read DataFrames."""

    weather_feed: DataFrame
    geo_regions: DataFrame
    producer_countries: DataFrame
    crop_metrics: DataFrame
    region_boundaries: DataFrame | None = None


def load_tables(spark: SparkSession, base_dir: str) -> CropTables:
    """Open every input table under ``base_dir`` (nothing is read yet)."""
    return CropTables(
        weather_feed=read_table(spark, base_dir, "weather_feed"),
        geo_regions=read_table(spark, base_dir, "geo_regions"),
        producer_countries=read_table(spark, base_dir, "producer_countries"),
        crop_metrics=read_table(spark, base_dir, "crop_metrics"),
        region_boundaries=read_table(spark, base_dir, "region_boundaries"),
    )
