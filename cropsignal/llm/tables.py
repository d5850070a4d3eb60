"""Input tables for jobs whose tasks run this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropsignal.session import share_package


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base_dir``."""
    share_package(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
