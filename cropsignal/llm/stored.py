"""Intermediate tables written once to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cropsignal.session import scratch_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage: later steps read the files, which outlive any executor.
    """
    path = scratch_location(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
