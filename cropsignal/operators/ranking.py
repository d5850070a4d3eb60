"""Ranking and exact percentiles that never put one group in one task.

A row number "per scope" written as a window partitioned by scope sends a
whole scope to one task; a scope can be a country with a million grid cells.
Here the rows are range-partitioned on (group, order) so a large group spans
many partitions, and stored with their partition's number; each partition
numbers its rows locally, a small table of per-partition counts gives each
partition's offset inside its group, and the rank is offset + local number.
Both read the stored rows: partitioning twice would draw other boundaries. Exact percentiles with linear interpolation
reuse the ranks: only the (at most two) rows at the interpolation positions
of each group are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropsignal.session import scratch_location


def distributed_row_number(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                           name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``row_number()`` over (partition by ``by`` order by ``order``), 1-based.

    ``order`` must make rows unique within a group for a deterministic rank.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_location(spark, "ranked")
    (df.repartitionByRange(n, *[F.col(b) for b in by], *order)
     .withColumn("_pid", F.spark_partition_id()).write.parquet(path))
    parts = spark.read.parquet(path)
    local = parts.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*by, "_pid").orderBy(*order)))
    counts = parts.groupBy(*by, "_pid").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and partition; a null group joins with itself.
    offsets = counts.select(*[F.col(b).alias(f"_by_{b}") for b in by], F.col("_pid").alias("_part"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    same = F.col("_pid") == F.col("_part")
    for b in by:
        same = same & F.col(b).eqNullSafe(F.col(f"_by_{b}"))
    return (local.join(offsets, same)
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .select(*df.columns, name))


def exact_percentiles(df: DataFrame, by: Sequence[str], value: str,
                      quantiles: dict[str, float]) -> DataFrame:
    """Per group, each named quantile with linear interpolation between the
    sorted non-null values (position q × (n − 1)); null for an empty group.

    Equal values are spread by a hash of the whole row, so that a value most
    rows share does not meet in one task.
    """
    values = df.where(F.col(value).isNotNull()).select(
        *by, F.col(value).alias("_v"), F.xxhash64(*df.columns).alias("_tie"))
    ranked = distributed_row_number(values, by, [F.col("_v"), F.col("_tie")], "_r")
    sizes = values.groupBy(*by).agg(F.count("*").alias("_n"))
    out = None
    for label, q in quantiles.items():
        pos = (F.col("_n") - 1) * q
        targets = sizes.select(*by, (F.floor(pos) + 1).cast("int").alias("_lo"),
                               (F.ceil(pos) + 1).cast("int").alias("_hi"),
                               (pos - F.floor(pos)).alias("_frac"))
        picked = (ranked.join(targets, list(by))
                  .where((F.col("_r") == F.col("_lo")) | (F.col("_r") == F.col("_hi")))
                  .groupBy(*by)
                  .agg(F.max(F.when(F.col("_r") == F.col("_lo"), F.col("_v"))).alias("_a"),
                       F.max(F.when(F.col("_r") == F.col("_hi"), F.col("_v"))).alias("_b"),
                       F.max("_frac").alias("_f"))
                  .select(*by, (F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_f"))
                          .alias(label)))
        out = picked if out is None else out.join(picked, list(by), "full")
    return out
