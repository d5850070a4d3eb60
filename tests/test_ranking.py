"""Distributed ranking and percentiles equal their single-partition forms."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import same_rows
from cropsignal.operators.ranking import distributed_row_number, exact_percentiles


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up values: one hot group holding most rows, small groups, ties and nulls.
    rows = [("hot", f"g{i:05d}", float((i * 37) % 101) if i % 17 else None)
            for i in range(3000)]
    rows += [(f"s{k}", f"g{i:05d}", float(i % 3)) for k in range(5) for i in range(k + 1)]
    return spark.createDataFrame(rows, "grp string, geo string, v double")


def test_row_number_matches_window(spark, skewed):
    order = [F.desc_nulls_last("v"), F.asc("geo")]
    expected = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    got = distributed_row_number(skewed, ["grp"], order, partitions=7)
    cols = ["grp", "geo", "v", "rank"]
    ok, msg = same_rows([tuple(r[c] for c in cols) for r in expected.collect()],
                        [tuple(r[c] for c in cols) for r in got.collect()])
    assert ok, msg


def test_percentiles_match_exact_percentile(spark, skewed):
    qs = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    expected = skewed.groupBy("grp").agg(
        *[F.percentile("v", F.lit(q)).alias(k) for k, q in qs.items()])
    got = exact_percentiles(skewed, ["grp"], "v", qs)
    cols = ["grp", *qs]
    ok, msg = same_rows([tuple(r[c] for c in cols) for r in expected.collect()],
                        [tuple(r[c] for c in cols) for r in got.collect()])
    assert ok, msg


def test_ranks_have_no_gaps_with_more_columns_and_files(spark, tmp_path):
    # Made-up values over several files, with columns that the order does not use.
    rows = spark.range(100_000).select(
        (F.col("id") % 3).cast("string").alias("scope"), F.concat(F.lit("g"), "id").alias("geo"),
        F.round(F.rand(3), 3).alias("v"), F.sha1(F.col("id").cast("string")).alias("label"))
    rows.repartition(7).write.parquet(str(tmp_path / "rows"))
    ranked = distributed_row_number(spark.read.parquet(str(tmp_path / "rows")), ["scope"],
                                    [F.asc("v"), F.asc("geo")], partitions=8)
    got = ranked.groupBy("scope").agg(F.count("*").alias("n"), F.count_distinct("rank").alias("ranks"),
                                      F.min("rank").alias("low"), F.max("rank").alias("high")).collect()
    assert len(got) == 3 and all(r.n == r.ranks == r.high and r.low == 1 for r in got)
