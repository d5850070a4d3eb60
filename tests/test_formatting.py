"""Printed numbers follow the exact binary value, ties to even."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cropsignal.functions.text import fixed, format_percent, format_value


def test_fixed_matches_exact_printf(spark):
    rng = random.Random(7)
    values = [2.675, -2.675, 0.125, 0.375, -0.125, 1.005, 26.535, 0.005, -0.005, 2.5, 3.5,
              0.0, 1e-12, -1e-12, 123456.785, 99.995]
    values += [round(rng.uniform(-500, 500), rng.choice([1, 2, 3, 4])) for _ in range(400)]
    values += [rng.randint(-4000, 4000) / 8 for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select("v", fixed(F.col("v"), 2, signed=True).alias("s"),
                    fixed(F.col("v"), 0).alias("z")).collect()
    for row in got:
        assert row.s == "%+.2f" % row.v, row.v
        assert row.z == "%.0f" % row.v, row.v


def test_missing_numbers_print_dashes(spark):
    df = spark.createDataFrame([(None, "mm"), (12.345, "mm")], "v double, u string")
    rows = df.select(format_value(F.col("v"), F.col("u"), signed=True).alias("a"),
                     format_percent(F.col("v")).alias("p")).collect()
    assert [(r.a, r.p) for r in rows] == [("--", "--"), ("+12.35 mm", "12.35%")]
