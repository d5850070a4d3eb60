"""Expressions over runs of array elements, built from the built-in array functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_runs(df: DataFrame, values: str, length: int, join, out: str) -> DataFrame:
    """``df`` plus ``out``: for each element of ``values``, ``join`` over the ``length`` elements from it on.

    Runs double from step to step, so a run of eight takes three steps; ``join``
    gets two runs and how far apart they begin. Those that pass the end cover
    what there is, with nulls for the rest.
    """
    df, done = df.withColumn(out, F.col(values)), 1
    while done < length:
        step = min(done, length - done)
        later = F.slice(out, step + 1, F.greatest(F.size(out) - step, F.lit(0)))
        df, done = df.withColumn(out, F.zip_with(out, later, lambda x, y: join(x, y, step))), done + step
    return df


def joined_hash(first: Column, later: Column, apart: int) -> Column:
    """The hash of two runs in a row; each element counts with its place."""
    return first.bitwiseXOR(F.shiftleft(later, apart))


def least(first: Column, later: Column, apart: int) -> Column:
    """The lesser of two runs' least elements."""
    return F.least(first, later)


def covered(stretches: str | Column) -> Column:
    """How many places lie in any of the stretches, an array of (at, span) sorted by ``at``."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("bigint").alias("total"))
    return F.aggregate(stretches, start, lambda a, x: F.struct(
        F.greatest(a.upto, x.at + x.span).alias("upto"),
        (a.total + F.greatest(F.lit(0), x.at + x.span - F.greatest(a.upto, x.at))).alias("total")),
        lambda a: a.total)
