"""Signal classification and derived measures as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# z-score thresholds of the issue flag: watch at 1.0, stress at 1.8 (inclusive).
WATCH_Z = 1.0
STRESS_Z = 1.8
# Smallest reference spread used as a z-score denominator (ignores units).
SPREAD_FLOOR = 0.18
# Monthly rainfall buckets: below 100 mm is dry, above 400 mm is wet.
DRY_MM = 100.0
WET_MM = 400.0
# Baselines closer to zero than this give no percent of normal.
NEAR_ZERO = 1e-9


def issue_flag(zscore: Column, family: Column,
               watch: float = WATCH_Z, stress: float = STRESS_Z) -> Column:
    """Five-band flag worded by signal family; null z-score is 'No signal'."""
    wet = family == F.lit("precipitation")

    def word(precip: str, other: str) -> Column:
        return F.when(wet, F.lit(precip)).otherwise(F.lit(other))

    return (F.when(zscore.isNull() | F.isnan(zscore), F.lit("No signal"))
            .when(zscore >= stress, word("Wet stress", "Heat stress"))
            .when(zscore >= watch, word("Wet watch", "Warm watch"))
            .when(zscore <= -stress, word("Dry stress", "Cool stress"))
            .when(zscore <= -watch, word("Dry watch", "Cool watch"))
            .otherwise(F.lit("Normal")))


def floored_spread(std: Column, n: Column, floor: float = SPREAD_FLOOR) -> Column:
    """Population deviation raised to ``floor``; ``floor`` with under two samples."""
    return F.when(n > 1, F.greatest(std, F.lit(floor))).otherwise(F.lit(floor))


def percent_of_normal(value: Column, reference: Column, eps: float = NEAR_ZERO) -> Column:
    return F.when(F.abs(reference) > eps, value / reference * 100.0)


def rainfall_bucket(total: Column, dry: float = DRY_MM, wet: float = WET_MM) -> Column:
    return (F.when(total.isNull(), F.lit(None).cast("int"))
            .when(total < dry, F.lit(-1))
            .when(total > wet, F.lit(1))
            .otherwise(F.lit(0)))


def window_agg_value(total: Column, count: Column, stat_code: Column) -> Column:
    """A window's value: its total for 'sum' metrics, else its mean."""
    return (F.when(count > 0, F.when(stat_code == "sum", total).otherwise(total / count)))
