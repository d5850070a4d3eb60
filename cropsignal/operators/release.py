"""Newest release per (date, geo, param): the prepared table.

The winner of a key is the row with the latest ``date_release``, then the
greatest value, then the greatest market year (null lowest). It is computed
as a grouped ``max`` over a struct ordered that way rather than a ranking
window: the aggregate combines map-side, so the many identical re-sends of a
hot series collapse before the shuffle instead of all travelling to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("date", "geo", "param")
PREPARED_COLUMNS = ("date", "date_release", "year_market", "param", "geo", "value",
                    "country_code")


def winner_struct():
    """Struct whose ordering is the release order (nulls sort lowest)."""
    return F.struct(F.col("date_release"), F.col("value"), F.col("year_market"))


def latest_release(normalized: DataFrame) -> DataFrame:
    """One row per (date, geo, param): the winning release."""
    # In the order in which the table is stored, so that it need not be sorted again.
    best = (normalized.groupBy("param", "geo", "date")
            .agg(F.max(winner_struct()).alias("w")))
    return best.select(
        "date", F.col("w.date_release").alias("date_release"),
        F.col("w.year_market").alias("year_market"), "param", "geo",
        F.col("w.value").alias("value"),
        F.substring("geo", 1, 3).alias("country_code"))


def release_history(normalized: DataFrame) -> DataFrame:
    """Every figure's revisions as periods in which its value was the one in force.

    Of several values in one release the greatest counts. A release that repeats
    the value before it prolongs that period; ``valid_to`` is null for the last.
    The periods that contain a day give the newest release as known on that day.
    """
    figure = ["date", "geo", "param"]
    # Re-sent rows collapse before the shuffle; what is left of a figure is one row per release.
    releases = normalized.groupBy(*figure, "date_release").agg(F.max("value").alias("value"))
    in_order = Window.partitionBy(*figure).orderBy("date_release")
    changed = F.coalesce((F.col("value") != F.lag("value").over(in_order)).cast("int"), F.lit(0))
    periods = (releases.withColumn("changed", changed)
               .withColumn("revision", F.sum("changed").over(in_order).cast("int"))
               .groupBy(*figure, "revision").agg(F.first("value").alias("value"), F.min("date_release").alias("valid_from"),
                                                 F.count("*").alias("release_count")))
    after = F.lead("valid_from").over(Window.partitionBy(*figure).orderBy("revision"))
    return periods.select(*figure, "revision", "value", "valid_from", F.date_sub(after, 1).alias("valid_to"), "release_count")
