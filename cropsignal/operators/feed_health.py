"""How far the feed can be trusted: forecast skill, and rejected, revised, re-sent and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropsignal.operators.release import KEY, latest_release
from cropsignal.session import spread
from cropsignal.sources.feed import has_required_fields, parse_day


def forecast_skill(normalized: DataFrame, known_geos: DataFrame) -> DataFrame:
    """Past forecasts against the figures later observed, per series and lead time.

    A forecast was released before the day it describes. The observed figure is
    the newest release, if it came on that day or later; other forecasts are
    not scored. Of equal forecasts sent repeatedly one counts, with the greatest value.
    """
    rows = normalized.join(known_geos, "geo", "left_semi")
    observed = (latest_release(rows).where("date_release >= date")
                .select(*KEY, F.col("value").alias("_observed")))
    forecasts = (rows.where("date > date_release").groupBy(*KEY, "date_release")
                 .agg(F.max("value").alias("value")))
    error = F.col("value") - F.col("_observed")
    return (forecasts.join(observed, list(KEY))
            .groupBy("geo", "param", F.datediff("date", "date_release").alias("lead_days"))
            .agg(F.count("*").alias("forecast_count"), F.avg(error).alias("bias"),
                 F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")))


def feed_quality_summary(raw: DataFrame, known_geos: DataFrame, late_days: int = 7) -> DataFrame:
    """Rejected, revised, re-sent and late rows per geography, metric and release week.

    A row is re-sent if an earlier release, or the same one, already held its
    figure; it is revised if earlier releases held only other figures for its day. Nulls form
    groups of their own. Equal rows are counted together before anything is
    compared, so heavily re-sent series stay small.
    """
    known = known_geos.select(F.col("geo").alias("_geo"), F.lit(True).alias("_known"))
    day = lambda name: F.when(F.col("rejected"), F.substring(name, 1, 10).try_cast("date")).otherwise(
        parse_day(F.col(name), name))
    landed = F.expr("date_from_unix_date(cast(floor(unix_micros(ingested_at) / 86400000000) as int))")
    # Rejected rows are compared with nothing; their release keeps those without a key apart.
    key = ["geo", "param", "date", "rejected", "_apart"]
    rows = (raw.withColumn("_geo", F.lower("geo")).join(F.broadcast(known), "_geo", "left")
            .withColumn("rejected", ~has_required_fields() | F.col("_known").isNull())
            .select(F.col("_geo").alias("geo"), "param", "rejected", day("date").alias("date"),
                    day("date_release").alias("release"), landed.alias("landed"),
                    F.when(~F.col("rejected"), F.col("value")).alias("value"))
            .select("geo", "param", "rejected", "date", "release", "value",
                    F.when(F.col("rejected"), F.col("release")).alias("_apart"),
                    (F.datediff("landed", "release") > late_days).alias("_late")))
    # All rows of a day's figure meet in one task, so counting and both comparisons send them around once.
    counted = (spread(rows, *key).groupBy(*key, "release", "value")
               .agg(F.count("*").alias("n"), F.count_if("_late").alias("late")))
    compared = (counted.withColumn("_first", F.min("release").over(Window.partitionBy(*key)))
                .withColumn("_first_equal", F.min("release").over(Window.partitionBy(*key, "value"))))
    fresh = ~F.col("rejected") & (F.col("release") == F.col("_first_equal"))
    revised = F.when(fresh & (F.col("_first") < F.col("release")), 1).otherwise(0)
    resent = F.when(F.col("rejected"), 0).when(fresh, F.col("n") - 1).otherwise(F.col("n"))
    return (compared.groupBy("geo", "param", F.trunc("release", "week").alias("release_week"))
            .agg(F.sum("n").alias("row_count"),
                 F.sum(F.when(F.col("rejected"), F.col("n")).otherwise(0)).alias("rejected_count"),
                 F.sum(revised).alias("revised_count"), F.sum(resent).alias("resent_count"),
                 F.sum("late").alias("late_count")))
