"""Weighted roll-ups: regions to countries, countries to the producing belt.

Both levels are a weighted mean over the members present that day,
Σ(value·weight)/Σweight, falling back to the plain mean when the weights sum
to zero or less. Rainfall is averaged as well, never summed. The two sums
and the count are ordinary aggregates, so Spark combines them map-side
before the shuffle on (date, [country,] param).

``DataFrame.rollup`` does not fit: each level has its own weights, and
reported national figures override the roll-up in between.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropsignal.operators.enrich import DAILY_COLUMNS, period
from cropsignal.sources.geography import COUNTRY_WEIGHT


def weighted_mean(value: Column, weight: Column) -> dict[str, Column]:
    return {"_swv": F.sum(value * weight), "_sw": F.sum(weight), "_avg": F.avg(value)}


def finish_weighted_mean() -> Column:
    return F.when(F.col("_sw") > 0, F.col("_swv") / F.col("_sw")).otherwise(F.col("_avg"))


def country_rollup(geo_daily: DataFrame) -> DataFrame:
    """Weighted mean of each country's regions per day and metric."""
    regions = geo_daily.where(F.col("geo_level") == "region")
    parts = weighted_mean(F.col("value"), F.col("geo_weight"))
    return (regions.groupBy("date", "country_code", "param")
            .agg(F.max("date_release").alias("date_release"),
                 F.max("year_market").alias("year_market"),
                 *[c.alias(n) for n, c in parts.items()])
            .select("date", "country_code", "param", "date_release", "year_market",
                    finish_weighted_mean().alias("value")))


def country_figures(geo_daily: DataFrame) -> DataFrame:
    """Each country's figures per day and metric: its own where reported, else the roll-up.

    One grouped pass yields both, so the daily rows are read and shuffled once.
    """
    own, region = (F.col("geo_level") == level for level in ("country", "region"))
    parts = weighted_mean(F.when(region, F.col("value")), F.when(region, F.col("geo_weight")))
    pick = lambda column: F.when(F.col("reported"), F.col(f"own_{column}"))
    columns = ("date_release", "year_market", "value")
    return (geo_daily.groupBy("date", "country_code", "param")
            .agg((F.count_if(own) > 0).alias("reported"),
                 *[F.max(F.when(own, F.col(c))).alias(f"own_{c}") for c in columns],
                 *[F.max(F.when(region, F.col(c))).alias(c) for c in columns[:2]],
                 *[c.alias(n) for n, c in parts.items()])
            .select("date", "country_code", "param", "reported",
                    *[pick(c).otherwise(F.col(c)).alias(c) for c in columns[:2]],
                    pick("value").otherwise(finish_weighted_mean()).alias("value")))


def country_gap_fill(geo_daily: DataFrame) -> DataFrame:
    """Roll-ups for days and metrics the country did not report itself."""
    return country_figures(geo_daily).where(~F.col("reported")).select(
        "date", "country_code", "param", "date_release", "year_market", "value")


def country_daily(geo_daily: DataFrame, producer_countries: DataFrame,
                  as_of: dt.date) -> DataFrame:
    """Reported national rows, else the weighted roll-up of the regions."""
    labels = F.broadcast(producer_countries.select("country_code", "country_label",
                                                   "iso_alpha3"))
    return (country_figures(geo_daily).join(labels, "country_code", "left")
            .withColumns({"geo": F.col("country_code"), "geo_label": F.col("country_label"),
                          "geo_level": F.lit("country"), "geo_weight": F.lit(COUNTRY_WEIGHT),
                          "period": period(F.col("date"), as_of)})
            .select(*DAILY_COLUMNS))


def belt_rollup(country_rows: DataFrame, producer_countries: DataFrame,
                as_of: dt.date) -> DataFrame:
    """Weighted mean of the countries present per day and metric."""
    weights = F.broadcast(producer_countries.select("country_code", "country_weight"))
    parts = weighted_mean(F.col("value"), F.col("country_weight"))
    return (country_rows.select("date", "date_release", "param", "country_code", "value")
            .join(weights, "country_code", "inner")
            .groupBy("date", "param")
            .agg(F.max("date_release").alias("date_release"),
                 *[c.alias(n) for n, c in parts.items()])
            .select("date", "date_release", "param",
                    finish_weighted_mean().alias("value"),
                    period(F.col("date"), as_of).alias("period")))
