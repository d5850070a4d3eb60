"""Small hand-built inputs for unit tests (made-up figures, not real weather)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TMEAN = "palmoil-t2m_mean-degree_c"
TMIN = "palmoil-t2m_min-degree_c"
RAIN = "palmoil-tp_sum-mm"

FEED_SCHEMA = ("date string, date_release string, year_market string, param string, "
               "geo string, value double, ingested_at timestamp")


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def countries(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("idn", "palmoil", "Indonesia", "IDN", 0.62, 0),
         ("mys", "palmoil", "Malaysia", "MYS", 0.38, 1)],
        "country_code string, crop_id string, country_label string, iso_alpha3 string, "
        "country_weight double, position int")


def regions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("idn-riau", "Riau", "idn", 22.10, 0, "Riau"),
         ("mys-sabah", "Sabah", "mys", 25.25, 1, "Sabah"),
         ("mys-sarawak", "Sarawak", "mys", 22.72, 2, None)],
        "geo string, geo_label string, country_code string, region_weight double, "
        "position bigint, boundary_name string")


def metrics(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(TMEAN, "palmoil", "Palm Oil", 0, True), (RAIN, "palmoil", "Palm Oil", 1, False)],
        "param string, crop_id string, crop_label string, position int, default_map boolean")


def feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Feed rows (date, release, param, geo, value[, year_market, ingested_at])."""
    full = []
    for i, r in enumerate(rows):
        date, release, param, geo, value = r[:5]
        year = r[5] if len(r) > 5 else "2026"
        ingested = r[6] if len(r) > 6 else dt.datetime(2020, 1, 1) + dt.timedelta(hours=i)
        full.append((date, release, year, param, geo, value, ingested))
    return spark.createDataFrame(full, FEED_SCHEMA)


def daily(spark: SparkSession, rows: list[tuple], as_of: dt.date,
          geo_level: str = "region", geo_weight: float = 22.10) -> DataFrame:
    """geo_daily-shaped rows from (date, geo, param, value)."""
    df = spark.createDataFrame(
        [(d(x) if isinstance(x, str) else x, g, p, float(v)) for x, g, p, v in rows],
        "date date, geo string, param string, value double")
    return df.select(
        "date", F.col("date").alias("date_release"), F.lit(None).cast("double").alias(
            "year_market"),
        F.substring("geo", 1, 3).alias("country_code"), F.lit("Label").alias("country_label"),
        F.lit("LBL").alias("iso_alpha3"), "geo", F.col("geo").alias("geo_label"),
        F.lit(geo_level).alias("geo_level"), F.lit(geo_weight).alias("geo_weight"),
        "param", "value",
        F.when(F.col("date") > F.lit(as_of), "forecast").otherwise("actual").alias("period"))


def series(spark: SparkSession, rows: list[tuple], as_of: dt.date, scope: str = "idn"):
    """scope_series-shaped rows from (date, param, value)."""
    df = spark.createDataFrame([(d(x), p, float(v)) for x, p, v in rows],
                               "date date, param string, value double")
    return df.select(F.lit(scope).alias("scope"), "date", "param", "value",
                     F.when(F.col("date") > F.lit(as_of), "forecast")
                     .otherwise("actual").alias("period"))


def days(start: str, end: str) -> list[dt.date]:
    a, b = d(start), d(end)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
