"""The raw weather feed: scan by column name, clean, quarantine, as-of date.

The feed is long-format: one row per delivered figure with the day it
describes (``date``), the day it was published (``date_release``), a market
year, a metric label (``param``), a geography code (``geo``) and ``value``.
It arrives dirty: mixed date formats, mixed-case codes, nulls and NaNs,
re-sends and revisions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("date", "date_release", "year_market", "param", "geo", "value")
TEXT_COLUMNS = ("date", "date_release", "year_market", "param", "geo")
# A market year is kept only when it is a plain decimal number ('2026', '2026.0').
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?$"


class MissingColumnsError(ValueError):
    """The feed lacks one of the required columns."""


def check_required(df: DataFrame) -> None:
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"feed is missing required columns: {missing}")


def feed_scan(raw: DataFrame) -> DataFrame:
    """Select the six required columns by name; other columns are ignored.

    ``value`` becomes a double (text that is no number becomes null);
    everything else stays text. Fails when a required column is missing.
    """
    check_required(raw)
    text = [F.col(c).cast("string").alias(c) for c in TEXT_COLUMNS]
    value = F.col("value")
    if dict(raw.dtypes)["value"] == "string":
        value = F.expr("try_cast(value AS DOUBLE)")
    return raw.select(*text, value.cast("double").alias("value"))


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV feed by header, every column as text, then scan it by name.

    Quotes are doubled within quoted fields, which may hold line breaks. Texts are
    taken verbatim, and an empty field is null. Files with another header than the
    first one fail the job rather than mix up their columns.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, quote='"', escape='"',
                         enforceSchema=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return feed_scan(raw)


def parse_day(text: Column, name: str) -> Column:
    """The calendar day (``YYYY-MM-DD``) in the first ten characters; other text fails the job."""
    day = F.substring(text, 1, 10)
    parsed = F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), day.try_cast("date"))
    bad = F.raise_error(F.concat(F.lit(f"invalid {name}: '"), text, F.lit("'")))
    return F.when(text.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, bad.cast("date")))


def market_year(text: Column) -> Column:
    return F.when(F.trim(text).rlike(PLAIN_NUMBER), F.trim(text).cast("double"))


def has_required_fields() -> Column:
    return (F.col("date").isNotNull() & F.col("date_release").isNotNull()
            & F.col("param").isNotNull() & F.col("geo").isNotNull()
            & F.col("value").isNotNull() & ~F.isnan(F.col("value")))


def feed_normalize(scanned: DataFrame) -> DataFrame:
    """Clean feed rows.

    Keeps rows with a date, release, metric, geography and a non-NaN value;
    dates are cut to days, market years coerced, ``geo`` lower-cased (not
    trimmed) and ``country_code`` taken as its first three characters.
    Repeated rows stay repeated.
    """
    geo = F.lower(F.col("geo"))
    return (scanned.where(has_required_fields())
            .select(parse_day(F.col("date"), "date").alias("date"),
                    parse_day(F.col("date_release"), "date_release").alias("date_release"),
                    market_year(F.col("year_market")).alias("year_market"),
                    F.col("param"),
                    geo.alias("geo"),
                    F.col("value"),
                    F.substring(geo, 1, 3).alias("country_code")))


def as_of_frame(normalized: DataFrame) -> DataFrame:
    """One row: the newest release date of any cleaned row, known geo or not."""
    return normalized.agg(F.max("date_release").alias("as_of"))


def as_of_date(normalized: DataFrame) -> dt.date | None:
    """The as-of date as a scalar (a single aggregate; only one value returns)."""
    return as_of_frame(normalized).first()["as_of"]


def known_geo_codes(geo_regions: DataFrame, producer_countries: DataFrame) -> DataFrame:
    """Every configured code: region codes and country codes."""
    return (geo_regions.select("geo")
            .unionByName(producer_countries.select(F.col("country_code").alias("geo")))
            .distinct())


def feed_rejects(raw: DataFrame, geo_regions: DataFrame,
                 producer_countries: DataFrame) -> DataFrame:
    """Feed rows that cleaning or the geography filter drops, with a reason.

    The reason is the first that applies: missing date, release, metric,
    geography or value, else an unknown geography. Rows losing to a newer
    release are not rejects.
    """
    check_required(raw)
    cols = list(REQUIRED_COLUMNS) + (["ingested_at"] if "ingested_at" in raw.columns else [])
    known = known_geo_codes(geo_regions, producer_countries).withColumn("known", F.lit(True))
    tagged = (raw.select(*cols)
              .withColumn("_geo_key", F.lower(F.col("geo")))
              .join(known.withColumnRenamed("geo", "_geo_key"), "_geo_key", "left"))
    v = F.col("value")
    reason = (F.when(F.col("date").isNull(), "missing_date")
              .when(F.col("date_release").isNull(), "missing_release")
              .when(F.col("param").isNull(), "missing_param")
              .when(F.col("geo").isNull(), "missing_geo")
              .when(v.isNull() | F.isnan(v), "missing_value")
              .when(F.col("known").isNull(), "unknown_geo"))
    return (tagged.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*cols, "reason"))
