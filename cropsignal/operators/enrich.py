"""Attach geography to prepared rows: the geo_daily table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAILY_COLUMNS = ("date", "date_release", "year_market", "country_code", "country_label",
                 "iso_alpha3", "geo", "geo_label", "geo_level", "geo_weight", "param",
                 "value", "period")


def period(date: Column, as_of: dt.date) -> Column:
    """'forecast' for days after the as-of date, else 'actual'."""
    return F.when(date > F.lit(as_of), F.lit("forecast")).otherwise(F.lit("actual"))


def geo_enrich(prepared: DataFrame, lookup: DataFrame, as_of: dt.date) -> DataFrame:
    """Keep rows of configured geographies and add labels, level, weight, period.

    ``lookup`` is :func:`cropsignal.sources.geography.geo_lookup`. The inner
    join drops unknown codes; an empty result keeps every column. The lookup has
    one row per geography and goes to every task, so the daily rows stay where they are.
    """
    return (prepared.join(F.broadcast(lookup), "geo", "inner")
            .select("date", "date_release", "year_market", "country_code",
                    "country_label", "iso_alpha3", "geo", "geo_label", "geo_level",
                    "geo_weight", "param", "value",
                    period(F.col("date"), as_of).alias("period")))
