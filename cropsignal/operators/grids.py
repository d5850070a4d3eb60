"""The two monthly grids of one chosen scope, ready for display."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropsignal.operators import monthly
from cropsignal.operators.scopes import ALL


def rainfall_scope(scope: str, geo_regions: DataFrame) -> str:
    """The rainfall grid that shows a scope: a region is shown among its country's regions."""
    region = geo_regions.where(F.col("geo") == scope).select("country_code").first()
    return region["country_code"] if region else scope


def anomaly_grid(series: DataFrame, as_of: dt.date, dictionary: DataFrame, scope: str) -> DataFrame:
    """Monthly anomalies of the scope's metrics, one grid row for each metric by label."""
    labels = dictionary.select(F.col("raw_param").alias("param"), F.col("short_label").alias("row_label"))
    grid = monthly.monthly_issue_matrix(series.where(F.col("scope") == scope), as_of).join(labels, "param")
    place = F.dense_rank().over(Window.partitionBy("scope").orderBy("row_label", "param"))
    return grid.select(F.lit("monthly").alias("grid"), F.col("param").alias("row_key"), "month_start",
                       place.alias("row_position"), "row_label", F.col("zscore").alias("value"),
                       F.col("display_value").alias("cell_text"), F.lit(False).alias("highlighted"))


def rainfall_grid(rows: DataFrame, geo_regions: DataFrame, producer_countries: DataFrame, scope: str) -> DataFrame:
    """Complete-month rainfall of the geographies shown with the scope; a chosen region is marked.

    ``rows`` are daily rainfall rows (see :func:`cropsignal.operators.monthly.rainfall_rows`).
    """
    shown = rainfall_scope(scope, geo_regions)
    geos = monthly.rainfall_scope_geos(geo_regions, producer_countries).where(F.col("scope") == shown)
    if shown == ALL:
        labels = producer_countries.select(F.col("country_code").alias("geo"), F.col("country_label").alias("label"))
    else:
        labels = geo_regions.select("geo", F.col("geo_label").alias("label"))
    totals = monthly.complete_month_totals(rows.join(geos.select("geo"), "geo", "left_semi"))
    grid = monthly.rainfall_threshold_matrix(totals, geos, monthly.latest_complete_months(totals, geos))
    # One row for each geography of the grid.
    places = geos.join(labels, "geo").select(
        "geo", "label", F.row_number().over(Window.partitionBy("scope").orderBy("position", "geo")).alias("place"))
    chosen = F.col("geo") == scope
    marked = chosen & (F.lit(shown) != scope)
    return grid.join(places, "geo").select(
        F.lit("rainfall").alias("grid"), F.col("geo").alias("row_key"), "month_start",
        F.col("place").alias("row_position"),
        F.when(marked, F.concat("label", F.lit(" *"))).otherwise(F.col("label")).alias("row_label"),
        F.col("bucket").cast("double").alias("value"), F.col("hover_value").alias("cell_text"),
        marked.alias("highlighted"))
