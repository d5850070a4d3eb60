"""The monitor's view for one selection, assembled as one table.

A selection is a scope (a country or region code, or ``'all'``), a metric,
a window length, a comparison mode and a map display mode. Every view the
monitor draws is computed by the report jobs for that selection and returned
as rows of one DataFrame ``(view, rank, payload)``, where ``payload`` is the
view row as JSON, so a front end can fetch the whole screen in one call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsignal.operators import context, reports, scopes, scoring
from cropsignal.plans.dataset import CropDataset
from cropsignal.sources import boundaries as bnd

# Map display modes and the snapshot column each one shows.
DISPLAY_COLUMNS = {"signal_zscore": "zscore", "anomaly": "anomaly",
                   "pct_normal": "pct_normal", "actual_level": "window_mean"}


def _rows(view: str, df: DataFrame, rank: str | None = None) -> DataFrame:
    """View rows as JSON; ``rank`` is the view's own rank column, if it has one."""
    order = F.col(rank).cast("int") if rank else F.lit(None).cast("int")
    return df.select(F.lit(view).alias("view"), order.alias("rank"),
                     F.to_json(F.struct(*df.columns)).alias("payload"))


def dashboard_view(ds: CropDataset, scope: str, param: str | None = None,
                   window_days: int = 7, comparison_mode: str = scoring.DEFAULT_MODE,
                   display_mode: str = "signal_zscore") -> DataFrame:
    """All views of the selection; the metric, baseline and display mode apply to each that shows them.

    The ranking of a region's country marks that region as ``chosen``.
    """
    if display_mode not in DISPLAY_COLUMNS:
        raise ValueError(f"unknown display mode: {display_mode}")
    scoring.check_modes([comparison_mode])
    t = ds.tables
    param = param or ds.map_param
    snap = ds.snapshot(window_days, comparison_mode)
    scoped = scopes.scope_snapshot(snap, t.geo_regions, t.producer_countries).where(
        (F.col("scope") == scope) & (F.col("param") == param))
    labels = scopes.report_labels(t.geo_regions, t.producer_countries, ds.country_daily,
                                  ds.geo_daily, ds.crop_label)
    kpi = reports.kpi_summary(reports.signal_balance(scoped), reports.top_signal(scoped),
                              labels, ds.as_of, window_days,
                              scoring.baseline_label(comparison_mode, window_days))
    issues = reports.issue_table(scoped)
    wording = reports.measure_labels(ds.param_dictionary, window_days).where(
        F.col("comparison_mode") == comparison_mode)
    details = reports.metric_issue_details(scoped, wording)
    series = scopes.scope_series(ds.core_belt_daily, ds.country_daily, ds.geo_daily).where(
        (F.col("scope") == scope) & (F.col("param") == param))
    recent = context.recent_context(series, ds.as_of, comparison_mode,
                                    window_days=window_days)
    # The map of a region scope is its country's map.
    target = (t.geo_regions.where(F.col("geo") == scope)
              .select(F.col("country_code").alias("scope"))
              .unionByName(ds.spark.createDataFrame([(scope,)], "scope string"))
              .join(t.producer_countries.select(F.col("country_code").alias("scope"))
                    .unionByName(ds.spark.createDataFrame([(scopes.ALL,)], "scope string")),
                    "scope", "left_semi"))
    regions = (scopes.map_regions(snap, t.producer_countries)
               .join(target, "scope", "left_semi"))
    scanned = bnd.boundary_scan(t.region_boundaries, t.geo_regions)
    region_map = reports.region_map_table(regions, snap, bnd.mappable_regions(scanned), param)
    shown = F.col(DISPLAY_COLUMNS[display_mode])
    region_map = region_map.withColumn("display_value", shown)
    ranking = (reports.region_ranking_views(snap.where(F.col("param") == param), t.producer_countries)
               .where(F.col("display_mode") == display_mode).withColumnRenamed("country_code", "scope")
               .join(t.geo_regions.select("geo", "geo_label"), "geo")
               .withColumn("chosen", F.col("geo") == scope))
    country_map = (reports.country_map_table(snap, param)
                   .withColumn("display_value", shown))
    groups = (country_map.select(F.lit("countries").alias("map_group"), "zscore", "anomaly",
                                 "pct_normal", "window_mean")
              .unionByName(region_map.select(F.col("scope").alias("map_group"), "zscore",
                                             "anomaly", "pct_normal", "window_mean")))
    ranges = reports.display_range(groups).where(F.col("display_mode") == display_mode)
    extent = bnd.boundary_extent(scanned, t.geo_regions, t.producer_countries).join(
        target, "scope", "left_semi")
    ranges = ranges.join(target.withColumnRenamed("scope", "map_group")
                         .unionByName(ds.spark.createDataFrame([("countries",)],
                                                               "map_group string")),
                         "map_group", "left_semi")
    ranking = ranking.join(target, "scope", "left_semi")
    return (_rows("kpi", kpi.drop("scope"), "rank")
            .unionByName(_rows("issue_table", issues.drop("scope"), "rank"))
            .unionByName(_rows("issue_details", details.drop("scope"), "rank"))
            .unionByName(_rows("recent_context", recent))
            .unionByName(_rows("region_map", region_map))
            .unionByName(_rows("country_map", country_map))
            .unionByName(_rows("region_ranking", ranking.drop("scope"), "rank"))
            .unionByName(_rows("display_range", ranges))
            .unionByName(_rows("map_extent", extent)))
