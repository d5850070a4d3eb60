"""Jobs: one function per published table, each taking ``(spark, base_dir)``.

``base_dir`` holds the input tables as Parquet (see
:mod:`cropsignal.sources.tables`). Ingest jobs (scan, cleaning, newest
release, geography, roll-ups, dictionary) run from the raw feed. Analytics
jobs read the stored dataset of :mod:`cropsignal.plans.store`, which is built
once per set of input files under the session's checkpoint folder and reused
until an input file changes, the way a monitor refreshes on a new feed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsignal.functions import params as P
from cropsignal.functions.calendar import add_calendar_keys, month_list
from cropsignal.functions.signals import floored_spread
from cropsignal.operators import (context, feed_health, grids, history, long_term, monthly, neighbours, published,
                                  reports, rollups, scopes, scoring)
from cropsignal.operators.enrich import geo_enrich as enrich
from cropsignal.operators.release import latest_release as newest_release
from cropsignal.operators.release import release_history as revision_periods
from cropsignal.plans import dashboard, incremental, store
from cropsignal.plans.dataset import CropDataset, build_dataset
from cropsignal.session import checkpoint_root, qualified_path, scratch_location
from cropsignal.sources import boundaries as bnd
from cropsignal.sources import feed as feed_src
from cropsignal.sources.geography import geo_dimension as flatten_geography
from cropsignal.sources.tables import load_tables

DATASET_INPUTS = ("weather_feed", "geo_regions", "producer_countries", "crop_metrics")


# ---------------------------------------------------------------------------
# dataset plumbing
# ---------------------------------------------------------------------------
def dataset_root(spark: SparkSession, base_dir: str) -> str:
    key = hashlib.sha1(qualified_path(spark, base_dir).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/cropsignal-datasets/{key}"


def _input_paths(base_dir: str) -> list[str]:
    return [f"{base_dir.rstrip('/')}/{t}.parquet" for t in DATASET_INPUTS]


def stored_dataset(spark: SparkSession, base_dir: str) -> CropDataset:
    """The dataset of ``base_dir`` read from its stored build (built if needed)."""
    ds = build_dataset(spark, base_dir)
    root = dataset_root(spark, base_dir)
    build_id, as_of, _ = store.ensure_built(ds, root, _input_paths(base_dir))
    return store.open_build(spark, root, build_id, as_of, ds.tables)


def _scope_series(ds: CropDataset) -> DataFrame:
    return scopes.scope_series(ds.core_belt_daily, ds.country_daily, ds.geo_daily)


def _select(df: DataFrame, cols) -> DataFrame:
    return df.select(*cols)


# ---------------------------------------------------------------------------
# ingest
# ---------------------------------------------------------------------------
def dataset_materialize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build (or reuse) the stored dataset; one row per stored table."""
    ds = build_dataset(spark, base_dir)
    root = dataset_root(spark, base_dir)
    build_id, as_of, counts = store.ensure_built(ds, root, _input_paths(base_dir))
    return store.manifest_frame(spark, build_id, as_of, counts)


def dataset_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Export the six stored tables as CSV files in their published order, below ``path``.

    One row per exported row: its table, its place there, and its key.
    """
    ds = stored_dataset(spark, base_dir)
    path = path or scratch_location(spark, "exports")
    tables = {"prepared": ds.prepared, "geo_daily": ds.geo_daily, "country_daily": ds.country_daily,
              "core_belt_daily": ds.core_belt_daily, "param_dictionary": ds.param_dictionary,
              "snapshot": ds.default_snapshot.select(*scoring.SNAPSHOT_COLUMNS)}
    exported = None
    for name, df in tables.items():
        rows, order = published.published_order(name, df, ds.param_dictionary, ds.tables.producer_countries)
        done = published.export_csv(rows, order, df.columns, f"{path}/{name}")
        key = {"date": "date", "geo": "geo", "param": "raw_param" if name == "param_dictionary" else "param"}
        listed = done.select(F.lit(name).alias("table_name"), "row_number", *[
            (F.col(c) if c in done.columns else F.lit(None).cast("date" if k == "date" else "string")).alias(k)
            for k, c in key.items()])
        exported = listed if exported is None else exported.unionByName(listed)
    return exported


def incremental_feed_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge what landed since the last run into the feed's stored prepared table."""
    table = incremental.prepared_table(spark, f"{dataset_root(spark, base_dir)}/incremental")
    return incremental.incremental_feed_merge(load_tables(spark, base_dir).weather_feed, table)


def feed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_dataset(spark, base_dir).scanned


def feed_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_dataset(spark, base_dir).normalized


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected feed rows with reasons, written to a quarantine table first."""
    t = load_tables(spark, base_dir)
    rejects = feed_src.feed_rejects(t.weather_feed, t.geo_regions, t.producer_countries)
    path = f"{dataset_root(spark, base_dir)}/quarantine"
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def csv_feed_load(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Load CSV feed files into the prepared table at ``table_path``, newest release winning."""
    loaded = newest_release(feed_src.feed_normalize(feed_src.read_feed_csv(spark, csv_path)))
    loaded.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def _known_geos(ds: CropDataset) -> DataFrame:
    return feed_src.known_geo_codes(ds.tables.geo_regions, ds.tables.producer_countries)


def feed_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected, revised, re-sent and late feed rows per geography, metric and release week."""
    ds = build_dataset(spark, base_dir)
    return feed_health.feed_quality_summary(ds.tables.weather_feed, _known_geos(ds))


def forecast_skill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Past forecasts against the figures later observed."""
    ds = build_dataset(spark, base_dir)
    return feed_health.forecast_skill(ds.normalized, _known_geos(ds))


def latest_release(spark: SparkSession, base_dir: str) -> DataFrame:
    return newest_release(build_dataset(spark, base_dir).normalized)


def release_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every figure's revisions as validity periods to a table, and read it."""
    path = scratch_location(spark, "release-history")
    revision_periods(build_dataset(spark, base_dir).normalized).write.parquet(path)
    return spark.read.parquet(path)


def as_of_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_src.as_of_frame(build_dataset(spark, base_dir).normalized)


def geo_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return flatten_geography(t.geo_regions, t.producer_countries)


def geo_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = build_dataset(spark, base_dir)
    return enrich(ds.prepared, ds.lookup, ds.as_of)


def country_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.country_rollup(build_dataset(spark, base_dir).geo_daily)


def country_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.country_gap_fill(build_dataset(spark, base_dir).geo_daily)


def country_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_dataset(spark, base_dir).country_daily


def belt_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_dataset(spark, base_dir).core_belt_daily


def param_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_dataset(spark, base_dir).param_dictionary


def param_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.param_decode(load_tables(spark, base_dir).weather_feed.select("param"))


# ---------------------------------------------------------------------------
# boundaries
# ---------------------------------------------------------------------------
def boundary_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return bnd.boundary_scan(t.region_boundaries, t.geo_regions)


def geojson_boundary_load(spark: SparkSession, geojson_path: str, geo_regions: DataFrame) -> DataFrame:
    """Read boundary files as published and measure each configured region's features."""
    return bnd.boundary_measures(bnd.boundary_scan(bnd.read_geojson(spark, geojson_path), geo_regions))


def mappable_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return bnd.mappable_regions(boundary_scan(spark, base_dir))


def boundary_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return bnd.boundary_extent(bnd.boundary_scan(t.region_boundaries, t.geo_regions),
                               t.geo_regions, t.producer_countries)


def region_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of regions whose boundaries touch, overlap or nearly meet, across countries too."""
    return neighbours.region_neighbours(boundary_scan(spark, base_dir), load_tables(spark, base_dir).geo_regions)


# ---------------------------------------------------------------------------
# daily tables and scopes
# ---------------------------------------------------------------------------
def calendar_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    return add_calendar_keys(ds.geo_daily.select("geo", "param", "date"))


def scope_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scope_series(stored_dataset(spark, base_dir))


def _scoped_snapshot(ds: CropDataset) -> DataFrame:
    return scopes.scope_snapshot(ds.default_snapshot, ds.tables.geo_regions,
                                 ds.tables.producer_countries)


def scope_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    return _select(_scoped_snapshot(ds),
                   ["scope", "geo", "param", "geo_level", "zscore", "issue_flag"])


def _scoped_regions(ds: CropDataset) -> DataFrame:
    return scopes.map_regions(ds.default_snapshot, ds.tables.producer_countries)


def region_map_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """The regional map that shows each region."""
    t = load_tables(spark, base_dir)
    return scopes.region_map_scope(t.geo_regions, t.producer_countries,
                                   region_map_table(spark, base_dir))


def metric_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures for each metric and scope."""
    return reports.metric_kpis(_scoped_snapshot(stored_dataset(spark, base_dir)))


def stress_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of production under each weather signal, per country and for the belt."""
    ds = stored_dataset(spark, base_dir)
    return reports.stress_exposure(ds.default_snapshot, ds.tables.producer_countries)


def report_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    return scopes.report_labels(ds.tables.geo_regions, ds.tables.producer_countries,
                                ds.country_daily, ds.geo_daily, ds.crop_label)


# ---------------------------------------------------------------------------
# signals
# ---------------------------------------------------------------------------
def snapshot_same_period_last_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return _select(stored_dataset(spark, base_dir).default_snapshot, scoring.SNAPSHOT_COLUMNS)


def snapshot_previous_window(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    return _select(scoring.snapshot(ds.geo_daily, 7, "previous_window"),
                   scoring.SNAPSHOT_COLUMNS)


def snapshot_seasonal_normal(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    return _select(scoring.snapshot(ds.geo_daily, 7, "seasonal_normal"),
                   scoring.SNAPSHOT_COLUMNS)


def snapshot_all_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    scored = scoring.score(ds.geo_daily, scoring.OFFERED_WINDOWS, scoring.MODES)
    return _select(scored, ["window_days", "comparison_mode", "geo", "param", "window_mean",
                            "reference_mean", "anomaly", "zscore", "percentile",
                            "history_years", "issue_flag"])


def country_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    return _select(scoring.snapshot(ds.country_daily), scoring.SNAPSHOT_COLUMNS)


def region_snapshot_all_scopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One snapshot of the belt, every country and every region, each scored on its own series."""
    series = _scope_series(stored_dataset(spark, base_dir))
    scored = scoring.snapshot(series.withColumnsRenamed({"scope": "geo", "scope_level": "geo_level"}))
    dropped = ("country_code", "geo_weight")
    return (_select(scored, [c for c in scoring.SNAPSHOT_COLUMNS if c not in dropped])
            .withColumnsRenamed({"geo": "scope", "geo_level": "scope_level"}))


def signal_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default snapshot at every past month end, from the figures released by then."""
    ds = build_dataset(spark, base_dir)
    return history.signal_backtest(ds.normalized, _known_geos(ds))


def stress_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every past spell of weather stress."""
    return history.stress_episodes(scoring.actual_rows(stored_dataset(spark, base_dir).geo_daily))


def signal_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which series are heading into weather stress, and when, if the forecasts come true."""
    ds = stored_dataset(spark, base_dir)
    return history.signal_outlook(ds.geo_daily, ds.default_snapshot, ds.as_of)


def analog_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earlier years ranked by how closely their weather matched the last 90 days."""
    return history.analog_years(_scope_series(stored_dataset(spark, base_dir)))


def stress_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbouring regions under the same weather stress, grouped into zones across borders."""
    return neighbours.stress_zones(stored_dataset(spark, base_dir).default_snapshot, region_neighbours(spark, base_dir))


def issue_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    snap = stored_dataset(spark, base_dir).default_snapshot
    return _select(snap, ["geo", "param", "zscore", "signal_family", "issue_flag"])


def _rows(ds: CropDataset):
    actual = scoring.actual_rows(ds.geo_daily)
    anchor = scoring.series_anchor(actual)
    return anchor, scoring.anchored(actual, anchor)


def series_anchor(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    return scoring.series_anchor(scoring.actual_rows(ds.geo_daily))


def trailing_window(spark: SparkSession, base_dir: str) -> DataFrame:
    _, rows = _rows(stored_dataset(spark, base_dir))
    return _select(scoring.window_stats(rows, [7]),
                   ["geo", "param", "window_start", "window_rows", "window_value"])


def baseline_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    _, rows = _rows(stored_dataset(spark, base_dir))
    return _select(scoring.window_stats(rows, [7]),
                   ["geo", "param", "prev_rows",
                    F.col("prev_reference").alias("reference_mean")]).withColumnRenamed(
        "prev_rows", "prior_rows")


def baseline_last_year(spark: SparkSession, base_dir: str) -> DataFrame:
    _, rows = _rows(stored_dataset(spark, base_dir))
    return _select(scoring.window_stats(rows, [7]),
                   ["geo", "param", "prior_start", "prior_end", "prior_rows",
                    F.col("ly_reference").alias("reference_mean")])


def seasonal_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    _, rows = _rows(stored_dataset(spark, base_dir))
    return scoring.seasonal_samples(rows, [7]).drop("window_days")


def _sample_summary(ds: CropDataset) -> DataFrame:
    anchor, rows = _rows(ds)
    stats = scoring.window_stats(rows, [7])
    summary = scoring.sample_summary(scoring.seasonal_samples(rows, [7]), stats, "seas")
    return (stats.join(summary, ["geo", "param", "window_days"], "left")
            .withColumn("sample_count", F.coalesce(F.col("seas_n"), F.lit(0))))


def baseline_seasonal(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _sample_summary(stored_dataset(spark, base_dir))
    return s.select("geo", "param", "sample_count",
                    F.when(F.col("sample_count") > 0, F.col("seas_mean")).alias("reference_mean"))


def reference_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _sample_summary(stored_dataset(spark, base_dir))
    return s.select("geo", "param", "sample_count",
                    floored_spread(F.col("seas_std"), F.col("sample_count")).alias("spread"))


def window_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _sample_summary(stored_dataset(spark, base_dir))
    return s.select("geo", "param",
                    F.when((F.col("sample_count") > 0) & F.col("window_value").isNotNull(),
                           F.col("seas_below") * 100.0).alias("percentile"))


def rolling_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    _, rows = _rows(stored_dataset(spark, base_dir))
    return scoring.rolling_samples(rows, [7]).drop("window_days")


# ---------------------------------------------------------------------------
# daily context
# ---------------------------------------------------------------------------
def daily_climatology(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    return context.daily_climatology(_scope_series(ds), ds.as_of)


def _recent(spark: SparkSession, base_dir: str, mode: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    return context.recent_context(_scope_series(ds), ds.as_of, mode)


def recent_context_same_period_last_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recent(spark, base_dir, "same_period_last_year")


def recent_context_previous_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recent(spark, base_dir, "previous_window")


def recent_context_seasonal_normal(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recent(spark, base_dir, "seasonal_normal")


def last_year_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    return context.last_year_daily(_scope_series(ds), ds.as_of)


def lagged_rolling_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    series = _scope_series(ds).select("scope", "param", "date", "value")
    return _select(context.lagged_rolling_mean(series, 7),
                   ["scope", "param", "date", "lagged_mean"])


# ---------------------------------------------------------------------------
# monthly grids
# ---------------------------------------------------------------------------
def monthly_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly.monthly_mean(_scope_series(stored_dataset(spark, base_dir)))


def monthly_climatology(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    return monthly.monthly_climatology(monthly.monthly_mean(_scope_series(ds)))


def monthly_issue_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    return monthly.monthly_issue_matrix(_scope_series(ds), ds.as_of)


def matrix_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    grid = monthly.monthly_issue_matrix(_scope_series(ds), ds.as_of)
    months = month_list(ds.as_of.replace(day=1), monthly.ISSUE_MONTHS)
    return monthly.matrix_pivot(grid, "zscore", months, "m", ("scope", "param"))


def _rainfall(ds: CropDataset):
    param = ds.rainfall_param
    if param is None:
        raise ValueError("the crop has no configured precipitation metric")
    rows = monthly.rainfall_rows(ds.country_daily, ds.geo_daily, param)
    totals = monthly.complete_month_totals(rows)
    scope_geos = monthly.rainfall_scope_geos(ds.tables.geo_regions,
                                             ds.tables.producer_countries)
    listed = monthly.latest_complete_months(totals, scope_geos)
    return totals, scope_geos, listed


def complete_month_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    totals, _, _ = _rainfall(stored_dataset(spark, base_dir))
    return totals


def latest_complete_months(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, listed = _rainfall(stored_dataset(spark, base_dir))
    return listed


def rainfall_threshold_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    totals, scope_geos, listed = _rainfall(stored_dataset(spark, base_dir))
    return monthly.rainfall_threshold_matrix(totals, scope_geos, listed)


def rainfall_bucket_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    totals, scope_geos, listed = _rainfall(stored_dataset(spark, base_dir))
    grid = monthly.rainfall_threshold_matrix(totals, scope_geos, listed)
    return monthly.rainfall_bucket_pivot(grid, listed)


def dashboard_grids(spark: SparkSession, base_dir: str, scope: str | None = None) -> DataFrame:
    """Both monthly grids of one scope; by default the first region by position."""
    ds = stored_dataset(spark, base_dir)
    regions, countries = ds.tables.geo_regions, ds.tables.producer_countries
    if scope is None:
        first = regions.orderBy("position").select("geo").first()
        scope = first["geo"] if first else scopes.ALL
    anomalies = grids.anomaly_grid(_scope_series(ds), ds.as_of, ds.param_dictionary, scope)
    if ds.rainfall_param is None:
        return anomalies
    rows = monthly.rainfall_rows(ds.country_daily, ds.geo_daily, ds.rainfall_param)
    return anomalies.unionByName(grids.rainfall_grid(rows, regions, countries, scope))


# ---------------------------------------------------------------------------
# many years
# ---------------------------------------------------------------------------
def precipitation_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's rainfall as a standardised index, comparable between dry and wet places."""
    return long_term.precipitation_index(complete_month_totals(spark, base_dir))


def seasonal_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasting trends of each calendar month, which make the historical normal misleading."""
    ds = stored_dataset(spark, base_dir)
    return long_term.seasonal_trends(monthly.monthly_mean(_scope_series(ds)), ds.as_of)


def weather_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasting shifts in the level of each series, such as a changed source."""
    ds = stored_dataset(spark, base_dir)
    return long_term.weather_change_points(monthly.monthly_mean(_scope_series(ds)), ds.as_of)


# ---------------------------------------------------------------------------
# reports and maps
# ---------------------------------------------------------------------------
def _scoped_full(ds: CropDataset) -> DataFrame:
    return _scoped_snapshot(ds)


def signal_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.signal_balance(_scoped_full(stored_dataset(spark, base_dir)))


def top_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    top = reports.top_signal(_scoped_full(stored_dataset(spark, base_dir)))
    return _select(top, ["scope", "geo", "param", "abs_zscore", "anomaly", "issue_flag"])


def _focus_labels(ds: CropDataset) -> DataFrame:
    return scopes.report_labels(ds.tables.geo_regions, ds.tables.producer_countries,
                                ds.country_daily, ds.geo_daily, ds.crop_label)


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    scoped = _scoped_full(ds)
    return reports.kpi_summary(reports.signal_balance(scoped), reports.top_signal(scoped),
                               _focus_labels(ds), ds.as_of)


def issue_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.issue_table(_scoped_full(stored_dataset(spark, base_dir)))


def metric_issue_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The issue table of each metric with the facts behind every signal."""
    ds = stored_dataset(spark, base_dir)
    labels = reports.measure_labels(ds.param_dictionary).where(F.col("comparison_mode") == scoring.DEFAULT_MODE)
    return reports.metric_issue_details(_scoped_full(ds), labels)


def region_ranking_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's regions ranked for every metric and display mode."""
    ds = stored_dataset(spark, base_dir)
    return reports.region_ranking_views(ds.default_snapshot, ds.tables.producer_countries)


def percent_of_normal(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.percent_of_normal_table(stored_dataset(spark, base_dir).default_snapshot)


def _region_map(ds: CropDataset) -> DataFrame:
    t = ds.tables
    mappable = bnd.mappable_regions(bnd.boundary_scan(t.region_boundaries, t.geo_regions))
    regions = _scoped_regions(ds).join(
        F.broadcast(t.producer_countries.select(F.col("country_code").alias("scope"))
                    .unionByName(_all_scope(ds))), "scope", "left_semi")
    return reports.region_map_table(regions, ds.default_snapshot, mappable, ds.map_param)


def _all_scope(ds: CropDataset) -> DataFrame:
    return ds.spark.createDataFrame([(scopes.ALL,)], "scope string")


def region_map_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return _region_map(stored_dataset(spark, base_dir))


def country_map_table(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    return reports.country_map_table(ds.default_snapshot, ds.map_param)


def display_range(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    cols = ["zscore", "anomaly", "pct_normal", "window_mean"]
    countries = (reports.country_map_table(ds.default_snapshot, ds.map_param)
                 .select(F.lit("countries").alias("map_group"), *cols))
    regions = _region_map(ds).select(F.col("scope").alias("map_group"), *cols)
    groups = (spark.createDataFrame([("countries",), (scopes.ALL,)], "map_group string")
              .unionByName(ds.tables.producer_countries.select(
                  F.col("country_code").alias("map_group"))))
    return reports.display_range(countries.unionByName(regions), groups)


def region_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = stored_dataset(spark, base_dir)
    return reports.region_ranking(_scoped_regions(ds), ds.default_snapshot,
                                  ds.tables.producer_countries, ds.map_param)


def dashboard_view(spark: SparkSession, base_dir: str, scope: str | None = None,
                   param: str | None = None, window_days: int = 7,
                   comparison_mode: str = scoring.DEFAULT_MODE,
                   display_mode: str = "signal_zscore") -> DataFrame:
    """Every view of one selection; by default the first country by position."""
    ds = stored_dataset(spark, base_dir)
    if scope is None:
        first = ds.tables.producer_countries.orderBy("position").select("country_code").first()
        scope = first["country_code"] if first else scopes.ALL
    return dashboard.dashboard_view(ds, scope, param, window_days, comparison_mode,
                                    display_mode)


def measure_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.measure_labels(stored_dataset(spark, base_dir).param_dictionary)

