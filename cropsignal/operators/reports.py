"""Reports on top of the snapshot: balance, top signal, KPIs, issue table,
percent of normal, map colour ranges, region ranking and map tables.

All of them are per scope and computed for every scope in one job; ranks
are explicit columns so that row order never carries meaning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropsignal.functions import params as P
from cropsignal.functions.signals import WATCH_Z, percent_of_normal
from cropsignal.functions.text import fixed, format_percent, format_value
from cropsignal.operators.ranking import distributed_row_number, exact_percentiles

def signal_balance(scoped: DataFrame) -> DataFrame:
    """Signals beyond ±1 standard score and geographies covered, per scope."""
    return (scoped.groupBy("scope")
            .agg(F.count_if(F.col("zscore") >= WATCH_Z).alias("positive_count"),
                 F.count_if(F.col("zscore") <= -WATCH_Z).alias("negative_count"),
                 F.count("*").alias("row_count"),
                 F.count_distinct("geo").alias("geo_count")))


def top_signal(scoped_full: DataFrame) -> DataFrame:
    """Per scope, the row with the largest |z| (nulls last; ties by geo, param).

    A grouped minimum over a struct that sorts in that order: it combines
    map-side, so a scope with millions of rows never meets in one task.
    """
    rest = [c for c in scoped_full.columns if c not in ("scope", "abs_zscore", "geo", "param")]
    best = F.min(F.struct(F.col("abs_zscore").isNull().alias("_missing"),
                          (-F.col("abs_zscore")).alias("_neg"), "geo", "param",
                          "abs_zscore", *rest)).alias("_best")
    picked = scoped_full.groupBy("scope").agg(best)
    return picked.select("scope", *[F.col(f"_best.{c}").alias(c) for c in
                                    ("geo", "param", "abs_zscore", *rest)])


def percent_of_normal_table(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "geo", "param",
        percent_of_normal(F.col("window_mean"), F.col("reference_mean")).alias("pct_normal"))


def _kpi(rank: int, label, value: Column, detail: Column) -> Column:
    label = F.lit(label) if isinstance(label, str) else label
    return F.struct(F.lit(rank).alias("rank"), label.alias("label"),
                    value.cast("string").alias("value"), detail.alias("detail"))


def kpi_summary(balance: DataFrame, top: DataFrame, focus_labels: DataFrame,
                as_of: dt.date, window_days: int = 7,
                comparison_label: str = "same dates last year") -> DataFrame:
    """Seven headline rows per scope that has snapshot rows."""
    decoded = P.decode_columns(F.col("t.param"), strict=False)
    joined = (balance.alias("b")
              .join(top.alias("t"), "scope")
              .join(focus_labels.select("scope", "focus_label").alias("l"), "scope", "left"))
    family = decoded["signal_family"]
    anomaly = F.coalesce(fixed(F.col("t.anomaly"), 2, signed=True), F.lit("--"))
    rows = F.array(
        _kpi(1, "Geo Focus", F.col("l.focus_label"),
             F.concat(F.col("b.geo_count").cast("string"), F.lit(" geo cuts"))),
        _kpi(2, "Metric", decoded["short_label"], F.lit("selected weather lens")),
        _kpi(3, "Signal Window", F.lit(f"{window_days} days"),
             F.lit("used for anomaly and z-score")),
        _kpi(4, "Compare To", F.lit(comparison_label), F.lit("reference basis")),
        _kpi(5, "Current Cut", F.lit(as_of.strftime("%d %b %Y")),
             F.lit("latest release date")),
        _kpi(6, F.when(family == "precipitation", F.lit("Wet / Dry"))
             .otherwise(F.lit("Warm / Cool")),
             F.concat(F.col("b.positive_count").cast("string"), F.lit(" / "),
                      F.col("b.negative_count").cast("string")),
             F.lit("z-score beyond +/-1.0")),
        _kpi(7, "Top Signal", F.col("t.issue_flag"),
             F.concat_ws(" ", F.col("t.geo_label"), anomaly, decoded["unit_label"])),
    )
    return (joined.select("scope", F.inline(rows))
            .select("scope", F.col("rank").cast("int").alias("rank"), "label", "value",
                    "detail"))


def metric_kpis(scoped_full: DataFrame) -> DataFrame:
    """Per scope and metric: geographies, signal balance and strongest signal.

    The strongest signal has the largest |z| (nulls last; ties to the smaller geo).
    """
    best = F.min(F.struct(F.col("abs_zscore").isNull(), -F.col("abs_zscore"), "geo", "issue_flag", "anomaly"))
    wet = F.max("signal_family") == "precipitation"
    return (scoped_full.groupBy("scope", "param")
            .agg(F.count_distinct("geo").alias("geo_count"),
                 F.count_if(F.col("zscore") >= WATCH_Z).alias("positive_count"),
                 F.count_if(F.col("zscore") <= -WATCH_Z).alias("negative_count"),
                 F.when(wet, "Wet / Dry").otherwise("Warm / Cool").alias("balance_label"), best.alias("_top"))
            .select("scope", "param", "geo_count", "positive_count", "negative_count", "balance_label",
                    F.col("_top.geo").alias("top_geo"), F.col("_top.issue_flag").alias("top_issue_flag"),
                    F.col("_top.anomaly").alias("top_anomaly")))


def stress_exposure(snapshot: DataFrame, producer_countries: DataFrame) -> DataFrame:
    """How much of the production lies in regions under each signal, in percent.

    A country's share weighs its regions by their weight, the belt's share
    (scope 'all') the countries by theirs; where weights total nothing or less,
    all weigh the same. The shares of one scope and metric add up to 100.
    """
    keys = ["country_code", "param"]
    countries = F.broadcast(producer_countries.select("country_code", "country_weight"))
    flags = (snapshot.where(F.col("geo_level") == "region").join(countries, "country_code")
             .groupBy(*keys, "issue_flag")
             .agg(F.count("*").alias("region_count"), F.sum("geo_weight").alias("_weight"),
                  F.max("country_weight").alias("_country")))
    totals = flags.groupBy(*keys).agg(F.sum("_weight").alias("_weights"), F.sum("region_count").alias("_regions"),
                                      F.max("_country").alias("_country"))
    by_country = flags.drop("_country").join(totals, keys).withColumn(
        "weight_share", F.when(F.col("_weights") > 0, 100 * F.coalesce("_weight", F.lit(0.0)) / F.col("_weights"))
        .otherwise(100 * F.col("region_count") / F.col("_regions")))
    belt = totals.groupBy("param").agg(F.sum("_country").alias("_belt"), F.count("*").alias("_countries"))
    part = F.when(F.col("_belt") > 0, F.col("_country") / F.col("_belt")).otherwise(1 / F.col("_countries"))
    everywhere = (by_country.join(belt, "param").groupBy("param", "issue_flag")
                  .agg(F.sum("region_count").alias("region_count"),
                       F.sum(F.col("weight_share") * part).alias("weight_share"))
                  .withColumn("scope", F.lit("all")))
    columns = ["scope", "param", "issue_flag", "region_count", "weight_share"]
    return (by_country.withColumnRenamed("country_code", "scope").select(columns)
            .unionByName(everywhere.select(columns)))


def issue_table(scoped_full: DataFrame) -> DataFrame:
    """Ranked, formatted signal table per scope: countries first, then |z|."""
    order = [F.asc("level_order"), F.desc_nulls_last("abs_zscore"),
             F.desc_nulls_last("geo_weight"), F.asc("geo"), F.asc("param")]
    ranked = distributed_row_number(scoped_full, ["scope"], order)
    unit = F.col("unit_label")
    return ranked.select(
        "scope", "rank",
        F.col("issue_flag").alias("signal"),
        F.col("geo_label").alias("geo"),
        format_value(F.col("window_mean"), unit).alias("window_value"),
        format_value(F.col("latest_value"), unit).alias("latest_day"),
        format_value(F.col("reference_mean"), unit).alias("reference"),
        format_value(F.col("anomaly"), unit, signed=True).alias("anomaly"),
        format_value(F.col("zscore"), signed=True).alias("zscore"),
        F.when(F.col("geo_level") == "country", F.lit("--"))
        .otherwise(format_percent(F.col("geo_weight"))).alias("weight"))


def metric_issue_details(scoped_full: DataFrame, labels: DataFrame) -> DataFrame:
    """The issue table of each metric, as plain numbers with the facts behind every signal.

    ``labels`` holds the measure wording of each metric for the snapshot's baseline.
    """
    order = [F.asc("level_order"), F.desc_nulls_last("abs_zscore"), F.desc_nulls_last("geo_weight"), F.asc("geo")]
    wording = labels.select("param", "window_measure", "latest_measure", "baseline_label")
    return (distributed_row_number(scoped_full, ["scope", "param"], order).join(wording, "param", "left")
            .select("scope", "param", "rank", "geo", "geo_label", "geo_level", "country_label", "issue_flag",
                    "window_measure", "window_mean", "latest_measure", "latest_value", "baseline_label",
                    "reference_mean", "history_years", "anomaly", "zscore", "geo_weight", "unit_label"))


def display_range(values: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Colour range per map group and display mode, resisting outliers.

    ``values`` has map_group, zscore, anomaly, pct_normal and window_mean.
    Percentiles skip nulls and interpolate linearly. ``groups`` lists every
    map group, so a group without values still gets the fallback ranges.
    """
    # Exact percentiles from distributed ranks: a map group (every region of
    # a large country) is never gathered into one task.
    # All measures go through one ranking pass, as (map_group, measure) groups.
    measures = F.array(
        F.struct(F.lit("anom").alias("measure"), F.abs("anomaly").alias("x")),
        F.struct(F.lit("pct").alias("measure"),
                 F.abs(F.col("pct_normal") - 100.0).alias("x")),
        F.struct(F.lit("lvl").alias("measure"), F.col("window_mean").alias("x")))
    long = values.select("map_group", *(["geo"] if "geo" in values.columns else []), F.inline(measures))
    pcts = exact_percentiles(long, ["map_group", "measure"], "x", {"p05": 0.05, "p95": 0.95})

    def pick(measure: str, q: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(q)))

    stats = (values.select("map_group").distinct()
             .join(pcts, "map_group", "left")
             .groupBy("map_group")
             .agg(pick("anom", "p95").alias("anom_p95"), pick("pct", "p95").alias("pct_p95"),
                  pick("lvl", "p05").alias("lvl_p05"), pick("lvl", "p95").alias("lvl_p95")))
    anom = F.when(F.col("anom_p95").isNull(), 1.0).otherwise(
        F.greatest(F.lit(0.5), F.col("anom_p95")))
    pct = F.when(F.col("pct_p95").isNull(), 25.0).otherwise(
        F.greatest(F.lit(10.0), F.col("pct_p95")))
    low = F.col("lvl_p05")
    high = F.col("lvl_p95")
    close = F.abs(high - low) <= 1e-9 * F.greatest(F.abs(low), F.abs(high))
    lvl_low = F.when(low.isNull(), 0.0).otherwise(low)
    lvl_high = F.when(low.isNull(), 1.0).when(close, low + 1.0).otherwise(high)
    def mode(name: str, low: Column, high: Column) -> Column:
        return F.struct(F.lit(name).alias("display_mode"),
                        low.cast("double").alias("range_low"),
                        high.cast("double").alias("range_high"))

    modes = F.array(mode("signal_zscore", F.lit(-2.5), F.lit(2.5)),
                    mode("anomaly", -anom, anom),
                    mode("pct_normal", -pct, pct),
                    mode("actual_level", lvl_low, lvl_high))
    if groups is not None:
        stats = groups.select("map_group").join(stats, "map_group", "left")
    return stats.select("map_group", F.inline(modes))


def map_metric_rows(snapshot: DataFrame, map_param: str) -> DataFrame:
    return snapshot.where(F.col("param") == F.lit(map_param))


def country_map_table(snapshot: DataFrame, map_param: str) -> DataFrame:
    """Country rows of the map metric keyed by their map code."""
    rows = map_metric_rows(snapshot, map_param).where(F.col("geo_level") == "country")
    return rows.select(
        "iso_alpha3", "geo", "country_label", "zscore", "anomaly", "window_mean",
        percent_of_normal(F.col("window_mean"), F.col("reference_mean")).alias("pct_normal"))


def region_map_table(regions_in_scope: DataFrame, snapshot: DataFrame,
                     mappable: DataFrame, map_param: str) -> DataFrame:
    """Regions of the map metric per scope that have a boundary feature."""
    scoped = regions_in_scope.where(F.col("param") == F.lit(map_param)).select("scope", "geo",
                                                                               "param")
    snap = map_metric_rows(snapshot, map_param).select(
        "geo", "param", "geo_label", "zscore", "anomaly", "window_mean",
        percent_of_normal(F.col("window_mean"), F.col("reference_mean")).alias("pct_normal"))
    return (scoped.join(mappable.select("geo"), "geo", "left_semi")
            .join(snap, ["geo", "param"])
            .select("scope", "geo", "geo_label", "zscore", "anomaly", "window_mean",
                    "pct_normal"))


def region_ranking(regions_in_scope: DataFrame, snapshot: DataFrame,
                   producer_countries: DataFrame, map_param: str) -> DataFrame:
    """Each country's regions ranked by z-score ascending (nulls last)."""
    countries = F.broadcast(producer_countries.select(F.col("country_code").alias("scope")))
    scoped = (regions_in_scope.where(F.col("param") == F.lit(map_param))
              .join(countries, "scope", "left_semi")
              .select("scope", "geo", "param"))
    snap = snapshot.select("geo", "param", "geo_label", "geo_weight",
                           F.col("zscore").alias("display_value"))
    joined = scoped.join(snap, ["geo", "param"])
    order = [F.asc_nulls_last("display_value"), F.desc_nulls_last("geo_weight"), F.asc("geo")]
    return (distributed_row_number(joined, ["scope"], order)
            .select("scope", "rank", "geo", "geo_label", "display_value", "geo_weight"))


def region_ranking_views(snapshot: DataFrame, producer_countries: DataFrame) -> DataFrame:
    """Each country's regions ranked for every metric and display mode, lowest first, nulls last.

    Every row carries its colour value, the colour range of its ranking and the
    line that marks normal weather.
    """
    countries = F.broadcast(producer_countries.select("country_code"))
    rows = (snapshot.where(F.col("geo_level") == "region").join(countries, "country_code", "left_semi")
            .select("country_code", "param", "geo", "geo_weight", "zscore", "anomaly", "window_mean",
                    percent_of_normal(F.col("window_mean"), F.col("reference_mean")).alias("pct_normal")))

    def mode(name: str, column: str, normal: float | None) -> Column:
        return F.struct(F.lit(name).alias("display_mode"), F.col(column).alias("display_value"),
                        F.lit(normal).cast("double").alias("reference_line"))

    views = F.array(mode("signal_zscore", "zscore", 0.0), mode("anomaly", "anomaly", 0.0),
                    mode("pct_normal", "pct_normal", 100.0), mode("actual_level", "window_mean", None))
    keys = ["country_code", "param", "display_mode"]
    ranked = distributed_row_number(
        rows.select("country_code", "param", "geo", "geo_weight", F.inline(views)), keys,
        [F.asc_nulls_last("display_value"), F.desc_nulls_last("geo_weight"), F.asc("geo")])
    ranges = display_range(rows.withColumn("map_group", F.struct("country_code", "param"))).select(
        "map_group.*", "display_mode", "range_low", "range_high")
    shift = F.when(F.col("display_mode") == "pct_normal", 100.0).otherwise(0.0)
    return (ranked.join(ranges, keys, "left")
            .select(*keys, "rank", "geo", "display_value", (F.col("display_value") - shift).alias("color_value"),
                    "range_low", "range_high", "reference_line"))


def measure_labels(dictionary: DataFrame, window_days: int = 7) -> DataFrame:
    """Baseline and measure wording per metric and comparison mode."""
    w = int(window_days)
    is_sum = F.col("statistic_code") == "sum"
    modes = F.array(*[
        F.struct(F.lit(m).alias("comparison_mode"), F.lit(label).alias("baseline_label"))
        for m, label in (("previous_window", f"previous {w} days"),
                         ("same_period_last_year", "same dates last year"),
                         ("seasonal_normal", "historical normal"))])
    return dictionary.select(
        F.col("raw_param").alias("param"), F.inline(modes),
        F.when(is_sum, F.lit(f"trailing {w}-day total"))
        .otherwise(F.lit(f"trailing {w}-day average")).alias("window_measure"),
        F.when(is_sum, F.lit(f"{w}d total")).otherwise(F.lit(f"{w}d avg")).alias("window_column"),
        F.when(is_sum, F.lit("latest daily total"))
        .otherwise(F.lit("latest daily reading")).alias("latest_measure"))
