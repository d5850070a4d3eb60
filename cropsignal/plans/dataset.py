"""The crop dataset: every derived table of one feed, built lazily.

``CropDataset`` wires the operators together: scan → clean → newest release
→ geography → country and belt roll-ups → dictionary → snapshot. Each
attribute is a lazy DataFrame; nothing runs until an action. The as-of date
is the one scalar taken to the driver (a single aggregate), so that later
plans compare dates with a literal and Catalyst can push those filters down.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsignal.functions import params as P
from cropsignal.operators import rollups, scoring
from cropsignal.operators.enrich import geo_enrich
from cropsignal.operators.release import latest_release
from cropsignal.sources import feed as feed_src
from cropsignal.sources.geography import geo_dimension, geo_lookup
from cropsignal.sources.tables import CropTables, load_tables


@dataclass
class CropDataset:
    """Lazy tables of one crop feed; see the module docstring."""

    tables: CropTables
    as_of_override: dt.date | None = None
    _memo: dict = field(default_factory=dict, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.tables.weather_feed.sparkSession

    def adopt(self, **frames: DataFrame) -> None:
        """Use given DataFrames (e.g. stored tables) in place of derived ones."""
        for name, df in frames.items():
            self.__dict__[name] = df

    def adopt_snapshot(self, df: DataFrame, window_days: int = 7,
                       comparison_mode: str = scoring.DEFAULT_MODE) -> None:
        self._memo[("snapshot", window_days, comparison_mode)] = df

    # ingest -----------------------------------------------------------------
    @cached_property
    def scanned(self) -> DataFrame:
        return feed_src.feed_scan(self.tables.weather_feed)

    @cached_property
    def normalized(self) -> DataFrame:
        return feed_src.feed_normalize(self.scanned)

    @cached_property
    def prepared(self) -> DataFrame:
        return latest_release(self.normalized)

    @cached_property
    def as_of(self) -> dt.date:
        if self.as_of_override is not None:
            return self.as_of_override
        value = feed_src.as_of_date(self.normalized)
        if value is None:
            raise ValueError("the feed holds no valid rows, so it has no as-of date")
        return value

    # geography --------------------------------------------------------------
    @cached_property
    def geo_dim(self) -> DataFrame:
        return geo_dimension(self.tables.geo_regions, self.tables.producer_countries)

    @cached_property
    def lookup(self) -> DataFrame:
        return geo_lookup(self.tables.geo_regions, self.tables.producer_countries)

    # daily tables -----------------------------------------------------------
    @cached_property
    def geo_daily(self) -> DataFrame:
        return geo_enrich(self.prepared, self.lookup, self.as_of)

    @cached_property
    def country_daily(self) -> DataFrame:
        return rollups.country_daily(self.geo_daily, self.tables.producer_countries,
                                     self.as_of)

    @cached_property
    def core_belt_daily(self) -> DataFrame:
        return rollups.belt_rollup(self.country_daily, self.tables.producer_countries,
                                   self.as_of)

    @cached_property
    def param_dictionary(self) -> DataFrame:
        return P.param_dictionary(self.geo_daily.select("param"))

    # configuration ----------------------------------------------------------
    @cached_property
    def crop_label(self) -> str:
        """Display name of the crop (the metrics table holds a handful of rows)."""
        row = self.tables.crop_metrics.select("crop_label").orderBy("position").first()
        return row["crop_label"] if row else "Crop"

    @cached_property
    def configured_params(self) -> list[str]:
        rows = self.tables.crop_metrics.orderBy("position").select("param").collect()
        return [r["param"] for r in rows]

    @cached_property
    def map_param(self) -> str | None:
        row = (self.tables.crop_metrics.where(F.col("default_map"))
               .orderBy("position").select("param").first())
        return row["param"] if row else None

    @cached_property
    def rainfall_param(self) -> str | None:
        """The first configured metric whose variable is a precipitation code."""
        for param in self.configured_params:
            parts = param.split("-", 2)
            if len(parts) == 3 and "_" in parts[1]:
                if parts[1].rsplit("_", 1)[0] in P.PRECIPITATION_VARIABLES:
                    return param
        return None

    # signals ----------------------------------------------------------------
    def snapshot(self, window_days: int = 7,
                 comparison_mode: str = scoring.DEFAULT_MODE) -> DataFrame:
        key = ("snapshot", window_days, comparison_mode)
        if key not in self._memo:
            self._memo[key] = scoring.snapshot(self.geo_daily, window_days, comparison_mode)
        return self._memo[key]

    @cached_property
    def default_snapshot(self) -> DataFrame:
        return self.snapshot()


def build_dataset(spark: SparkSession, base_dir: str,
                  as_of: dt.date | None = None) -> CropDataset:
    """Open the tables under ``base_dir`` as a lazy :class:`CropDataset`."""
    return CropDataset(load_tables(spark, base_dir), as_of_override=as_of)
