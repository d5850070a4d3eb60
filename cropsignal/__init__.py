"""Crop-weather analytics on Spark.

The package turns a long-format daily weather feed (observations, revisions and
forecasts per geography and metric) into the tables a crop-weather monitor
needs: the newest release of each reading, weighted country and producing-belt
roll-ups, trailing-window signals scored against three baselines, daily
climatology bands, monthly anomaly and rainfall grids, rankings, KPIs and
map tables.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so the same code serves a few dozen regions or millions
of grid cells.
"""

from cropsignal.plans.dataset import CropDataset, build_dataset

__all__ = ["CropDataset", "build_dataset"]
