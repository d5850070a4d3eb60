"""Incremental feed merge: fold newly landed feed rows into the stored
prepared table, resumable after a stop.

Rows are taken in batches of ``ingested_at`` time units (a whole unit per
batch, so rows with equal ``ingested_at`` never straddle a boundary). Each
batch is cleaned like the batch ingest and upserted into a
:class:`~cropsignal.sources.keyed_table.KeyedTable` whose precedence is the
newest-release order; the greatest ``ingested_at`` merged is committed with
the batch, and a restart resumes after it. A late row with an older release
never overrides a newer one, and a replayed batch changes nothing, so the
table always equals the newest release over every row merged so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsignal.operators.release import KEY
from cropsignal.sources.feed import feed_normalize, feed_scan
from cropsignal.sources.keyed_table import KeyedTable

PREPARED_SCHEMA = ("date date, geo string, param string, date_release date, value double, "
                   "year_market double, country_code string")
RELEASE_ORDER = ("date_release", "value", "year_market")
PREPARED_COLUMNS = ("date", "date_release", "year_market", "param", "geo", "value",
                    "country_code")


def prepared_table(spark, root: str) -> KeyedTable:
    return KeyedTable(spark, root, KEY, RELEASE_ORDER, PREPARED_SCHEMA)


def landed(feed: DataFrame, after: int | None, upto: int | None = None) -> DataFrame:
    """Feed rows that landed after one time and up to another (epoch microseconds).

    The column is compared as it is with constants, so the scan can skip files.
    """
    kind = feed.schema["ingested_at"].dataType
    moment = lambda micros: F.timestamp_micros(F.lit(micros)).cast(kind)
    if after is not None:
        feed = feed.where(F.col("ingested_at") > moment(after))
    return feed if upto is None else feed.where(F.col("ingested_at") <= moment(upto))


def batch_bounds(feed: DataFrame, after_micros: int | None, unit: str) -> list[int]:
    """Greatest ``ingested_at`` (epoch microseconds) of each pending time unit.

    One value per unit of time (a year by default), so the list is bounded by
    the feed's time span, not by its size.
    """
    rows = (landed(feed, after_micros).groupBy(F.date_trunc(unit, "ingested_at").alias("unit"))
            .agg(F.unix_micros(F.max(F.col("ingested_at").cast("timestamp"))).alias("last"))
            .orderBy("unit").collect())
    return [r["last"] for r in rows]


def incremental_feed_merge(feed: DataFrame, table: KeyedTable, unit: str = "year",
                           compact_every: int = 8) -> DataFrame:
    """Merge all pending feed rows batch by batch; returns the stored table.

    After a stop, calling again resumes from the last committed checkpoint.
    """
    state = table.state()
    done = int(state["checkpoint"]) if state["checkpoint"] is not None else None
    next_id = state["last_batch"] + 1
    for last in batch_bounds(feed, done, unit):
        table.upsert(feed_normalize(feed_scan(landed(feed, done, last))), next_id, checkpoint=str(last))
        done, next_id = last, next_id + 1
        table.compact(compact_every)
    return table.read().select(*PREPARED_COLUMNS)
