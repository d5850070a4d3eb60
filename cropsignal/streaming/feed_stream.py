"""Structured Streaming over the feed: newest release, country table, snapshot.

The feed is read as a file stream from a landing folder (files arrive in
``ingested_at`` order; no lateness limit). Cleaning is the batch cleaning.
The stream itself keeps no state, so executors hold nothing between batches.

Each micro-batch (``foreachBatch``) upserts its newest releases into a stored
:class:`~cropsignal.sources.keyed_table.KeyedTable`, keyed by batch id so a
replay after a failure changes nothing; an older release that arrives late
never wins there. The tables are compacted every few batches. Derived tables follow:

* the country table recomputes only the (date, country, metric) keys the
  batch touched, from the stored winners, and upserts them;
* the snapshot is rescored from the stored winners and rewritten, because a
  moved as-of date can change every series.

``period`` depends on the as-of date, which moves as rows arrive, so it is
applied when a table is read, never stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsignal.operators import rollups, scoring
from cropsignal.operators.enrich import geo_enrich, period
from cropsignal.operators.release import KEY
from cropsignal.plans.incremental import PREPARED_COLUMNS, prepared_table
from cropsignal.session import small_tasks
from cropsignal.sources.feed import feed_normalize, feed_scan
from cropsignal.sources.geography import geo_lookup
from cropsignal.sources.keyed_table import KeyedTable

COUNTRY_KEY = ("date", "country_code", "param")
#: Batches after which a stored table is compacted.
COMPACT_EVERY = 8
#: Most bytes of landed files that one micro-batch reads. A backlog is worked off in few
#: batches, since each of them reads or rewrites tables that hold all figures so far; what
#: one task holds does not depend on the size of its batch.
BATCH_BYTES = 4 << 30
COUNTRY_SCHEMA = ("date date, country_code string, param string, version bigint, "
                  "geo string, value double, date_release date")


def feed_stream(spark: SparkSession, landing_dir: str, schema, files_per_trigger: int | None = None):
    """The landed files as a stream, in batches of so many files, or else of ``BATCH_BYTES``."""
    limit = (("maxFilesPerTrigger", files_per_trigger) if files_per_trigger
             else ("maxBytesPerTrigger", BATCH_BYTES))
    return spark.readStream.schema(schema).option(*limit).parquet(landing_dir)


def cleaned_stream(stream: DataFrame) -> DataFrame:
    """The stream's cleaned rows, as the prepared table holds them."""
    return feed_normalize(feed_scan(stream)).select(*PREPARED_COLUMNS)


class _AsOf:
    """Running as-of date, recovered from the stored winners on restart."""

    def __init__(self, table: KeyedTable):
        row = table.read().agg(F.max("date_release").alias("m")).first()
        self.value: dt.date | None = row["m"] if row else None

    def update(self, released: dt.date | None) -> dt.date | None:
        if released is not None and (self.value is None or released > self.value):
            self.value = released
        return self.value


def _run(stream_df: DataFrame, state_root: str, handler) -> None:
    with small_tasks(stream_df.sparkSession):
        query = (stream_df.writeStream.outputMode("append")
                 .option("checkpointLocation", f"{state_root}/progress")
                 .foreachBatch(handler)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_latest_release(spark: SparkSession, landing_dir: str, schema,
                          state_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over every landed file; return the stored winners."""
    winners = prepared_table(spark, f"{state_root}/prepared")

    def handle(batch: DataFrame, batch_id: int) -> None:
        winners.upsert(batch, batch_id)
        winners.compact(COMPACT_EVERY)

    _run(cleaned_stream(feed_stream(spark, landing_dir, schema, files_per_trigger)),
         state_root, handle)
    return winners.read().select(*PREPARED_COLUMNS)


def _country_rows(prepared: DataFrame, lookup: DataFrame, producer_countries: DataFrame,
                  as_of: dt.date) -> DataFrame:
    geo_daily = geo_enrich(prepared, lookup, as_of)
    return rollups.country_daily(geo_daily, producer_countries, as_of)


def stream_country_daily(spark: SparkSession, landing_dir: str, schema, state_root: str,
                         geo_regions: DataFrame, producer_countries: DataFrame,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Keep the country table current; return it once the landed files are read."""
    winners = prepared_table(spark, f"{state_root}/prepared")
    countries = KeyedTable(spark, f"{state_root}/country_daily", COUNTRY_KEY, ("version",),
                           COUNTRY_SCHEMA)
    lookup = geo_lookup(geo_regions, producer_countries)
    as_of = _AsOf(winners)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is evaluated once, by the upsert; later steps read
        # the delta it wrote.
        winners.upsert(batch, batch_id)
        landed = winners.delta(batch_id)
        winners.compact(COMPACT_EVERY)
        span = landed.agg(F.max("date_release").alias("released"), F.min("date").alias("first"),
                          F.max("date").alias("last")).first()
        current = as_of.update(span["released"])
        if countries.holds(batch_id) or span["first"] is None:
            return
        touched = (landed.join(lookup.select("geo"), "geo", "left_semi")
                   .select("date", "country_code", "param").distinct())
        # Every stored winner of a touched (date, country, metric) key: the
        # country's own row and all of its regions' rows that day.
        # The span of days reaches the scan, so older months are not read.
        stored = winners.read().where(F.col("date").between(F.lit(span["first"]), F.lit(span["last"])))
        affected = (stored.withColumn("_cc", F.substring("geo", 1, 3))
                    # One row per country, day and metric, however many regions there are.
                    .join(F.broadcast(touched.withColumnRenamed("country_code", "_cc")),
                          ["date", "_cc", "param"], "left_semi").drop("_cc"))
        rows = _country_rows(affected, lookup, producer_countries, current)
        countries.upsert(rows.select(*COUNTRY_KEY, F.lit(batch_id).cast("bigint")
                                     .alias("version"), "geo", "value", "date_release"),
                         batch_id)
        countries.compact(COMPACT_EVERY)

    _run(cleaned_stream(feed_stream(spark, landing_dir, schema, files_per_trigger)),
         state_root, handle)
    final_as_of = as_of.value
    return countries.read().select("date", "country_code", "param", "geo", "value",
                                   "date_release",
                                   period(F.col("date"), final_as_of).alias("period"))


def stream_snapshot(spark: SparkSession, landing_dir: str, schema, state_root: str,
                    geo_regions: DataFrame, producer_countries: DataFrame,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Keep the default snapshot current; return the last one written."""
    winners = prepared_table(spark, f"{state_root}/prepared")
    lookup = geo_lookup(geo_regions, producer_countries)
    as_of = _AsOf(winners)
    snapshot_root = f"{state_root}/snapshot"

    def handle(batch: DataFrame, batch_id: int) -> None:
        winners.upsert(batch, batch_id)
        current = as_of.update(winners.delta(batch_id).agg(F.max("date_release")).first()[0])
        winners.compact(COMPACT_EVERY)
        if current is None:
            return
        daily = geo_enrich(winners.read(), lookup, current)
        (scoring.snapshot(daily).write.mode("overwrite")
         .parquet(f"{snapshot_root}/batch={batch_id}"))
        spark.createDataFrame([(batch_id,)], "batch_id bigint").coalesce(1).write.mode(
            "append").parquet(f"{snapshot_root}/_committed")

    _run(cleaned_stream(feed_stream(spark, landing_dir, schema, files_per_trigger)),
         state_root, handle)
    last = (spark.read.parquet(f"{snapshot_root}/_committed")
            .agg(F.max("batch_id").alias("b")).first()["b"])
    return spark.read.parquet(f"{snapshot_root}/batch={last}")
