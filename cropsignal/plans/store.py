"""Stored crop dataset: build the derived tables once, reuse until inputs change.

Layout under a shared root folder::

    root/builds/<build_id>/<table>/...    Parquet, one folder per table
    root/_manifest/                       Parquet, one file per committed build

A build writes its six tables into a fresh ``builds/<build_id>`` folder and
only then appends one manifest file naming the build, its input fingerprint,
the as-of date and the row counts. Readers take the newest manifest entry, so
a stopped build is never visible, and a rerun on unchanged inputs (same file
paths, sizes and modification times, same format version) reuses the stored
build instead of recomputing it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsignal.operators.scoring import SNAPSHOT_COLUMNS, snapshot
from cropsignal.plans.dataset import CropDataset
from cropsignal.session import small_tasks
from cropsignal.sources.tables import CropTables

FORMAT_VERSION = "4"
STORED_TABLES = ("prepared", "geo_daily", "country_daily", "core_belt_daily",
                 "param_dictionary", "snapshot")
# The snapshot's labels and ordering columns, for the reports; not a published table.
SCORED = "snapshot_details"
# Tables partitioned by metric so that a one-metric view reads one folder.
PARTITIONED = {"prepared": "param", "geo_daily": "param", "country_daily": "param",
               "core_belt_daily": "param"}
MANIFEST_SCHEMA = ("build_id string, fingerprint string, format_version string, "
                   "as_of date, table_name string, row_count bigint, committed_at timestamp")
MAX_RECORDS_PER_FILE = 5_000_000


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the input files' paths, sizes and modification times.

    Listed with the ``binaryFile`` source without its content column, so no
    file body is read; the executors sum up the listing in any order.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(paths)
               .agg(F.count("*"), F.sum("length"), F.max("modificationTime").cast("string"),
                    F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")))
               .first())
    return hashlib.sha256("|".join(map(str, [FORMAT_VERSION, *listing])).encode()).hexdigest()


def read_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/_manifest")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def latest_build(spark: SparkSession, root: str, fingerprint: str | None = None):
    """(build_id, as_of, {table: rows}) of the newest committed build, or None."""
    manifest = read_manifest(spark, root)
    if manifest is None:
        return None
    if fingerprint is not None:
        manifest = manifest.where(F.col("fingerprint") == fingerprint)
    newest = manifest.orderBy(F.desc("committed_at")).select("build_id").first()
    if newest is None:
        return None
    rows = manifest.where(F.col("build_id") == newest["build_id"]).collect()
    return (newest["build_id"], rows[0]["as_of"],
            {r["table_name"]: r["row_count"] for r in rows})


def _write(df: DataFrame, path: str, partition: str | None) -> None:
    # Sorted within each task by (metric,) geo, date so that Parquet row-group
    # statistics let later geo and date filters skip data. Each task writes a
    # file per metric; gathering them would send the whole table around once more.
    order = ([partition] if partition else []) + [c for c in ("geo", "date") if c in df.columns]
    if order:
        df = df.sortWithinPartitions(*order)
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def build(ds: CropDataset, root: str, fingerprint: str) -> tuple[str, dt.date, dict]:
    """Write the six tables into a new build folder, then commit the manifest.

    Each table is derived from the stored table before it (read back from
    Parquet), which cuts the lineage at every level: a lost executor costs
    one stage, and no step recomputes the feed.
    """
    spark = ds.spark
    build_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    base = f"{root}/builds/{build_id}"
    counts = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        _write(df, f"{base}/{name}", PARTITIONED.get(name))
        stored = spark.read.parquet(f"{base}/{name}")
        counts[name] = stored.count()
        return stored

    prepared = store("prepared", ds.prepared)
    # An empty metric label comes back from its folder as null.
    unnamed = prepared.where(F.col("param").isNull()).join(ds.lookup, "geo", "left_semi")
    if not unnamed.isEmpty():
        raise ValueError("a configured geography has rows with an empty metric label")
    # Each key's winner carries that key's newest release, so the newest
    # release over the stored winners is the as-of date of the whole feed;
    # reading one stored column avoids another pass over the raw feed.
    as_of = ds.as_of_override or prepared.agg(F.max("date_release")).first()[0]
    stage = CropDataset(ds.tables, as_of_override=as_of)
    stage.adopt(prepared=prepared)
    stage.adopt(geo_daily=store("geo_daily", stage.geo_daily))
    stage.adopt(country_daily=store("country_daily", stage.country_daily))
    store("core_belt_daily", stage.core_belt_daily)
    store("param_dictionary", stage.param_dictionary)
    scored = store(SCORED, snapshot(stage.geo_daily))
    store("snapshot", scored.select(*SNAPSHOT_COLUMNS))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = [(build_id, fingerprint, FORMAT_VERSION, as_of, t, counts[t], now)
               for t in STORED_TABLES]
    (spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{root}/_manifest"))
    return build_id, as_of, counts


def ensure_built(ds: CropDataset, root: str, input_paths: list[str]):
    """Reuse the stored build for unchanged inputs, else build a new one."""
    fp = input_fingerprint(ds.spark, input_paths)
    found = latest_build(ds.spark, root, fp)
    if found is not None:
        return found
    with small_tasks(ds.spark):
        return build(ds, root, fp)


def manifest_frame(spark: SparkSession, build_id: str, as_of: dt.date,
                   counts: dict) -> DataFrame:
    rows = [(t, int(counts[t]), as_of) for t in STORED_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, as_of date")


def open_build(spark: SparkSession, root: str, build_id: str, as_of: dt.date,
               tables: CropTables) -> CropDataset:
    """A dataset whose derived tables are read from a stored build."""
    base = f"{root}/builds/{build_id}"
    ds = CropDataset(tables, as_of_override=as_of)
    stored = {name: spark.read.parquet(f"{base}/{name}") for name in (*STORED_TABLES, SCORED)}
    ds.adopt(prepared=stored["prepared"], geo_daily=stored["geo_daily"],
             country_daily=stored["country_daily"], core_belt_daily=stored["core_belt_daily"],
             param_dictionary=stored["param_dictionary"])
    ds.adopt_snapshot(stored[SCORED])
    return ds
