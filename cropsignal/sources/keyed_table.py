"""A keyed Parquet table with idempotent upserts and atomic commits.

Upserts are merge-on-read: each committed batch writes its rows into its own
``deltas/batch=<id>`` folder (rewriting that folder on a replay, so a batch
applied twice changes nothing), then appends one manifest file recording the
batch and its checkpoint value. Reading takes, per key, the winning row over
the base and every committed delta: a grouped ``max`` over a struct ordered
by the table's precedence columns, which combines map-side; a lone base or
delta is read as it is. ``compact``
folds the deltas into a new base version. Folders of a batch that never
committed are ignored, so a stop at any point leaves the table consistent.

Cost per upsert is proportional to the batch, not to the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = ("kind string, batch_id bigint, base_version bigint, "
                   "checkpoint string, committed_at timestamp")


class KeyedTable:
    """Rows unique on ``key``; among rows of one key the greatest by
    ``precedence`` (compared left to right, nulls lowest) wins."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str],
                 precedence: Sequence[str], schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.precedence = list(precedence)
        self.schema = schema
        self._state: dict | None = None

    # manifest ---------------------------------------------------------------
    def _manifest(self) -> DataFrame | None:
        path = f"{self.root}/_manifest"
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _commit(self, kind: str, batch_id: int | None, base_version: int | None,
                checkpoint: str | None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        (self.spark.createDataFrame([(kind, batch_id, base_version, checkpoint, now)],
                                    MANIFEST_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_manifest"))
        self._state = None

    def state(self) -> dict:
        """The batches committed since the current base, that base, and the last batch and checkpoint.

        Read once from the manifest and kept until this object commits.
        """
        if self._state is None:
            self._state = self._read_state()
        return self._state

    def _read_state(self) -> dict:
        manifest = self._manifest()
        if manifest is None:
            return {"batches": [], "base_version": None, "base_batch": -1, "last_batch": -1, "checkpoint": None}
        base = (manifest.where("kind = 'base'")
                .agg(F.max(F.struct("base_version", "batch_id", "checkpoint")).alias("top")).first()["top"])
        base_batch = base["batch_id"] if base else -1
        # Regular compaction keeps this list short, however long a stream runs.
        rows = manifest.where((F.col("kind") == "batch") & (F.col("batch_id") > base_batch)).orderBy("batch_id").collect()
        last = rows[-1] if rows else base
        return {"batches": [r["batch_id"] for r in rows],
                "base_version": base["base_version"] if base else None,
                "base_batch": base_batch,
                "last_batch": last["batch_id"] if last else -1,
                "checkpoint": last["checkpoint"] if last else None}

    def holds(self, batch_id: int) -> bool:
        """True if the batch was committed. Batches come in the order of their ids."""
        return batch_id <= self.state()["last_batch"]

    # writes -----------------------------------------------------------------
    def upsert(self, rows: DataFrame, batch_id: int, checkpoint: str | None = None) -> bool:
        """Apply one batch; a batch already committed is skipped (returns False)."""
        if self.holds(batch_id):
            return False
        winners = self.winners(rows.select(*self._columns()))
        winners.write.mode("overwrite").parquet(f"{self.root}/deltas/batch={batch_id}")
        self._commit("batch", batch_id, None, checkpoint)
        return True

    def compact(self, least: int = 1) -> None:
        """Fold the committed deltas into a new base version if there are ``least`` of them."""
        st = self.state()
        if len(st["batches"]) < max(1, least):
            return
        version = (st["base_version"] or 0) + 1
        self.read().write.mode("overwrite").parquet(f"{self.root}/base/v={version}")
        self._commit("base", st["last_batch"], version, st["checkpoint"])

    # reads ------------------------------------------------------------------
    def _columns(self) -> list[str]:
        return [f.split()[0] for f in self.schema.split(",")]

    def winners(self, df: DataFrame) -> DataFrame:
        """One row per key: the greatest by the precedence columns."""
        rest = [c for c in self._columns() if c not in self.key and c not in self.precedence]
        order = F.struct(*[F.col(c) for c in self.precedence + rest])
        best = df.groupBy(*self.key).agg(F.max(order).alias("_w"))
        return best.select(*self.key, *[F.col(f"_w.{c}").alias(c)
                                        for c in self.precedence + rest]).select(
            *self._columns())

    def delta(self, batch_id: int) -> DataFrame:
        """The rows one committed batch wrote."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/deltas/batch={batch_id}")

    def read(self) -> DataFrame:
        st = self.state()
        parts = []
        if st["base_version"] is not None:
            parts.append(self.spark.read.schema(self.schema)
                         .parquet(f"{self.root}/base/v={st['base_version']}"))
        if st["batches"]:
            paths = [f"{self.root}/deltas/batch={b}" for b in st["batches"]]
            parts.append(self.spark.read.schema(self.schema).parquet(*paths))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        if len(parts) == 1 and len(st["batches"]) <= 1:
            return parts[0]  # written with one row per key
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return self.winners(union)
