"""Session settings and shared storage locations."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package expects; they matter for correctness
# (UTC calendar days, ANSI errors on bad input) and for the shuffle-heavy steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


_SENT: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, where it may not be installed; once per application."""
    if spark.sparkContext.applicationId in _SENT:
        return
    home = Path(__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='cropsignal-package-')}/cropsignal",
                                  "zip", home.parent, home.name)
    spark.sparkContext.addPyFile(archive)
    _SENT.add(spark.sparkContext.applicationId)


def build_session(master: str = "local[*]", app_name: str = "cropsignal",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings.

    Without ``shuffle_partitions`` the cluster's own setting holds.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: For jobs that sort all of a large table. Weather rows take few bytes in a file and
#: many in memory, so a task reads less of a file, and a shuffle may have more parts.
#: Adaptive execution joins small parts again.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": str(16 << 20),
               "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000"}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Run the jobs inside with ``SMALL_TASKS``, so that what one task sorts does not grow with the table."""
    before = {key: spark.conf.get(key, None) for key in SMALL_TASKS}
    for key, value in SMALL_TASKS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


#: Rows that one task sorts at a time, on average, after :func:`spread`.
ROWS_A_TASK = 1_000_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as its rows ask for, to be sorted there.

    Sorted weather rows shrink so much in a shuffle that its size says little about
    the memory they take; the number of rows does.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_A_TASK))
    return df.repartition(tasks, *keys)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts live below it so that
    every executor sees them and they survive the loss of any one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # Unset: a fixed folder beside the session's table storage, which a
        # cluster configures as shared storage, so that later sessions find it.
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_cropsignal_checkpoints"
    return root.rstrip("/")


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as Spark resolves it, with scheme and host: the same from any working directory."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return system.makeQualified(found).toString().rstrip("/")


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint under the checkpoint folder.

    Used where one intermediate feeds several branches of a plan: the
    branches then read the stored rows instead of each re-planning (and
    re-running) the whole subtree, and a lost executor costs only the stage
    after the cut.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
