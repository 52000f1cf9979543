"""Session settings and the shared folder where jobs keep their tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

_LOCAL_CHECKPOINT_DIR: str | None = None
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings every job relies on: UTC for calendar dates of timestamps, adaptive
# execution for skewed keys and right-sized shuffles, streaming state on disk,
# since it holds every note, and checkpoints deleted once nothing refers to them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "hirelens") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Without ``shuffle_partitions`` the cluster's own setting holds; it has to
    grow with the data.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing a local one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a shared filesystem folder and is
    used as is. Only a local-mode session without it (a laptop or a test) gets
    a fresh local folder, which is also registered for ``DataFrame.checkpoint``;
    a cluster session without it is an error, since a folder on one machine is
    not visible to the executors.
    """
    global _LOCAL_CHECKPOINT_DIR
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on a filesystem shared by all executors")
    if _LOCAL_CHECKPOINT_DIR is None:
        _LOCAL_CHECKPOINT_DIR = tempfile.mkdtemp(prefix="hirelens-ckpt-")
    sc.setCheckpointDir(_LOCAL_CHECKPOINT_DIR)
    return _LOCAL_CHECKPOINT_DIR


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for a job's tables under the shared checkpoint folder.

    With ``fresh`` a new, unique folder is returned (for one run's scratch
    tables); otherwise the folder is stable so reruns replace their output.
    """
    base = ensure_checkpoint_dir(spark)
    parts = [base.rstrip("/"), "hirelens", name]
    if fresh:
        parts.append(uuid.uuid4().hex)
    return "/".join(parts)


@contextmanager
def shuffles_dropped(spark: SparkSession):
    """Spark removes the shuffle files of each query that ends inside the block."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def remove_folder(path: str) -> None:
    """Delete a folder that the caller got from ``work_dir`` with ``fresh`` in this run."""
    store, inner = fs.FileSystem.from_uri(path)
    store.delete_dir(inner)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")
