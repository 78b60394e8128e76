"""Session settings and the shared work folder.

Jobs that write intermediate tables, checkpoints or new table versions do so
under the folder the cluster names in ``spark.checkpoint.dir``.  On a local
master with no such setting, a private temporary folder is created and
registered instead; on a cluster the setting is required, because a
machine-local folder would not be visible to every executor.
"""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a batch job on this library expects; callers may override any.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# State on disk: Spark's default store keeps every row of it in the executors' heaps.
# Each store gets its own small write buffer. With one limit for all of them, stores at rest
# use it up, and those at work write a file for every few rows.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"],
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "false",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "4",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "marquee", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the master is local, a fresh temporary folder is
    created and registered with the context.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="marquee-")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of one job under the shared root."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state on disk; settings the session already has stay as they are.

    A query copies the session's settings when it starts, so they are taken back afterwards.
    """
    added = [key for key in STATE_ON_DISK if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, STATE_ON_DISK[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def free_unused(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and cached blocks of results that nothing refers to any more.

    Spark deletes them once the JVM has collected its garbage, which an idle
    driver may not do for half an hour. Call this between large trainings.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
