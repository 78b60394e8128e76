"""Versioned tables: write a complete new version, then switch readers to it.

A Parquet folder cannot be overwritten safely while it is being read (the
upsert reads the store it replaces).  Each write therefore goes to a fresh
``v-<n>`` folder under the table root; only after the write has succeeded is
an empty marker ``_committed/v-<n>`` created.  Readers use the highest
committed version, so they see either the old or the new version and never a
half-written one; a failed write leaves an uncommitted folder that no reader
uses.  Nothing is renamed or deleted, so the switch is a single file creation
on any Hadoop-compatible store.  A single writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COMMITTED = "_committed"
PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, folder: str) -> list[int]:
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return sorted(int(n[len(PREFIX):]) for n in names if n.startswith(PREFIX) and n[len(PREFIX):].isdigit())


def _name(number: int) -> str:
    return f"{PREFIX}{number:06d}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (on any Hadoop-compatible file system)."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (false if there is nothing)."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def file_stamp(spark: SparkSession, path: str) -> str:
    """A text that changes when a single file is written anew; the same for every folder."""
    fs, jpath = _fs(spark, path)
    status = fs.getFileStatus(jpath)
    return "folder" if status.isDirectory() else f"{status.getModificationTime()}-{status.getLen()}"


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a streaming job has written to a Parquet folder so far; empty before its first rows."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None for a new table."""
    root = root.rstrip("/")
    committed = _versions(spark, f"{root}/{COMMITTED}")
    return f"{root}/{_name(committed[-1])}" if committed else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no version has been published under {root}")
    return spark.read.parquet(path)


def retire(spark: SparkSession, version: str) -> None:
    """Remove a version that the caller has published itself: its commit marker first, then its folder."""
    root, name = version.rsplit("/", 1)
    for path in (f"{root}/{COMMITTED}/{name}", version):
        fs, jpath = _fs(spark, path)
        fs.delete(jpath, True)


def publish(spark: SparkSession, df: DataFrame, root: str,
            partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root`` and switch to it.

    A failed write raises before the commit marker exists, so readers keep
    the previous version.  Returns the new version's folder.
    """
    root = root.rstrip("/")
    number = max(_versions(spark, root) + _versions(spark, f"{root}/{COMMITTED}") + [-1]) + 1
    target = f"{root}/{_name(number)}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    fs, marker = _fs(spark, f"{root}/{COMMITTED}/{_name(number)}")
    fs.create(marker, False).close()
    return target
