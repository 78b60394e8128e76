"""Keyed tables in hash buckets: a refresh rewrites only the buckets it touches, and a look-up reads one file.

Each write goes to a folder of its own. A manifest names the folder that
holds each bucket; it is a versioned table, so readers see a refresh as a
whole or not at all, and every earlier manifest still gives the table as it
was then.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import versioned

BUCKET = "bucket"


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _folders(spark: SparkSession, root: str, version: str | None) -> dict[int, str]:
    """The folder of each bucket; one row for each bucket, so it is small."""
    version = version or versioned.current_version(spark, f"{root}/manifest")
    return {r[BUCKET]: r.folder for r in spark.read.parquet(version).collect()} if version else {}


def _read(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, root: str, schema: str, version: str | None = None) -> DataFrame:
    """The whole table, now or as of the ``version`` that ``refresh_keyed`` returned."""
    return _read(spark, list(_folders(spark, root, version).values()), schema)


def read_written(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Everything that all refreshes have written, rows since replaced included."""
    if not versioned.exists(spark, f"{root}/data"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{root}/data")


def read_key(spark: SparkSession, root: str, schema: str, key: str, value: object, buckets: int) -> DataFrame:
    """The row of one key. Only its bucket is opened, one file sorted by key and with a bloom filter."""
    typed = F.lit(value).cast(spark.createDataFrame([], schema).schema[key].dataType)
    own = spark.range(1).select(bucket_of(typed, buckets)).first()[0]
    folder = _folders(spark, root, None).get(own)
    return _read(spark, [folder] if folder else [], schema).where(F.col(key) == typed)


def refresh_keyed(rows: DataFrame, root: str, schema: str, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int) -> str:
    """Merge ``rows`` into the table and return its new version.

    ``merge`` gets the stored rows of the buckets that ``rows`` touch, and
    ``rows``, and gives those buckets' new content. A failure leaves the last
    version in use. The number of buckets must not change between refreshes.
    """
    spark = rows.sparkSession
    folders = _folders(spark, root, None)
    touched = [r[0] for r in rows.select(bucket_of(F.col(key), buckets)).distinct().collect()]
    stored = _read(spark, [folders[b] for b in touched if b in folders], schema)
    target = f"{root}/data/{uuid.uuid4().hex}"
    (merge(stored, rows).withColumn(BUCKET, bucket_of(F.col(key), buckets)).repartition(buckets, BUCKET).sortWithinPartitions(BUCKET, key)
     .write.option(f"parquet.bloom.filter.enabled#{key}", "true").partitionBy(BUCKET).parquet(target))
    folders |= {b: f"{target}/{BUCKET}={b}" for b in touched}
    manifest = spark.createDataFrame(sorted(folders.items()), f"{BUCKET} int, folder string")
    return versioned.publish(spark, manifest.coalesce(1), f"{root}/manifest")
