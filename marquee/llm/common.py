"""Helpers shared by the corpus operators: row keys, scratch tables, running totals."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_path

WORD = r"[^\x20\x09-\x0D]+"


def row_key(*columns: str | Column) -> Column:
    """A 64-bit key of a row's content.

    Rows that repeat share a key, so a per-key result joined back reaches
    every copy once; null ids are keys like any other.
    """
    return F.xxhash64(*columns)


def remainder(column: str, modulus: int) -> Column:
    """crc32 of a value's text, modulo ``modulus``; null for a null value."""
    return F.crc32(F.col(column).cast("string")) % modulus


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    Later steps start from the written files, so a lost executor costs only
    the step it was running, and the frame is never computed twice.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, buckets: int, *keys: str) -> DataFrame:
    """Write a frame dealt out by ``keys``; later joins on all of them leave it where it lies and move only the other side."""
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).option("path", work_path(spark, "bucketed")).saveAsTable(name))
    table = spark.table(name)
    # The frame knows its files and buckets by now; without its name in the catalogue nothing is left behind there.
    spark.sql(f"DROP TABLE {name}")
    return table


def shuffle_width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(df: DataFrame, group: str, order: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its ``group``, however large a group is.

    ``order`` names a column of 64-bit hashes. Its range is cut into as many
    slices as there are shuffle partitions; each (group, slice) is summed by
    its own task, and a table with one row for each of them carries the totals
    on. Rows that are equal in ``order`` and ``value`` are interchangeable.
    """
    bits = max(1, (shuffle_width(df) - 1).bit_length())
    sliced = df.withColumn("_slice", F.shiftright(order, 64 - bits))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    carried = (sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_of")).agg(F.sum(value).alias("_sum"))
               .select("_group", "_of", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried")))
    within = Window.partitionBy(group, "_slice").orderBy(order, value).rowsBetween(Window.unboundedPreceding, -1)
    summed = sliced.withColumn("_before", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = summed.join(carried, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_of")))
    return joined.select(*df.columns, (F.col("_before") + F.col("_carried")).alias(name))
