"""Small building blocks used across the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so no task receives more than ``k`` rows per group from each
    input partition, however large the group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    ``k`` rows per partition; numbering the survivors is a window over at
    most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def task_width(spark) -> int:
    """The number of tasks that a step has at least, if its rows are few but costly."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def _ranged(df: DataFrame, order: Sequence[str | Column], with_place: bool = False) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, each tagged with its
    partition (and, if asked, its place within it), checkpointed so the
    partitioning stays fixed."""
    from marquee.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(task_width(spark), *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()))
    if with_place:
        ranged = ranged.withColumn(
            "_place", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
    return ranged.checkpoint(eager=True)


def with_sequence(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows 1..n in ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted by Spark, each row records its
    partition and its place within it, and the result is checkpointed so
    both stay fixed.  A row's number is its place plus the sizes of all
    earlier partitions, taken from a table with one row per partition (its
    size is bounded by the partition count, so it is broadcast).
    """
    ranged = _ranged(df, order, with_place=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_place") + 1).alias(name))


def running_extreme(df: DataFrame, order: Sequence[str | Column], value: str, name: str,
                    kind: str = "max") -> DataFrame:
    """Running maximum (or minimum) of ``value`` over the rows in ``order``, inclusive.

    Distributed like ``with_sequence``: each range partition scans its own
    rows, and the extreme of all earlier partitions (a table with one row per
    partition) is folded in.  ``order`` should be unique, so that no single
    value can pile up in one partition.
    """
    agg = F.max if kind == "max" else F.min
    fold = F.greatest if kind == "max" else F.least
    ranged = _ranged(df, order)
    per_part = ranged.groupBy("_part").agg(agg(value).alias("_part_value"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select("_part", agg("_part_value").over(before).alias("_carry"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = ranged.join(F.broadcast(carry), "_part").withColumn(name, fold(agg(value).over(within), F.col("_carry")))
    return scanned.drop("_part", "_carry")


def last_before(df: DataFrame, key: str, order: Sequence[str], value: str, name: str, block_seconds: int = 600) -> DataFrame:
    """Add the latest non-null ``value`` among the earlier rows of the same ``key``, null if there is none.

    ``order`` names the columns that order a key's rows; the first one is a
    timestamp. Each stretch of ``block_seconds`` is scanned by its own task,
    and a table with one row for each key and stretch carries the values on,
    so a key with very many rows is split.
    """
    blocked = df.withColumn("_block", F.floor(F.unix_seconds(order[0]) / block_seconds))
    latest = F.max(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_value"))))["_value"]
    before = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocked.groupBy(F.col(key).alias("_key"), F.col("_block").alias("_of")).agg(latest.alias("_latest"))
               .select("_key", "_of", F.last("_latest", ignorenulls=True).over(before).alias("_carried")))
    within = Window.partitionBy(key, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocked.withColumn("_within", F.last(value, ignorenulls=True).over(within))
    joined = scanned.join(carried, (F.col(key) == F.col("_key")) & (F.col("_block") == F.col("_of")))
    return joined.select(*df.columns, F.coalesce("_within", "_carried").alias(name))


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine single-row aggregates with distinct columns into one row.

    Each part is a one-row aggregate; they are stacked and folded with
    ``first(ignorenulls)``, which avoids joining aggregates to each other.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])


def parse_canonical_int(text: Column, type_name: str = "bigint") -> Column:
    """The integer whose decimal text is exactly ``text``; else null.

    ``'12'`` gives 12, while ``'012'``, ``' 12'``, ``'+12'`` and ``'12.0'``
    give null: a key matches a user only when it is that user's text.
    """
    value = text.try_cast(type_name)
    return F.when(value.cast("string") == text, value)


def spread(df: DataFrame, min_partitions: int | None = None, keys: Sequence[str] | None = None) -> DataFrame:
    """Spread a thin batch input over the cluster before CPU-heavy row work.

    A scan of a few large files can yield fewer partitions than there are
    cores; row-by-row parsing would then run on a handful of tasks.  Such
    input is redistributed to ``min_partitions`` (by default the larger of
    the default parallelism and the shuffle width): hashed on ``keys`` when
    given, so that a later grouping on those keys needs no second shuffle,
    else round-robin.  Inputs that already have enough partitions, and
    streams, are returned unchanged, so at scale this adds no shuffle.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    target = min_partitions or max(spark.sparkContext.defaultParallelism,
                                   int(spark.conf.get("spark.sql.shuffle.partitions")))
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)
