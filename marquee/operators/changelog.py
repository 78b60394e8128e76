"""The trending history as a log of changes, with a full snapshot now and then.

A snapshot repeats every window count that has not changed. The log keeps
only those that have, so a snapshot is rebuilt from the last full one before
it and the changes since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.history import history_dedup

COUNT_KEY = ["window_start", "movie_id"]
CHANGE_COLUMNS = ["run_id", "batch_id", *COUNT_KEY, "click_count", "added"]


def run_batches(history: DataFrame, snapshot_every: int) -> DataFrame:
    """One row per run and batch with the next batch, and the next one (itself included) that is stored in full.

    The first batch of a run and every ``snapshot_every``-th after it are stored in full.
    """
    by_batch = Window.partitionBy("run_id").orderBy("batch_id")
    numbered = (history.select("run_id", "batch_id").distinct()
                .select("run_id", "batch_id", F.lead("batch_id").over(by_batch).alias("next_batch"),
                        ((F.row_number().over(by_batch) - 1) % snapshot_every == 0).alias("in_full")))
    onwards = by_batch.rowsBetween(0, Window.unboundedFollowing)
    return numbered.withColumn("full_batch", F.min(F.when(F.col("in_full"), F.col("batch_id"))).over(onwards))


def count_changes(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Counts that differ from the run's previous batch: ``run_id, batch_id, window_start, movie_id, click_count, added``.

    ``history`` has one write per run and batch. Each batch is joined with the
    one before it, moved on by one, so a window that stays for ever costs no
    task more than one that goes at once. A count that has gone is 0.
    """
    key = ["run_id", "batch_id", *COUNT_KEY]
    before = (history.join(batches.select("run_id", "batch_id", "next_batch").where(F.col("next_batch").isNotNull()), ["run_id", "batch_id"])
              .select("run_id", F.col("next_batch").alias("batch_id"), *COUNT_KEY, F.col("click_count").alias("previous")))
    both = history.select(*key, "click_count").join(before, key, "full")
    now, then = F.coalesce("click_count", F.lit(0).cast("bigint")), F.coalesce("previous", F.lit(0).cast("bigint"))
    return both.select(*key, now.alias("click_count"), (now - then).alias("added")).where(F.col("added") != 0)


def write_change_log(history: DataFrame, root: str, snapshot_every: int = 100) -> None:
    """Write ``changes`` and ``snapshots`` under ``root``, sorted so that one run and batch is read from few files."""
    spark = history.sparkSession
    history_dedup(history).write.parquet(f"{root}/single")
    single = spark.read.parquet(f"{root}/single")
    run_batches(single, snapshot_every).write.parquet(f"{root}/batches")
    batches = spark.read.parquet(f"{root}/batches")
    place = batches.select("run_id", "batch_id", "full_batch", "in_full")
    (count_changes(single, batches).join(place.drop("in_full"), ["run_id", "batch_id"])
     .repartitionByRange("run_id", "batch_id", *COUNT_KEY).sortWithinPartitions("run_id", "batch_id").write.parquet(f"{root}/changes"))
    (single.join(place.where("in_full"), ["run_id", "batch_id"]).select("run_id", "batch_id", *COUNT_KEY, "click_count")
     .repartitionByRange("run_id", "batch_id", *COUNT_KEY).sortWithinPartitions("run_id", "batch_id").write.parquet(f"{root}/snapshots"))


def rebuild_snapshot(spark: SparkSession, root: str, run_id: str, batch_id: int) -> DataFrame:
    """``window_start, movie_id, click_count`` as of one batch: the last full snapshot up to it and the changes since."""
    own = F.col("run_id") == F.lit(run_id)
    full = (spark.read.parquet(f"{root}/batches").where(own & F.col("in_full") & (F.col("batch_id") <= batch_id))
            .agg(F.max("batch_id")).first()[0])
    if full is None:
        raise ValueError(f"run {run_id} has no batch up to {batch_id}")
    base = spark.read.parquet(f"{root}/snapshots").where(own & (F.col("batch_id") == full)).select(*COUNT_KEY, "click_count")
    since = (spark.read.parquet(f"{root}/changes").where(own & (F.col("batch_id") > full) & (F.col("batch_id") <= batch_id))
             .select(*COUNT_KEY, F.col("added").alias("click_count")))
    return base.union(since).groupBy(*COUNT_KEY).agg(F.sum("click_count").alias("click_count")).where(F.col("click_count") != 0)


def broken_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Full snapshots that the one before them and the changes in between don't add up to: ``run_id, batch_id``."""
    snapshots = spark.read.parquet(f"{root}/snapshots")
    full = spark.read.parquet(f"{root}/batches").where("in_full").select("run_id", "batch_id")
    after = full.withColumn("following", F.lead("batch_id").over(Window.partitionBy("run_id").orderBy("batch_id")))
    earlier = (snapshots.join(after, ["run_id", "batch_id"]).where(F.col("following").isNotNull())
               .select("run_id", F.col("following").alias("batch_id"), *COUNT_KEY, "click_count"))
    added = (spark.read.parquet(f"{root}/changes").where(F.col("full_batch").isNotNull())
             .select("run_id", F.col("full_batch").alias("batch_id"), *COUNT_KEY, F.col("added").alias("click_count")))
    stored = snapshots.select("run_id", "batch_id", *COUNT_KEY, (-F.col("click_count")).alias("click_count"))
    left = earlier.union(added).union(stored).groupBy("run_id", "batch_id", *COUNT_KEY).agg(F.sum("click_count").alias("left"))
    return left.where(F.col("left") != 0).select("run_id", "batch_id").distinct()
