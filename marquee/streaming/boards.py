"""A push feed for the dashboard: the live board is published for the ticks at which it has changed.

A tick is every few seconds of arrival time, and its board counts the clicks
that arrived before it. Messages are taken in the order of their arrival. A
tick is published once a later click shows that it is complete; the clicks
since the last complete tick wait in the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.common import with_sequence
from marquee.operators.history import boards_over_time
from marquee.operators.trending import LABEL_PREFIX
from marquee.sources import versioned
from marquee.streaming.jobs import Trigger, unique_clicks

BOARDS = "tick timestamp, rank int, movie_id int, label string, click_count bigint, batch_id bigint"
# Clicks per movie: up to the last complete tick (``tick`` null), and since then.
STATE = "movie_id int, tick timestamp, click_count bigint, batch_id bigint"


def changed_boards(counts: DataFrame, n: int = 10) -> DataFrame:
    """``tick, rank, movie_id, label, click_count`` of each tick whose top ``n`` differs from that of the tick before.

    ``counts`` has ``tick``, ``movie_id`` and ``click_count``, the clicks that the
    tick adds; rows without a tick are what was counted before all ticks.
    """
    summed = counts.groupBy("tick", "movie_id").agg(F.sum("click_count").alias("delta"))
    ticks = with_sequence(summed.select("tick").distinct(), ["tick"], "seq")  # nulls come first
    last = ticks.agg(F.max("seq")).first()[0]
    if last is None:
        return counts.sparkSession.createDataFrame([], BOARDS).drop("batch_id")
    deltas = summed.join(ticks.withColumnRenamed("tick", "_tick"), F.col("tick").eqNullSafe(F.col("_tick"))).select("seq", "movie_id", "delta")
    boards = boards_over_time(deltas, last, n)
    before = boards.select((F.col("at_seq") + 1).alias("at_seq"), F.col("board").alias("previous"))
    changed = (boards.join(before, "at_seq", "left").where(~F.col("board").eqNullSafe(F.col("previous")))
               .join(ticks.withColumnRenamed("seq", "at_seq"), "at_seq").where(F.col("tick").isNotNull()))
    return (changed.select("tick", F.inline("board"))
            .select("tick", F.col("pos").cast("int").alias("rank"), F.col("movie_id").cast("int").alias("movie_id"),
                    F.concat(F.lit(LABEL_PREFIX), F.col("movie_id").cast("string")).alias("label"), F.col("total").alias("click_count")))


def board_writer(spark: SparkSession, root: str, seconds: int, n: int) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body: publish the changed boards of all complete ticks, then move the state on.

    Boards replace their batch's folder, and a batch that the state already
    holds is skipped, so a restart publishes no board twice and skips none.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        state = versioned.read_current(spark, f"{root}/state") if versioned.current_version(spark, f"{root}/state") else spark.createDataFrame([], STATE)
        done, opened = state.agg(F.max("batch_id"), F.max("tick")).first()
        if done is not None and done >= batch_id:
            return
        tick = F.timestamp_seconds((F.floor(F.unix_seconds("ingest_time") / seconds) + 1) * seconds)
        # A message that arrives out of order counts from the open tick on: earlier boards are out.
        arrived = batch.select("movie_id", (F.greatest(tick, F.lit(opened)) if opened else tick).alias("tick"), F.lit(1).cast("bigint").alias("click_count"))
        counts = (state.select("movie_id", "tick", "click_count").union(arrived).groupBy("movie_id", "tick")
                  .agg(F.sum("click_count").alias("click_count")).persist())
        try:
            newest = counts.agg(F.max("tick")).first()[0]
            if newest is None:
                return
            complete = F.col("tick").isNull() | (F.col("tick") < F.lit(newest))
            boards = changed_boards(counts.where(complete), n).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            (boards.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/boards"))
            moved = counts.select("movie_id", F.when(~complete, F.col("tick")).alias("tick"), "click_count")
            versioned.publish(spark, moved.groupBy("movie_id", "tick").agg(F.sum("click_count").alias("click_count"))
                              .withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{root}/state")
        finally:
            counts.unpersist()
    return write


def start_board_feed(messages: DataFrame, root: str, trigger: Trigger = Trigger(), seconds: int = 5, n: int = 10) -> StreamingQuery:
    """Publish the top ``n`` movies to ``<root>/boards`` whenever they or their counts have changed."""
    clicks = unique_clicks(messages, keep_ingest_time=True)
    writer = clicks.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(board_writer(messages.sparkSession, root, seconds, n))
    return trigger.start(writer, messages.sparkSession)


def published_boards(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """All boards published so far, and that of the open tick as it stands."""
    columns = ["tick", "rank", "movie_id", "label", "click_count"]
    boards = versioned.read_sink(spark, f"{root}/boards", BOARDS).select(*columns)
    if versioned.current_version(spark, f"{root}/state") is None:
        return boards
    return boards.union(changed_boards(versioned.read_current(spark, f"{root}/state"), n).select(*columns))
