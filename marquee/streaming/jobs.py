"""Streaming trending, clean-click and leaderboard jobs.

Copies of a message (same partition and offset) are removed with keyed
streaming de-duplication.  Without a horizon this state holds every message
key seen, so it is kept on disk; with ``dedup_horizon`` the
key also carries ``ingest_time`` under a watermark, which bounds the state:
copies share their ingest time, so a copy is dropped either by the state or
by being older than the watermark.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.functions.time import utc_date, utc_hour_of_day, utc_minute
from marquee.operators import clicks as click_ops
from marquee.operators import trending
from marquee.operators.clicks import MESSAGE_KEY
from marquee.session import checkpoint_root, state_on_disk
from marquee.sources import versioned

DEFAULT_TRIGGER = "5 seconds"

# What the jobs write.  Sinks are read with these, so one that has no rows yet reads as empty.
HISTORY_SINK = ("run_id string, written_at timestamp, window_start timestamp, window_end timestamp, movie_id bigint, "
                "click_count bigint, stream_key string, batch_id bigint")
CLEAN_SINK = "topic_offset bigint, movie_id int, click_time timestamp, topic_partition int, offset_range bigint"
QUARANTINE_SINK = "topic_offset bigint, outcome string, topic_partition int, offset_range bigint"
MINUTE_SINK = "minute_start timestamp, movie_id int, click_count bigint, day date, hour int"
WINDOW_SINK = "window_start timestamp, window_end timestamp, movie_id int, click_count bigint"
# Offsets of a topic partition that share a folder of the clean-click tables.
OFFSETS_PER_FOLDER = 10_000_000
# Files that one hour of a keyed table is written as, each by its own task.
FILES_PER_HOUR = 8


@dataclass(frozen=True)
class Trigger:
    """How often micro-batches run: every ``interval``, or once over what is there."""

    interval: str = DEFAULT_TRIGGER
    available_now: bool = False

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)

    def start(self, writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
        """Start a query whose state may outgrow the executors' memory."""
        with state_on_disk(spark):
            return self.apply(writer).start()


def stream_key(checkpoint: str) -> str:
    """A stable name for one streaming query, derived from its checkpoint.

    Restarts from the same checkpoint share it, so a re-run batch replaces
    its earlier partial write instead of adding to it.
    """
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


def unique_clicks(messages: DataFrame, dedup_horizon: str | None = None,
                  keep_ingest_time: bool = False) -> DataFrame:
    """Valid clicks of a message stream, each message once."""
    decoded = click_ops.valid_clicks(click_ops.decode_messages(messages))
    cols = ["topic_partition", "topic_offset", "movie_id", "click_time", "ingest_time"]
    if dedup_horizon:
        deduped = (decoded.select(*cols).withWatermark("ingest_time", dedup_horizon)
                   .dropDuplicates(MESSAGE_KEY + ["ingest_time"]))
    else:
        deduped = decoded.select(*cols).dropDuplicates(MESSAGE_KEY)
    return deduped if keep_ingest_time else deduped.drop("ingest_time")


def _overwrite_batch(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (idempotent per batch)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


# ---------------------------------------------------------------- trending


def trending_counts(messages: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                    dedup_horizon: str | None = None) -> DataFrame:
    """Sliding-window click counts of a message stream (no watermark: late clicks count)."""
    return trending.sliding_click_counts(unique_clicks(messages, dedup_horizon), size, slide)


def snapshot_writer(history: str, key: str, run_id: str, console_rows: int = 20,
                    keep: str = "history") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body that stores each complete snapshot.

    A batch holds the counts of all panes.  Per batch: skip it if empty, sum
    the panes of each window, flatten the window struct, add run and batch ids
    and the write time, and show the largest counts as the console view.
    With ``keep="history"`` the snapshot replaces that batch's partition of
    the history (so a restart never appends a written batch twice); with
    ``keep="latest"`` it is published as the new version of a one-snapshot
    table.  Write errors propagate and stop the query.
    """
    if keep not in ("history", "latest"):
        raise ValueError(f"keep must be 'history' or 'latest', not {keep!r}")

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshot = trending.flatten_windows(trending.windows_of_panes(batch)).persist()
        try:
            if snapshot.isEmpty():
                return
            rows = snapshot.select(F.lit(run_id).alias("run_id"), F.lit(batch_id).cast("bigint").alias("batch_id"),
                                   F.current_timestamp().alias("written_at"), "window_start", "window_end",
                                   F.col("movie_id").cast("bigint").alias("movie_id"), "click_count",
                                   F.lit(key).alias("stream_key"))
            if keep == "history":
                _overwrite_batch(rows, history, ["stream_key", "batch_id"])
            else:
                versioned.publish(batch.sparkSession, rows, history)
            if console_rows:
                print(f"-- batch {batch_id}: {snapshot.count()} window counts")
                trending.sort_window_counts(snapshot).show(console_rows, truncate=False)
        finally:
            snapshot.unpersist()
    return write


def start_hot_movie_stream(messages: DataFrame, history: str, checkpoint: str, run_id: str,
                           trigger: Trigger = Trigger(), console_rows: int = 20,
                           dedup_horizon: str | None = None, keep: str = "history") -> StreamingQuery:
    """The trending job: window counts in complete mode, every snapshot stored.

    Both outputs (snapshot table and console view) are fed by one
    ``foreachBatch``, so the aggregation state is kept once.  The state counts
    panes of one slide: a click is in one pane but in two windows.
    """
    counts = trending.pane_click_counts(unique_clicks(messages, dedup_horizon))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(snapshot_writer(history, stream_key(checkpoint), run_id, console_rows, keep)))
    return trigger.start(writer, messages.sparkSession)


def final_snapshot(spark: SparkSession, history: str, checkpoint: str) -> DataFrame:
    """The last snapshot a trending query wrote: its state after all input."""
    rows = versioned.read_sink(spark, history, HISTORY_SINK).where(F.col("stream_key") == stream_key(checkpoint))
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(last).cast("bigint"))


def console_sink(counts: DataFrame, checkpoint: str, trigger: Trigger = Trigger(),
                 rows: int = 20) -> StreamingQuery:
    """Print every snapshot of the window counts, largest first, as its own query."""
    flat = trending.sort_window_counts(trending.flatten_windows(counts))
    writer = (flat.writeStream.outputMode("complete").format("console")
              .option("truncate", "false").option("numRows", rows).option("checkpointLocation", checkpoint))
    return trigger.start(writer, counts.sparkSession)


def fan_out(starters: list[Callable[[], StreamingQuery]], spark: SparkSession,
            timeout: float | None = None) -> list[StreamingQuery]:
    """Start several queries over one source and wait until any of them ends."""
    queries = [start() for start in starters]
    spark.streams.awaitAnyTermination(timeout)
    return queries


# ------------------------------------------------------------ clean clicks


def clean_click_writer(clean: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body appending new clean clicks and new quarantined messages.

    Rows already in the tables (a message repeated across batches, or a batch
    re-run after a restart) are removed with an anti join limited to the
    topic partitions and offset ranges of the batch. Each range has its own
    folder, and only those folders are listed and read, however long the
    stream has run.
    """
    def append_new(rows: DataFrame, path: str, schema: str, spark: SparkSession) -> None:
        rows = rows.withColumn("offset_range", F.floor(F.col("topic_offset") / OFFSETS_PER_FOLDER))
        touched = rows.select("topic_partition", "offset_range").distinct().collect()
        folders = [f"{path}/topic_partition={t.topic_partition}/offset_range={t.offset_range}" for t in touched]
        written = [f for f in folders if versioned.exists(spark, f)]
        if written:
            existing = spark.read.schema(schema).option("basePath", path).parquet(*written).select(*MESSAGE_KEY)
            rows = rows.join(existing, MESSAGE_KEY, "left_anti")
        rows.write.mode("append").partitionBy("topic_partition", "offset_range").parquet(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = batch.persist()
        try:
            valid = (decoded.where(F.col("outcome") == "valid")
                     .select(*MESSAGE_KEY, "movie_id", "click_time").dropDuplicates(MESSAGE_KEY))
            dropped = (decoded.where(F.col("outcome") != "valid")
                       .select(*MESSAGE_KEY, "outcome").dropDuplicates(MESSAGE_KEY))
            append_new(valid, clean, CLEAN_SINK, spark)
            append_new(dropped, quarantine, QUARANTINE_SINK, spark)
        finally:
            decoded.unpersist()
    return write


def start_clean_click_stream(messages: DataFrame, clean: str, quarantine: str, checkpoint: str,
                             trigger: Trigger = Trigger()) -> StreamingQuery:
    """Append decoded clicks to a clean table and undecodable ones to a quarantine."""
    decoded = click_ops.decode_messages(messages).select(*MESSAGE_KEY, "movie_id", "click_time", "outcome")
    writer = (decoded.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(clean_click_writer(clean, quarantine)))
    return trigger.apply(writer).start()


# ------------------------------------------------------------ minute counts


def keyed_merge_writer(table: str, key: list[str], time_col: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body that merges updated rows into a keyed table.

    The table holds one row per ``key`` and is partitioned by the UTC day
    and hour of ``time_col``.  A batch rewrites only the hours its rows
    touch (usually the current one, plus any hour a late click reaches): the
    stored rows of those hours whose key was not updated, plus the updated
    rows.  Merged hours are checkpointed before the write, so the table is
    never read and overwritten by the same plan; re-running a batch gives
    the same table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updated = (batch.withColumn("day", utc_date(F.col(time_col)))
                   .withColumn("hour", utc_hour_of_day(F.col(time_col))).persist())
        try:
            slot = F.concat_ws("/", F.col("day").cast("string"), F.col("hour").cast("string"))
            touched = [r.slot for r in updated.select(slot.alias("slot")).distinct().collect()]
            if not touched:
                return
            merged = updated
            if versioned.exists(spark, table):
                stored = spark.read.parquet(table).where(slot.isin(touched))
                kept = stored.join(updated.select(*key), key, "left_anti")
                checkpoint_root(spark)
                merged = kept.unionByName(updated).checkpoint(eager=True)
            # A few writers per hour: no task gets a whole busy hour, and no hour a file from every task.
            spread = F.pmod(F.xxhash64(*key), F.lit(FILES_PER_HOUR))
            (merged.repartition("day", "hour", spread).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("day", "hour").parquet(table))
        finally:
            updated.unpersist()
    return write


def start_minute_counts(messages: DataFrame, table: str, checkpoint: str, trigger: Trigger = Trigger(),
                        dedup_horizon: str | None = None) -> StreamingQuery:
    """Per-minute click counts per movie, merged into a keyed table each batch.

    Tumbling one-minute windows with no watermark, so late clicks update old
    minutes.  Update mode emits only the changed (minute, movie) counts,
    which ``keyed_merge_writer`` merges into the table.
    """
    counts = (unique_clicks(messages, dedup_horizon)
              .groupBy(utc_minute(F.col("click_time")).alias("minute_start"), "movie_id")
              .agg(F.count(F.lit(1)).alias("click_count")))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(keyed_merge_writer(table, ["minute_start", "movie_id"], "minute_start")))
    return trigger.start(writer, messages.sparkSession)


def current_minute_counts(spark: SparkSession, table: str) -> DataFrame:
    """The keyed result of ``start_minute_counts``: one row per minute and movie."""
    return versioned.read_sink(spark, table, MINUTE_SINK).select(
        "minute_start", (F.col("minute_start") + F.expr("INTERVAL 1 MINUTE")).alias("minute_end"),
        "movie_id", "click_count")


# --------------------------------------------------------- live leaderboard


def leaderboard_writer(spark: SparkSession, board_root: str, n: int = 10, keep: int = 20) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body that republishes the top ``n`` after every batch.

    Counts only grow, so the new board is the top ``n`` of the previous board
    and the movies updated in this batch: a few rows per batch, whatever the
    number of movies.  Re-running a batch gives the same board.  Of the boards
    that this writer has published, the last ``keep`` stay for their readers.
    """
    published: deque[str] = deque()

    def write(batch: DataFrame, batch_id: int) -> None:
        updated = batch.select("movie_id", "click_count")
        if versioned.current_version(spark, board_root):
            previous = versioned.read_current(spark, board_root).select("movie_id", "click_count")
            updated = updated.unionByName(previous)
        merged = updated.groupBy("movie_id").agg(F.max("click_count").alias("click_count"))
        board = trending.top_movies(merged, n)
        published.append(versioned.publish(spark, board.coalesce(1), board_root))
        if len(published) > keep:
            versioned.retire(spark, published.popleft())
    return write


def start_live_top10(messages: DataFrame, board_root: str, checkpoint: str, trigger: Trigger = Trigger(),
                     n: int = 10, dedup_horizon: str | None = None) -> StreamingQuery:
    """Continuously updated top ``n`` movies by valid clicks, each click once."""
    counts = trending.movie_click_counts(unique_clicks(messages, dedup_horizon))
    spark = messages.sparkSession
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(leaderboard_writer(spark, board_root, n)))
    return trigger.start(writer, spark)


# ---------------------------------------------------- watermarked counts


def start_watermarked_counts(messages: DataFrame, output: str, checkpoint: str, delay: str = "10 minutes",
                             size: str = "10 seconds", slide: str = "5 seconds",
                             trigger: Trigger = Trigger(), mode: str = "append") -> StreamingQuery:
    """Sliding counts with a watermark on click time; state is evicted, late clicks dropped.

    State is kept on disk, as one batch may bring a whole topic.  It is evicted
    once the watermark passes a window's end, and clicks arriving after that
    are dropped.  Copies of a message are removed within the same watermark,
    which keeps the de-duplication state bounded too.
    ``mode="append"`` writes each window once, when it closes, to a Parquet
    folder; ``mode="update"`` merges every changed window count into a
    keyed table (one row per window and movie) as soon as it changes.
    """
    if mode not in ("append", "update"):
        raise ValueError(f"mode must be 'append' or 'update', not {mode!r}")
    clicks = (click_ops.valid_clicks(click_ops.decode_messages(messages))
              .select(*MESSAGE_KEY, "movie_id", "click_time")
              .withWatermark("click_time", delay)
              .dropDuplicatesWithinWatermark(MESSAGE_KEY))
    counts = trending.flatten_windows(trending.sliding_click_counts(clicks, size, slide))
    if mode == "update":
        writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(keyed_merge_writer(output, ["window_start", "movie_id"], "window_start")))
    else:
        writer = (counts.writeStream.outputMode("append").format("parquet")
                  .option("path", output).option("checkpointLocation", checkpoint))
    return trigger.start(writer, messages.sparkSession)
