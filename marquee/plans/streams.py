"""Streaming jobs run over a folder of landed click messages.

Each function starts its query against the ``click_messages`` table of the
folder, runs it to the end of the available input (``availableNow``), and
returns what the query left in its sink.  Pass another ``Trigger`` to keep a
query running on a live topic instead; checkpoints and sinks go to a fresh
folder under the session's checkpoint root unless ``root`` is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import clicks as click_ops
from marquee.operators import trending
from marquee.operators.history import HISTORY_COLUMNS
from marquee.session import work_path
from marquee.sources import versioned
from marquee.sources.stream import read_click_stream
from marquee.sources.tables import table_path
from marquee.streaming import boards, jobs
from marquee.streaming.jobs import Trigger
from marquee.streaming.replay import TOPIC_SINK, start_log_replay

RUN_TO_END = Trigger(available_now=True)
TOPIC_FILE = "click_messages.parquet"


def _messages(spark: SparkSession, tables: str, file_glob: str, max_files: int | None) -> DataFrame:
    """The topic of a folder of tables: one file, or a folder of part files, as any large table is stored."""
    table = table_path(tables, "click_messages")
    if file_glob == TOPIC_FILE and versioned.is_folder(spark, table):
        return read_click_stream(spark, table, max_files_per_trigger=max_files)
    return read_click_stream(spark, tables, file_glob=file_glob, max_files_per_trigger=max_files)


def _run_hot_movie_stream(spark: SparkSession, tables: str, root: str | None, trigger: Trigger,
                          file_glob: str, max_files: int | None, console_rows: int,
                          dedup_horizon: str | None = None) -> tuple[str, str]:
    root = root or work_path(spark, "hot_movie_stream")
    history, checkpoint = f"{root}/history", f"{root}/checkpoint"
    query = jobs.start_hot_movie_stream(_messages(spark, tables, file_glob, max_files), history, checkpoint,
                                        run_id=str(uuid.uuid4()), trigger=trigger, console_rows=console_rows,
                                        dedup_horizon=dedup_horizon)
    query.awaitTermination()
    return history, checkpoint


def hot_movie_stream(spark: SparkSession, tables: str, root: str | None = None, trigger: Trigger = RUN_TO_END,
                     file_glob: str = TOPIC_FILE, max_files: int | None = None,
                     console_rows: int = 20, dedup_horizon: str | None = None) -> DataFrame:
    """Streaming trending counts; returns the final snapshot of the window counts.

    ``dedup_horizon`` (for example ``"1 hour"``) bounds the state that removes
    copies of a message, for topics whose copies arrive within that time.
    """
    history, checkpoint = _run_hot_movie_stream(spark, tables, root, trigger, file_glob, max_files, console_rows,
                                                dedup_horizon)
    snapshot = jobs.final_snapshot(spark, history, checkpoint)
    return snapshot.select("window_start", "window_end", F.col("movie_id").cast("int").alias("movie_id"),
                           "click_count")


def stream_snapshot_history(spark: SparkSession, tables: str, root: str | None = None,
                            trigger: Trigger = RUN_TO_END, file_glob: str = TOPIC_FILE,
                            max_files: int | None = None) -> DataFrame:
    """The history the trending stream appends: one full snapshot per micro-batch."""
    history, checkpoint = _run_hot_movie_stream(spark, tables, root, trigger, file_glob, max_files, 0)
    rows = versioned.read_sink(spark, history, jobs.HISTORY_SINK).where(F.col("stream_key") == jobs.stream_key(checkpoint))
    return rows.select(*HISTORY_COLUMNS)


def clean_click_stream(spark: SparkSession, tables: str, root: str | None = None, trigger: Trigger = RUN_TO_END,
                       file_glob: str = TOPIC_FILE, max_files: int | None = None) -> DataFrame:
    """Decoded clicks appended to a clean table (undecodable ones quarantined)."""
    root = root or work_path(spark, "clean_click_stream")
    query = jobs.start_clean_click_stream(_messages(spark, tables, file_glob, max_files), f"{root}/clean",
                                          f"{root}/quarantine", f"{root}/checkpoint", trigger)
    query.awaitTermination()
    return versioned.read_sink(spark, f"{root}/clean", jobs.CLEAN_SINK).select("topic_partition", "topic_offset", "movie_id", "click_time")


def minute_click_counts_stream(spark: SparkSession, tables: str, root: str | None = None,
                               trigger: Trigger = RUN_TO_END, file_glob: str = TOPIC_FILE,
                               max_files: int | None = None, dedup_horizon: str | None = None) -> DataFrame:
    """Per-minute click counts per movie, kept as an updatable keyed result."""
    root = root or work_path(spark, "minute_click_counts")
    query = jobs.start_minute_counts(_messages(spark, tables, file_glob, max_files), f"{root}/counts",
                                     f"{root}/checkpoint", trigger, dedup_horizon)
    query.awaitTermination()
    return jobs.current_minute_counts(spark, f"{root}/counts")


def live_top10_stream(spark: SparkSession, tables: str, root: str | None = None, trigger: Trigger = RUN_TO_END,
                      file_glob: str = TOPIC_FILE, max_files: int | None = None,
                      dedup_horizon: str | None = None) -> DataFrame:
    """Continuously republished top ten by valid clicks; returns the final board."""
    root = root or work_path(spark, "live_top10")
    query = jobs.start_live_top10(_messages(spark, tables, file_glob, max_files), f"{root}/board",
                                  f"{root}/checkpoint", trigger, dedup_horizon=dedup_horizon)
    query.awaitTermination()
    if versioned.current_version(spark, f"{root}/board") is None:
        return spark.createDataFrame([], "rank int, movie_id int, click_count bigint")
    board = versioned.read_current(spark, f"{root}/board")
    return board.select(F.col("rank").cast("int").alias("rank"), F.col("movie_id").cast("int").alias("movie_id"),
                        "click_count")


def watermarked_click_counts(spark: SparkSession, tables: str, root: str | None = None,
                             trigger: Trigger = RUN_TO_END, delay: str = "10 minutes",
                             file_glob: str = TOPIC_FILE, max_files: int | None = None,
                             mode: str = "append") -> DataFrame:
    """Trending counts with a watermark: late clicks dropped, state evicted.

    In ``append`` mode only closed windows are returned; in ``update`` mode
    the keyed table holds the latest count of every window seen.
    """
    root = root or work_path(spark, "watermarked_click_counts")
    query = jobs.start_watermarked_counts(_messages(spark, tables, file_glob, max_files), f"{root}/counts",
                                          f"{root}/checkpoint", delay=delay, trigger=trigger, mode=mode)
    query.awaitTermination()
    return versioned.read_sink(spark, f"{root}/counts", jobs.WINDOW_SINK).select(
        "window_start", "window_end", F.col("movie_id").cast("int").alias("movie_id"), "click_count")


def click_log_to_dashboard(spark: SparkSession, tables: str, root: str | None = None, n: int = 10) -> DataFrame:
    """From raw click-log files to the dashboard: send new lines to a topic, stream it, rank its last snapshot.

    Run again with the same ``root``, the job goes on where it stopped and
    counts only lines that have arrived since.
    """
    root = root or work_path(spark, "click_log_to_dashboard")
    start_log_replay(spark, table_path(tables, "click_log_lines"), f"{root}/replay", RUN_TO_END).awaitTermination()
    history, checkpoint = _run_hot_movie_stream(spark, f"{root}/replay/topic", f"{root}/stream", RUN_TO_END, "*.parquet", None, 0)
    totals = trending.click_totals(jobs.final_snapshot(spark, history, checkpoint))
    board = trending.ranked_leaderboard(totals, n)
    return board.select(F.col("rank").cast("int").alias("rank"), F.col("movie_id").cast("int").alias("movie_id"), "label", "click_count")


def trending_batch_and_live(spark: SparkSession, tables: str, root: str | None = None, cutoff: str = "2026-03-08 00:00:00", n: int = 10,
                            max_files: int | None = None) -> DataFrame:
    """One ranking from closed days and live clicks: log files count before ``cutoff`` (UTC), the topic from then on.

    Each layer keeps its own table of counts under ``root``. Run again with the same
    ``root``, only new log files and new messages are read, and none counts twice.
    """
    root = root or work_path(spark, "trending_batch_and_live")
    start_log_replay(spark, table_path(tables, "click_log_lines"), f"{root}/replay", RUN_TO_END).awaitTermination()
    live = clean_click_stream(spark, tables, f"{root}/live", max_files=max_files)
    edge = F.lit(f"{cutoff}Z").cast("timestamp")
    logged = click_ops.decode_clicks(spark.read.schema(TOPIC_SINK).parquet(f"{root}/replay/topic"))
    layers = {"batch": logged.where(F.col("click_time") < edge), "live": live.where(F.col("click_time") >= edge)}
    for name, clicks in layers.items():
        versioned.publish(spark, trending.movie_click_counts(clicks), f"{root}/{name}_counts")
    parts = [versioned.read_current(spark, f"{root}/{name}_counts").select("movie_id", F.lit(name).alias("layer"), "click_count") for name in layers]

    def of(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("layer") == name, F.col("click_count"))), F.lit(0)).alias(f"{name}_clicks")

    totals = parts[0].union(parts[1]).groupBy("movie_id").agg(of("batch"), of("live"), F.sum("click_count").alias("click_count"))
    board = trending.ranked_leaderboard(totals.select("movie_id", "click_count"), n)
    return board.join(totals.drop("click_count"), "movie_id").select(F.col("rank").cast("int").alias("rank"), "movie_id", "label", "batch_clicks", "live_clicks", "click_count")


def live_board_changes(spark: SparkSession, tables: str, root: str | None = None, trigger: Trigger = RUN_TO_END,
                       file_glob: str = TOPIC_FILE, max_files: int | None = None) -> DataFrame:
    """The live top ten at every five-second tick of arrival time at which it has changed."""
    root = root or work_path(spark, "live_board_changes")
    boards.start_board_feed(_messages(spark, tables, file_glob, max_files), root, trigger).awaitTermination()
    return boards.published_boards(spark, root)
