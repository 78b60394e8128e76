"""Batch jobs over the click topic: decoding, validation, trending counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import clicks as ops
from marquee.operators import sketches, trending
from marquee.session import work_path
from marquee.sources.tables import read_table


def _messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "click_messages")


def valid_clicks(spark: SparkSession, tables: str, keep_ingest_time: bool = False) -> DataFrame:
    """The valid clicks of the whole topic, each distinct message once."""
    return ops.decode_clicks(_messages(spark, tables), keep_ingest_time)


def decode_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the whole click topic into ``topic_partition, topic_offset, movie_id, click_time``."""
    return valid_clicks(spark, tables)


def click_decode_report(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Messages per decode outcome; dropped messages are kept in a quarantine table.

    The outcome of every distinct message is written once, partitioned by
    outcome; the quarantine is every partition but ``valid``, and the report
    only has to count rows per partition of that written table.
    """
    target = quarantine or work_path(spark, "click_outcomes")
    ops.message_outcomes(_messages(spark, tables)).write.partitionBy("outcome").parquet(target)
    written = spark.read.parquet(target)
    return ops.click_decode_report(written)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Dropped messages of a decode report: ``topic_partition, topic_offset, outcome``."""
    return ops.quarantined_messages(spark.read.parquet(path))


def sliding_click_counts(spark: SparkSession, tables: str, size: str = "1 hour",
                         slide: str = "15 minutes") -> DataFrame:
    """Valid clicks per movie in sliding event-time windows (one hour by 15 minutes here)."""
    counts = trending.windowed_counts(valid_clicks(spark, tables), size, slide)
    return counts.select("window_start", "window_end", "movie_id", "click_count")


def trending_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid clicks per movie in the dashboard's 10-second windows sliding by 5."""
    return trending.windowed_counts(valid_clicks(spark, tables), "10 seconds", "5 seconds")


def true_click_top10(spark: SparkSession, tables: str) -> DataFrame:
    """The ten movies with the most valid clicks, each click counted once."""
    return trending.top_movies(trending.movie_click_counts(valid_clicks(spark, tables)), 10)


def hourly_top10(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most clicked movies in each event-time hour."""
    return trending.hourly_top(valid_clicks(spark, tables), 10)


def click_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Arrival delay of valid clicks per event hour, for choosing a watermark."""
    return ops.click_lateness(valid_clicks(spark, tables, keep_ingest_time=True))


def window_peak_per_movie(spark: SparkSession, tables: str) -> DataFrame:
    """Each movie's busiest 10-second trending window."""
    counts = trending_window_counts(spark, tables)
    return trending.window_peak_per_movie(counts, windows_per_click=2)


def busiest_windows(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty largest (window, movie) counts of the trending stream's final state."""
    return trending.busiest_windows(trending_window_counts(spark, tables), 20)


def approx_top_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Movies with at least one percent of valid clicks, from bounded-memory summaries."""
    return sketches.heavy_hitters(valid_clicks(spark, tables), share=0.01)


def topic_hourly_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, messages and decodable messages per topic partition and arrival hour."""
    return ops.topic_hourly_volume(_messages(spark, tables))


def repeated_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Identical payloads stored at more than one offset."""
    return ops.repeated_payloads(_messages(spark, tables))


def trending_after_one_batch(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Trending answer after one micro-batch of the streaming job.

    Window counts of the whole topic summed per movie (each click counted
    in its two windows), ranked and labelled as the dashboard shows them.
    """
    counts = trending_window_counts(spark, tables)
    return trending.ranked_leaderboard(trending.click_totals(counts), n)

