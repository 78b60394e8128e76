"""Jobs over the raw click-log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import clicklog as ops
from marquee.session import work_path
from marquee.sources.stream import publish_clicks
from marquee.sources.tables import read_table


def click_log_replay(spark: SparkSession, tables: str, target: str | None = None,
                     kafka_servers: str | None = None) -> DataFrame:
    """Turn every data line into the producer's JSON message and write the messages.

    Every data line is written once to ``<target>/lines`` with its field
    count: lines with exactly two fields carry their message, the others are
    the quarantine (file and line number) instead of stopping the run.
    The messages go to the click topic: Kafka when ``kafka_servers`` is given,
    else the folder ``<target>/topic``, which the streaming jobs read.  A write
    failure raises.  Returns the messages, keyed by file and line.
    """
    root = target or work_path(spark, "click_log_replay")
    ops.replay_messages(read_table(spark, tables, "click_log_lines")).write.parquet(f"{root}/lines")
    written = spark.read.parquet(f"{root}/lines")
    messages = written.where(F.col("n_fields") == 2).select("file_name", "line_no", "value")
    publish_clicks(messages, f"{root}/topic", kafka_servers=kafka_servers)
    return messages


def click_log_quarantine(spark: SparkSession, replay_target: str) -> DataFrame:
    """Lines a replay could not encode: ``file_name, line_no, n_fields``."""
    lines = spark.read.parquet(f"{replay_target}/lines")
    return lines.where(F.col("n_fields") != 2).select("file_name", "line_no", "n_fields")


def click_log_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per file and class: data, header, empty, mis-shaped, bad id or time."""
    return ops.click_log_quality_report(read_table(spark, tables, "click_log_lines"))
