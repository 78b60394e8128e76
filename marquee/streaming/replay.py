"""Click-log files as a stream: each data line becomes one message in the topic, however often the job restarts.

The checkpoint remembers which files have been read. Lines that are already
in the topic are left out as well, so neither a batch that runs again nor a
file that is stored a second time sends a line twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.operators.clicklog import replay_messages
from marquee.sources import versioned
from marquee.streaming.jobs import Trigger

LINE_KEY = ["file_name", "line_no"]
TOPIC_SINK = "topic_partition int, topic_offset bigint, ingest_time timestamp, value binary, file_name string, line_no bigint"
QUARANTINE_SINK = "file_name string, line_no bigint, n_fields int"


def read_log_lines(spark: SparkSession, table: str) -> DataFrame:
    """A table of log lines as a stream: a folder that gains part files, or a single file."""
    if versioned.is_folder(spark, table):
        return spark.readStream.schema(schemas.CLICK_LOG_LINES).parquet(table)
    folder, name = table.rsplit("/", 1)
    return spark.readStream.schema(schemas.CLICK_LOG_LINES).option("pathGlobFilter", name).parquet(folder)


def log_line_writer(topic: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body that appends new lines to the topic, and those without exactly two fields to the quarantine.

    Stored lines are looked up between the least and greatest file name of
    the batch. Log files are named by day, so that is a small part of them.
    """
    def append_new(rows: DataFrame, path: str, schema: str, first: str, last: str) -> None:
        stored = versioned.read_sink(rows.sparkSession, path, schema)
        known = stored.where(F.col("file_name").between(first, last)).select(*LINE_KEY)
        fresh = rows.join(known, LINE_KEY, "left_anti")
        if "topic_offset" in stored.columns:
            taken = stored.agg(F.coalesce(F.max("topic_offset") + 1, F.lit(0))).first()[0]
            fresh = fresh.select(F.lit(0).alias("topic_partition"), (F.lit(taken) + F.monotonically_increasing_id()).alias("topic_offset"),
                                 F.current_timestamp().alias("ingest_time"), F.col("value").cast("binary").alias("value"), *LINE_KEY)
        fresh.write.mode("append").parquet(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = replay_messages(batch).dropDuplicates(LINE_KEY).persist()
        try:
            first, last = lines.agg(F.min("file_name"), F.max("file_name")).first()
            if first is not None:
                append_new(lines.where("n_fields = 2").select(*LINE_KEY, "value"), topic, TOPIC_SINK, first, last)
                append_new(lines.where("n_fields <> 2").select(*LINE_KEY, "n_fields"), quarantine, QUARANTINE_SINK, first, last)
        finally:
            lines.unpersist()
    return write


def start_log_replay(spark: SparkSession, table: str, root: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Send the lines of ``table`` to ``<root>/topic``, which the other streaming jobs read.

    A restart with the same ``root`` goes on with new part files. A table
    that is a single file is read again whenever the file has changed.
    """
    if not versioned.exists(spark, f"{root}/topic"):
        spark.createDataFrame([], TOPIC_SINK).write.parquet(f"{root}/topic")
    checkpoint = f"{root}/checkpoint/{versioned.file_stamp(spark, table)}"
    writer = (read_log_lines(spark, table).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(log_line_writer(f"{root}/topic", f"{root}/quarantine")))
    return trigger.apply(writer).start()
