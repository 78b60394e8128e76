"""The click topic as a stream, and the producer side that feeds it.

On a cluster the topic is Kafka; offline (and in tests) the landed topic is a
folder of Parquet files with the same columns, read by Spark's file source.
Both give ``topic_partition, topic_offset, ingest_time, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas


def read_click_stream(spark: SparkSession, source: str, *, kafka_servers: str | None = None,
                      topic: str = "movie_logs", max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None, file_glob: str = "*.parquet") -> DataFrame:
    """Subscribe to the click topic from its earliest offset.

    With ``kafka_servers`` the topic is read from Kafka (lost offsets are
    tolerated, as messages past retention cannot be recovered); otherwise
    ``source`` is a folder of landed Parquet messages whose files match
    ``file_glob``.
    """
    if kafka_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load().select(
            F.col("partition").cast("int").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("timestamp").alias("ingest_time"),
            "value")
    reader = spark.readStream.schema(schemas.CLICK_MESSAGES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def publish_clicks(messages: DataFrame, target: str, *, kafka_servers: str | None = None,
                   topic: str = "movie_logs") -> None:
    """Send keyless text messages (a ``value`` column) to the click topic.

    Without ``kafka_servers`` the messages are written to the folder ``target``
    in the landed form that ``read_click_stream`` reads, each under its own
    offset; an existing folder is an error, so a failed or repeated write
    never goes unnoticed.
    """
    values = messages.select(F.col("value").cast("string").alias("value"))
    if kafka_servers:
        (values.write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", topic).save())
    else:
        landed = values.select(F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("topic_offset"),
                               F.current_timestamp().alias("ingest_time"), F.col("value").cast("binary").alias("value"))
        landed.write.mode("errorifexists").parquet(target)
