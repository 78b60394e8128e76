"""From raw topic messages to valid clicks, and views of the topic itself.

A message is one ``(topic_partition, topic_offset)``.  The landed topic may
hold the same message more than once (re-ingested rows); such copies count
once.  The same payload at another offset is a separate message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.clicks import OUTCOMES, click_fields, decode_columns, message_text
from marquee.functions.time import seconds_between, utc_hour
from marquee.operators.common import spread

MESSAGE_KEY = ["topic_partition", "topic_offset"]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every row with its parsed JSON fields in a ``json`` struct column.

    The struct comes out of a generator over a one-element array, which
    Spark evaluates exactly once per row: filters on the decoded columns
    cannot be pushed below it, so the JSON text is parsed once instead of
    once per reference to a field.
    """
    parsed = F.struct(click_fields(message_text(F.col("value"))).alias("json"))
    return spread(messages, keys=MESSAGE_KEY).select("topic_partition", "topic_offset", "ingest_time", "value",
                                   F.inline(F.array(parsed)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every row with ``movie_id``, ``click_time`` and its decode ``outcome``.

    A narrow projection: no shuffle, works on a stream as well.
    """
    cols = decode_columns(F.col("value"), F.col("json"))
    return parse_messages(messages).select("topic_partition", "topic_offset", "ingest_time",
                                           cols["movie_id"].alias("movie_id"),
                                           cols["click_time"].alias("click_time"),
                                           cols["outcome"].alias("outcome"))


def valid_clicks(decoded: DataFrame) -> DataFrame:
    """Drop rows whose id or time could not be read."""
    return decoded.where(F.col("movie_id").isNotNull() & F.col("click_time").isNotNull())


def decode_clicks(messages: DataFrame, keep_ingest_time: bool = False) -> DataFrame:
    """One row per distinct message that decodes to a click.

    Decoding and projection run before the de-duplication, so only four
    narrow columns are shuffled (never the payload); the shuffle is keyed by
    message, which cannot be skewed.
    """
    cols = ["topic_partition", "topic_offset", "movie_id", "click_time"]
    if keep_ingest_time:
        cols.append("ingest_time")
    return valid_clicks(decode_messages(messages)).select(*cols).dropDuplicates(MESSAGE_KEY)


def message_outcomes(messages: DataFrame) -> DataFrame:
    """``topic_partition, topic_offset, outcome`` once per distinct message.

    The outcome travels as its number, which a hash aggregation can hold.
    """
    names = F.array(*[F.lit(o) for o in OUTCOMES])
    numbered = decode_messages(messages).select(*MESSAGE_KEY, F.array_position(names, F.col("outcome")).cast("int").alias("number"))
    return numbered.dropDuplicates(MESSAGE_KEY).select(*MESSAGE_KEY, F.element_at(names, F.col("number")).alias("outcome"))


def click_decode_report(outcomes: DataFrame) -> DataFrame:
    """Number of distinct messages per decode outcome."""
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_messages"))


def quarantined_messages(outcomes: DataFrame) -> DataFrame:
    """Messages that do not decode, with the reason."""
    return outcomes.where(F.col("outcome") != "valid")


def click_lateness(clicks: DataFrame) -> DataFrame:
    """Arrival-delay profile per event hour (needs ``ingest_time``).

    The delay is ``ingest_time - click_time`` in seconds with microsecond
    precision; it is negative when the producer clock runs ahead.
    """
    delay = seconds_between(F.col("ingest_time"), F.col("click_time"))
    return (clicks
            .withColumn("hour_start", utc_hour(F.col("click_time")))
            .withColumn("delay", delay)
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("n_clicks"),
                 F.count(F.when(F.col("delay") > 10, 1)).alias("late_over_10s"),
                 F.count(F.when(F.col("delay") > 60, 1)).alias("late_over_1m"),
                 F.count(F.when(F.col("delay") > 3600, 1)).alias("late_over_1h"),
                 F.max("delay").alias("max_delay_seconds")))


def topic_hourly_volume(messages: DataFrame) -> DataFrame:
    """Rows, distinct messages and decodable messages per partition and arrival hour.

    Copies are collapsed by a first aggregation keyed by message (no skew),
    which also carries the copy count; the second aggregation then works on
    one row per message and needs no distinct count.
    """
    per_message = (decode_messages(messages)
                   .select("topic_partition", "topic_offset",
                           utc_hour(F.col("ingest_time")).alias("hour_start"),
                           (F.col("outcome") == "valid").alias("is_valid"))
                   .groupBy("topic_partition", "hour_start", "topic_offset")
                   .agg(F.count(F.lit(1)).alias("n_copies"), F.max("is_valid").alias("is_valid")))
    return (per_message.groupBy("topic_partition", "hour_start")
            .agg(F.sum("n_copies").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_messages"),
                 F.count(F.when(F.col("is_valid"), 1)).alias("n_valid"),
                 F.min("topic_offset").alias("first_offset"),
                 F.max("topic_offset").alias("last_offset")))


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Payloads (exact bytes) carried by two or more distinct messages.

    Payload hashes are compared first, so that only messages whose hash
    repeats carry their payload through a shuffle. Copies of one message are
    removed before payloads are counted.
    """
    filled = (messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
              .select(*MESSAGE_KEY, "value", "ingest_time", F.xxhash64("value").alias("payload_hash")))
    repeated = (filled.select(*MESSAGE_KEY, "payload_hash").dropDuplicates(MESSAGE_KEY)
                .groupBy("payload_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2))
    distinct_messages = filled.join(repeated, "payload_hash", "left_semi").dropDuplicates(MESSAGE_KEY)
    return (distinct_messages.groupBy("value")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.min("ingest_time").alias("first_ingest"),
                 F.max("ingest_time").alias("last_ingest"))
            .where(F.col("n_messages") >= 2))
