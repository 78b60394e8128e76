"""Readers and writers: CSV inputs, the message folder, versioned tables, single-key look-up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import store as store_ops
from marquee.operators.clicks import decode_clicks
from marquee.sources import csv, versioned
from marquee.sources.stream import publish_clicks, read_click_stream
from marquee.streaming import jobs
from marquee.streaming.jobs import Trigger

BOM = "﻿"


def test_csv_readers_handle_bom_and_crlf(spark, tmp_path):
    # A made-up ratings file with a byte-order mark and CRLF line ends.
    (tmp_path / "ratings").mkdir()
    (tmp_path / "ratings" / "part.csv").write_bytes(
        (BOM + "userId,movieId,rating,timestamp\r\n1,101,5.0,1\r\n100,105,4.5,2\r\n").encode("utf-8"))
    ratings = csv.read_ratings(spark, str(tmp_path / "ratings")).collect()
    assert [tuple(r) for r in ratings] == [(1, 101, 5.0, 1), (100, 105, 4.5, 2)]
    inferred = csv.read_ratings(spark, str(tmp_path / "ratings"), infer=True)
    assert inferred.count() == 2


def test_click_log_reader_fails_fast_on_a_bad_line(spark, tmp_path):
    # A made-up log whose last line has one field.
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "a.csv").write_text("movieId,timestamp\n101,2024-06-28 10:00:01\n102\n")
    with pytest.raises(Exception):
        csv.read_click_log(spark, str(tmp_path / "log")).collect()


def test_csv_round_trip_keeps_spaces_and_empty_text(spark, tmp_path):
    movies = spark.createDataFrame([(1, " Lead", "Drama "), (2, "", None), (3, 'a,"b"', "x"), (4, "Two\nlines, \n", "x")],
                                   "movie_id bigint, title string, category string")
    csv.write_csv(movies, str(tmp_path / "m"))
    back = csv.read_movies(spark, str(tmp_path / "m"), null_value=csv.NULL_MARK)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, movies.collect()))


def test_published_messages_decode_back(spark, sf0001, tmp_path):
    from marquee.sources.tables import read_table
    clicks = decode_clicks(read_table(spark, sf0001, "click_messages"))
    from marquee.functions.clicks import encode_click, format_click_time
    messages = clicks.select(encode_click(F.col("movie_id").cast("string"),
                                          format_click_time(F.col("click_time"))).alias("value"))
    publish_clicks(messages, str(tmp_path / "topic"))
    landed = spark.read.parquet(str(tmp_path / "topic"))
    again = sorted(map(tuple, decode_clicks(landed).select("movie_id", "click_time").collect()))
    # The producer's format has whole seconds, so fractions do not survive the trip.
    whole = clicks.select("movie_id", F.date_trunc("second", "click_time").alias("click_time"))
    assert again == sorted(map(tuple, whole.collect()))


def test_versioned_publish_switches_readers(spark, tmp_path):
    root = str(tmp_path / "t")
    assert versioned.current_version(spark, root) is None
    versioned.publish(spark, spark.range(3), root)
    versioned.publish(spark, spark.range(5), root)
    assert versioned.read_current(spark, root).count() == 5
    assert versioned.current_version(spark, root).endswith("v-000001")


def test_failed_write_keeps_the_previous_version(spark, tmp_path):
    root = str(tmp_path / "t")
    versioned.publish(spark, spark.range(3), root)
    # A made-up failure raised by the tasks while the new version is written.
    failing = spark.range(5).select(F.raise_error(F.lit("made-up failure")).cast("string").alias("x"))
    with pytest.raises(Exception):
        versioned.publish(spark, failing, root)
    assert versioned.read_current(spark, root).count() == 3
    versioned.publish(spark, spark.range(7), root)
    assert versioned.read_current(spark, root).count() == 7


def test_lookup_key_is_exact(spark):
    store = spark.createDataFrame([("1", "7:A:4.5"), ("01", "8:B:3.0")], "row_key string, packed string")
    assert [r.movie_id for r in store_ops.lookup_key(store, "1").collect()] == ["7"]
    assert store_ops.lookup_key(store, "2").count() == 0


def test_latest_snapshot_mode_keeps_one_snapshot(spark, sf0001, tmp_path):
    messages = read_click_stream(spark, sf0001, file_glob="click_messages.parquet")
    query = jobs.start_hot_movie_stream(messages, str(tmp_path / "latest"), str(tmp_path / "ck"), "run",
                                        Trigger(available_now=True), console_rows=0, keep="latest")
    query.awaitTermination()
    latest = versioned.read_current(spark, str(tmp_path / "latest"))
    assert latest.select("batch_id").distinct().count() == 1
    assert latest.agg(F.sum("click_count")).first()[0] == 2 * decode_clicks(
        spark.read.parquet(f"{sf0001}/click_messages.parquet")).count()
