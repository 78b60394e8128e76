"""Building blocks: global numbering, canonical integer text, one-row folds, UTC helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions.clicks import format_click_time
from marquee.functions.time import utc_date, utc_hour, utc_hour_of_day, utc_minute
from marquee.operators.common import one_row, parse_canonical_int, spread, with_sequence


def test_with_sequence_numbers_every_row_in_order(spark):
    df = spark.range(0, 20_000, numPartitions=7).select(((F.col("id") * 7919) % 5003).alias("k"), "id")
    got = with_sequence(df, ["k", "id"], "seq").toPandas().sort_values("seq")
    assert list(got["seq"]) == list(range(1, 20_001))
    expected = sorted(zip(got["k"], got["id"]))
    assert list(zip(got["k"], got["id"])) == expected


def test_parse_canonical_int(spark):
    df = spark.createDataFrame([("12",), ("012",), (" 12",), ("+12",), ("12.0",), ("-3",), ("x",), (None,)], "t string")
    got = [r.v for r in df.select(parse_canonical_int(F.col("t")).alias("v")).collect()]
    assert got == [12, None, None, None, None, -3, None, None]


def test_one_row_folds_aggregates(spark):
    a = spark.range(5).agg(F.count(F.lit(1)).alias("n"))
    b = spark.range(3).agg(F.sum("id").alias("s"))
    assert one_row(a, b).first().asDict() == {"n": 5, "s": 3}


def test_spread_keeps_wide_inputs(spark):
    wide = spark.range(0, 100, numPartitions=64)
    assert spread(wide).rdd.getNumPartitions() == 64
    assert spread(spark.range(0, 100, numPartitions=1), 4).rdd.getNumPartitions() == 4


def test_utc_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 5, 23, 59, 30),)], "ts timestamp")
        micros = df.select(F.unix_micros("ts").alias("m")).first().m
        row = df.select(F.unix_micros(utc_hour(F.col("ts"))).alias("h"), F.unix_micros(utc_minute(F.col("ts"))).alias("m"),
                        utc_date(F.col("ts")).alias("d")).first()
        assert row.h == micros - micros % 3_600_000_000
        assert row.m == micros - micros % 60_000_000
        assert row.d == dt.date(1970, 1, 1) + dt.timedelta(days=micros // 86_400_000_000)
        assert df.select(utc_hour_of_day(F.col("ts")).alias("h")).first().h == (micros // 3_600_000_000) % 24
        text = df.select(format_click_time(F.col("ts")).alias("t")).first().t
        expected = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
        assert text == expected.strftime("%Y-%m-%d %H:%M:%S")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_running_extreme_matches_a_sequential_scan(spark):
    from marquee.operators.common import running_extreme

    df = spark.range(0, 5_000, numPartitions=5).select("id", ((F.col("id") * 7919) % 1009).alias("v"))
    got = running_extreme(df, ["id"], "v", "m", "max").toPandas().sort_values("id")
    assert list(got["m"]) == list(got["v"].cummax())
    desc = running_extreme(df, [F.desc("id")], "v", "m", "min").toPandas().sort_values("id", ascending=False)
    assert list(desc["m"]) == list(desc["v"].cummin())
