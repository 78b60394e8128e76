"""Click decoding and trending jobs against the reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.functions.clicks import parse_movie_id
from marquee.operators.clicks import decode_messages
from marquee.plans import clicks, clicks_sql
from tests.oracle import assert_same

CASES = [
    ("decode_clicks", clicks.decode_clicks, clicks_sql.DECODE_CLICKS_SQL),
    ("click_decode_report", clicks.click_decode_report, clicks_sql.CLICK_DECODE_REPORT_SQL),
    ("sliding_click_counts", clicks.sliding_click_counts, clicks_sql.SLIDING_CLICK_COUNTS_SQL),
    ("true_click_top10", clicks.true_click_top10, clicks_sql.TRUE_CLICK_TOP10_SQL),
    ("hourly_top10", clicks.hourly_top10, clicks_sql.HOURLY_TOP10_SQL),
    ("click_lateness", clicks.click_lateness, clicks_sql.CLICK_LATENESS_SQL),
    ("window_peak_per_movie", clicks.window_peak_per_movie, clicks_sql.WINDOW_PEAK_PER_MOVIE_SQL),
    ("busiest_windows", clicks.busiest_windows, clicks_sql.BUSIEST_WINDOWS_SQL),
    ("topic_hourly_volume", clicks.topic_hourly_volume, clicks_sql.TOPIC_HOURLY_VOLUME_SQL),
    ("repeated_payloads", clicks.repeated_payloads, clicks_sql.REPEATED_PAYLOADS_SQL),
    ("trending_after_one_batch", clicks.trending_after_one_batch, clicks_sql.TRENDING_AFTER_ONE_BATCH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_top_movies_within_bounds(spark, request, which):
    from tests.oracle import duck
    tables = request.getfixturevalue(which)
    got = clicks.approx_top_movies(spark, tables).toPandas().set_index("movie_id")["est_count"]
    exact = duck(tables, f"SELECT movie_id, count(*) AS c FROM ({clicks_sql.VALID_CLICKS_SQL}) GROUP BY 1")
    n = int(exact["c"].sum())
    exact = exact.set_index("movie_id")["c"]
    assert got.index.is_unique
    must = set(exact[exact >= 0.011 * n].index)
    never = set(exact[exact < 0.009 * n].index)
    assert must <= set(got.index)
    assert not (never & set(got.index))
    for movie, est in got.items():
        assert abs(est - exact[movie]) <= 0.001 * n


def test_decode_edge_cases(spark):
    from marquee.operators.clicks import decode_messages
    ts = '"2024-01-02 03:04:05"'
    # Messages made up for the test, one per decoding rule.
    cases = [
        (b'{"movieId":7,"timestamp":' + ts.encode() + b"}", "valid", 7),
        (b'{"movieId":"7","timestamp":' + ts.encode() + b',"x":1}', "valid", 7),
        (b'{"movieId":7.9,"timestamp":' + ts.encode() + b"}", "valid", 7),
        (b'{"movieId":-3,"timestamp":"2024-01-02T03:04:05.25"}', "valid", -3),
        (b'{"movieId":"x","timestamp":' + ts.encode() + b"}", "bad_movie_id", None),
        (b'{"movieId":3000000000,"timestamp":' + ts.encode() + b"}", "bad_movie_id", None),
        (b'{"movieId":" 7","timestamp":' + ts.encode() + b"}", "bad_movie_id", None),
        (b'{"movieId":7,"timestamp":"soon"}', "bad_timestamp", None),
        (b'{"movieId":7,"timestamp":"2024-02-30 03:04:05"}', "bad_timestamp", None),
        (b'{"movieId":7}', "missing_field", None),
        (b'{"MovieId":7,"timestamp":' + ts.encode() + b"}", "missing_field", None),
        (b'{"movieId":null,"timestamp":' + ts.encode() + b"}", "missing_field", None),
        (b'{bad', "bad_json", None),
        (b'[1,2]', "bad_json", None),
        (b'{"movieId":7,"timestamp":' + ts.encode() + b"} trailing", "bad_json", None),
        (b'{"movieId":7,"timestamp":' + ts.encode() + b',"ua":"\xff\xfe"}', "bad_json", None),
        (b"", "empty", None),
        (None, "empty", None),
    ]
    df = spark.createDataFrame([(0, i, None, v) for i, (v, _, _) in enumerate(cases)],
                               "topic_partition int, topic_offset bigint, ingest_time timestamp, value binary")
    got = {r.topic_offset: (r.outcome, r.movie_id, r.click_time is not None)
           for r in decode_messages(df).collect()}
    for i, (_, outcome, movie) in enumerate(cases):
        assert got[i][0] == outcome, (i, got[i])
        if outcome == "valid":
            assert got[i][1] == movie, (i, got[i])
        assert (got[i][1] is not None and got[i][2]) == (outcome == "valid"), (i, got[i])


def test_decode_report_keeps_a_quarantine(spark, sf001, tmp_path):
    from tests.oracle import duck
    target = str(tmp_path / "outcomes")
    clicks.click_decode_report(spark, sf001, quarantine=target).collect()
    got = sorted((r.topic_partition, r.topic_offset, r.outcome)
                 for r in clicks.read_quarantine(spark, target).collect())
    want = duck(sf001, f"SELECT topic_partition, topic_offset, outcome FROM ({clicks_sql.MESSAGE_OUTCOMES_SQL}) "
                       "WHERE outcome <> 'valid'")
    assert got == sorted(zip(want.topic_partition, want.topic_offset, want.outcome))


def test_only_one_whole_json_object_is_a_message(spark):
    good = '{"movieId":12,"timestamp":"2026-03-02 10:00:01"}'
    # Made-up damaged messages that a lenient JSON reader takes for clicks.
    texts = [good + "}", good + good, good + ' x}', good.replace('"', "'"), good.replace("12", "NaN"), "[" + good + "]", good + "," + good, "null",
             good + ',{"_end":1}]', good + ',{"_end":"1"}]']
    df = spark.createDataFrame([(0, i, None, bytearray(t.encode())) for i, t in enumerate([good, f" {good}\n", *texts])],
                               "topic_partition int, topic_offset bigint, ingest_time timestamp, value binary")
    got = {r.topic_offset: r.outcome for r in decode_messages(df).collect()}
    assert [got[i] for i in range(len(got))] == ["valid"] * 2 + ["bad_json"] * len(texts)


def test_the_fraction_of_an_id_is_cut_not_rounded(spark):
    ids = ["12.9999999999", "2147483647.9999999999", "1.25e1", "2147483648", "-3.7", "12."]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    assert [r[0] for r in df.select(parse_movie_id(F.col("id"))).collect()] == [12, 2147483647, 12, None, -3, 12]
