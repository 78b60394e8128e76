"""Click-log replay and validation against the reference SQL."""

from __future__ import annotations

import pytest

from marquee.operators import clicklog as ops
from marquee.plans import clicklog, clicklog_sql
from tests.oracle import assert_same

CASES = [
    ("click_log_replay", clicklog.click_log_replay, clicklog_sql.CLICK_LOG_REPLAY_SQL),
    ("click_log_quality_report", clicklog.click_log_quality_report, clicklog_sql.CLICK_LOG_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_line_classes(spark):
    # Click-log lines made up for the test, one per line class.
    lines = [("f", 1, "﻿movieId,timestamp\r"), ("f", 2, "5,2026-03-02 10:00:00\r"), ("f", 3, ""),
             ("f", 4, "5"), ("f", 5, " 5 ,2026-03-02 10:00:00"), ("f", 6, "5,2026-03-02T10:00:00"),
             ("f", 7, "movieId,timestamp"), ("f", 8, "5,2026-03-02 10:00:00,,"), ("f", 9, "5,2026-02-30 10:00:00"),
             ("f", 10, "3000000000,2026-03-02 10:00:00"), ("f", 11, "5,2026-03-02 10:00:00,x")]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r.line_no: r.line_class for r in ops.line_classes(df).collect()}
    assert got == {1: "header", 2: "valid", 3: "empty", 4: "shape", 5: "bad_id", 6: "bad_time",
                   7: "header", 8: "valid", 9: "bad_time", 10: "bad_id", 11: "shape"}
    replay = {r.line_no: r.value for r in ops.replay_messages(df).collect()}
    assert replay[2] == '{"movieId":5,"timestamp":"2026-03-02 10:00:00"}'
    assert replay[7] == '{"movieId":movieId,"timestamp":"timestamp"}'
    assert replay[3] is None and replay[4] is None and replay[11] is None


def test_replay_quarantines_misshaped_lines(spark, sf001, tmp_path):
    from tests.oracle import duck
    target = str(tmp_path / "replay")
    clicklog.click_log_replay(spark, sf001, target=target).count()
    got = sorted((r.file_name, r.line_no) for r in clicklog.click_log_quarantine(spark, target).collect())
    want = duck(sf001, r"""
        SELECT file_name, line_no FROM click_log_lines
        WHERE line_no <> 1
          AND len(string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',')) <> 2""")
    assert got == sorted(zip(want.file_name, want.line_no))
