"""The command-line runner and the stand-alone console and fan-out helpers."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq
from marquee.sources.stream import read_click_stream
from marquee.streaming import jobs as stream_jobs
from marquee.streaming.jobs import Trigger

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_runner_writes_a_job_result(sf0001, tmp_path):
    out = tmp_path / "top"
    env = {**os.environ, "PYTHONPATH": REPO}
    done = subprocess.run([sys.executable, "-m", "marquee", "true_click_top10", sf0001, "--out", str(out),
                           "--master", "local[2]"], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(str(out))
    assert table.column_names == ["rank", "movie_id", "click_count"]
    assert table.num_rows == 10


def test_console_sink_and_fan_out(spark, sf0001, tmp_path):
    counts = stream_jobs.trending_counts(read_click_stream(spark, sf0001, file_glob="click_messages.parquet"))
    run = Trigger(available_now=True)
    started = stream_jobs.fan_out(
        [lambda: stream_jobs.console_sink(counts, str(tmp_path / "console"), run, rows=5),
         lambda: stream_jobs.start_hot_movie_stream(
             read_click_stream(spark, sf0001, file_glob="click_messages.parquet"), str(tmp_path / "h"),
             str(tmp_path / "ck"), "run", run, console_rows=0)],
        spark)
    for query in started:
        query.awaitTermination()
        assert query.exception() is None
    assert spark.read.parquet(str(tmp_path / "h")).count() > 0
