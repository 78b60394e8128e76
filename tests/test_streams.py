"""Streaming jobs: equal to the batch result whatever the micro-batch split,
restarts add nothing twice, and the snapshot history over-counts as stored."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators import history as history_ops
from marquee.operators import trending
from marquee.plans import clicklog_sql, clicks, clicks_sql, streams
from marquee.session import state_on_disk
from marquee.sources import versioned
from marquee.sources.stream import read_click_stream
from marquee.streaming import jobs
from tests.oracle import assert_same


def split_topic(tables: str, folder, parts: int, repeat_first: bool = True) -> str:
    """Write the topic as ``parts`` files in arrival order, oldest first.

    The first file is written again at the end, so every message in it is
    delivered twice, the second time in a later micro-batch.
    """
    table = pq.read_table(os.path.join(tables, "click_messages.parquet")).sort_by("ingest_time")
    folder.mkdir(parents=True, exist_ok=True)
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    if repeat_first:
        chunks.append(chunks[0])
    for i, chunk in enumerate(chunks):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)


@pytest.fixture(scope="module")
def topic_parts(sf001, tmp_path_factory):
    return split_topic(sf001, tmp_path_factory.mktemp("topic"), 4)


def test_hot_movie_stream_equals_batch(spark, sf001, topic_parts, tmp_path):
    got = streams.hot_movie_stream(spark, topic_parts, root=str(tmp_path), file_glob="*.parquet",
                                   max_files=1, console_rows=0)
    assert_same(got, sf001, clicks_sql.TRENDING_WINDOW_COUNTS_SQL)
    history = spark.read.parquet(str(tmp_path / "history"))
    assert history.select("batch_id").distinct().count() == 5


def test_restart_resumes_without_rewriting(spark, sf001, tmp_path):
    folder = tmp_path / "topic"
    split_topic(sf001, folder, 2, repeat_first=False)
    later = folder / "part-001.parquet"
    held = tmp_path / "held.parquet"
    os.rename(later, held)
    root = str(tmp_path / "run")
    streams.clean_click_stream(spark, str(folder), root=root, file_glob="*.parquet", max_files=1)
    os.rename(held, later)
    got = streams.clean_click_stream(spark, str(folder), root=root, file_glob="*.parquet", max_files=1)
    assert_same(got, sf001, clicks_sql.DECODE_CLICKS_SQL)
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert quarantine.count() == quarantine.select("topic_partition", "topic_offset").distinct().count()


def test_clean_click_stream_with_repeats(spark, sf001, topic_parts, tmp_path):
    got = streams.clean_click_stream(spark, topic_parts, root=str(tmp_path), file_glob="*.parquet", max_files=1)
    assert_same(got, sf001, clicks_sql.DECODE_CLICKS_SQL)


def test_minute_counts_stream_equals_batch(spark, sf001, topic_parts, tmp_path):
    got = streams.minute_click_counts_stream(spark, topic_parts, root=str(tmp_path), file_glob="*.parquet",
                                             max_files=1)
    assert_same(got, sf001, clicks_sql.MINUTE_CLICK_COUNTS_SQL)


def test_live_top10_equals_batch(spark, sf001, topic_parts, tmp_path):
    got = streams.live_top10_stream(spark, topic_parts, root=str(tmp_path), file_glob="*.parquet", max_files=1)
    assert_same(got, sf001, clicks_sql.TRUE_CLICK_TOP10_SQL)


def test_watermark_drops_only_late_clicks(spark, sf001, topic_parts, tmp_path):
    got = streams.watermarked_click_counts(spark, topic_parts, root=str(tmp_path), file_glob="*.parquet",
                                           max_files=1, delay="1 hour")
    full = clicks.trending_window_counts(spark, sf001)
    joined = got.alias("g").join(full.alias("f"), ["window_start", "movie_id"], "left")
    assert joined.where(F.col("f.click_count").isNull()).count() == 0
    assert joined.where(F.col("g.click_count") > F.col("f.click_count")).count() == 0
    assert got.count() > 0.9 * full.count()


def test_history_reading_reproduces_the_over_count(spark):
    # Batch 0: two clicks on movie 1.  Batch 1: three older clicks on movie 2.
    rows = [("r", 0, "2024-01-01 00:00:10", 1, 2), ("r", 1, "2024-01-01 00:00:20", 1, 2),
            ("r", 1, "2024-01-01 00:00:20", 2, 3)]
    snapshots = spark.createDataFrame(rows, "run_id string, batch_id bigint, written_at string, movie_id bigint, n bigint")
    windows = F.array(F.lit(0), F.lit(5))
    history = (snapshots.withColumn("written_at", F.to_timestamp("written_at"))
               .withColumn("w", F.explode(windows))
               .select("run_id", "batch_id", "written_at",
                       F.timestamp_seconds(F.lit(1_704_067_200) - F.col("w")).alias("window_start"),
                       F.timestamp_seconds(F.lit(1_704_067_210) - F.col("w")).alias("window_end"),
                       "movie_id", F.col("n").alias("click_count")))
    stored = {r.movie_id: r.click_count for r in trending.click_totals(history).collect()}
    assert stored == {1: 8, 2: 6}
    latest = {r.movie_id: r.window_total for r in history_ops.latest_snapshot_leaderboard(history).collect()}
    assert latest == {1: 4, 2: 6}


def test_every_snapshot_equals_counts_so_far(spark, sf001, topic_parts, tmp_path):
    """Brute force: snapshot i holds the window counts of files 0..i, each message once."""
    import glob

    import duckdb

    history = streams.stream_snapshot_history(spark, topic_parts, root=str(tmp_path), file_glob="*.parquet",
                                              max_files=1).toPandas()
    files = sorted(glob.glob(os.path.join(topic_parts, "*.parquet")))
    assert sorted(history["batch_id"].unique()) == list(range(len(files)))
    for batch_id in range(len(files)):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        listed = ", ".join(f"'{f}'" for f in files[: batch_id + 1])
        con.execute(f"CREATE VIEW click_messages AS SELECT * FROM read_parquet([{listed}])")
        want = con.execute(f"SELECT window_start, movie_id, click_count FROM ({clicks_sql.TRENDING_WINDOW_COUNTS_SQL})").df()
        got = history[history.batch_id == batch_id][["window_start", "movie_id", "click_count"]]
        assert len(got) == len(want)
        key = ["window_start", "movie_id"]
        merged = got.astype({"movie_id": "int64"}).merge(want.astype({"movie_id": "int64"}), on=key, how="outer",
                                                         suffixes=("_got", "_want"))
        assert (merged["click_count_got"] == merged["click_count_want"]).all()


def test_dashboard_over_count_from_a_real_history(spark, topic_parts, tmp_path):
    """Summing every stored snapshot gives, per movie, twice its clicks seen so far, summed over batches."""
    import glob

    import duckdb

    history = streams.stream_snapshot_history(spark, topic_parts, root=str(tmp_path), file_glob="*.parquet",
                                              max_files=1)
    stored = {r.movie_id: r.click_count for r in trending.click_totals(history).collect()}
    files = sorted(glob.glob(os.path.join(topic_parts, "*.parquet")))
    expected: dict[int, int] = {}
    for batch_id in range(len(files)):
        con = duckdb.connect()
        listed = ", ".join(f"'{f}'" for f in files[: batch_id + 1])
        con.execute(f"CREATE VIEW click_messages AS SELECT * FROM read_parquet([{listed}])")
        for movie_id, n in con.execute(f"SELECT movie_id, count(*) FROM ({clicks_sql.VALID_CLICKS_SQL}) GROUP BY 1").fetchall():
            expected[movie_id] = expected.get(movie_id, 0) + 2 * n
    assert stored == expected


def test_failed_history_write_stops_the_query(spark, sf0001, tmp_path):
    from pyspark.errors import StreamingQueryException

    from marquee.sources.stream import read_click_stream
    from marquee.streaming import jobs

    blocked = tmp_path / "history"
    blocked.write_text("a file where the history folder should be")
    messages = read_click_stream(spark, sf0001, file_glob="click_messages.parquet")
    query = jobs.start_hot_movie_stream(messages, str(blocked), str(tmp_path / "ck"), "run",
                                        jobs.Trigger(available_now=True), console_rows=0)
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()


def test_restart_continues_the_history(spark, sf001, tmp_path):
    folder = tmp_path / "topic"
    split_topic(sf001, folder, 3, repeat_first=False)
    held = [folder / "part-002.parquet", tmp_path / "held.parquet"]
    os.rename(held[0], held[1])
    root = str(tmp_path / "run")
    streams.hot_movie_stream(spark, str(folder), root=root, file_glob="*.parquet", max_files=1, console_rows=0)
    os.rename(held[1], held[0])
    final = streams.hot_movie_stream(spark, str(folder), root=root, file_glob="*.parquet", max_files=1,
                                     console_rows=0)
    assert_same(final, sf001, clicks_sql.TRENDING_WINDOW_COUNTS_SQL)
    history = spark.read.parquet(f"{root}/history")
    batches = history.groupBy("batch_id").agg(F.count_distinct("run_id").alias("runs")).collect()
    assert sorted(b.batch_id for b in batches) == [0, 1, 2]
    assert all(b.runs == 1 for b in batches)


def test_watermarked_update_mode_and_bounded_dedup(spark, sf001, topic_parts, tmp_path):
    updated = streams.watermarked_click_counts(spark, topic_parts, root=str(tmp_path / "w"), file_glob="*.parquet",
                                               max_files=1, delay="1 hour", mode="update")
    closed = streams.watermarked_click_counts(spark, topic_parts, root=str(tmp_path / "a"), file_glob="*.parquet",
                                              max_files=1, delay="1 hour")
    full = clicks.trending_window_counts(spark, sf001)
    assert updated.count() >= closed.count()
    over = updated.alias("u").join(full.alias("f"), ["window_start", "movie_id"], "left")
    assert over.where(F.col("f.click_count").isNull() | (F.col("u.click_count") > F.col("f.click_count"))).count() == 0
    bounded = streams.hot_movie_stream(spark, topic_parts, root=str(tmp_path / "h"), file_glob="*.parquet",
                                       max_files=1, console_rows=0, dedup_horizon="1 day")
    assert_same(bounded, sf001, clicks_sql.TRENDING_WINDOW_COUNTS_SQL)


@pytest.fixture(scope="module")
def odd_topic_parts(odd, tmp_path_factory):
    return split_topic(odd, tmp_path_factory.mktemp("odd_topic"), 3)


def test_streams_equal_batch_on_odd_rows(spark, odd, odd_topic_parts, tmp_path):
    hot = streams.hot_movie_stream(spark, odd_topic_parts, root=str(tmp_path / "hot"), file_glob="*.parquet",
                                   max_files=1, console_rows=0)
    assert_same(hot, odd, clicks_sql.TRENDING_WINDOW_COUNTS_SQL)
    clean = streams.clean_click_stream(spark, odd_topic_parts, root=str(tmp_path / "clean"), file_glob="*.parquet",
                                       max_files=1)
    assert_same(clean, odd, clicks_sql.DECODE_CLICKS_SQL)
    board = streams.live_top10_stream(spark, odd_topic_parts, root=str(tmp_path / "board"), file_glob="*.parquet",
                                      max_files=1)
    assert_same(board, odd, clicks_sql.TRUE_CLICK_TOP10_SQL)


def _topic(spark, folder, *batches):
    """A made-up topic: one part file per batch of (offset, text)."""
    for rows in batches:
        df = spark.createDataFrame([(0, o, None, bytearray(t.encode())) for o, t in rows],
                                   "topic_partition int, topic_offset bigint, ingest_time timestamp, value binary")
        df.coalesce(1).write.mode("append").parquet(f"{folder}/click_messages.parquet")
    return str(folder)


GOOD = '{"movieId":%d,"timestamp":"2026-03-02 10:00:0%d"}'


def test_streams_read_a_topic_stored_as_a_folder_of_parts(spark, tmp_path):
    tables = _topic(spark, tmp_path / "t", [(1, GOOD % (5, 1)), (2, "{")], [(3, GOOD % (5, 2))], [(4, GOOD % (6, 3))])
    clean = streams.clean_click_stream(spark, tables, root=str(tmp_path / "clean"), max_files=1)
    assert sorted((r.topic_offset, r.movie_id) for r in clean.collect()) == [(1, 5), (3, 5), (4, 6)]
    board = streams.live_top10_stream(spark, tables, root=str(tmp_path / "board"))
    assert [(r.movie_id, r.click_count) for r in board.orderBy("rank").collect()] == [(5, 2), (6, 1)]


def test_clean_clicks_survive_batches_without_bad_or_without_valid_messages(spark, tmp_path):
    for name, batches in {"good first": [[(1, GOOD % (5, 1))], [(2, "{")]], "bad first": [[(1, "{")], [(2, GOOD % (5, 1))]]}.items():
        tables = _topic(spark, tmp_path / name / "t", *batches)
        got = streams.clean_click_stream(spark, tables, root=str(tmp_path / name / "out"), max_files=1)
        assert [r.movie_id for r in got.collect()] == [5], name


def test_a_topic_without_valid_clicks_gives_no_rows(spark, tmp_path):
    tables = _topic(spark, tmp_path / "t", [(1, "{"), (2, "[]")])
    for job in (streams.clean_click_stream, streams.minute_click_counts_stream, streams.hot_movie_stream,
                streams.stream_snapshot_history, streams.live_top10_stream, streams.watermarked_click_counts):
        assert job(spark, tables, root=str(tmp_path / job.__name__)).count() == 0, job.__name__


def test_log_lines_reach_the_dashboard(spark, tmp_path):
    # Made-up log lines: a header, three clicks, one with a third field, one broken id.
    lines = ["movieId,timestamp", "7,2026-03-02 10:00:01", "7,2026-03-02 10:00:09", "8,2026-03-02 10:00:02", "8,2026-03-02 10:00:02,x", "?,2026-03-02 10:00:02"]
    rows = spark.createDataFrame([("a.csv", i + 1, text) for i, text in enumerate(lines)], "file_name string, line_no bigint, line string")
    rows.write.parquet(str(tmp_path / "t" / "click_log_lines.parquet"))
    board = streams.click_log_to_dashboard(spark, str(tmp_path / "t"), root=str(tmp_path / "out"))
    assert [(r["rank"], r.movie_id, r.click_count) for r in board.orderBy("rank").collect()] == [(1, 7, 4), (2, 8, 2)]


def test_live_board_keeps_a_bounded_number_of_versions(spark, tmp_path):
    root = str(tmp_path / "board")
    write = jobs.leaderboard_writer(spark, root, keep=2)
    for i in range(4):
        write(spark.createDataFrame([(i, i + 1)], "movie_id int, click_count bigint"), i)
    assert sorted(n for n in os.listdir(root) if n.startswith("v-")) == ["v-000002", "v-000003"]
    assert [r.movie_id for r in versioned.read_current(spark, root).orderBy("rank").collect()] == [3, 2, 1, 0]


@pytest.mark.parametrize("single_file", [False, True])
def test_a_restarted_replay_counts_every_line_once(spark, tmp_path, single_file):
    import pyarrow as pa
    import pyarrow.parquet as pq

    table, root = tmp_path / "tables" / "click_log_lines.parquet", str(tmp_path / "out")
    (tmp_path / "tables").mkdir()
    # Made-up log lines; the second day's file arrives later, together with a stored copy of an old line.
    first = [("day1", 1, "movieId,timestamp"), ("day1", 2, "7,2026-03-02 10:00:00"), ("day1", 3, "8,2026-03-02 10:00:00"), ("day1", 4, "x")]
    second = [("day1", 2, "7,2026-03-02 10:00:00"), ("day2", 1, "movieId,timestamp"), ("day2", 2, "8,2026-03-03 10:00:00"), ("day2", 3, "8,2026-03-03 10:00:00"), ("day2", 4, "")]

    def store(lines, part):
        names, numbers, texts = zip(*lines, strict=True)
        if not single_file:
            table.mkdir(exist_ok=True)
        pq.write_table(pa.table({"file_name": names, "line_no": pa.array(numbers, pa.int64()), "line": texts}), table if single_file else table / part)

    def board():
        return [(r["rank"], r.movie_id, r.click_count) for r in streams.click_log_to_dashboard(spark, str(tmp_path / "tables"), root).orderBy("rank").collect()]

    store(first, "a.parquet")
    assert board() == [(1, 7, 2), (2, 8, 2)] == board()
    store(first + second[1:] if single_file else second, "b.parquet")
    assert board() == [(1, 8, 6), (2, 7, 2)] == board()
    quarantined = spark.read.parquet(f"{root}/replay/quarantine").select("file_name", "line_no").collect()
    assert sorted(map(tuple, quarantined)) == [("day1", 4), ("day2", 4)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_log_file_boards_match_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(streams.click_log_to_dashboard(spark, tables), tables, clicklog_sql.CLICK_LOG_TO_DASHBOARD_SQL)
    assert_same(streams.trending_batch_and_live(spark, tables), tables, clicklog_sql.TRENDING_BATCH_AND_LIVE_SQL)


def test_batch_and_live_layers_count_nothing_twice_after_a_restart(spark, sf0001, tmp_path):
    first = streams.trending_batch_and_live(spark, sf0001, str(tmp_path)).collect()
    assert streams.trending_batch_and_live(spark, sf0001, str(tmp_path)).collect() == first
    # With a cutoff before all clicks the live layer alone gives the topic's ranking.
    live = streams.trending_batch_and_live(spark, sf0001, str(tmp_path), cutoff="2000-01-01 00:00:00").orderBy("rank").collect()
    top = clicks.true_click_top10(spark, sf0001).orderBy("rank").collect()
    assert [(r.movie_id, r.click_count, r.batch_clicks) for r in live] == [(r.movie_id, r.click_count, 0) for r in top]


def test_changed_boards_match_reference_sql(spark, sf0001):
    assert_same(streams.live_board_changes(spark, sf0001), sf0001, clicks_sql.LIVE_BOARD_CHANGES_SQL)


def test_board_feed_publishes_each_change_once_whatever_the_batches(spark, sf0001, tmp_path):
    table = pq.read_table(f"{sf0001}/click_messages.parquet").sort_by("ingest_time").slice(0, 900)
    for name, size in {"whole": 900, "parts": 300}.items():
        (tmp_path / name / "click_messages.parquet").mkdir(parents=True)
        for i in range(0, 900, size):
            path = tmp_path / name / "click_messages.parquet" / f"{i:03d}.parquet"
            pq.write_table(table.slice(i, size), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    whole = sorted(map(tuple, streams.live_board_changes(spark, str(tmp_path / "whole")).collect()))
    for _ in range(2):
        parts = streams.live_board_changes(spark, str(tmp_path / "parts"), str(tmp_path / "out"), max_files=1).collect()
        assert sorted(map(tuple, parts)) == whole


def test_trending_state_holds_a_click_once(spark, sf0001, tmp_path):
    messages = read_click_stream(spark, sf0001, file_glob="click_messages.parquet")
    query = jobs.start_hot_movie_stream(messages, str(tmp_path / "history"), str(tmp_path / "checkpoint"), "run", jobs.Trigger(available_now=True), 0)
    query.awaitTermination()
    windows = jobs.final_snapshot(spark, str(tmp_path / "history"), str(tmp_path / "checkpoint"))
    clicks = windows.agg(F.sum("click_count")).first()[0] // 2
    rows = max(o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"] if o["operatorName"] == "stateStoreSave")
    assert 0 < rows <= clicks < windows.count()


@pytest.mark.parametrize("start", [
    lambda messages, root: jobs.start_hot_movie_stream(messages, f"{root}/history", f"{root}/checkpoint", "run", streams.RUN_TO_END, 0),
    lambda messages, root: jobs.start_watermarked_counts(messages, f"{root}/counts", f"{root}/checkpoint", trigger=streams.RUN_TO_END)])
def test_state_is_kept_on_disk_unless_the_session_says_otherwise(spark, sf0001, tmp_path, start):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    messages = read_click_stream(spark, sf0001, file_glob=streams.TOPIC_FILE)

    def on_disk(root) -> bool:
        query = start(messages, str(root))
        query.awaitTermination()
        return any("rocksdb" in name.lower() for operator in query.lastProgress["stateOperators"] for name in operator["customMetrics"])

    assert on_disk(tmp_path / "usual")
    assert spark.conf.get(provider, None) == before
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        assert not on_disk(tmp_path / "chosen")
    finally:
        spark.conf.unset(provider)


def test_state_stores_do_not_share_one_memory_limit(spark):
    shared, own = (f"spark.sql.streaming.stateStore.rocksdb.{name}" for name in ("boundedMemoryUsage", "writeBufferSizeMB"))
    with state_on_disk(spark):
        assert spark.conf.get(shared) == "false"
        assert int(spark.conf.get(own)) > 0
