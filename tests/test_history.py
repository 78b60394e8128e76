"""Trending-history jobs against the reference SQL."""

from __future__ import annotations

import pytest

from marquee.plans import history, history_sql
from tests.oracle import assert_same

CASES = [
    ("hot_movie_ranking", history.hot_movie_ranking, history_sql.HOT_MOVIE_RANKING_SQL),
    ("leaderboard_per_batch", history.leaderboard_per_batch, history_sql.LEADERBOARD_PER_BATCH_SQL),
    ("latest_snapshot_leaderboard", history.latest_snapshot_leaderboard,
     history_sql.LATEST_SNAPSHOT_LEADERBOARD_SQL),
    ("history_dedup", history.history_dedup, history_sql.HISTORY_DEDUP_SQL),
    ("snapshot_write_lag", history.snapshot_write_lag, history_sql.SNAPSHOT_WRITE_LAG_SQL),
    ("leaderboard_changes", history.leaderboard_changes, history_sql.LEADERBOARD_CHANGES_SQL),
    ("history_change_log", history.history_change_log, history_sql.HISTORY_CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_history_dedup_is_a_fixed_point(spark, sf001, tmp_path):
    from marquee.operators.history import history_dedup as dedup
    once = history.history_dedup(spark, sf001, str(tmp_path / "h"))
    twice = dedup(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_missing_history_raises(spark, tmp_path):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        history.hot_movie_ranking(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("seed", [11, 23, 37, 41])
def test_leaderboard_changes_with_many_runs_matches_brute_force(spark, seed):
    """Made-up history: runs over shifting movie sets, so top movies stop updating."""
    import datetime as dt
    import random

    from marquee.operators.history import leaderboard_changes

    rng = random.Random(seed)
    rows, appends = [], []
    start = dt.datetime(2026, 3, 1)
    clock = 0
    for run in range(5):
        movies = rng.sample(range(1, 40), 12)
        for batch in range(rng.randint(1, 7)):
            clock += rng.randint(1, 5)
            written = start + dt.timedelta(seconds=clock)
            appends.append((f"r{run}", batch, written))
            for movie in movies[: rng.randint(1, 12)]:
                rows.append((f"r{run}", batch, written, written, written, movie, rng.randint(1, 30)))
    schema = ("run_id string, batch_id bigint, written_at timestamp, window_start timestamp, "
              "window_end timestamp, movie_id bigint, click_count bigint")
    got = {(r.run_id, r.batch_id): (r.board_size, r.leader_movie_id, r.leader_total, r.changed)
           for r in leaderboard_changes(spark.createDataFrame(rows, schema)).collect()}
    totals: dict[int, int] = {}
    previous = None
    for i, (run, batch, written) in enumerate(sorted(appends, key=lambda a: (a[2], a[0], a[1]))):
        for r in rows:
            if (r[0], r[1], r[2]) == (run, batch, written):
                totals[r[5]] = totals.get(r[5], 0) + r[6]
        board = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want = (len(board), board[0][0], board[0][1], i == 0 or board != previous)
        assert got[(run, batch)] == want, (i, run, batch)
        previous = board


def test_movie_totals_run_on_across_blocks_of_appends(spark, monkeypatch):
    from marquee.operators import history as ops
    monkeypatch.setattr(ops, "APPENDS_PER_BLOCK", 3)
    deltas = [(m, s, s + 1) for m, step in ((1, 1), (2, 4), (None, 2)) for s in range(1, 14, step)]
    got = ops.running_movie_totals(spark.createDataFrame(deltas, "movie_id int, seq bigint, delta bigint")).collect()
    assert len(got) == len(deltas)
    for r in got:
        own = [(s, d) for m, s, d in deltas if m == r.movie_id]
        assert r.total == sum(d for s, d in own if s <= r.seq)
        assert r.next_seq == min((s for s, _ in own if s > r.seq), default=None)


def test_every_batch_is_rebuilt_from_the_change_log(spark, tmp_path):
    import datetime

    from marquee.operators import changelog

    written, start = datetime.datetime(2026, 3, 2, 10), datetime.datetime(2026, 3, 2, 9)
    # Made-up snapshots: run a has a gap in its numbers and loses a count; batch 3 was first written in part; run b stands alone.
    states = {("a", 1): {1: 5}, ("a", 2): {1: 5, 2: 1}, ("a", 3): {1: 6, 2: 1, 3: 2}, ("a", 5): {1: 6, 3: 4}, ("a", 6): {1: 6, 3: 4}, ("b", 1): {1: 9}}
    rows = [(run, batch, written, start, start, movie, n) for (run, batch), state in states.items() for movie, n in state.items()]
    rows += [("a", 3, written - datetime.timedelta(seconds=9), start, start, 1, 5)]
    frame = spark.createDataFrame(rows, "run_id string, batch_id bigint, written_at timestamp, window_start timestamp, window_end timestamp, movie_id bigint, click_count bigint")
    changelog.write_change_log(frame, str(tmp_path), snapshot_every=3)
    assert changelog.broken_snapshots(spark, str(tmp_path)).count() == 0
    for (run, batch), state in states.items():
        assert {r.movie_id: r.click_count for r in changelog.rebuild_snapshot(spark, str(tmp_path), run, batch).collect()} == state
    changes = {(r.run_id, r.batch_id, r.movie_id): (r.click_count, r.added) for r in spark.read.parquet(f"{tmp_path}/changes").collect()}
    assert changes == {("a", 1, 1): (5, 5), ("a", 2, 2): (1, 1), ("a", 3, 1): (6, 1), ("a", 3, 3): (2, 2), ("a", 5, 2): (0, -1), ("a", 5, 3): (4, 2), ("b", 1, 1): (9, 9)}
    with pytest.raises(ValueError):
        changelog.rebuild_snapshot(spark, str(tmp_path), "a", 0)


def test_a_snapshot_that_does_not_follow_is_found(spark, sf0001, tmp_path):
    from marquee.operators import changelog

    history.history_change_log(spark, sf0001, str(tmp_path / "log"), snapshot_every=5)
    snapshots = spark.read.parquet(f"{tmp_path}/log/snapshots")
    # A count that is lost on purpose from one stored snapshot.
    last = snapshots.orderBy("run_id", "batch_id", ascending=False).first()
    lost = (snapshots.run_id == last.run_id) & (snapshots.batch_id == last.batch_id) & (snapshots.movie_id == last.movie_id)
    for part in ("changes", "batches"):
        spark.read.parquet(f"{tmp_path}/log/{part}").write.parquet(f"{tmp_path}/damaged/{part}")
    snapshots.where(~lost).write.parquet(f"{tmp_path}/damaged/snapshots")
    assert [tuple(r) for r in changelog.broken_snapshots(spark, f"{tmp_path}/damaged").collect()] == [(last.run_id, last.batch_id)]
