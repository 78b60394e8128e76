"""Reference SQL (DuckDB dialect) for the history jobs in ``history.py``."""

HOT_MOVIE_RANKING_SQL = """
SELECT (row_number() OVER (ORDER BY click_count DESC, movie_id))::INTEGER AS rank, movie_id,
       '电影' || movie_id::VARCHAR AS label, click_count
FROM (SELECT movie_id, sum(click_count)::BIGINT AS click_count FROM ranking_history GROUP BY movie_id)
ORDER BY click_count DESC, movie_id LIMIT 10
"""

LEADERBOARD_PER_BATCH_SQL = """
SELECT run_id, batch_id, written_at, rank, movie_id, window_total FROM (
  SELECT run_id, batch_id, written_at, movie_id, window_total,
         (row_number() OVER (PARTITION BY run_id, batch_id, written_at
                             ORDER BY window_total DESC, movie_id))::INTEGER AS rank
  FROM (SELECT run_id, batch_id, written_at, movie_id, sum(click_count)::BIGINT AS window_total
        FROM ranking_history GROUP BY ALL))
WHERE rank <= 10
"""

LATEST_SNAPSHOT_LEADERBOARD_SQL = """
WITH last_batch AS (SELECT run_id, max(batch_id) AS batch_id FROM ranking_history GROUP BY run_id),
last_write AS (SELECT h.run_id, h.batch_id, max(h.written_at) AS written_at
               FROM ranking_history h JOIN last_batch USING (run_id, batch_id) GROUP BY 1, 2),
totals AS (SELECT h.run_id, h.movie_id, sum(h.click_count)::BIGINT AS window_total
           FROM ranking_history h JOIN last_write USING (run_id, batch_id, written_at) GROUP BY 1, 2)
SELECT run_id, rank, movie_id, window_total FROM (
  SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY window_total DESC, movie_id))::INTEGER AS rank
  FROM totals)
WHERE rank <= 10
"""

HISTORY_DEDUP_SQL = """
SELECT h.run_id, h.batch_id, h.written_at, h.window_start, h.window_end, h.movie_id, h.click_count
FROM ranking_history h
JOIN (SELECT run_id, batch_id, max(written_at) AS written_at FROM ranking_history GROUP BY 1, 2) l
  USING (run_id, batch_id, written_at)
"""

SNAPSHOT_WRITE_LAG_SQL = """
SELECT run_id, batch_id, written_at, count(*)::BIGINT AS n_rows, count(DISTINCT movie_id)::BIGINT AS n_movies,
       max(window_end) AS newest_window_end,
       (epoch_us(written_at) - epoch_us(max(window_end))) / 1000000.0 AS lag_seconds
FROM ranking_history GROUP BY 1, 2, 3
"""

# Brute force: the board after every append from the cumulative sums of all
# earlier appends.
LEADERBOARD_CHANGES_SQL = """
WITH a AS (
  SELECT run_id, batch_id, written_at, row_number() OVER (ORDER BY written_at, run_id, batch_id) AS seq
  FROM (SELECT DISTINCT run_id, batch_id, written_at FROM ranking_history)),
d AS (SELECT a.seq, h.movie_id, sum(h.click_count) AS delta
      FROM ranking_history h JOIN a USING (run_id, batch_id, written_at) GROUP BY 1, 2),
cum AS (SELECT a.seq AS at_seq, d.movie_id, sum(d.delta)::BIGINT AS total
        FROM a JOIN d ON d.seq <= a.seq GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY at_seq ORDER BY total DESC, movie_id) AS pos FROM cum),
boards AS (SELECT at_seq, list({'movie_id': movie_id, 'total': total} ORDER BY pos) AS board
           FROM ranked WHERE pos <= 10 GROUP BY at_seq)
SELECT a.written_at, a.run_id, a.batch_id, len(b.board)::INTEGER AS board_size,
       b.board[1].movie_id AS leader_movie_id, b.board[1].total AS leader_total,
       (a.seq = 1 OR b.board IS DISTINCT FROM lag(b.board) OVER (ORDER BY a.seq)) AS changed
FROM a JOIN boards b ON b.at_seq = a.seq
"""

# Every batch's whole state against that of the batch before, for every window and movie the run has ever counted.
HISTORY_CHANGE_LOG_SQL = """
WITH w AS (SELECT run_id, batch_id, max(written_at) AS written_at FROM ranking_history GROUP BY 1, 2),
h AS (SELECT * FROM ranking_history JOIN w USING (run_id, batch_id, written_at)),
k AS (SELECT DISTINCT run_id, window_start, movie_id FROM h),
s AS (SELECT w.run_id, w.batch_id, k.window_start, k.movie_id, coalesce(h.click_count, 0) AS click_count
      FROM w JOIN k USING (run_id) LEFT JOIN h USING (run_id, batch_id, window_start, movie_id)),
d AS (SELECT *, click_count - coalesce(lag(click_count) OVER (PARTITION BY run_id, window_start, movie_id ORDER BY batch_id), 0) AS added FROM s)
SELECT run_id, batch_id, window_start, movie_id, click_count::BIGINT AS click_count, added::BIGINT AS added FROM d WHERE added <> 0
"""
