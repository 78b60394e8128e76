"""Reference SQL (DuckDB dialect) for the click-log jobs in ``clicklog.py`` and the streams fed by log files."""

from marquee.plans.clicks_sql import MESSAGE_OUTCOMES_SQL, VALID_CLICKS_SQL

CLICK_LOG_REPLAY_SQL = r"""
WITH f AS (
  SELECT file_name, line_no,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS fields
  FROM click_log_lines WHERE line_no <> 1)
SELECT file_name, line_no, '{"movieId":' || fields[1] || ',"timestamp":"' || fields[2] || '"}' AS value
FROM f WHERE len(fields) = 2
"""

CLICK_LOG_QUALITY_REPORT_SQL = r"""
WITH t AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM click_log_lines),
f AS (SELECT *, string_split(regexp_replace(text, ',+$', ''), ',') AS fields FROM t),
c AS (
  SELECT file_name,
    CASE WHEN text = 'movieId,timestamp' THEN 'header'
         WHEN text = '' THEN 'empty'
         WHEN len(fields) <> 2 THEN 'shape'
         WHEN NOT regexp_full_match(fields[1], '[0-9]+') OR try_cast(fields[1] AS INTEGER) IS NULL THEN 'bad_id'
         WHEN NOT regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR try_cast(fields[2] AS TIMESTAMP) IS NULL THEN 'bad_time'
         ELSE 'valid' END AS line_class
  FROM f)
SELECT file_name, line_class, count(*)::BIGINT AS n_lines FROM c GROUP BY ALL
"""

# The replayed lines, decoded like topic messages.
LOGGED_CLICKS_SQL = MESSAGE_OUTCOMES_SQL.replace(
    "FROM click_messages", f"FROM (SELECT file_name AS topic_partition, line_no AS topic_offset, NULL AS ingest_time, encode(value) AS value FROM ({CLICK_LOG_REPLAY_SQL}))")

TRENDING_BATCH_AND_LIVE_SQL = f"""
WITH c AS (
  SELECT movie_id, 1 AS batch, 0 AS live FROM ({LOGGED_CLICKS_SQL}) WHERE outcome = 'valid' AND click_time < TIMESTAMP '2026-03-08'
  UNION ALL SELECT movie_id, 0, 1 FROM ({VALID_CLICKS_SQL}) WHERE click_time >= TIMESTAMP '2026-03-08')
SELECT (row_number() OVER (ORDER BY count(*) DESC, movie_id))::INTEGER AS rank, movie_id, '电影' || movie_id AS label,
       sum(batch)::BIGINT AS batch_clicks, sum(live)::BIGINT AS live_clicks, count(*)::BIGINT AS click_count
FROM c GROUP BY movie_id ORDER BY rank LIMIT 10
"""

# Every click lies in two windows of the last snapshot.
CLICK_LOG_TO_DASHBOARD_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, movie_id))::INTEGER AS rank, movie_id, '电影' || movie_id AS label, 2 * count(*)::BIGINT AS click_count
FROM ({LOGGED_CLICKS_SQL}) WHERE outcome = 'valid' GROUP BY movie_id ORDER BY rank LIMIT 10
"""
