"""Reference SQL (DuckDB dialect) for the click jobs in ``clicks.py``.

Each constant states, over the raw tables registered as views, what the job
of the same name returns; the tests run both and compare.  They are written
independently of the Spark code: JSON is parsed by DuckDB, windows are
computed arithmetically.
"""

# Every distinct message with its decode outcome, movie id and click time.
MESSAGE_OUTCOMES_SQL = r"""
WITH msg AS (
  SELECT DISTINCT topic_partition, topic_offset, ingest_time, value FROM click_messages
), txt AS (
  SELECT *, try(decode(value)) AS s FROM msg
), obj AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s::JSON) = 'OBJECT'
                 THEN s::JSON END AS j
  FROM txt
), fields AS (
  SELECT *,
    CASE WHEN json_type(j, '$.movieId') <> 'NULL' THEN json_extract_string(j, '$.movieId') END AS id_text,
    CASE WHEN json_type(j, '$.timestamp') <> 'NULL' THEN json_extract_string(j, '$.timestamp') END AS ts_text
  FROM obj
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
         THEN try_cast(trunc(try_cast(id_text AS DOUBLE)) AS INTEGER) END AS movie_id,
    CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN try_cast(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS click_time
  FROM fields
)
SELECT topic_partition, topic_offset, ingest_time, movie_id, click_time,
  CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
       WHEN j IS NULL THEN 'bad_json'
       WHEN id_text IS NULL OR ts_text IS NULL THEN 'missing_field'
       WHEN movie_id IS NULL THEN 'bad_movie_id'
       WHEN click_time IS NULL THEN 'bad_timestamp'
       ELSE 'valid' END AS outcome
FROM parsed
"""

VALID_CLICKS_SQL = f"""
SELECT topic_partition, topic_offset, ingest_time, movie_id, click_time
FROM ({MESSAGE_OUTCOMES_SQL}) WHERE outcome = 'valid'
"""

DECODE_CLICKS_SQL = f"""
SELECT topic_partition, topic_offset, movie_id, click_time FROM ({VALID_CLICKS_SQL})
"""

CLICK_DECODE_REPORT_SQL = f"""
SELECT outcome, count(*)::BIGINT AS n_messages FROM ({MESSAGE_OUTCOMES_SQL}) GROUP BY outcome
"""


def _window_counts(size_us: int, slide_us: int) -> str:
    """Epoch-aligned sliding windows, counted arithmetically."""
    n = size_us // slide_us
    return f"""
SELECT make_timestamp(((epoch_us(click_time) // {slide_us}) - i) * {slide_us}) AS window_start,
       make_timestamp(((epoch_us(click_time) // {slide_us}) - i) * {slide_us} + {size_us}) AS window_end,
       movie_id, count(*)::BIGINT AS click_count
FROM ({VALID_CLICKS_SQL}), range({n}) AS t(i)
GROUP BY ALL
"""


SLIDING_CLICK_COUNTS_SQL = _window_counts(3_600_000_000, 900_000_000)
TRENDING_WINDOW_COUNTS_SQL = _window_counts(10_000_000, 5_000_000)

TRUE_CLICK_TOP10_SQL = f"""
SELECT (row_number() OVER (ORDER BY click_count DESC, movie_id))::INTEGER AS rank, movie_id, click_count
FROM (SELECT movie_id, count(*)::BIGINT AS click_count FROM ({VALID_CLICKS_SQL}) GROUP BY movie_id)
ORDER BY click_count DESC, movie_id LIMIT 10
"""

HOURLY_TOP10_SQL = f"""
SELECT hour_start, rank, movie_id, click_count FROM (
  SELECT hour_start, movie_id, click_count,
         (row_number() OVER (PARTITION BY hour_start ORDER BY click_count DESC, movie_id))::INTEGER AS rank
  FROM (SELECT date_trunc('hour', click_time) AS hour_start, movie_id, count(*)::BIGINT AS click_count
        FROM ({VALID_CLICKS_SQL}) GROUP BY ALL))
WHERE rank <= 10
"""

CLICK_LATENESS_SQL = f"""
SELECT date_trunc('hour', click_time) AS hour_start,
       count(*)::BIGINT AS n_clicks,
       count(*) FILTER (WHERE d > 10)::BIGINT AS late_over_10s,
       count(*) FILTER (WHERE d > 60)::BIGINT AS late_over_1m,
       count(*) FILTER (WHERE d > 3600)::BIGINT AS late_over_1h,
       max(d) AS max_delay_seconds
FROM (SELECT *, (epoch_us(ingest_time) - epoch_us(click_time)) / 1000000.0 AS d FROM ({VALID_CLICKS_SQL}))
GROUP BY 1
"""

WINDOW_PEAK_PER_MOVIE_SQL = f"""
WITH w AS ({TRENDING_WINDOW_COUNTS_SQL}),
peak AS (
  SELECT movie_id, window_start, click_count,
         row_number() OVER (PARTITION BY movie_id ORDER BY click_count DESC, window_start) AS r
  FROM w)
SELECT p.movie_id, p.window_start AS peak_window_start, p.click_count AS peak_count, c.n_clicks
FROM peak p JOIN (SELECT movie_id, count(*)::BIGINT AS n_clicks FROM ({VALID_CLICKS_SQL}) GROUP BY 1) c
  USING (movie_id)
WHERE p.r = 1
"""

BUSIEST_WINDOWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY click_count DESC, movie_id, window_start))::INTEGER AS position,
       window_start, window_end, movie_id, click_count
FROM ({TRENDING_WINDOW_COUNTS_SQL})
ORDER BY click_count DESC, movie_id, window_start LIMIT 20
"""

TOPIC_HOURLY_VOLUME_SQL = f"""
WITH o AS (SELECT topic_partition, date_trunc('hour', ingest_time) AS hour_start,
                  count(*) FILTER (WHERE outcome = 'valid')::BIGINT AS n_valid
           FROM ({MESSAGE_OUTCOMES_SQL}) GROUP BY 1, 2),
m AS (SELECT topic_partition, date_trunc('hour', ingest_time) AS hour_start,
             count(*)::BIGINT AS n_rows, count(DISTINCT topic_offset)::BIGINT AS n_messages,
             min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
      FROM click_messages GROUP BY 1, 2)
SELECT m.topic_partition, m.hour_start, m.n_rows, m.n_messages, coalesce(o.n_valid, 0)::BIGINT AS n_valid,
       m.first_offset, m.last_offset
FROM m LEFT JOIN o USING (topic_partition, hour_start)
"""

REPEATED_PAYLOADS_SQL = """
SELECT value, count(*)::BIGINT AS n_messages, min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest
FROM (SELECT DISTINCT topic_partition, topic_offset, value, ingest_time FROM click_messages
      WHERE value IS NOT NULL AND octet_length(value) > 0)
GROUP BY value HAVING count(*) >= 2
"""

CATEGORY_CLICK_SHARE_SQL = f"""
WITH c AS (SELECT movie_id, CAST(click_time AS DATE) AS day FROM ({VALID_CLICKS_SQL})),
cats AS (SELECT DISTINCT movie_id, category FROM movies WHERE category IS NOT NULL),
tagged AS (SELECT c.day, cats.category FROM c LEFT JOIN cats ON c.movie_id = cats.movie_id),
totals AS (SELECT day, count(*) AS n FROM c GROUP BY day)
SELECT t.day, t.category, count(*)::BIGINT AS n_clicks, count(*) / any_value(totals.n) AS share
FROM tagged t JOIN totals USING (day)
GROUP BY t.day, t.category
"""

MOVIE_POPULARITY_VS_REPUTATION_SQL = f"""
WITH m AS (SELECT DISTINCT movie_id FROM movies),
c AS (SELECT movie_id, count(*) AS n FROM ({VALID_CLICKS_SQL}) GROUP BY 1),
r AS (SELECT movie_id, count(*) AS n, avg(rating) AS a FROM ratings WHERE rating IS NOT NULL GROUP BY 1)
SELECT m.movie_id, coalesce(c.n, 0)::BIGINT AS n_clicks, coalesce(r.n, 0)::BIGINT AS n_ratings, r.a AS avg_rating
FROM m LEFT JOIN c ON c.movie_id = m.movie_id LEFT JOIN r ON r.movie_id = m.movie_id
"""

MINUTE_CLICK_COUNTS_SQL = f"""
SELECT date_trunc('minute', click_time) AS minute_start,
       date_trunc('minute', click_time) + INTERVAL 1 MINUTE AS minute_end,
       movie_id, count(*)::BIGINT AS click_count
FROM ({VALID_CLICKS_SQL}) GROUP BY ALL
"""

TRENDING_AFTER_ONE_BATCH_SQL = f"""
SELECT (row_number() OVER (ORDER BY click_count DESC, movie_id))::INTEGER AS rank, movie_id,
       '电影' || movie_id::VARCHAR AS label, click_count
FROM (SELECT movie_id, sum(click_count)::BIGINT AS click_count FROM ({TRENDING_WINDOW_COUNTS_SQL}) GROUP BY 1)
ORDER BY click_count DESC, movie_id LIMIT 10
"""

TRENDING_CATEGORIES_HOURLY_SQL = f"""
WITH c AS (SELECT movie_id, date_trunc('hour', click_time) AS hour_start FROM ({VALID_CLICKS_SQL})),
cats AS (SELECT DISTINCT movie_id, category FROM movies WHERE category IS NOT NULL),
t AS (SELECT c.hour_start, cats.category, count(*)::BIGINT AS click_count
      FROM c LEFT JOIN cats ON c.movie_id = cats.movie_id GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY hour_start
                                    ORDER BY click_count DESC, category COLLATE "binary" ASC NULLS LAST))::INTEGER AS rank
      FROM t)
SELECT hour_start, rank, category, click_count FROM r WHERE rank <= 5
"""

# The whole board at every tick that follows a click, from all clicks that arrived before it.
LIVE_BOARD_CHANGES_SQL = f"""
WITH d AS (SELECT make_timestamp((epoch_us(ingest_time) // 5000000 + 1) * 5000000) AS tick, movie_id, count(*) AS n
           FROM ({VALID_CLICKS_SQL}) GROUP BY 1, 2),
t AS (SELECT DISTINCT tick FROM d),
c AS (SELECT t.tick, d.movie_id, sum(d.n)::BIGINT AS n FROM t JOIN d ON d.tick <= t.tick GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY tick ORDER BY n DESC, movie_id) AS place FROM c),
b AS (SELECT tick, list({{'m': movie_id, 'n': n}} ORDER BY place) AS board FROM r WHERE place <= 10 GROUP BY 1),
x AS (SELECT *, lag(board) OVER (ORDER BY tick) AS before FROM b)
SELECT r.tick, r.place::INTEGER AS rank, r.movie_id, '电影' || r.movie_id AS label, r.n AS click_count
FROM r JOIN x USING (tick) WHERE r.place <= 10 AND x.board IS DISTINCT FROM x.before
"""
