"""Reference SQL (DuckDB dialect) for the store jobs in ``store.py``."""

# Every readable item of every stored row, with its position among kept items.
STORE_ITEMS_SQL = r"""
WITH pieces AS (
  SELECT s.row_key, p.idx, string_split(regexp_replace(p.item, ':+$', ''), ':') AS parts
  FROM reco_store s,
       LATERAL (SELECT unnest(string_split(s.packed, '|')) AS item,
                       generate_subscripts(string_split(s.packed, '|'), 1) AS idx) p
), kept AS (
  SELECT row_key, idx, parts[1] AS movie_id, parts[2] AS title, parts[3] AS score_text
  FROM pieces
  WHERE len(parts) = 3 AND regexp_full_match(parts[3], '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?|NaN')
)
SELECT row_key, (row_number() OVER (PARTITION BY row_key ORDER BY idx))::INTEGER AS position,
       movie_id, title, CAST(score_text AS DOUBLE) AS score, score_text
FROM kept
"""

STORE_UNPACK_SQL = f"SELECT row_key, position, movie_id, title, score FROM ({STORE_ITEMS_SQL})"

RECOMMENDATION_LOOKUP_SQL = f"""
SELECT r.request_id, r.user_key, i.position, i.movie_id,
       CASE WHEN i.title = '' THEN '电影' || i.movie_id ELSE i.title END AS display_title,
       i.score,
       CASE WHEN isnan(i.score) THEN '0.0'
            ELSE CAST(CAST(round(CAST(i.score_text AS DECIMAL(38,12)), 1) AS DECIMAL(38,1)) AS VARCHAR) END
         AS score_text,
       CASE WHEN isnan(i.score) THEN 0 ELSE greatest(floor(i.score + 0.5), 0)::INTEGER END AS stars
FROM reco_requests r JOIN ({STORE_ITEMS_SQL}) i ON i.row_key = r.user_key
"""

USER_KEY_LISTING_SQL = """
SELECT row_number() OVER (ORDER BY row_key COLLATE "binary")::BIGINT AS position, row_key FROM reco_store
"""

STALE_STORE_USERS_SQL = """
SELECT row_key, cell_ts FROM reco_store
WHERE row_key NOT IN (SELECT DISTINCT CAST(user_id AS VARCHAR) FROM ratings WHERE user_id IS NOT NULL)
"""

STORE_QUALITY_AUDIT_SQL = f"""
WITH k AS (SELECT row_key, count(*) AS n_kept, count(*) FILTER (WHERE title = 'null') AS n_null_title,
                  count(*) FILTER (WHERE isnan(score) OR score < 0.5 OR score > 5.0) AS n_odd_score
           FROM ({STORE_ITEMS_SQL}) GROUP BY row_key)
SELECT s.row_key, len(string_split(s.packed, '|'))::INTEGER AS n_items,
       coalesce(k.n_kept, 0)::INTEGER AS n_kept, coalesce(k.n_null_title, 0)::INTEGER AS n_null_title,
       coalesce(k.n_odd_score, 0)::INTEGER AS n_odd_score,
       regexp_full_match(s.row_key, '[1-9][0-9]*') AS canonical_key
FROM reco_store s LEFT JOIN k USING (row_key)
"""

RECS_ALREADY_RATED_SQL = f"""
SELECT i.row_key, i.position, r.movie_id, max(r.rating) AS user_best_rating
FROM ({STORE_ITEMS_SQL}) i
JOIN ratings r ON CAST(r.user_id AS VARCHAR) = i.row_key AND CAST(r.movie_id AS VARCHAR) = i.movie_id
WHERE r.rating IS NOT NULL
GROUP BY i.row_key, i.position, r.movie_id
"""

STORE_CATALOGUE_COVERAGE_SQL = f"""
WITH cat AS (SELECT DISTINCT CAST(movie_id AS VARCHAR) AS t FROM movies),
named AS (SELECT DISTINCT movie_id AS t FROM ({STORE_ITEMS_SQL}))
SELECT (SELECT count(*) FROM cat)::BIGINT AS n_catalogue,
       (SELECT count(*) FROM named WHERE t IN (SELECT t FROM cat))::BIGINT AS n_recommended,
       (SELECT count(*) FROM named WHERE t NOT IN (SELECT t FROM cat))::BIGINT AS n_unknown,
       (SELECT count(*) FROM named WHERE t IN (SELECT t FROM cat)) / (SELECT count(*) FROM cat) AS coverage
"""

LOOKUP_HIT_RATE_SQL = """
SELECT CAST(requested_at AS DATE) AS day, count(*)::BIGINT AS n_requests,
       count(*) FILTER (WHERE user_key IN (SELECT row_key FROM reco_store))::BIGINT AS n_hits,
       count(*) FILTER (WHERE user_key IN (SELECT row_key FROM reco_store)) / count(*) AS hit_rate
FROM reco_requests GROUP BY 1
"""

STORE_UPSERT_SQL = """
WITH best AS (SELECT user_id, movie_id, max(rating) AS best FROM ratings
              WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY best DESC, movie_id) AS rank FROM best),
titles AS (SELECT movie_id, min(title COLLATE "binary") AS title FROM movies WHERE title IS NOT NULL GROUP BY 1),
items AS (SELECT t.user_id, t.rank,
                 CAST(t.movie_id AS VARCHAR) || ':' || coalesce(ti.title, 'null') || ':' ||
                 CASE WHEN t.best = floor(t.best) AND abs(t.best) < 1e7
                      THEN CAST(CAST(t.best AS BIGINT) AS VARCHAR) || '.0'
                      ELSE CAST(t.best AS VARCHAR) END AS item
          FROM top t LEFT JOIN titles ti USING (movie_id) WHERE t.rank <= 3),
fresh AS (SELECT CAST(user_id AS VARCHAR) AS row_key, string_agg(item, '|' ORDER BY rank) AS packed
          FROM items GROUP BY user_id)
SELECT row_key, packed, 'new' AS source FROM fresh
UNION ALL
SELECT row_key, packed, 'kept' AS source FROM reco_store WHERE row_key NOT IN (SELECT row_key FROM fresh)
"""

# Every refreshed user's list computed anew from all ratings up to the end of the month.
STORE_REFRESH_HISTORY_SQL = """
WITH r AS (SELECT user_id, movie_id, rating, date_trunc('month', make_timestamp(rated_at * 1000000))::DATE AS month FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL),
c AS (SELECT DISTINCT month, user_id FROM r),
b AS (SELECT c.month, c.user_id, r.movie_id, max(r.rating) AS best FROM c JOIN r ON r.user_id = c.user_id AND r.month <= c.month GROUP BY 1, 2, 3),
p AS (SELECT *, row_number() OVER (PARTITION BY month, user_id ORDER BY best DESC, movie_id) AS place FROM b),
l AS (SELECT month, user_id, list(movie_id ORDER BY place) AS movies FROM p WHERE place <= 3 GROUP BY 1, 2),
s AS (SELECT month, movies, lag(movies) OVER (PARTITION BY user_id ORDER BY month) AS before FROM l),
n AS (SELECT month, count(*) AS n_refreshed, count(*) FILTER (before IS NULL) AS n_new, count(*) FILTER (before <> movies) AS n_changed,
             count(*) FILTER (before = movies) AS n_unchanged FROM s GROUP BY 1)
SELECT *, sum(n_new) OVER (ORDER BY month)::BIGINT AS n_stored FROM n
"""
