"""Reference SQL (DuckDB dialect) for the jobs in ``audience.py``."""

from marquee.plans.explore_sql import CLEAN_CATALOGUE_SQL
from marquee.plans.store_sql import STORE_ITEMS_SQL

# The movies clicked after each look-up: every click compared with every earlier look-up of its user.
CLICKED_REQUESTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM user_clicks WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
owned AS (
  SELECT c.click_id, c.movie_id, r.request_id,
         row_number() OVER (PARTITION BY c.click_id ORDER BY r.requested_at DESC, r.request_id DESC) AS nearest
  FROM c JOIN reco_requests r ON r.user_key = c.user_id::VARCHAR AND r.requested_at <= c.clicked_at)
SELECT DISTINCT request_id, movie_id::VARCHAR AS movie_id FROM owned WHERE nearest = 1
"""

RECOMMENDATION_CLICK_THROUGH_SQL = f"""
SELECT r.requested_at::DATE AS day, i.position, count(*)::BIGINT AS n_shown, count(h.request_id)::BIGINT AS n_clicked,
       count(h.request_id) / count(*) AS click_through
FROM reco_requests r JOIN ({STORE_ITEMS_SQL}) i ON i.row_key = r.user_key
LEFT JOIN ({CLICKED_REQUESTS_SQL}) h ON h.request_id = r.request_id AND h.movie_id = i.movie_id
GROUP BY 1, 2
"""

# What the look-ups to be reordered showed and which of it was clicked; the probabilities are the model's.
LATER_SHOWN_ITEMS_SQL = f"""
SELECT r.request_id, i.position, i.movie_id, h.request_id IS NOT NULL AS clicked
FROM reco_requests r JOIN ({STORE_ITEMS_SQL}) i ON i.row_key = r.user_key
LEFT JOIN ({CLICKED_REQUESTS_SQL}) h ON h.request_id = r.request_id AND h.movie_id = i.movie_id
WHERE r.requested_at >= TIMESTAMP '2026-03-08 00:00:00'
"""

NEXT_CLICKED_MOVIES_SQL = """
WITH c AS (SELECT DISTINCT * FROM user_clicks WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
s AS (SELECT user_id, movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY clicked_at, click_id) AS next_movie_id FROM c),
steps AS (SELECT DISTINCT * FROM s WHERE movie_id <> next_movie_id),
pairs AS (SELECT movie_id, next_movie_id, count(*) AS n_users FROM steps GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, next_movie_id) AS rank FROM pairs)
SELECT movie_id, rank::INTEGER AS rank, next_movie_id, n_users::BIGINT AS n_users,
       n_users / (SELECT count(DISTINCT user_id) FROM steps t WHERE t.movie_id = r.movie_id) AS share
FROM ranked r WHERE rank <= 3
"""

# Exact distinct raters (``n_raters``), which the job estimates.
CATEGORY_AUDIENCE_SQL = f"""
WITH r AS (SELECT make_timestamp(rated_at * 1000000)::DATE AS day, c.category, r.user_id, r.rating
           FROM ratings r LEFT JOIN ({CLEAN_CATALOGUE_SQL}) c USING (movie_id)
           WHERE r.movie_id IS NOT NULL AND r.rating IS NOT NULL AND r.rated_at IS NOT NULL),
d AS (SELECT DISTINCT day, category FROM r)
SELECT d.day, d.category, count(*) AS n_ratings, avg(r.rating) AS avg_rating, count(DISTINCT r.user_id) AS n_raters
FROM d JOIN r ON r.category IS NOT DISTINCT FROM d.category AND r.day BETWEEN d.day - 27 AND d.day GROUP BY 1, 2
"""
