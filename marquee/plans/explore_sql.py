"""Reference SQL (DuckDB dialect) for the exploration jobs in ``explore.py``."""

CATEGORY_STATS_SQL = """
WITH mc AS (SELECT DISTINCT movie_id, category FROM movies),
r AS (SELECT movie_id, rating FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL)
SELECT mc.category, count(DISTINCT mc.movie_id)::BIGINT AS n_movies, count(r.rating)::BIGINT AS n_ratings,
       avg(r.rating) AS avg_rating
FROM mc LEFT JOIN r ON r.movie_id = mc.movie_id
GROUP BY mc.category
"""

MOVIE_REPUTATION_SQL = """
WITH r AS (SELECT movie_id, count(*) AS n, avg(rating) AS a, min(rating) AS lo, max(rating) AS hi
           FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY 1)
SELECT m.movie_id, m.title, coalesce(r.n, 0)::BIGINT AS n_ratings, r.a AS avg_rating,
       r.lo AS min_rating, r.hi AS max_rating
FROM (SELECT DISTINCT movie_id, title FROM movies) m LEFT JOIN r USING (movie_id)
"""

USER_PROFILES_SQL = """
SELECT user_id, count(*)::BIGINT AS n_ratings, avg(rating) AS avg_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, make_timestamp(min(rated_at) * 1000000) AS first_rated,
       make_timestamp(max(rated_at) * 1000000) AS last_rated
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""

MATRIX_SPARSITY_SQL = """
WITH cells AS (SELECT DISTINCT user_id, movie_id FROM ratings
               WHERE movie_id IS NOT NULL AND rating IS NOT NULL
                 AND movie_id IN (SELECT movie_id FROM movies)),
u AS (SELECT count(DISTINCT user_id) AS n_users, count(*) AS n_cells FROM cells),
m AS (SELECT count(DISTINCT movie_id) AS n_movies FROM movies)
SELECT n_users::BIGINT AS n_users, n_movies::BIGINT AS n_movies, n_cells::BIGINT AS n_cells,
       CASE WHEN n_users * n_movies > 0 THEN 1 - n_cells / (n_users * n_movies) END AS sparsity
FROM u, m
"""

RATINGS_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM ratings)
SELECT count(*)::BIGINT AS n_rows,
       (count(*) - (SELECT count(*) FROM d))::BIGINT AS n_repeated_rows,
       count(*) FILTER (WHERE movie_id IS NULL)::BIGINT AS n_null_movie,
       count(*) FILTER (WHERE rating IS NULL)::BIGINT AS n_null_rating,
       count(*) FILTER (WHERE rated_at IS NULL)::BIGINT AS n_null_rated_at,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT (rating * 2 = round(rating * 2)
                        AND rating BETWEEN 0.5 AND 5.0))::BIGINT AS n_off_scale,
       count(*) FILTER (WHERE movie_id IS NOT NULL
                        AND movie_id NOT IN (SELECT movie_id FROM movies))::BIGINT AS n_unknown_movie,
       (SELECT count(*) FROM (SELECT user_id, movie_id FROM d WHERE movie_id IS NOT NULL
                              GROUP BY ALL HAVING count(*) >= 2))::BIGINT AS n_multi_pairs
FROM ratings
"""

CATALOGUE_CONFLICTS_SQL = """
SELECT movie_id, count(*)::BIGINT AS n_rows,
       count(DISTINCT coalesce(title, chr(0) || 'null'))::BIGINT AS n_titles,
       count(DISTINCT coalesce(category, chr(0) || 'null'))::BIGINT AS n_categories
FROM movies GROUP BY movie_id HAVING count(*) >= 2
"""

TOP3_RATED_PER_USER_SQL = """
SELECT user_id, rank, movie_id, best FROM (
  SELECT user_id, movie_id, best,
         (row_number() OVER (PARTITION BY user_id ORDER BY best DESC, movie_id))::INTEGER AS rank
  FROM (SELECT user_id, movie_id, max(rating) AS best FROM ratings
        WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""

MONTHLY_RATING_ACTIVITY_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(rated_at * 1000000)) AS DATE) AS month_start,
       count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT movie_id)::BIGINT AS n_movies, avg(rating) AS avg_rating
FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1
"""

TOP_RATED_MOVIES_SQL = """
WITH r AS (SELECT movie_id, rating FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
c AS (SELECT avg(rating) AS mean FROM r),
s AS (SELECT movie_id, count(*)::BIGINT AS n_ratings, avg(rating) AS avg_rating,
             (sum(rating) + 10.0 * any_value(c.mean)) / (count(*) + 10.0) AS damped_rating
      FROM r, c GROUP BY movie_id)
SELECT (row_number() OVER (ORDER BY damped_rating DESC, movie_id))::INTEGER AS rank, movie_id, n_ratings,
       avg_rating, damped_rating
FROM s ORDER BY damped_rating DESC, movie_id LIMIT 20
"""

CATEGORY_RATING_HISTOGRAM_SQL = """
WITH mc AS (SELECT DISTINCT movie_id, category FROM movies),
t AS (SELECT mc.category, r.rating, count(*)::BIGINT AS n_ratings
      FROM ratings r JOIN mc USING (movie_id) WHERE r.rating IS NOT NULL GROUP BY ALL)
SELECT category, rating, n_ratings, n_ratings / sum(n_ratings) OVER (PARTITION BY category) AS share FROM t
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS n_rows FROM {name}"
    for name in ("movies", "ratings", "click_messages", "click_log_lines", "ranking_history", "reco_store",
                 "reco_requests"))

MOVIE_RATING_TREND_SQL = """
WITH m AS (
  SELECT movie_id, CAST(date_trunc('month', make_timestamp(rated_at * 1000000)) AS DATE) AS month_start,
         count(*)::BIGINT AS n_ratings, avg(rating) AS avg_rating
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2)
SELECT movie_id, month_start, n_ratings, avg_rating,
       avg_rating - lag(avg_rating) OVER (PARTITION BY movie_id ORDER BY month_start) AS change
FROM m
"""

CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS place
      FROM ratings WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2))
WHERE place = 1
"""

CLEAN_CATALOGUE_SQL = """
WITH tidy AS (SELECT movie_id, nullif(trim(title, ' '), '') AS title, nullif(trim(category, ' '), '') AS category FROM movies),
spellings AS (SELECT lower(category) AS folded, category, row_number() OVER (PARTITION BY lower(category) ORDER BY count(*) DESC, category) AS place
              FROM tidy WHERE category IS NOT NULL GROUP BY category)
SELECT movie_id, min(title) AS title, min(s.category) AS category
FROM tidy t LEFT JOIN spellings s ON lower(t.category) = s.folded AND s.place = 1 GROUP BY movie_id
"""
