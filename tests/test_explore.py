"""Exploration jobs against the reference SQL and exact brute-force checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import explore as ops
from marquee.plans import clicks_sql, explore, explore_sql
from marquee.sources import csv
from marquee.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    ("category_stats", explore.category_stats, explore_sql.CATEGORY_STATS_SQL),
    ("movie_reputation", explore.movie_reputation, explore_sql.MOVIE_REPUTATION_SQL),
    ("user_profiles", explore.user_profiles, explore_sql.USER_PROFILES_SQL),
    ("matrix_sparsity", explore.matrix_sparsity, explore_sql.MATRIX_SPARSITY_SQL),
    ("ratings_quality_report", explore.ratings_quality_report, explore_sql.RATINGS_QUALITY_REPORT_SQL),
    ("catalogue_conflicts", explore.catalogue_conflicts, explore_sql.CATALOGUE_CONFLICTS_SQL),
    ("top3_rated_per_user", explore.top3_rated_per_user, explore_sql.TOP3_RATED_PER_USER_SQL),
    ("category_click_share", explore.category_click_share, clicks_sql.CATEGORY_CLICK_SHARE_SQL),
    ("movie_popularity_vs_reputation", explore.movie_popularity_vs_reputation,
     clicks_sql.MOVIE_POPULARITY_VS_REPUTATION_SQL),
    ("csv_category_stats", explore.csv_category_stats, explore_sql.CATEGORY_STATS_SQL),
    ("monthly_rating_activity", explore.monthly_rating_activity, explore_sql.MONTHLY_RATING_ACTIVITY_SQL),
    ("top_rated_movies", explore.top_rated_movies, explore_sql.TOP_RATED_MOVIES_SQL),
    ("category_rating_histogram", explore.category_rating_histogram, explore_sql.CATEGORY_RATING_HISTOGRAM_SQL),
    ("trending_categories_hourly", explore.trending_categories_hourly, clicks_sql.TRENDING_CATEGORIES_HOURLY_SQL),
    ("table_row_counts", explore.table_row_counts, explore_sql.TABLE_ROW_COUNTS_SQL),
    ("movie_rating_trend", explore.movie_rating_trend, explore_sql.MOVIE_RATING_TREND_SQL),
    ("clean_catalogue", explore.clean_catalogue, explore_sql.CLEAN_CATALOGUE_SQL),
    ("current_ratings", explore.current_ratings, explore_sql.CURRENT_RATINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_sample_catalogue_figures(spark):
    """The small published sample: 8 movies, 14 ratings by 5 users."""
    movies = spark.createDataFrame(
        [(101, "A", "Sci-Fi"), (102, "B", "Sci-Fi"), (103, "C", "Drama"), (104, "D", "Romance"),
         (105, "E", "Sci-Fi"), (106, "F", "Sci-Fi"), (107, "G", "Drama"), (108, "H", "Comedy")],
        "movie_id bigint, title string, category string")
    rows = [(1, 101, 5.0), (1, 102, 4.0), (1, 106, 4.5), (2, 101, 4.5), (2, 105, 5.0), (2, 106, 4.0),
            (3, 102, 3.5), (3, 103, 5.0), (3, 104, 4.5), (4, 101, 4.0), (4, 105, 4.5),
            (100, 101, 5.0), (100, 102, 3.0), (100, 105, 4.5)]
    ratings = spark.createDataFrame([(u, m, r, 0) for u, m, r in rows],
                                    "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    sparsity = ops.matrix_sparsity(ratings, movies).first()
    assert (sparsity.n_users, sparsity.n_movies, sparsity.n_cells) == (5, 8, 14)
    assert sparsity.sparsity == pytest.approx(0.65)
    stats = {r.category: r for r in ops.category_stats(movies, ratings).collect()}
    assert (stats["Sci-Fi"].n_movies, stats["Sci-Fi"].n_ratings) == (4, 12)
    assert stats["Sci-Fi"].avg_rating == pytest.approx(4.2917, abs=1e-4)
    assert (stats["Comedy"].n_movies, stats["Comedy"].n_ratings, stats["Comedy"].avg_rating) == (1, 0, None)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_raters_within_bounds(spark, scale):
    from tests.conftest import data_root
    tables = f"{data_root()}/{scale}"
    got = explore.approx_distinct_raters(spark, tables).toPandas().set_index("movie_id")["est_raters"]
    exact = duck(tables, "SELECT movie_id, count(DISTINCT user_id) AS d FROM ratings "
                        "WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY 1").set_index("movie_id")["d"]
    assert set(got.index) == set(exact.index)
    err = (got.reindex(exact.index) - exact).abs()
    assert (err <= 0.2 * exact + 1).all()
    assert (err <= 0.05 * exact).mean() >= 0.95


def test_category_stats_from_given_exports(spark, sf001, tmp_path):
    csv.write_csv(read_table(spark, sf001, "movies").limit(20), str(tmp_path / "movies"))
    csv.write_csv(read_table(spark, sf001, "ratings"), str(tmp_path / "ratings"))
    want = ops.category_stats(csv.read_movies(spark, str(tmp_path / "movies"), null_value=csv.NULL_MARK), read_table(spark, sf001, "ratings"))
    got = explore.csv_category_stats(spark, sf001, exports=str(tmp_path))
    assert {(r.category, r.n_movies) for r in got.collect()} == {(r.category, r.n_movies) for r in want.collect()}


def test_approx_rating_quantiles_within_one_percent(spark, sf001):
    got = explore.approx_rating_quantiles(spark, sf001).toPandas()
    rated = duck(sf001, "SELECT mc.category, r.rating FROM ratings r JOIN (SELECT DISTINCT movie_id, category "
                        "FROM movies) mc USING (movie_id) WHERE r.rating IS NOT NULL")
    for row in got.itertuples():
        values = rated[rated.category.isna()] if row.category is None else rated[rated.category == row.category]
        values = values.rating.sort_values().to_numpy()
        assert len(values) == row.n_ratings
        for q, v in ((0.5, row.median_rating), (0.9, row.p90_rating)):
            lo, hi = values.searchsorted(v, "left"), values.searchsorted(v, "right")
            assert lo < hi, "estimate must occur among the ratings"
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_category_board_changes_with_order_not_counts(spark):
    boards = [["a", "b"], ["a", "b"], ["b", "a"], ["b"], ["b", None], ["b", None]]
    rows = [(hour, place + 1, name, 100 - 10 * place + hour) for hour, names in enumerate(boards) for place, name in enumerate(names)]
    top = spark.createDataFrame(rows, "hour_start int, rank int, category string, click_count bigint")
    got = ops.category_board_changes(top).orderBy("hour_start").collect()
    assert [r.changed for r in got] == [True, False, True, True, True, False]
    assert (got[2].board_size, got[2].leader_category, got[2].leader_clicks) == (2, "b", 102)
