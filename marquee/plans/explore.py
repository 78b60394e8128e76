"""Exploration and validation jobs over the catalogue and the ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import clicks as click_ops
from marquee.operators import explore as ops
from marquee.session import work_path
from marquee.sources import csv
from marquee.sources.tables import read_table


def _movies(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "movies")


def _ratings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ratings")


def category_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue movies, ratings and mean rating per category."""
    return ops.category_stats(_movies(spark, tables), _ratings(spark, tables))


def movie_reputation(spark: SparkSession, tables: str) -> DataFrame:
    """Rating count, mean and range for every catalogue movie, unrated ones included."""
    return ops.movie_reputation(_movies(spark, tables), _ratings(spark, tables))


def user_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """How many ratings each user gave, their mean and range, first and last time."""
    return ops.user_profiles(_ratings(spark, tables))


def matrix_sparsity(spark: SparkSession, tables: str) -> DataFrame:
    """Share of empty cells of the user-by-movie rating matrix."""
    return ops.matrix_sparsity(_ratings(spark, tables), _movies(spark, tables))


def ratings_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated rows, missing values, odd ratings, unknown movies, re-rated pairs."""
    return ops.ratings_quality_report(_ratings(spark, tables), _movies(spark, tables))


def catalogue_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue ids listed more than once."""
    return ops.catalogue_conflicts(_movies(spark, tables))


def movie_popularity_vs_reputation(spark: SparkSession, tables: str) -> DataFrame:
    """Valid clicks against rating count and mean, per catalogue movie."""
    clicks = click_ops.decode_clicks(read_table(spark, tables, "click_messages"))
    return ops.movie_popularity_vs_reputation(_movies(spark, tables), _ratings(spark, tables), clicks)


def category_click_share(spark: SparkSession, tables: str) -> DataFrame:
    """Daily valid clicks per category and each category's share of the day."""
    clicks = click_ops.decode_clicks(read_table(spark, tables, "click_messages"))
    return ops.category_click_share(clicks, _movies(spark, tables))


def top3_rated_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's three best-rated movies."""
    return ops.top_rated_per_user(_ratings(spark, tables), 3)


def approx_distinct_raters(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct raters per movie."""
    return ops.approx_distinct_raters(_ratings(spark, tables))


def approx_rating_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median and 90th-percentile rating per category."""
    return ops.rating_quantiles(_ratings(spark, tables), _movies(spark, tables))


def csv_category_stats(spark: SparkSession, tables: str, exports: str | None = None) -> DataFrame:
    """Category statistics over CSV exports of the catalogue and the ratings.

    ``exports`` is a folder with the exports ``movies`` and ``ratings``, as
    upstream systems deliver them; without one, both tables are exported first.
    """
    root = exports or work_path(spark, "csv_export")
    if not exports:
        csv.write_csv(_movies(spark, tables), f"{root}/movies")
        csv.write_csv(_ratings(spark, tables), f"{root}/ratings")
    movies = csv.read_movies(spark, f"{root}/movies", null_value=csv.NULL_MARK)
    ratings = csv.read_ratings(spark, f"{root}/ratings", null_value=csv.NULL_MARK)
    return ops.category_stats(movies, ratings)


def monthly_rating_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Ratings, raters, movies and mean rating per UTC month."""
    return ops.monthly_rating_activity(_ratings(spark, tables))


def top_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty best movies by damped mean rating."""
    return ops.top_rated_movies(_ratings(spark, tables), 20)


def category_rating_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """How ratings spread over rating values within each category."""
    return ops.category_rating_histogram(_ratings(spark, tables), _movies(spark, tables))


def trending_categories_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """The five most clicked categories in each event hour."""
    clicks = click_ops.decode_clicks(read_table(spark, tables, "click_messages"))
    return ops.hourly_top_categories(clicks, _movies(spark, tables), 5)


INPUT_TABLES = ("movies", "ratings", "click_messages", "click_log_lines", "ranking_history", "reco_store",
                "reco_requests")  # the tables the jobs read


def movie_rating_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly mean rating per movie and its change from the previous rated month."""
    return ops.movie_rating_trend(_ratings(spark, tables))


def table_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest report: the number of rows of every input table, one row per table."""
    counts = [ops.row_count(read_table(spark, tables, name)).select(F.lit(name).alias("table_name"), "n_rows")
              for name in INPUT_TABLES]
    return reduce(lambda a, b: a.unionByName(b), counts)


def category_trend_changes(spark: SparkSession, tables: str) -> DataFrame:
    """In which hours the ranking of the five most clicked categories changed."""
    return ops.category_board_changes(trending_categories_hourly(spark, tables))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_catalogue(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write the catalogue as a look-up table with one row per movie, and return it."""
    return _written(ops.clean_catalogue(_movies(spark, tables)), target or work_path(spark, "clean_catalogue"))


def current_ratings(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write each user's current rating per movie to ``current``, unusable rows with their reason to ``quarantine``."""
    root, ratings = target or work_path(spark, "current_ratings"), _ratings(spark, tables)
    faults = ratings.withColumn("reason", ops.rating_fault(F.col("movie_id"), F.col("rating"))).where("reason is not null")
    faults.write.parquet(f"{root}/quarantine")
    return _written(ops.current_ratings(ratings), f"{root}/current")
