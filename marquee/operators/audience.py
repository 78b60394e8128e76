"""Active audience per movie category from stored days: counts, sums and distinct-count sketches that merge.

A day is aggregated once. Longer spans merge the stored days, so they never
read ratings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.explore import counted_ratings
from marquee.sources import versioned

DAILY = "day date, category string, n_ratings bigint, rating_sum double, raters binary"
SKETCH_BITS = 12  # 4,096 registers: a standard error of 1.6 %


def daily_audience(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One mergeable row per UTC day of rating and category; movies without a category count under null.

    Ratings are first added up by movie, so a popular category is spread over its movies.
    """
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86_400).cast("int"))
    by_movie = (counted_ratings(ratings).where(F.col("rated_at").isNotNull()).groupBy(day.alias("day"), "movie_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("sketch")))
    return (by_movie.join(catalogue.select("movie_id", "category"), "movie_id", "left").groupBy("day", "category")
            .agg(F.sum("n").alias("n_ratings"), F.sum("total").alias("rating_sum"), F.hll_union_agg("sketch").alias("raters")))


def add_days(daily: DataFrame, root: str, load: str) -> None:
    """Store aggregated ratings under the name of their load; a load that is already there is an error, never added twice."""
    daily.write.mode("errorifexists").parquet(f"{root}/load={load}")


def rolling_audience(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Per day and category with a rating: ratings, mean and estimated distinct raters of the last ``days`` days."""
    if not versioned.exists(spark, root):
        stored = spark.createDataFrame([], DAILY)
    else:
        stored = spark.read.schema(DAILY).parquet(root)
    # Several loads may bring ratings of the same day.
    daily = stored.groupBy("day", "category").agg(F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum"),
                                                  F.hll_union_agg("raters").alias("raters"))
    span = Window.partitionBy("category").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return daily.select("day", "category", F.sum("n_ratings").over(span).alias("n_ratings"),
                        (F.sum("rating_sum").over(span) / F.sum("n_ratings").over(span)).alias("avg_rating"),
                        F.hll_sketch_estimate(F.hll_union_agg("raters").over(span)).alias("est_raters"))
