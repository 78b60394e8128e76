"""Jobs over the audience: the clicks of signed-in users, and who rates which categories."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import attribution as ops
from marquee.operators import audience, click_model, explore
from marquee.session import work_path
from marquee.sources.tables import read_table

# Look-ups from here on are reordered by what was learnt from earlier ones.
PREDICTION_CUTOFF = datetime(2026, 3, 8, tzinfo=timezone.utc)


def recommendation_click_through(spark: SparkSession, tables: str) -> DataFrame:
    """How often users click what a look-up showed them, per day and position."""
    return ops.recommendation_click_through(read_table(spark, tables, "reco_requests"), read_table(spark, tables, "reco_store"),
                                            read_table(spark, tables, "user_clicks"))


def next_clicked_movies(spark: SparkSession, tables: str) -> DataFrame:
    """For every clicked movie, the three movies that most users click right after it."""
    return ops.next_clicked_movies(read_table(spark, tables, "user_clicks"), 3)


def category_audience(spark: SparkSession, tables: str, root: str | None = None, load: str = "all") -> DataFrame:
    """Ratings, mean and distinct raters of each category over 28 days, for each day with a rating.

    The ratings are aggregated by day and added to the days stored under
    ``root``; give each delivery of ratings its own ``load`` name there.
    """
    root = root or work_path(spark, "category_audience")
    catalogue = explore.clean_catalogue(read_table(spark, tables, "movies"))
    audience.add_days(audience.daily_audience(read_table(spark, tables, "ratings"), catalogue), root, load)
    return audience.rolling_audience(spark, root)


def click_prediction(spark: SparkSession, tables: str, model_path: str | None = None, cutoff: datetime = PREDICTION_CUTOFF) -> DataFrame:
    """Reorder what look-ups from ``cutoff`` on show by the click probability learnt from earlier ones.

    Saves the regression and the rates it reads under ``model_path``, and
    prints its log loss next to that of the earlier share of clicks.
    """
    requests, store, clicks = (read_table(spark, tables, t) for t in ("reco_requests", "reco_store", "user_clicks"))
    root, work = model_path or work_path(spark, "click_model"), work_path(spark, "click_prediction")
    click_model.shown_before(requests, store, clicks, cutoff).write.parquet(f"{work}/earlier")
    earlier = spark.read.parquet(f"{work}/earlier")
    share = click_model.click_share(earlier)
    click_model.trait_rates(earlier).write.parquet(f"{root}/rates")
    rates = spark.read.parquet(f"{root}/rates")
    model = None if earlier.isEmpty() else click_model.train_click_model(click_model.describe_items(earlier, rates, share, learning=True))
    if model is not None:
        model.save(f"{root}/regression")
    later = click_model.shown_and_clicked(requests, store, clicks).where(F.col("requested_at") >= F.lit(cutoff))
    predicted = click_model.click_probability(click_model.describe_items(later, rates, share, learning=False), model, share)
    click_model.reorder_items(predicted).write.parquet(f"{work}/reordered")
    reordered = spark.read.parquet(f"{work}/reordered")
    click_model.log_losses(reordered, share).show()
    return reordered
