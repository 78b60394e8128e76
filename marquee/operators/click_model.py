"""Predict which recommended movies get clicked, from what earlier look-ups showed.

Three figures describe a shown item: how often its position, its movie and its
user were clicked before. For the items that the model learns from, these rates
leave out a fold of look-ups that holds the item's own, so no item's click
tells on itself; a logistic regression then weighs the three.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.attribution import clicked_requests, shown_items

TRAITS = ("position", "movie_id", "user_key")
FOLDS = 5
# A position, movie or user counts as if it had been shown this many more times, clicked at the overall rate.
PRIOR_ITEMS = 20
LEAST_PROBABILITY = 1e-6


def shown_and_clicked(requests: DataFrame, store: DataFrame, clicks: DataFrame) -> DataFrame:
    """``request_id, requested_at, user_key, position, movie_id, clicked``: every item shown, and whether its user clicked it."""
    hits = clicked_requests(clicks, requests).select("request_id", F.col("movie_id").cast("string").alias("movie_id"), F.lit(True).alias("clicked"))
    return (shown_items(requests, store).join(hits, ["request_id", "movie_id"], "left")
            .select("request_id", "requested_at", "user_key", "position", "movie_id", F.coalesce("clicked", F.lit(False)).alias("clicked")))


def shown_before(requests: DataFrame, store: DataFrame, clicks: DataFrame, cutoff: datetime) -> DataFrame:
    """The items shown before ``cutoff`` with the clicks made before it: all that was known by then."""
    return shown_and_clicked(requests.where(F.col("requested_at") < F.lit(cutoff)), store, clicks.where(F.col("clicked_at") < F.lit(cutoff)))


def click_share(items: DataFrame) -> float:
    """The share of ``items`` that were clicked; one half without items."""
    share = items.agg(F.avg(F.col("clicked").cast("int"))).first()[0]
    return 0.5 if share is None else share


def _fold() -> Column:
    return F.pmod(F.xxhash64("request_id"), F.lit(FOLDS)).cast("int")


def trait_rates(items: DataFrame) -> DataFrame:
    """``trait, value, shown, clicked``: items shown and clicked for each position, movie and user, as one number for each fold."""
    traits = F.explode(F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).cast("string").alias("value")) for t in TRAITS]))
    rows = items.select(traits.alias("t"), _fold().alias("fold"), F.col("clicked").cast("bigint").alias("hit")).select("t.*", "fold", "hit")
    return rows.groupBy("trait", "value").agg(
        F.array(*[F.count_if(F.col("fold") == i) for i in range(FOLDS)]).alias("shown"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("fold") == i, F.col("hit"))), F.lit(0)) for i in range(FOLDS)]).alias("clicked"))


def describe_items(items: DataFrame, rates: DataFrame, share: float, learning: bool) -> DataFrame:
    """Add the log odds of a click by position, movie and user; when ``learning``, without the item's own fold."""
    share = min(max(share, LEAST_PROBABILITY), 1 - LEAST_PROBABILITY)

    def counted(column: str) -> Column:
        total = F.aggregate(column, F.lit(0).cast("bigint"), lambda a, b: a + b)
        return F.coalesce(total - F.get(column, _fold()) if learning else total, F.lit(0))

    for trait in TRAITS:
        known = rates.where(F.col("trait") == trait).select(F.col("value").alias("_value"), F.col("shown").alias("_shown"), F.col("clicked").alias("_clicked"))
        rate = (counted("_clicked") + PRIOR_ITEMS * share) / (counted("_shown") + PRIOR_ITEMS)
        items = (items.join(known, F.col(trait).cast("string") == F.col("_value"), "left")
                 .withColumn(f"{trait}_odds", F.log(rate / (1 - rate))).drop("_value", "_shown", "_clicked"))
    return items


def train_click_model(described: DataFrame) -> PipelineModel:
    """Logistic regression of ``clicked`` on the three log odds."""
    rows = described.withColumn("label", F.col("clicked").cast("double"))
    return Pipeline(stages=[VectorAssembler(inputCols=[f"{t}_odds" for t in TRAITS], outputCol="features"),
                            LogisticRegression(maxIter=50, regParam=1e-4)]).fit(rows)


def click_probability(described: DataFrame, model: PipelineModel | None, share: float) -> DataFrame:
    """Add ``click_probability``, above 0 and below 1; without a model it is the known ``share`` for every item."""
    found = (described.withColumn("click_probability", F.lit(share)) if model is None
             else model.transform(described).withColumn("click_probability", vector_to_array("probability")[1]))
    return found.withColumn("click_probability", F.greatest(F.lit(LEAST_PROBABILITY), F.least(F.lit(1 - LEAST_PROBABILITY), "click_probability")))


def reorder_items(predicted: DataFrame) -> DataFrame:
    """Number each look-up's items anew, most probable click first; ties keep their order."""
    best_first = Window.partitionBy("request_id").orderBy(F.desc("click_probability"), "position")
    return predicted.select("request_id", "position", "movie_id", "clicked", "click_probability", F.row_number().over(best_first).alias("new_position"))


def log_losses(predicted: DataFrame, share: float) -> DataFrame:
    """One row: ``items``, and the mean log loss of the model (``model_loss``) and of the constant ``share`` (``constant_loss``)."""
    share = min(max(share, LEAST_PROBABILITY), 1 - LEAST_PROBABILITY)

    def loss(p: Column) -> Column:
        return F.avg(-F.log(F.when(F.col("clicked"), p).otherwise(1 - p)))

    return predicted.agg(F.count(F.lit(1)).alias("items"), loss(F.col("click_probability")).alias("model_loss"), loss(F.lit(share)).alias("constant_loss"))
