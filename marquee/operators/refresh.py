"""Monthly refreshes of a store of top movies per user, each built from the month's ratings and the store alone.

A user's best rating of a movie never falls, so a movie that has dropped out
of the list returns only by a new rating: the stored list and the month's own
best movies are enough to find the next list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.common import top_k_per_group
from marquee.operators.explore import counted_ratings

ITEMS = "array<struct<rank_by: double, movie_id: bigint>>"
STORE = f"user_id bigint, items {ITEMS}, refreshed date, written date, outcome string"


def monthly_lists(ratings: DataFrame, k: int) -> DataFrame:
    """``month, user_id, items``: the ``k`` best-rated movies of each user among the ratings of each UTC month."""
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86_400).cast("int"))
    best = (counted_ratings(ratings).where(F.col("rated_at").isNotNull())
            .groupBy(F.trunc(day, "month").alias("month"), "user_id", "movie_id").agg(F.max("rating").alias("best")))
    top = top_k_per_group(best, ["month", "user_id"], [F.desc("best"), F.asc("movie_id")], k)
    return top.groupBy("month", "user_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("best")).alias("rank_by"), "movie_id"))).alias("items"))


def _best_of(both: Column, k: int) -> Column:
    """The first ``k`` different movies of two lists in their common order."""
    ordered = F.array_sort(both)
    first = F.filter(ordered, lambda x, i: ~F.exists(F.slice(ordered, F.lit(1), i), lambda y: y["movie_id"] == x["movie_id"]))
    return F.slice(first, 1, k)


def merged_lists(stored: DataFrame, month: DataFrame, at: Column, k: int) -> DataFrame:
    """Stored users with the lists they have after the month's refresh, and how it changed them."""
    new = month.select("user_id", F.col("items").alias("new_items"))
    both = stored.join(new, "user_id", "full")
    nothing = F.array().cast(ITEMS)
    items = _best_of(F.concat(F.coalesce("items", nothing), F.coalesce("new_items", nothing)), k)
    same = F.transform(items, lambda x: x["movie_id"]) == F.transform("items", lambda x: x["movie_id"])
    outcome = F.when(F.col("items").isNull(), "new").when(same, "unchanged").otherwise("changed")
    covered = F.col("new_items").isNotNull()
    return both.select("user_id", items.alias("items"), F.when(covered, at).otherwise(F.col("refreshed")).alias("refreshed"), at.alias("written"),
                       F.when(covered, outcome).otherwise(F.col("outcome")).alias("outcome"))


def refresh_report(written: DataFrame) -> DataFrame:
    """One row per refresh from everything that the refreshes have written."""
    def n(outcome: str) -> Column:
        return F.count(F.when(F.col("outcome") == outcome, 1)).alias(f"n_{outcome}")

    counts = (written.where(F.col("refreshed") == F.col("written")).groupBy(F.col("written").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_refreshed"), n("new"), n("changed"), n("unchanged")))
    return counts.withColumn("n_stored", F.sum("n_new").over(Window.orderBy("month")))
