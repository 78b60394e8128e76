"""Which clicks a recommendation earned, and what users click after what.

A click belongs to the latest look-up its user made before it, however long
ago. Users with very many clicks are scanned in stretches of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.time import utc_date
from marquee.operators.common import last_before, parse_canonical_int, top_k_per_group
from marquee.operators.store import unpack_store


def signed_in_clicks(clicks: DataFrame) -> DataFrame:
    """Each click once, without those that lack a user or a movie."""
    return clicks.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()).dropDuplicates(["click_id"])


def clicked_requests(clicks: DataFrame, requests: DataFrame) -> DataFrame:
    """``request_id, movie_id``: the movies clicked after each look-up and before the user's next one.

    A look-up is its user's if the typed key is exactly the user id's text.
    A look-up at the time of a click comes before it; of several at the same
    time the one with the largest id counts.
    """
    asked = (requests.select(parse_canonical_int(F.col("user_key")).alias("user_id"), F.col("requested_at").alias("at"), F.lit(0).alias("is_click"),
                             F.col("request_id").alias("number"), "request_id", F.lit(None).cast("bigint").alias("movie_id"))
             .where(F.col("user_id").isNotNull()))
    made = signed_in_clicks(clicks).select("user_id", F.col("clicked_at").alias("at"), F.lit(1).alias("is_click"), F.col("click_id").alias("number"),
                                           F.lit(None).cast("bigint").alias("request_id"), "movie_id")
    joined = last_before(asked.unionByName(made), "user_id", ["at", "is_click", "number"], "request_id", "answered_by")
    return (joined.where((F.col("is_click") == 1) & F.col("answered_by").isNotNull())
            .select(F.col("answered_by").alias("request_id"), "movie_id").distinct())


def shown_items(requests: DataFrame, store: DataFrame) -> DataFrame:
    """``request_id, requested_at, user_key, position, movie_id``: what each look-up showed, by the exact key."""
    found = requests.join(store.select("row_key", "packed"), requests.user_key == store.row_key)
    return unpack_store(found, keep=["request_id", "requested_at", "user_key"]).select("request_id", "requested_at", "user_key", "position", "movie_id")


def recommendation_click_through(requests: DataFrame, store: DataFrame, clicks: DataFrame) -> DataFrame:
    """Shown and clicked items per UTC day of the look-up and position."""
    clicked = clicked_requests(clicks, requests).select("request_id", F.col("movie_id").cast("string").alias("movie_id"), F.lit(1).alias("clicked"))
    shown = shown_items(requests, store).join(clicked, ["request_id", "movie_id"], "left")
    return (shown.groupBy(utc_date(F.col("requested_at")).alias("day"), "position")
            .agg(F.count(F.lit(1)).alias("n_shown"), F.count("clicked").alias("n_clicked"))
            .withColumn("click_through", F.col("n_clicked") / F.col("n_shown")))


def next_clicked_movies(clicks: DataFrame, k: int = 3) -> DataFrame:
    """For each movie, the ``k`` movies that most users click right after it, with their share of its users.

    A step joins two consecutive clicks of a user on different movies; a user counts once for each pair of movies.
    """
    after = last_before(signed_in_clicks(clicks), "user_id", ["clicked_at", "click_id"], "movie_id", "previous")
    steps = after.where(F.col("previous") != F.col("movie_id")).select(F.col("previous").alias("movie_id"), F.col("movie_id").alias("next_movie_id"), "user_id").distinct()
    leavers = steps.select("movie_id", "user_id").distinct().groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_leavers"))
    pairs = steps.groupBy("movie_id", "next_movie_id").agg(F.count(F.lit(1)).alias("n_users"))
    top = top_k_per_group(pairs, ["movie_id"], [F.desc("n_users"), F.asc("next_movie_id")], k)
    return top.join(leavers, "movie_id").select("movie_id", "rank", "next_movie_id", "n_users", (F.col("n_users") / F.col("n_leavers")).alias("share"))
