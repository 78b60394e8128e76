"""Event-time click counts and trending leaderboards.

The trending window is 10 seconds sliding by 5: windows are epoch-aligned,
``[start, start + size)``, so every click falls in ``size / slide`` windows
and empty windows produce no row.  The same functions run on a batch of
clicks and inside a streaming query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.time import utc_hour
from marquee.operators.common import global_top_k, top_k_per_group

LABEL_PREFIX = "电影"  # "movie": the dashboard's label for a movie id


def sliding_click_counts(clicks: DataFrame, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """``window, movie_id, click_count``: valid clicks per movie and window.

    Window assignment expands each click into its windows and the count is
    aggregated partially before the shuffle, so a hot movie costs one row per
    window per input partition.
    """
    return (clicks.groupBy(F.window("click_time", size, slide).alias("window"), "movie_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def pane_click_counts(clicks: DataFrame, slide: str = "5 seconds") -> DataFrame:
    """``pane_start, movie_id, click_count``: valid clicks per movie and slide, each click in one pane."""
    return (clicks.groupBy(F.window("click_time", slide)["start"].alias("pane_start"), "movie_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def windows_of_panes(panes: DataFrame, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """As ``sliding_click_counts``, from the counts of panes of one slide; ``size`` is a multiple of ``slide``."""
    return (panes.groupBy(F.window("pane_start", size, slide).alias("window"), "movie_id")
            .agg(F.sum("click_count").alias("click_count")))


def flatten_windows(counts: DataFrame) -> DataFrame:
    """``window_start, window_end, movie_id, click_count`` from a window struct."""
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"),
                         "movie_id", "click_count")


def windowed_counts(clicks: DataFrame, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Flat sliding-window counts."""
    return flatten_windows(sliding_click_counts(clicks, size, slide))


def sort_window_counts(counts: DataFrame) -> DataFrame:
    """All window counts, largest first; ties by movie, then window start."""
    return counts.orderBy(F.desc("click_count"), "movie_id", "window_start")


def busiest_windows(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest window counts across all windows, with their position."""
    top = global_top_k(counts, [F.desc("click_count"), F.asc("movie_id"), F.asc("window_start")],
                       n, rank_col="position")
    return top.select("position", "window_start", "window_end", "movie_id", "click_count")


def click_totals(history: DataFrame) -> DataFrame:
    """Sum of ``click_count`` per movie over every row given, with no filter."""
    return history.groupBy("movie_id").agg(F.sum("click_count").alias("click_count"))


def movie_click_counts(clicks: DataFrame) -> DataFrame:
    """Valid clicks per movie, each click once."""
    return clicks.groupBy("movie_id").agg(F.count(F.lit(1)).alias("click_count"))


def top_movies(totals: DataFrame, n: int = 10) -> DataFrame:
    """``rank, movie_id, click_count``: the ``n`` largest totals; ties by movie id."""
    top = global_top_k(totals, [F.desc("click_count"), F.asc("movie_id")], n)
    return top.select(F.col("rank").cast("int").alias("rank"), "movie_id", "click_count")


def ranked_leaderboard(totals: DataFrame, n: int = 10) -> DataFrame:
    """``rank, movie_id, label, click_count``: the dashboard's top ``n`` with labels."""
    top = top_movies(totals, n)
    return top.select("rank", "movie_id",
                      F.concat(F.lit(LABEL_PREFIX), F.col("movie_id").cast("string")).alias("label"),
                      "click_count")


def hourly_top(clicks: DataFrame, n: int = 10) -> DataFrame:
    """``hour_start, rank, movie_id, click_count``: top ``n`` movies per event hour."""
    per_hour = (clicks.groupBy(utc_hour(F.col("click_time")).alias("hour_start"), "movie_id")
                .agg(F.count(F.lit(1)).alias("click_count")))
    top = top_k_per_group(per_hour, ["hour_start"], [F.desc("click_count"), F.asc("movie_id")], n)
    return top.select("hour_start", F.col("rank").cast("int").alias("rank"), "movie_id", "click_count")


def window_peak_per_movie(counts: DataFrame, windows_per_click: int = 2) -> DataFrame:
    """Each movie's busiest window (earliest on ties) and its total clicks.

    One aggregation: the smallest ``(-count, start)`` pair is the peak with
    the earliest start, and since every click lies in ``windows_per_click``
    windows the total is the sum of window counts divided by that number.
    """
    peak = F.min(F.struct((-F.col("click_count")).alias("neg_count"), F.col("window_start").alias("start")))
    return (counts.groupBy("movie_id")
            .agg(peak.alias("peak"), F.sum("click_count").alias("window_sum"))
            .select("movie_id",
                    F.col("peak.start").alias("peak_window_start"),
                    (-F.col("peak.neg_count")).alias("peak_count"),
                    (F.col("window_sum") / windows_per_click).cast("bigint").alias("n_clicks")))
