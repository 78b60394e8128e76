"""Bounded-memory summaries: heavy hitters, distinct counts, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(clicks: DataFrame, share: float = 0.01, max_tracked: int = 10_000,
                  max_reported: int = 1_000) -> DataFrame:
    """Movies with at least ``share`` of all clicks, with estimated counts.

    One aggregation pass computes the click total and a frequent-items
    sketch (``approx_top_k``): each task keeps a bounded map of at most
    ``max_tracked`` counters and the maps are merged, so memory does not grow
    with the data.  The sketch's count error is a few ``N / max_tracked``
    (well under 0.1 % of N at the default), so movies are reported when their
    estimate reaches ``share * N``.  ``max_reported`` only has to exceed
    ``1 / share``: no more movies than that can reach the share.
    """
    if max_reported * share < 1:
        raise ValueError("max_reported must be at least 1 / share")
    summary = clicks.agg(F.count(F.lit(1)).alias("n_total"),
                         F.call_function("approx_top_k", F.col("movie_id"), F.lit(max_reported),
                                         F.lit(max_tracked)).alias("top"))
    items = summary.select("n_total", F.explode("top").alias("hit"))
    return (items.where(F.col("hit.count") >= F.lit(share) * F.col("n_total"))
            .select(F.col("hit.item").cast("int").alias("movie_id"), F.col("hit.count").cast("bigint").alias("est_count")))
