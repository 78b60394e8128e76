"""Jobs over the recommendation store and its look-up requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import explore, refresh
from marquee.operators import store as ops
from marquee.session import work_path
from marquee.sources import keyed, versioned
from marquee.sources.tables import read_table


def _store(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """The store as dumped with the tables, or the current version of the one refreshed at ``store_root``."""
    return versioned.read_current(spark, store_root) if store_root else read_table(spark, tables, "reco_store")


def store_unpack(spark: SparkSession, tables: str) -> DataFrame:
    """The packed store as one row per readable item."""
    items = ops.unpack_store(_store(spark, tables))
    return items.select("row_key", "position", "movie_id", "title", "score")


def recommendation_lookup(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Every request's store row by exact key, unpacked into display cards."""
    return ops.lookup_recommendations(_store(spark, tables, store_root), read_table(spark, tables, "reco_requests"))


def recommendations_for_key(spark: SparkSession, tables: str, key: str, store_root: str | None = None) -> DataFrame:
    """Display cards for one typed key, as the look-up page shows them.

    The key is matched exactly; an unknown key gives no rows.
    """
    items = ops.lookup_key(_store(spark, tables, store_root), key)
    cards = ops.recommendation_cards(items)
    return cards.select("row_key", "position", "movie_id", "display_title", "score", "score_text", "stars")


def user_key_listing(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """All stored keys sorted as text, with their position."""
    return ops.list_users(_store(spark, tables, store_root))


def stale_store_users(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Stored keys that match no user in the ratings."""
    return ops.stale_store_users(_store(spark, tables, store_root), read_table(spark, tables, "ratings"))


def store_quality_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per stored row: lost items, null titles, odd scores, canonical key."""
    return ops.store_quality_audit(_store(spark, tables))


def recs_already_rated(spark: SparkSession, tables: str) -> DataFrame:
    """Stored recommendations of movies the user has already rated."""
    return ops.recs_already_rated(_store(spark, tables), read_table(spark, tables, "ratings"))


def store_catalogue_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Share of the catalogue the stored items reach, and unknown item ids."""
    return ops.store_catalogue_coverage(_store(spark, tables), read_table(spark, tables, "movies"))


def lookup_hit_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Daily share of requests that find a stored row under the exact key."""
    return ops.lookup_hit_rate(read_table(spark, tables, "reco_requests"), _store(spark, tables))


def top_rated_as_new_rows(ratings: DataFrame, movies: DataFrame, k: int = 3) -> DataFrame:
    """Packed store rows built from each user's best-rated movies.

    A stand-in for model output with exact, checkable values: the title is
    the smallest non-null catalogue title of the id (``null`` when none) and
    the score is the best rating, printed with at least one decimal.
    """
    top = explore.top_rated_per_user(ratings, k)
    titles = movies.where(F.col("title").isNotNull()).groupBy("movie_id").agg(F.min("title").alias("title"))
    items = top.join(titles, "movie_id", "left")
    return ops.pack_recommendations(items, score_text=F.col("best").cast("string"))


def store_upsert(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Upsert new per-user rows into the store and publish the merged version.

    The merged store is written as the next version under ``target`` (a new
    folder by default) and readers are switched to it; the published rows
    are returned.  A failed write raises and leaves the previous version.
    """
    new_rows = top_rated_as_new_rows(read_table(spark, tables, "ratings"), read_table(spark, tables, "movies"))
    merged = ops.upsert(_store(spark, tables), new_rows)
    root = target or work_path(spark, "reco_store")
    versioned.publish(spark, merged, root)
    return versioned.read_current(spark, root).select("row_key", "packed", "source")


def store_refresh_history(spark: SparkSession, tables: str, target: str | None = None, k: int = 3, buckets: int = 8) -> DataFrame:
    """Replay a store's monthly refreshes: how many users each one adds, changes or leaves alike.

    Each month's ratings are merged into a store in hash buckets under
    ``target``. Only buckets with a refreshed user are written, and every
    version stays readable (``keyed.read_keyed``).
    """
    root = target or work_path(spark, "refreshed_store")
    refresh.monthly_lists(read_table(spark, tables, "ratings"), k).write.partitionBy("month").parquet(f"{root}/months")
    lists = spark.read.schema(f"user_id bigint, items {refresh.ITEMS}, month date").parquet(f"{root}/months")
    # One refresh after the other: there are as many as calendar months.
    for month in [r.month for r in lists.select("month").distinct().orderBy("month").collect()]:
        keyed.refresh_keyed(lists.where(F.col("month") == F.lit(month)), root, refresh.STORE, "user_id",
                            lambda stored, new, at=F.lit(month): refresh.merged_lists(stored, new, at, k), buckets)
    return refresh.refresh_report(keyed.read_written(spark, root, refresh.STORE))
