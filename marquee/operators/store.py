"""The keyed recommendation store: import, look-up, upsert and audits.

The store keeps one row per user under a text key (the user id as typed by
the writer) with its items packed as text.  Keys are compared exactly: ``01``
is not ``1``, and a key with a space never matches a user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import packed as codec
from marquee.functions.time import utc_date
from marquee.operators.common import one_row, parse_canonical_int, with_sequence


def unpack_store(store: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per readable item: ``row_key, position, movie_id, title, score``.

    Positions count kept items only (1-based); bad items are skipped without
    losing the rest of the row.  Runs row by row, with no shuffle.
    """
    extra = keep or []
    exploded = store.select("row_key", *extra,
                            F.posexplode(codec.readable_items(F.col("packed"))).alias("pos", "item"))
    return exploded.select("row_key", *extra,
                           (F.col("pos") + 1).cast("int").alias("position"),
                           F.col("item.movie_id").alias("movie_id"),
                           F.col("item.title").alias("title"),
                           codec.score_value(F.col("item.score_text")).alias("score"),
                           F.col("item.score_text").alias("score_text"))


def recommendation_cards(items: DataFrame) -> DataFrame:
    """Display columns of unpacked items: title fallback, rounded score text, stars."""
    return (items
            .withColumn("display_title", codec.display_title(F.col("movie_id"), F.col("title")))
            .withColumn("score_text", codec.score_text_one_decimal(F.col("score_text"), F.col("score")))
            .withColumn("stars", codec.stars(F.col("score"))))


def lookup_recommendations(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Store rows fetched for each request by exact key, unpacked into cards.

    An equi-join on the key: requests for a hot user land in one join
    partition, which adaptive execution splits (the store side holds one row
    per key, so the split costs nothing).
    """
    matched = requests.join(store.select("row_key", "packed"),
                            requests.user_key == store.row_key, "inner")
    items = unpack_store(matched, keep=["request_id", "user_key"])
    cards = recommendation_cards(items)
    return cards.select("request_id", "user_key", "position", "movie_id", "display_title",
                        "score", "score_text", "stars")


def lookup_key(store: DataFrame, key: str) -> DataFrame:
    """The readable items stored under exactly ``key`` (none for an unknown key)."""
    return unpack_store(store.where(F.col("row_key") == F.lit(key)))


def list_users(store: DataFrame) -> DataFrame:
    """Every stored key in text order, numbered: ``position, row_key``.

    Text order is code-point order ('1' < '100' < '2'); the numbering comes
    from a distributed sort, not a single-partition window.
    """
    return with_sequence(store.select("row_key"), ["row_key"], "position").select("position", "row_key")


def user_texts(ratings: DataFrame) -> DataFrame:
    """Distinct decimal texts of the users in ``ratings``."""
    return ratings.select(F.col("user_id").cast("string").alias("row_key")).distinct()


def stale_store_users(store: DataFrame, ratings: DataFrame) -> DataFrame:
    """Stored rows whose key is the text of no user in the ratings."""
    return store.join(user_texts(ratings), "row_key", "left_anti").select("row_key", "cell_ts")


def store_quality_audit(store: DataFrame) -> DataFrame:
    """Per row: pieces, readable items, null titles, odd scores, canonical key."""
    kept = codec.readable_items(F.col("packed"))
    scores = F.transform(kept, lambda item: codec.score_value(item["score_text"]))
    odd_scores = F.filter(scores, lambda s: F.isnan(s) | (s < 0.5) | (s > 5.0))
    return store.select(
        "row_key",
        F.size(codec.items(F.col("packed"))).cast("int").alias("n_items"),
        F.size(kept).cast("int").alias("n_kept"),
        F.size(F.filter(kept, lambda item: item["title"] == codec.NULL_TITLE)).cast("int").alias("n_null_title"),
        F.size(odd_scores).cast("int").alias("n_odd_score"),
        F.col("row_key").rlike(r"^[1-9][0-9]*\z").alias("canonical_key"))


def user_items(store: DataFrame) -> DataFrame:
    """Readable items of rows keyed by a user's decimal text, with numeric ids.

    ``user_id`` and ``movie_id`` are null when the key or the item id is not
    exactly the decimal text of an integer.
    """
    items = unpack_store(store)
    return items.select("row_key", "position",
                        parse_canonical_int(F.col("row_key")).alias("user_id"),
                        parse_canonical_int(F.col("movie_id")).alias("movie_id"),
                        F.col("movie_id").alias("movie_text"), "score")


def recs_already_rated(store: DataFrame, ratings: DataFrame) -> DataFrame:
    """Stored items naming a movie their user has already rated."""
    best = (ratings.where(F.col("rating").isNotNull() & F.col("movie_id").isNotNull())
            .groupBy("user_id", "movie_id").agg(F.max("rating").alias("user_best_rating")))
    items = user_items(store).where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return items.join(best, ["user_id", "movie_id"]).select("row_key", "position", "movie_id", "user_best_rating")


def store_catalogue_coverage(store: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalogue movies reached by stored items, and item ids the catalogue lacks."""
    catalogue = movies.select(F.col("movie_id").cast("string").alias("movie_text")).distinct()
    named = unpack_store(store).select(F.col("movie_id").alias("movie_text")).distinct()
    flagged = named.join(catalogue.withColumn("known", F.lit(True)), "movie_text", "left")
    reached = flagged.agg(F.count(F.when(F.col("known"), 1)).alias("n_recommended"),
                          F.count(F.when(F.col("known").isNull(), 1)).alias("n_unknown"))
    size = catalogue.agg(F.count(F.lit(1)).alias("n_catalogue"))
    row = one_row(size, reached)
    return row.select("n_catalogue", "n_recommended", "n_unknown",
                      F.try_divide(F.col("n_recommended"), F.col("n_catalogue")).alias("coverage"))


def lookup_hit_rate(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Per UTC day: requests, requests whose key is stored exactly, and their share."""
    keys = store.select(F.col("row_key").alias("user_key")).distinct().withColumn("hit", F.lit(1))
    per_key = requests.groupBy(utc_date(F.col("requested_at")).alias("day"), "user_key").agg(F.count(F.lit(1)).alias("n"))
    return (per_key.join(keys, "user_key", "left").groupBy("day")
            .agg(F.sum("n").alias("n_requests"), F.coalesce(F.sum(F.col("n") * F.col("hit")), F.lit(0)).alias("n_hits"))
            .withColumn("hit_rate", F.col("n_hits") / F.col("n_requests")))


def pack_recommendations(recs: DataFrame, score_text: Column | None = None) -> DataFrame:
    """``row_key, packed``: one packed row per user, items in rank order.

    ``recs`` has ``user_id, rank, movie_id, title`` and a score; the key is
    the user id as text.  Each user has a handful of items, so collecting
    them per user is bounded.
    """
    text = score_text if score_text is not None else F.col("score").cast("string")
    item = codec.pack_item(F.col("movie_id"), F.col("title"), text)
    return (recs.groupBy(F.col("user_id").cast("string").alias("row_key"))
            .agg(codec.pack_ranked(F.collect_list(F.struct(F.col("rank"), item.alias("item")))).alias("packed")))


def upsert(store: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Replace the rows of keys in ``new_rows``; keep every other stored row.

    ``source`` tells ``new`` rows from ``kept`` ones; ``cell_ts`` is the time of
    this call for new rows and unchanged for the others (null if not stored).  Applying the same new
    rows twice gives the same store.
    """
    written = F.col("cell_ts") if "cell_ts" in store.columns else F.lit(None).cast("timestamp")
    fresh = new_rows.select("row_key", "packed", F.current_timestamp().alias("cell_ts"), F.lit("new").alias("source"))
    kept = (store.join(new_rows.select("row_key"), "row_key", "left_anti")
            .select("row_key", "packed", written.alias("cell_ts"), F.lit("kept").alias("source")))
    return fresh.unionByName(kept)
