"""The packed text form of the recommendation store, and display cards.

A packed cell holds up to three items ``movieId:title:score`` joined by
``|``.  Nothing is escaped, so an item whose title holds ``:`` or ``|`` cannot
be read back and is skipped; only that item is lost, not the rest of the row.
All parsing is done with array functions inside one row: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_SEPARATOR = "|"
FIELD_SEPARATOR = ":"
NULL_TITLE = "null"  # a missing title is written as this text
# A readable score: optional sign, digits, optional point and exponent; or NaN.
SCORE_TEXT = r"^([+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?|NaN)\z"
CARD_TITLE_PREFIX = "电影"  # "movie": the page's fallback title, followed by the id


def items(packed: Column) -> Column:
    """All ``|``-separated pieces of a packed cell, kept or not."""
    return F.split(packed, r"\|", -1)


def readable_items(packed: Column) -> Column:
    """Array of ``struct(movie_id, title, score_text)`` for the items that read.

    Per item: trailing ``:`` are removed, the rest is split at every ``:``,
    and the item is kept when it has exactly three parts and the third is a
    decimal number or ``NaN``.
    """
    parts = F.transform(items(packed), lambda item: F.split(F.regexp_replace(item, r":+\z", ""), ":", -1))
    kept = F.filter(parts, lambda p: (F.size(p) == 3)
                    & F.coalesce(F.try_element_at(p, F.lit(3)).rlike(SCORE_TEXT), F.lit(False)))
    return F.transform(kept, lambda p: F.struct(p[0].alias("movie_id"), p[1].alias("title"),
                                                p[2].alias("score_text")))


def score_value(score_text: Column) -> Column:
    """The score as a double (``NaN`` included)."""
    return score_text.try_cast("double")


def pack_item(movie_id: Column, title: Column, score_text: Column) -> Column:
    """One ``movieId:title:score`` item; a null title is written as ``null``."""
    return F.concat_ws(FIELD_SEPARATOR, movie_id.cast("string"), F.coalesce(title, F.lit(NULL_TITLE)), score_text)


def pack_ranked(ranked_items: Column) -> Column:
    """Join an array of ``struct(rank, item)`` into packed text in rank order."""
    return F.array_join(F.transform(F.array_sort(ranked_items), lambda x: x["item"]), ITEM_SEPARATOR)


def display_title(movie_id_text: Column, title: Column) -> Column:
    """The page's title: the stored one, or ``电影`` plus the id when it is empty."""
    return F.when((title.isNull()) | (title == ""), F.concat(F.lit(CARD_TITLE_PREFIX), movie_id_text)).otherwise(title)


def score_text_one_decimal(score_text: Column, score: Column) -> Column:
    """The score rounded half up to one decimal, from its decimal text.

    Rounding the text (not the binary double) gives 4.5 for ``4.45``; a NaN
    score shows as ``0.0``.
    """
    exact = F.coalesce(score_text.try_cast("decimal(38,27)"), score_text.try_cast("decimal(38,12)"))
    rounded = F.round(exact, 1).cast("decimal(38,1)").cast("string")
    return (F.when(F.isnan(score), F.lit("0.0"))
            .when(rounded.isNotNull(), rounded)
            .otherwise(F.format_string("%.1f", score)))


def stars(score: Column) -> Column:
    """Star count: ``floor(score + 0.5)``, at least 0, uncapped; NaN gives 0."""
    raw = F.floor(score + F.lit(0.5))
    return F.when(F.isnan(score), F.lit(0)).otherwise(F.greatest(raw, F.lit(0)).try_cast("int"))
