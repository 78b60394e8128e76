"""Find benchmark passages in documents by winnowing.

Both sides are cut into short word runs, and of each window of runs only the
smallest hash is kept as a fingerprint. Two texts that share a passage of
``length`` words share a full window of runs and therefore a fingerprint.
Documents with a shared fingerprint are read again and every hit is extended
to full windows, which are compared word by word through their hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import materialise, row_key

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but letters and digits parts words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """The words of a text with A, ..., Z in lower case; none for null."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), GAP), ""), F.array().cast("array<string>"))


def runs(column: str, length: int) -> Column:
    """The hash of every run of ``length`` words, in order; empty if there are fewer words."""
    places = F.when(F.size(column) >= length, F.sequence(F.lit(1), F.size(column) - length + 1))
    return F.coalesce(F.transform(places, lambda i: F.xxhash64(F.slice(column, i, length))), F.array().cast("array<bigint>"))


def fingerprints(hashes: str, window: int) -> Column:
    """The smallest hash of each ``window`` neighbouring runs, without repeats."""
    places = F.when(F.size(hashes) >= window, F.sequence(F.lit(1), F.size(hashes) - window + 1))
    smallest = F.transform(places, lambda i: F.array_min(F.slice(hashes, i, window)))
    return F.coalesce(F.array_distinct(smallest), F.array().cast("array<bigint>"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, length: int = 10, run: int = 5) -> DataFrame:
    """Mark in each document the words inside any occurrence of ``length`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; an item of fewer words is
    searched as a whole. Returns ``doc_id``, ``row_key``, ``n_words``,
    ``n_hit`` and ``items``, the ids found as sorted texts. Null and empty
    texts have no words and give no hits; an item without an id marks words
    but is not listed; repeated documents are marked alike.
    """
    keyed = documents.select("doc_id", row_key("doc_id", "text").alias("row_key"), "text")
    items = materialise(benchmark.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words")).where(F.size("words") > 0), "items")
    # Items too short for a window are whole windows of their own length; at most length - 1 lengths exist.
    short = sorted(r[0] for r in items.where(F.size("words") < length).select(F.size("words")).distinct().collect())
    widths = [length, *short]

    def windows(width: int) -> DataFrame:
        own = items if width == length else items.where(F.size("words") == width)
        return own.select("item_id", F.lit(width).alias("width"), F.explode(runs("words", width)).alias("hash"))

    sought = windows(length)
    for width in short:
        sought = sought.union(windows(width))
    sought = materialise(sought.groupBy("width", "hash").agg(F.collect_set("item_id").alias("items")), "windows")

    marks = items.select(runs("words", run).alias("runs")).select(F.explode(fingerprints("runs", length - run + 1)).alias("hash"))
    marks = marks.union(sought.where(F.col("width") < length).select("hash")).distinct()
    cut = keyed.select("row_key", words("text").alias("words"))
    prints = cut.withColumn("runs", runs("words", run)).select(
        "row_key", F.explode(F.concat(fingerprints("runs", length - run + 1), *[F.array_distinct(runs("words", n)) for n in short])).alias("hash"))
    suspects = materialise(prints.join(marks, "hash", "left_semi").select("row_key").distinct(), "suspects")

    again = keyed.dropDuplicates(["row_key"]).join(suspects, "row_key", "left_semi").select("row_key", words("text").alias("words"))
    places = again.select("row_key", F.explode(F.array(*[
        F.struct(F.lit(n).alias("width"), runs("words", n).alias("runs")) for n in widths])).alias("at"))
    hits = (places.select("row_key", "at.width", F.posexplode("at.runs").alias("start", "hash")).join(sought, ["width", "hash"])
            .groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("width")).alias("end")))).alias("spans"),
                                    F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    # Walk the spans in order, adding what each reaches beyond the ones before it.
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), lambda seen, span: F.struct(
        (seen["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["to"]))).alias("n"),
        F.greatest(span["end"], seen["to"]).alias("to")))["n"]
    counted = keyed.select("doc_id", "row_key", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    return (counted.join(hits.select("row_key", covered.cast("bigint").alias("n_hit"), "items"), "row_key", "left")
            .select("doc_id", "row_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
