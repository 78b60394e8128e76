"""Mix sources to target weights along a curriculum that changes with time.

Each source has a weight, which fixes how many words it gives, and a schedule
that says how its share of the stream changes from start to end of training.
Integrated, the schedule gives the words demanded up to any moment; inverted,
it gives each document the moment at which its words are due.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import WORD, materialise, row_key, running_totals


def source_targets(sizes: DataFrame, weights: Sequence[float], slopes: Sequence[float], total: float, most: float) -> DataFrame:
    """Words to take from each source: ``total`` times all words, shared by weight, at most ``most`` times its own.

    Weights and slopes are dealt to the sources in code-point order, null last,
    and repeat. What a full source cannot take is shared among the others: in
    order of room for each unit of weight, the full sources come first, and the
    level that the others reach is the highest of the levels at each place.
    """
    row = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1

    def dealt(values: Sequence[float]):
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (row % len(values) + 1).cast("int"))

    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumns({"weight": dealt(weights), "slope": dealt(slopes)})
               .withColumn("room", most * F.col("source_size")))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = (total * F.sum("source_size").over(every) - full) / others
    return (sources.withColumn("_level", level)
            .withColumn("target", F.least("room", F.col("weight") * F.max("_level").over(every))).drop("_level", "room"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), slopes: Sequence[float] = (0.5, 0, -0.5), total: float = 1.5,
                most: float = 2) -> DataFrame:
    """How many words of each document the mix takes, and when.

    Returns ``doc_id``, ``row_key``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` and ``positions``: one moment between 0 and 1 for
    each time the document is used. A source is read again and again in the
    order of a hash of its rows until its target is met; the last document is
    taken as far as needed. Its share of the stream runs linearly from
    ``1 - slope`` to ``1 + slope`` times its mean. Null texts have no words;
    documents without a source form a source of their own.
    """
    rows = documents.select("doc_id", row_key("doc_id", "text").alias("row_key"), "source",
                            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    sizes = materialise(rows, "sizes")
    targets = source_targets(sizes, weights, slopes, total, most).select(F.col("source").alias("_source"), "source_size", "target", "slope")
    ordered = running_totals(sizes.withColumn("_order", F.xxhash64("row_key")), "source", "_order", "size", "before")
    dealt = ordered.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    words, whole = F.round("target").cast("bigint"), F.greatest("source_size", F.lit(1))
    passes, rest = F.floor(words / whole), words % whole
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("before")))
    times = (passes + (F.col("before") < rest).cast("int")).cast("int")

    def moment(done):
        # Demand up to moment t is target * ((1 - slope) * t + slope * t^2); solved for t without dividing by the slope.
        share, flat = F.least(F.lit(1.0), done / F.greatest("target", F.lit(1.0))), 1 - F.col("slope")
        return 2 * share / (flat + F.sqrt(flat * flat + 4 * F.col("slope") * share))

    positions = F.when(times > 0, F.transform(F.sequence(F.lit(0), times - 1), lambda i: moment(i * F.col("source_size") + F.col("before"))))
    return dealt.select("doc_id", "row_key", "source", "size", "source_size", "target", taken.cast("bigint").alias("taken"),
                        F.coalesce(positions, F.array().cast("array<double>")).alias("positions"))


def arrange(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as the mix uses them, whole, repeated where it reads them again, sorted by position."""
    uses = mix.select(F.col("row_key").alias("_used"), F.explode("positions").alias("_position"))
    # Rows that repeat have a use each under one key; one of them stands for all.
    texts = documents.withColumn("_key", row_key("doc_id", "text")).dropDuplicates(["_key"])
    return texts.join(uses, F.col("_key") == F.col("_used")).orderBy("_position", "_key").select(*documents.columns)
