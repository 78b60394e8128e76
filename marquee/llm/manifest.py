"""A Merkle manifest of a dataset: one digest for each row, group and the whole, and a proof for every row.

A tree numbers its nodes from 0. Runs of ``FANOUT`` nodes have the same
parent, so a node's parent and siblings follow from its number alone: each
level joins its nodes with their siblings by run and slot, and the node in
slot 0 emits the parent. Only digests and numbers are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import materialise
from marquee.operators.common import with_sequence

FANOUT = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STEPS = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values' texts, each after its length in bytes; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def _with_siblings(nodes: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Add ``left`` and ``right``, the joined digests of each node's siblings before and after it.

    A run has at most ``FANOUT`` nodes, so a node meets at most ``FANOUT - 1`` others.
    """
    own = nodes.withColumn("run", F.floor(F.col("place") / FANOUT)).withColumn("slot", F.col("place") % FANOUT)
    other = all_nodes.select(F.col("tree").alias("_tree"), F.floor(F.col("place") / FANOUT).alias("_run"), (F.col("place") % FANOUT).alias("sibling_slot"),
                             F.col("digest").alias("sibling"))
    offset = F.pmod(F.col("sibling_slot") - F.col("slot"), F.lit(FANOUT))
    met = own.join(other, (F.col("tree") == F.col("_tree")) & (F.col("run") == F.col("_run")) & (offset > 0), "left")
    ordered = F.array_sort(F.collect_list(F.when(F.col("sibling").isNotNull(), F.struct("sibling_slot", "sibling"))))

    def side(before: bool) -> Column:
        there = F.filter("siblings", lambda s: (s["sibling_slot"] < F.col("slot")) if before else (s["sibling_slot"] > F.col("slot")))
        return F.array_join(F.transform(there, lambda s: s["sibling"]), "")

    joined = met.groupBy("tree", "run", "slot", *[c for c in nodes.columns if c != "tree"]).agg(ordered.alias("siblings"))
    return joined.withColumn("left", side(True)).withColumn("right", side(False)).drop("siblings", "slot")


def grow(nodes: DataFrame) -> list[DataFrame]:
    """All levels of trees, leaves first. Nodes are ``tree, place, width, digest``, with ``width`` nodes in their tree's level."""
    levels = [nodes]
    while not (wide := levels[-1].where("width > 1")).isEmpty():
        first = wide.where(F.col("place") % FANOUT == 0)
        parents = _with_siblings(first, wide).select("tree", F.col("run").alias("place"), F.ceil(F.col("width") / FANOUT).alias("width"),
                                                     F.sha2(F.concat("digest", "right"), 256).alias("digest"))
        levels.append(materialise(parents, "manifest-level"))
    return levels


def climb(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``steps``, what lies left and right of the way from each up to the root of all.

    ``above`` has ``tree`` and ``above``, the steps from that tree's root on.
    """
    top = levels[-1].where("width = 1").join(above, "tree").withColumnRenamed("above", "steps")
    for level in reversed(levels[:-1]):
        parents = top.select("tree", F.col("place").alias("run"), F.col("steps").alias("upwards"))
        inner = _with_siblings(level.where("width > 1"), level).join(parents, ["tree", "run"])
        walked = inner.select(*level.columns, F.concat(F.array(F.struct("left", "right")), "upwards").alias("steps"))
        roots = level.where("width = 1").join(above, "tree").select(*level.columns, F.col("above").alias("steps"))
        top = walked.union(roots)
        if level is not levels[0]:
            top = materialise(top, "manifest-steps")
    return top


def dataset_manifest(rows: DataFrame, columns: list[str], key: str, group: str, changed: dict[str, Column] | None = None) -> DataFrame:
    """Digest every row, every ``group`` and the dataset: ``key, leaf, subroot, root, proof, refolded``.

    A leaf is the digest of ``columns``; the leaves of a group form a tree in
    the order of ``key`` (nulls first, ties by digest), and the groups' roots
    form the tree of the dataset in the order of ``group`` (null first). A
    tree with one leaf has it as its root. ``proof`` is the digest of all
    siblings on the way from the leaf to ``root``. ``refolded`` is the root
    that results from the row as it would be with the columns in ``changed``
    replaced, and its original siblings: it equals ``root`` only if nothing
    has changed.

    Null values differ from empty ones. Repeated rows are leaves of their own,
    very long texts count whole, other columns don't matter, and an empty
    table gives no rows.
    """
    after = {c: (changed or {}).get(c, F.col(c)) for c in columns}
    # The running id only parts rows that repeat, so that they can be dealt to several tasks.
    leaves = materialise(rows.select(F.col(key).alias("key"), F.col(group).alias("group"), row_digest(*[F.col(c) for c in columns]).alias("digest"),
                                     row_digest(*after.values()).alias("altered")).withColumn("copy", F.monotonically_increasing_id()), "leaves")
    numbered = with_sequence(leaves, ["group", "key", "digest", "copy"], "at")
    groups = materialise(numbered.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("width")), "groups")
    groups = materialise(with_sequence(groups, ["group"], "tree"), "groups")
    nodes = materialise(numbered.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
                        .select("tree", (F.col("at") - F.col("first")).alias("place"), "width", "digest", "key", "altered"), "leaves")
    levels = grow(nodes.select("tree", "place", "width", "digest"))
    subroots = levels[0].where("width = 1")
    for level in levels[1:]:
        subroots = subroots.union(level.where("width = 1"))
    subroots = materialise(subroots.select("tree", "digest"), "subroots")
    n_trees = subroots.count()
    upper = grow(subroots.select(F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(n_trees).cast("bigint").alias("width"), "digest"))
    root = upper[-1].select("digest").first()
    start = rows.sparkSession.sql(f"SELECT 0L AS tree, CAST(array() AS {STEPS}) AS above")
    above = materialise(climb(upper, start).select((F.col("place") + 1).alias("tree"), F.col("steps").alias("above"), F.col("digest").alias("subroot")), "subroots")
    climbed = climb([nodes, *levels[1:]], above.select("tree", "above"))
    fold = F.aggregate("steps", F.col("altered"), lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return climbed.join(above.select("tree", "subroot"), "tree").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", F.lit(root.digest if root else None).cast("string").alias("root"),
        F.sha2(siblings, 256).alias("proof"), fold.alias("refolded"))
