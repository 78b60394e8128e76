"""Near-duplicate documents by SimHash: link fingerprints a few bits apart and join them into groups.

Fingerprints within ``d`` bits are found by deletion variants: cut into
``d // 2 + 1`` segments, two such fingerprints differ by at most one bit in
one of them, so they agree on that segment once the right bit is masked. Every
segment is indexed once whole and once for each masked bit; equal keys meet in
a join that checks the whole distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import materialise, row_key

BITS = 64
SEED = 42
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text's word shingles, as a signed 64-bit number; zero without words.

    A bit is set if more than half of the shingles' hashes have it set.
    Shingles count as often as they occur; a text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False))
    total, ones = len(words) - width + 1, np.zeros(BITS, dtype=np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    for start in range(0, total, _SHINGLES_AT_ONCE):
        n = min(_SHINGLES_AT_ONCE, total - start)
        block = np.fromiter(islice(hashes, n), dtype="<u8", count=n)
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(n, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``row_key`` and ``bits`` (the fingerprint) of every document; a null text has no words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t or b"", shingle) for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits, pa.int64())],
                                             names=["doc_id", "row_key", "bits"])

    rows = documents.select("doc_id", row_key("doc_id", "text").alias("row_key"), "text")
    return rows.mapInArrow(read, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, row_key bigint, bits bigint")


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (column ``bits``, no repeats) at most ``distance`` bits apart.

    Rows of a masked key meet only if they differ in the masked bit. At most
    ``distance - 1`` other bits differ then, so one of ``distance`` parts of
    the rest is equal and belongs to the key; a segment shared whole goes with
    one of ``distance + 1`` parts. So keys are longer than a segment, and few
    fingerprints meet that are not near.
    """
    segments = distance // 2 + 1
    size = -(-BITS // segments)
    bits = F.col("bits")

    def mask(low: int, high: int) -> int:
        value = ((1 << high) - 1) ^ ((1 << low) - 1)
        return value - (1 << BITS) if value >> (BITS - 1) else value

    spans = [(s, min(s + size, BITS)) for s in range(0, BITS, size)]

    def with_rest(parts: int) -> list[int]:
        """For each part, the mask of each segment together with that part of the other bits."""
        rests = [np.array_split([i for i in range(BITS) if not low <= i < high], parts) for low, high in spans]
        return [mask(*span) | sum(mask(int(i), int(i) + 1) for i in rest[part]) for part in range(parts) for span, rest in zip(spans, rests, strict=True)]

    # A key's place tells the masked bit and the part of the rest.
    parts, place = max(distance, 1), F.col("place")
    one = F.expr(f"shiftleft(1L, cast(place % {BITS} as int))")
    kept = F.element_at(F.array(*map(F.lit, with_rest(parts))), F.expr(f"cast(place div {BITS} * {len(spans)} + place % {BITS} div {size} + 1 as int)"))
    masked = (prints.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(BITS * parts - 1))))
              .select("bits", place, bits.bitwiseAND(kept).bitwiseAND(F.bitwise_not(one)).alias("value"), (bits.bitwiseAND(one) != 0).alias("set")))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    # Spark takes the keys for no larger than the fingerprints they come from, and might broadcast them; so sort and merge.
    one_apart = (masked.where(~F.col("set")).select("place", "value", bits.alias("a"))
                 .join(masked.where("set").select("place", "value", bits.alias("b")).hint("merge"), ["place", "value"]).where(near))

    wholes = [F.struct(F.lit(i).alias("place"), bits.bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(with_rest(distance + 1))]
    whole = prints.select("bits", F.explode(F.array(*wholes)).alias("key")).select("bits", "key.place", "key.value")
    same_segment = (whole.withColumnRenamed("bits", "a").join(whole.withColumnRenamed("bits", "b").hint("merge"), ["place", "value"])
                    .where(F.col("a") < F.col("b")).where(near))
    return one_apart.select("a", "b").union(same_segment.select("a", "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the least node it knows. Each round
    is written out; only a count and a checksum reach the driver. Links take
    far less room in files than in memory, so Spark might broadcast millions
    of them; all joins sort and merge instead.
    """
    flat = materialise(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    seen = None
    while True:
        state = flat.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return flat
        seen = state
        both = flat.union(flat.select("root", "node"))
        # A group's least node ends up with a link to every other one. Spark can split such a node's rows if both sides of the join are read from files.
        least = materialise(both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least")), "least")
        large = (both.join(least.hint("merge"), "node").where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        large = materialise(large, "links")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least.hint("merge"), "node")
        flat = materialise(small.select(F.col("root").alias("node"), F.col("least").alias("root"))
                           .union(least.select("node", "least")).where(F.col("node") != F.col("root")).distinct(), "links")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group every document with those whose fingerprints are linked to its own, directly or through others.

    Returns ``doc_id``, ``row_key``, ``bits`` and ``component_id``, the least
    ``doc_id`` of the group (null if all its ids are null). Documents without
    words share fingerprint zero and are grouped like any others; repeated
    rows fall into one group. Copies meet as one fingerprint, so a group of
    any size costs one row in the search for links. No join broadcasts, as
    each side has a row for every document, fingerprint or linked fingerprint.
    """
    rows = materialise(fingerprints(documents, shingle), "fingerprints")
    classes = materialise(rows.groupBy("bits").agg(F.min("doc_id").alias("least_id")), "classes")
    roots = components(links(classes.select("bits"), distance))
    rooted = classes.join(roots.hint("merge"), classes["bits"] == roots["node"], "left").select(
        "bits", "least_id", F.coalesce("root", "bits").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(groups.hint("merge"), "root").select("bits", "component_id")
    return rows.join(named.hint("merge"), "bits").select("doc_id", "row_key", "bits", "component_id")
