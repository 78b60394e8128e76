"""Centroid clustering with the dimensions sharded: Lloyd's rounds on integer vectors, exact to the last bit.

Vectors are packed into blocks of rows, and each block is cut into shards of
columns. In a round, tasks compare a shard of a block with the same columns
of all centroids; the partial distances of a block's shards are added up and
give each vector its centroid. Each shard then adds up its own columns by
centroid, so no task ever needs whole vectors or all of a centroid's members.
The vectors are stored once and stay where they are; partial distances and
assignments travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import bucketed, materialise

MOST_BUCKETS = 100_000
LARGEST = 1 << 25  # components beyond it could overflow a sum of 64-bit squares


def _packed(vectors: DataFrame, scale: int, dimensions: int, columns: int, rows: int) -> DataFrame:
    """``block, shard, ids, part``: blocks of up to ``rows`` vectors, one row for each shard of ``columns`` columns."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids = part.column(0).to_numpy()
                values = np.floor(scale * part.column(1).flatten().to_numpy().astype(float).reshape(len(ids), dimensions))
                if np.abs(values).max(initial=0) > LARGEST:
                    raise ValueError(f"scaled components must lie within {LARGEST}")
                shards = [np.ascontiguousarray(values[:, i:i + columns].astype(np.int64)) for i in range(0, dimensions, columns)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(shards)), pa.array(range(len(shards)), pa.int32()), pa.array([ids.tobytes()] * len(shards)),
                     pa.array([s.tobytes() for s in shards])], names=["block", "shard", "ids", "part"])
                number += 1

    parts = vectors.count() / rows * dimensions / columns
    packed = vectors.select("vec_id", "embedding").mapInArrow(pack, "block bigint, shard int, ids binary, part binary")
    return bucketed(packed, min(MOST_BUCKETS, 8 + int(parts / 8)), "block", "shard")


def _assign(blocks: DataFrame, centroids: list[np.ndarray]) -> DataFrame:
    """``block, clusters, distances``: the nearest centroid of each vector of a block, the first one if several are."""
    k = len(centroids[0])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for shard, part in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                own = centroids[shard]
                rows = np.frombuffer(part, np.int64).reshape(-1, own.shape[1])
                found.append(np.column_stack([((rows - c) ** 2).sum(axis=1) for c in own]).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["block", "distances"])

    def add(shards: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(d, np.int64) for d in shards["distances"].to_pylist()).reshape(-1, k)
        nearest = total.argmin(axis=1)
        return pa.table({"block": shards["block"][:1], "clusters": [nearest.astype(np.int32).tobytes()],
                         "distances": [total[np.arange(len(total)), nearest].tobytes()]})

    partial = blocks.select("block", "shard", "part").mapInArrow(compare, "block bigint, distances binary")
    return materialise(partial.groupBy("block").applyInArrow(add, "block bigint, clusters binary, distances binary"), "assignments")


def _moved(blocks: DataFrame, assigned: DataFrame, centroids: list[np.ndarray]) -> list[np.ndarray]:
    """Each shard's columns of the centroids, moved to the floor of their members' mean; without members they stay."""
    k = len(centroids[0])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((k, 1 + c.shape[1]), dtype=np.int64) for c in centroids]
        for batch in batches:
            for shard, part, clusters in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows, of = np.frombuffer(part, np.int64).reshape(-1, centroids[shard].shape[1]), np.frombuffer(clusters, np.int32)
                sums[shard][:, 0] += np.bincount(of, minlength=k)
                np.add.at(sums[shard][:, 1:], of, rows)
        for shard, own in enumerate(sums):
            for cluster in np.flatnonzero(own[:, 0]).tolist():
                yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([cluster], pa.int32()), pa.array([own[cluster].tolist()])],
                                                 names=["shard", "cluster", "sums"])

    for_shards = assigned.select("block", F.explode(F.sequence(F.lit(0), F.lit(len(centroids) - 1))).alias("shard"), "clusters")
    sums = blocks.join(for_shards.hint("shuffle_hash"), ["block", "shard"]).select("shard", "part", "clusters").mapInArrow(
        total, "shard int, cluster int, sums array<bigint>")
    added = (sums.select("shard", "cluster", F.posexplode("sums").alias("place", "value")).groupBy("shard", "cluster", "place").agg(F.sum("value").alias("value"))
             .groupBy("shard", "cluster").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("sums")))
    moved = [c.copy() for c in centroids]
    for row in added.collect():
        moved[row.shard][row.cluster] = np.array(row.sums[1:]) // row.sums[0]
    return moved


def cluster_vectors(vectors: DataFrame, start: Column, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    columns: int = 16, block: int = 4096) -> DataFrame:
    """Cluster ``floor(scale * embedding)``: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``.

    Vectors of exactly ``dimensions`` finite components and with an id take
    part. The centroids start as the ``clusters`` vectors that come first in
    the order of ``start`` (ties by id, then by their components); with fewer
    vectors there are fewer clusters. ``rounds`` times every vector goes to
    the centroid at the least squared distance, ties to the smaller number,
    and every centroid with members moves to the floor of their mean. After a
    last assignment, ``distance`` is squared, ``cluster_inertia`` and
    ``inertia`` add it up over the cluster and over all, and ``centroid`` has
    the final components. Repeated rows are separate vectors; an empty table
    gives no rows; other columns are ignored. Scaled components must lie
    within ``LARGEST``, else the job fails.

    The driver and every task hold the centroids, ``clusters * dimensions`` numbers.
    """
    x = F.col("embedding")
    sound = (F.size(x) == dimensions) & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    first = kept.orderBy(start, "vec_id", "embedding").limit(clusters).select("embedding").collect()
    result = "vec_id bigint, cluster int, distance bigint"
    whole = np.floor(scale * np.array([r.embedding for r in first], dtype=float)).astype(np.int64).reshape(-1, dimensions)
    centroids = [whole[:, i:i + columns] for i in range(0, dimensions, columns)]
    if not first:
        return vectors.sparkSession.createDataFrame([], result + ", cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    blocks = _packed(kept, scale, dimensions, columns, block)
    for _ in range(rounds):
        centroids = _moved(blocks, _assign(blocks, centroids), centroids)
    assigned = _assign(blocks, centroids)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, of, distances in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(ids, np.int64)), pa.array(np.frombuffer(of, np.int32)),
                                                  pa.array(np.frombuffer(distances, np.int64))], names=["vec_id", "cluster", "distance"])

    members = materialise(blocks.where("shard = 0").select("block", "ids").join(assigned, "block").select("ids", "clusters", "distances")
                          .mapInArrow(unpack, result), "clusters")
    final = [(i, c) for i, c in enumerate(np.hstack(centroids).tolist())]
    named = vectors.sparkSession.createDataFrame(final, "cluster int, centroid array<bigint>")
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(named, "cluster")
    total = members.agg(F.sum("distance")).first()[0]
    # One row for each cluster, so it is small whatever the number of vectors.
    return members.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                                F.lit(total).cast("bigint").alias("inertia"), "centroid")
