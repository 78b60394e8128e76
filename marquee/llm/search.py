"""Exact nearest vectors by inner product: columnar branch-and-bound over blocks of vectors.

A block holds its vectors by dimension. A query adds up products a few
dimensions at a time; what the remaining dimensions can still add is bounded
by the lengths of both rests, and vectors that cannot reach the best found so
far are dropped from the block before the next dimensions are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import materialise
from marquee.operators.common import top_k_per_group

DIMENSIONS_AT_ONCE = 8


class VectorBlock:
    """Integer vectors in columns, with the length of what is left of each from every few dimensions on."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.columns = ids, np.ascontiguousarray(rows.T)
        self.rests = _rests(rows)
        self.is_first = np.zeros(len(ids), dtype=bool)
        self.is_first[np.unique(ids, return_index=True)[1]] = True

    def best(self, own_id: int, query: np.ndarray, rests: np.ndarray, k: int, floor: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the products with ``query`` that can be among the ``k`` largest of different ids and are
        not below ``floor``; repeated ids are all kept."""
        left = np.flatnonzero(self.ids != own_id)
        scores = np.zeros(len(left), dtype=np.int64)
        for step, start in enumerate(range(0, len(query), DIMENSIONS_AT_ONCE)):
            part = slice(start, start + DIMENSIONS_AT_ONCE)
            scores = scores + query[part] @ (self.columns[part] if len(left) == len(self.ids) else self.columns[part][:, left])
            slack = rests[step + 1] * self.rests[step + 1][left]
            sure = (scores - slack)[self.is_first[left]]
            least = max(floor, np.partition(sure, len(sure) - k)[len(sure) - k]) if len(sure) > k else floor
            if np.isfinite(least):
                keep = scores + slack >= least - 0.5 - 1e-9 * abs(least)
                left, scores = left[keep], scores[keep]
        return self.ids[left], scores


def _first_k(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest scores with their ids, ties to smaller ids; pairs equal in both count once."""
    order = np.lexsort((ids, -scores))
    ids, scores = ids[order], scores[order]
    new = np.append(True, (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1]))[:len(ids)]
    return ids[new][:k], scores[new][:k]


def _rests(rows: np.ndarray) -> np.ndarray:
    squares = rows.astype(float) ** 2
    return np.sqrt(np.array([squares[:, i:].sum(axis=1) for i in range(0, rows.shape[1] + DIMENSIONS_AT_ONCE, DIMENSIONS_AT_ONCE)]))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block: int = 8192) -> DataFrame:
    """For each query row, the ``k`` other rows with the largest inner product of ``floor(scale * embedding)``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a
    query with fewer than ``k`` others gets them all. Rows with a null id,
    vector or component, or one that is not finite, take no part; nor do
    shorter vectors' missing dimensions. Rows with the query's own id are not
    candidates, and rows equal in id and score count once. Scaled components
    must stay below 2^26 for sums to be exact.

    Queries and candidates are packed into blocks of ``block`` rows, and every
    query block meets every candidate block: the work of an exact search. A
    task keeps the best ``k`` of each query it has met, whose last score also
    bounds the search in its further blocks.
    """
    x = F.col("embedding")
    sound = F.coalesce(~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))), F.lit(False))
    usable = vectors.where(F.col("vec_id").isNotNull() & sound).select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))

    def pack(asking: bool):
        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids: list[int] = []
            rows: list[list[float]] = []

            def packed() -> pa.RecordBatch:
                wide = max(map(len, rows))
                whole = np.floor(scale * np.array([r + [0.0] * (wide - len(r)) for r in rows], dtype=float)).astype(np.int64)
                return pa.RecordBatch.from_arrays([pa.array([np.array(ids, np.int64).tobytes()]), pa.array([whole.tobytes()])],
                                                  names=["query_ids", "queries"] if asking else ["ids", "vectors"])

            for batch in batches:
                for i, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    ids.append(i), rows.append(row)
                    if len(ids) == block:
                        yield packed()
                        ids.clear(), rows.clear()
            if ids:
                yield packed()

        return blocks

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]] = {}
        for batch in batches:
            for ids, vectors_, number, query_ids, queries in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own, asked = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                rows, wanted = np.frombuffer(vectors_, np.int64).reshape(len(own), -1), np.frombuffer(queries, np.int64).reshape(len(asked), -1)
                shared = min(rows.shape[1], wanted.shape[1])
                block_, rests = VectorBlock(own, rows[:, :shared]), _rests(wanted[:, :shared])
                nothing = np.zeros(0, np.int64)
                _, hits = best.setdefault(number, (asked, [(nothing, nothing)] * len(asked)))
                for i, (q, v) in enumerate(zip(asked, wanted[:, :shared], strict=True)):
                    known, scores = hits[i]
                    found = block_.best(q, v, rests[:, i], k, scores[-1] if len(scores) == k else -np.inf)
                    hits[i] = _first_k(np.append(known, found[0]), np.append(scores, found[1]), k)
        for asked, hits in best.values():
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(asked, [len(h) for h, _ in hits])), pa.array(np.concatenate([h for h, _ in hits])),
                                              pa.array(np.concatenate([s for _, s in hits]))], names=["query_id", "vec_id", "score"])

    # The queries are dealt out only after the filter, so every task of the scan takes part in it.
    queries = materialise(usable.where("asks").select("vec_id", "embedding").repartition("vec_id")
                          .mapInArrow(pack(True), "query_ids binary, queries binary"), "queries")
    numbered = queries.select(F.monotonically_increasing_id().alias("number"), "query_ids", "queries")
    candidates = usable.select("vec_id", "embedding").mapInArrow(pack(False), "ids binary, vectors binary")
    hits = candidates.crossJoin(numbered).mapInArrow(search, "query_id bigint, vec_id bigint, score bigint").distinct()
    return top_k_per_group(hits, ["query_id"], [F.desc("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")
