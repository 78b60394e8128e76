"""Toxicity from the nearest labelled examples under exact TF-IDF cosine.

Terms that separate toxic from other labelled documents form the vocabulary.
Labelled examples are kept in an inverted index cut into blocks; the largest
weight of each term in each block bounds what the block can score, so blocks
that cannot reach the nearest found so far are skipped without losing any.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import materialise, row_key
from marquee.operators.common import top_k_per_group

PREFIX = 5
# Bytes that part terms: all of ASCII but letters.
_GAPS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def terms(text: str | None) -> dict[bytes, int]:
    """How often each term occurs: lower-case runs of letters, and beginnings (``PREFIX`` bytes and ``*``) of longer ones.

    A term that occurs more than once also gives a second term, marked ``+``:
    cosine ignores length, so this is what tells a habit from a chance.
    """
    words = Counter((text or "").lower().encode(errors="replace").translate(_GAPS).split())
    found = Counter(words)
    for word, n in words.items():
        if len(word) > PREFIX:
            found[word[:PREFIX] + b"*"] += n
    return found | {term + b"+": n for term, n in found.items() if n > 1}


class BlockIndex:
    """An inverted index over unit vectors with exact search for the nearest.

    Every term has one list of postings in the order of the examples, and the
    largest of its weights in each block of examples that has it. The closer
    alike examples stand in that order, the more blocks a search skips.
    """

    def __init__(self, vectors: list[dict[int, float]], n_terms: int, block: int = 128) -> None:
        self.block, self.n_blocks = block, -(-len(vectors) // block)
        held: list[tuple[list[int], list[float]]] = [([], []) for _ in range(n_terms)]
        for i, vector in enumerate(vectors):
            for term, weight in vector.items():
                held[term][0].append(i), held[term][1].append(weight)
        self.postings = [(np.array(i, dtype=np.int64), np.array(w)) for i, w in held]
        self.most = []
        for ids, weights in self.postings:
            blocks, first = np.unique(ids // block, return_index=True)
            self.most.append((blocks, np.maximum.reduceat(weights, first) if len(first) else weights))

    def _best(self, vector: dict[int, float], first: int, last: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples of the blocks ``first`` to ``last``."""
        low, high = first * self.block, (last + 1) * self.block
        scores = np.zeros(high - low)
        for term, weight in vector.items():
            ids, weights = self.postings[term]
            part = slice(*np.searchsorted(ids, (low, high)))
            scores[ids[part] - low] += weight * weights[part]
        hit = np.flatnonzero(scores)
        if len(hit) > k:
            hit = hit[scores[hit] >= np.partition(scores[hit], len(hit) - k)[len(hit) - k] - 1e-12]
        hit = hit[np.lexsort((hit, -scores[hit].round(12)))[:k]]
        return hit + low, scores[hit]

    def nearest(self, vector: dict[int, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples sharing a term, ties to the earlier: their numbers and cosines.

        The block with the largest bound is read first. Only blocks that can
        reach the ``k``-th cosine found there are read after it.
        """
        bound = np.zeros(self.n_blocks)
        for term, weight in vector.items():
            blocks, most = self.most[term]
            bound[blocks] += weight * most
        if not bound.any():
            return np.zeros(0, dtype=np.int64), np.zeros(0)
        start = int(bound.argmax())
        ids, cosines = self._best(vector, start, start, k)
        reach = np.flatnonzero(bound >= max(cosines[-1] if len(ids) == k else 0, 1e-12) - 1e-12)
        if len(reach) <= 1 and len(ids) == k:
            return ids, cosines
        return self._best(vector, int(reach[0]), int(reach[-1]), k)


def score_toxicity(documents: DataFrame, labels: DataFrame, may_learn: Column, sample_rows: int = 20_000,
                   neighbours: int = 15, chance_terms: float = 1.0, least_examples: int = 3) -> DataFrame:
    """Score every document's whole text: ``doc_id``, ``score`` and ``evidence``, the ids of its nearest examples.

    ``labels`` holds ``doc_id`` and ``toxic``. At most ``sample_rows`` of the
    labels for which ``may_learn`` is true are learnt from, taken in the order
    of a hash of their id, each with its document (the row with the least key
    if the id repeats). The vocabulary is every term that at least
    ``least_examples`` of them hold and whose chi-square against the label is
    so large that only ``chance_terms`` of all such terms would reach it by
    chance, however many there are. The score is the share of
    toxic neighbours, each weighted by its closeness, pulled towards the rate
    among examples without any vocabulary term; a text without such terms,
    null and empty ones included, gets that rate. Very long texts are read
    whole, repeated rows get equal scores, other columns are ignored. Null
    labels are not learnt from, and without labels every score is zero.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    sample = (labels.where(may_learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [list(terms(t).items()) for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(counts, pa.map_(pa.binary(), pa.int64()))],
                                             names=["doc_id", "toxic", "row_key", "terms"])

    # The sample is bounded by its parameter, so it is sent to the documents instead of moving their texts.
    counted = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
               .select("doc_id", "toxic", row_key("doc_id", "text").alias("row_key"), "text")
               .mapInArrow(count, f"doc_id {id_type}, toxic int, row_key bigint, terms map<binary,bigint>"))
    examples = materialise(top_k_per_group(counted, ["doc_id", "toxic"], [F.col("row_key")], 1).select("doc_id", "toxic", "terms"), "examples")
    n = examples.agg(F.count(F.lit(1)).alias("all"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    total, toxic = max(n["all"], 1), n["toxic"]
    held = materialise(examples.select("toxic", F.explode(F.map_keys("terms")).alias("term")).groupBy("term")
                       .agg(F.count(F.lit(1)).alias("df"), F.sum("toxic").alias("hits")).where(F.col("df") >= least_examples), "terms")
    chance = min(chance_terms / max(held.count(), 1), 1)
    least_chi_square = NormalDist().inv_cdf(1 - chance / 2) ** 2 if chance < 1 else 0.0
    expected = F.col("df") * toxic / F.lit(total)
    spread = expected * (1 - toxic / total) * (1 - F.col("df") / F.lit(total))
    chosen = (held.withColumn("chi", F.when(spread > 0, (F.col("hits") - expected) ** 2 / spread))
              .where(F.col("chi") > least_chi_square).orderBy(F.desc("chi"), "term").collect())
    number = {bytes(r["term"]): i for i, r in enumerate(chosen)}
    idf = np.array([np.log((1 + total) / (1 + r["df"])) + 1 for r in chosen])

    def unit(counts: dict[bytes, int]) -> tuple[tuple[int, float], ...]:
        own = sorted((number[t], c) for t, c in counts.items() if t in number)
        weights = np.array([(1 + np.log(c)) * idf[i] for i, c in own])
        return tuple((i, float(w)) for (i, _), w in zip(own, weights / np.sqrt((weights ** 2).sum()) if own else weights, strict=True))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [[(t, c) for t, c in counts if t in number] for counts in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(kept, pa.map_(pa.binary(), pa.int64()))],
                                             names=["doc_id", "toxic", "terms"])

    few = examples.mapInArrow(keep, examples.schema).toArrow().sort_by("doc_id").to_pylist()
    known = [(r["doc_id"], r["toxic"], unit(dict(r["terms"] or []))) for r in few]
    rest = [y for _, y, v in known if not v]
    base = sum(rest) / max(len(rest), 1)
    # Examples with the same heaviest term stand together, which keeps the blocks apart.
    known = sorted((x for x in known if x[2]), key=lambda x: max(x[2], key=lambda tw: (tw[1], -tw[0]))[0])
    shared = documents.sparkSession.sparkContext.broadcast(
        (BlockIndex([dict(v) for *_, v in known], len(number)), np.array([y for _, y, _ in known], dtype=float), [i for i, *_ in known]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, toxic_flags, ids = shared.value

        @lru_cache(maxsize=50_000)
        def vote(vector: tuple[tuple[int, float], ...]) -> tuple[float, list]:
            if not vector or not ids:
                return base, []
            found, cosines = index.nearest(dict(vector), neighbours)
            weights = 1 / (1.05 - np.minimum(cosines, 1))
            return float((weights @ toxic_flags[found] + base) / (weights.sum() + 1)), [ids[i] for i in found[:3]]

        for batch in batches:
            votes = [vote(unit(terms(t))) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in votes], pa.float64()),
                                              pa.array([e for _, e in votes], pa.list_(batch.schema.field(0).type))],
                                             names=["doc_id", "score", "evidence"])

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double, evidence array<{id_type}>")
