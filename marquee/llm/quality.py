"""Quality classifier: boosted histogram trees over statistics of a document's text.

Each text is read once and reduced to a short row of statistics. The trees are
fitted on a bounded sample of the labelled rows and walked as flat arrays over
whole batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import materialise, row_key
from marquee.llm.trees import boost

STATISTICS = ["bytes", "words", "word_length", "distinct_words", "repeats", "upper", "digits", "punctuation", "symbols",
              "non_ascii", "lines", "distinct_lines", "line_length", "sentence_ends", "short_words", "bars", "longest_word",
              "symbol_ends"]
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
_SENTENCE = b".,;:!?'\"()-"
_SYMBOLS = bytes(c for c in range(33, 127) if c not in _LETTERS + b"0123456789" + _SENTENCE)


def text_statistics(text: bytes) -> list[float]:
    """Lengths, shares of character kinds and repetition of a UTF-8 text; all zero for an empty one."""
    words = text.split()
    if not words:
        return [float(len(text))] + [0.0] * (len(STATISTICS) - 1)
    size, n = len(text), len(words)
    lines = text.split(b"\n")

    def share(kinds: bytes) -> float:
        return (size - len(text.translate(None, kinds))) / size

    lengths = np.fromiter(map(len, words), dtype=np.int64, count=n)
    ends = b"".join([w[-1:] for w in words])
    return [float(size), float(n), float(lengths.mean()), len(set(words)) / n,
            sum(map(bytes.__eq__, words[1:], words)) / n, share(_LETTERS[:26]), share(b"0123456789"), share(_SENTENCE),
            share(_SYMBOLS), share(bytes(range(128, 256))), float(len(lines)), len(set(lines)) / len(lines),
            size / len(lines), text.count(b".") / n, float((lengths <= 3).mean()), words.count(b"|") / n,
            float(lengths.max()), (n - len(ends.translate(None, _SYMBOLS + b"!"))) / n]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))],
                                         names=[*batch.schema.names[:-1], "statistics"])


def score_quality(documents: DataFrame, labels: DataFrame, may_learn: Column, sample_rows: int = 40_000) -> DataFrame:
    """Score every document's text: ``doc_id``, ``row_key`` and ``score``, the probability of quality label 1.

    ``labels`` holds ``doc_id`` and ``quality``; only documents for which
    ``may_learn`` is true are learnt from, at most ``sample_rows`` of them,
    taken in the order of a hash of their row. A null text counts as empty and
    is scored like one. Null labels are not learnt from; a document labelled
    more than once is learnt from once for each label. Repeated rows get equal
    scores. Without any labels every score is one half.
    """
    narrow = documents.select("doc_id", row_key("doc_id", "text").alias("row_key"), F.coalesce(may_learn, F.lit(False)).alias("learn"), "text")
    schema = "doc_id " + documents.schema["doc_id"].dataType.simpleString() + ", row_key bigint, learn boolean, statistics array<double>"
    rows = materialise(narrow.mapInArrow(_statistics, schema), "text-statistics")
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sample = (rows.where("learn").join(known, "doc_id").select("row_key", "quality", "statistics")
              .orderBy(F.xxhash64("row_key"), "row_key", "quality").limit(sample_rows).toArrow())
    features = np.array(sample.column("statistics").to_pylist(), dtype=float).reshape(-1, len(STATISTICS))
    model = boost(features, sample.column("quality").to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(model.probability(values))],
                                             names=["doc_id", "row_key", "score"])

    return rows.mapInArrow(score, schema.split(", learn")[0] + ", score double")
