"""Remove passages that occur more than once in a corpus, found by level-wise doubling.

Runs of a few words are compared first. Where a run occurs once only, no longer
run around it can repeat; the places left are compared at twice the length,
and so on up to the length that counts. Below that length, each stretch is
represented by the run with the smallest hash in it, which every copy of the
stretch picks too, so few runs are compared and no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.chunks import Chunks, answer
from marquee.llm.common import row_key
from marquee.llm.words import window_hashes, word_hashes


def levels(length: int, start: int = 9) -> list[int]:
    """Run lengths to compare: ``length``, and before it its halves (rounded up) down to ``start``."""
    found = [length]
    while -(-found[0] // 2) >= start:
        found.insert(0, -(-found[0] // 2))
    return found


def smallest_in(values: np.ndarray, span: int) -> np.ndarray:
    """For each place, where the smallest of the next ``span`` values is; the first of equals."""
    at, width = np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        left, right = at[:-step], at[step:]
        at, width = np.where(values[right] < values[left], right, left), width + step
    return at


def _texts(chunk: pa.Table) -> list[bytes]:
    return [t or b"" for t in chunk["text"].cast(pa.binary()).to_pylist()]


def _places(texts: list[bytes], length: int, answers: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the stretches that may still repeat after the answered levels, the number of words of each text,
    and for the next level the places of the runs to compare with their hashes."""
    words, counts = word_hashes(texts)
    ends = np.repeat(np.cumsum(counts), counts)
    starts = np.flatnonzero(np.arange(len(words)) + length <= ends)
    runs = keys = np.zeros(0, dtype=np.int64)
    for level, found in zip(levels(length), [*answers, None], strict=False):
        hashes = window_hashes(words, level)
        chosen = smallest_in(hashes, length - level + 1)[starts] if len(starts) else starts
        runs = np.unique(chosen)
        keys = hashes[runs]
        if found is not None:
            _, of = np.unique(keys, return_inverse=True)
            sizes = [int.from_bytes(f[:8], "little") for f in found]
            repeats = np.concatenate([np.unpackbits(np.frombuffer(f, np.uint8, offset=8), count=n) for f, n in zip(found, sizes, strict=True)])
            again = np.zeros(len(words), dtype=bool)
            again[runs] = repeats[of].astype(bool)
            starts = starts[again[chosen]]
    return starts, counts, runs, keys


def _repeated(keys: list[bytes], extra: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """For each chunk's keys, a bit that tells whether the run occurs more than once in the corpus."""
    each = [np.frombuffer(k, np.uint64) for k in keys]
    every, many = np.concatenate(each), np.concatenate([np.frombuffer(e, bool) for e in extra])
    order = np.argsort(every, kind="stable")
    same = every[order[1:]] == every[order[:-1]]
    again = many.copy()
    again[order[1:][same]] = again[order[:-1][same]] = True
    for i, bits in enumerate(np.split(again, np.cumsum([len(k) for k in each])[:-1])):
        yield i, len(bits).to_bytes(8, "little") + np.packbits(bits).tobytes()


def remove_repeats(documents: DataFrame, length: int = 35) -> DataFrame:
    """Drop every word covered by a run of ``length`` words that also starts elsewhere in the corpus.

    Returns ``doc_id``, ``row_key``, ``n_words``, ``n_removed`` and ``text``,
    the kept words joined by one space. All occurrences go, the first one
    included; they are judged on the input. A null text has no words; texts
    shorter than ``length`` lose nothing; repeated rows are copies of each
    other. Runs are compared by 64-bit hashes at every level.
    """
    chunks = Chunks(documents.select("doc_id", row_key("doc_id", "text").alias("row_key"), "text"))
    answers: DataFrame | None = None

    def question(chunk: pa.Table, earlier: list) -> tuple[np.ndarray, np.ndarray]:
        *_, hashes = _places(_texts(chunk), length, earlier)
        keys, times = np.unique(hashes, return_counts=True)
        return keys.astype(np.uint64), times > 1

    for asked in range(len(levels(length))):
        found = answer(chunks.ask(question, answers), _repeated, asked)
        answers = found if answers is None else answers.union(found)

    def keep(chunk: pa.Table, found: list) -> pa.Table:
        texts = _texts(chunk)
        starts, counts, *_ = _places(texts, length, found)
        steps = np.bincount(starts, minlength=counts.sum() + 1) - np.bincount(starts + length, minlength=counts.sum() + 1)
        kept = np.split(np.cumsum(steps)[:-1] == 0, np.cumsum(counts)[:-1])
        return pa.table({"doc_id": chunk["doc_id"], "row_key": chunk["row_key"], "n_words": pa.array(counts, pa.int64()),
                         "n_removed": pa.array([int((~k).sum()) for k in kept], pa.int64()),
                         "text": pa.array([b" ".join(compress(t.split(), k)) for t, k in zip(texts, kept, strict=True)]).cast(pa.string())})

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, row_key bigint, n_words bigint, n_removed bigint, text string"
    return chunks.use(keep, schema, answers)
