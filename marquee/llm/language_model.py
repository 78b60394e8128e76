"""Class-based word n-grams: words in classes by their neighbours, then class transitions times word emissions.

Word counts are gathered over the whole corpus and looked up exactly for every
token. Every word that occurs often enough is a unit with a class of its own
choice; the rarer ones are pooled by their ending. The most frequent words and
the pools are clustered first, by their bigram counts. From there on each
unit's neighbours are counted by class and the units are assigned in tasks, so
that only tables of class by class reach the driver, however many units there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.chunks import ANSWERS, Chunks, answer
from marquee.llm.common import materialise, row_key
from marquee.llm.words import POOLS, word_hashes

ADDED = 0.1
MERGING_TASKS = 16
# The key of the end of text, which stands among word hashes.
END = np.uint64(0xB5297A4D3F84D5A7)
_BLOCK = 8192


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_clustering(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Assign units to classes so that the classes of neighbours tell most about each other.

    ``pairs[u, v]`` counts unit v after unit u. Each unit in turn moves to the
    class that raises the bigram likelihood most, until a sweep moves none.
    """
    pairs = pairs.astype(float)
    n = len(pairs)
    by_size = np.argsort(-pairs.sum(axis=0), kind="stable")
    of = np.empty(n, dtype=np.int64)
    of[by_size] = np.arange(n) % classes
    member = np.eye(classes)[of]
    after, before = pairs @ member, pairs.T @ member
    table = member.T @ after
    every = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for u in by_size:
            own, right, left = of[u], after[u].copy(), before[u].copy()
            itself = pairs[u, u]
            right[own] -= itself
            left[own] -= itself
            if not right.any() and not left.any():
                continue
            table[own] -= right
            table[:, own] -= left
            table[own, own] -= itself
            # Wherever the unit goes, its neighbours' classes keep the pairs they form with it.
            rows, columns = table.sum(axis=1) + left, table.sum(axis=0) + right
            now = _xlogx(table)
            wider, taller = _xlogx(table + right) - now, _xlogx(table + left[:, None]) - now
            corner = np.diag(table)
            gain = (wider.sum(axis=1) + taller.sum(axis=0) - np.diag(wider) - np.diag(taller)
                    + _xlogx(corner + right + left + itself) - _xlogx(corner)
                    - _xlogx(rows + right.sum() + itself) + _xlogx(rows) - _xlogx(columns + left.sum() + itself) + _xlogx(columns))
            best = int(gain.argmax()) if gain.max() > gain[own] + 1e-9 else own
            table[best] += right
            table[:, best] += left
            table[best, best] += itself
            if best != own:
                moved += 1
                after[:, own] -= pairs[:, u]
                after[:, best] += pairs[:, u]
                before[:, own] -= pairs[u]
                before[:, best] += pairs[u]
                of[u] = every[best]
        if not moved:
            break
    return of


def _texts(chunk: pa.Table | pa.RecordBatch) -> list[bytes]:
    return [(t or b"").lower() for t in chunk.column("text").cast(pa.binary()).to_pylist()]


def _narrow(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _count(keys: list[bytes], extra: list[bytes], top: int, least: int) -> Iterator[tuple[int | None, bytes]]:
    """The corpus count of each chunk's words, and a note: all tokens, all distinct words, those rarer than ``least``
    by pool, and the most frequent words."""
    each = [np.frombuffer(k, np.uint64) for k in keys]
    words, of = np.unique(np.concatenate(each), return_inverse=True)
    counts = np.bincount(of, weights=np.concatenate([np.frombuffer(e, np.int64) for e in extra]), minlength=len(words)).astype(np.int64)
    for i, found in enumerate(np.split(counts[of], np.cumsum([len(k) for k in each])[:-1])):
        found = _narrow(found)
        yield i, bytes([found.itemsize]) + found.tobytes()
    known = counts > 0
    first = np.lexsort((words, -counts))[:top]
    first = first[known[first]]
    rare = (words[known & (counts < least)] % np.uint64(POOLS)).astype(np.int64)
    yield None, np.concatenate([[counts.sum(), known.sum()], np.bincount(rare, minlength=POOLS), words[first].view(np.int64), counts[first]]).tobytes()


def _merged(notes: list[np.ndarray], top: int) -> np.ndarray:
    """The notes of several hash ranges as one: their sums, and the most frequent words of all."""
    words, counts = np.concatenate([n[2 + POOLS:].reshape(2, -1) for n in notes], axis=1)
    first = np.lexsort((words, counts))[::-1][:top]
    return np.concatenate([sum(n[:2 + POOLS] for n in notes), words[first], counts[first]])


def _unpack(answer_: bytes) -> np.ndarray:
    return np.frombuffer(answer_, dtype=f"u{answer_[0]}", offset=1).astype(np.int64) if len(answer_) > 1 else np.zeros(0, np.int64)


def _first_units(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The place of each word among the frequent ones, or behind them that of its pool."""
    at = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
    known = frequent[at] == words if len(frequent) else np.zeros(len(words), bool)
    return np.where(known, at, len(frequent) + (words % np.uint64(POOLS)).astype(np.int64))


def _with_ends(units: np.ndarray, counts: np.ndarray, end: int) -> np.ndarray:
    """The units of all tokens, each text preceded and followed by the end unit."""
    return np.insert(units, np.concatenate([[0], np.cumsum(counts)]), end)


def _pool_keys(pools: np.ndarray) -> np.ndarray:
    """Keys of pools, spread over the range of word hashes; like these they tell the pool by their lowest bits."""
    return pools << np.uint64(56) | pools


def _units(chunk: pa.Table, found: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sorted keys of a chunk's units, each token's place among them with the ends, each word's corpus count,
    and the number of words of each text."""
    words, counts = word_hashes(_texts(chunk))
    distinct, of = np.unique(words, return_inverse=True)
    seen = np.concatenate([np.zeros(0, np.int64), *map(_unpack, found)])
    own = np.where(seen >= least, distinct, _pool_keys(distinct % np.uint64(POOLS)))
    keys, places = np.unique(np.append(own, END), return_inverse=True)
    return keys, _with_ends(places[:-1][of], counts, places[-1]), seen[of], counts


class Profiles:
    """Units with their present class, and how often each class stands after and before them.

    ``cells`` are the sorted numbers unit * 2 * classes + class (after) or
    + classes + class (before) that occur, ``counts`` how often.
    """

    def __init__(self, own: np.ndarray, cells: np.ndarray, counts: np.ndarray, classes: int) -> None:
        self.own, self.cells, self.counts, self.width = own, cells, counts, 2 * classes

    def pack(self, at: np.ndarray) -> list[bytes]:
        """The units cut before each place of ``at``, in few bytes."""
        edges = np.concatenate([[0], at, [len(self.own)]])
        ends = np.searchsorted(self.cells, edges * self.width)
        sizes = np.bincount(self.cells // self.width, minlength=len(self.own)).astype(np.uint8)
        codes = (self.cells % self.width).astype(np.uint8)
        packed = []
        for a, b, i, j in zip(edges[:-1], edges[1:], ends[:-1], ends[1:], strict=True):
            counts = _narrow(self.counts[i:j])
            packed.append(bytes([counts.itemsize]) + self.own[a:b].astype(np.uint8).tobytes() + sizes[a:b].tobytes() + codes[i:j].tobytes() + counts.tobytes())
        return packed

    @classmethod
    def unpack(cls, packed: bytes, n: int, classes: int) -> Profiles:
        small = np.frombuffer(packed, np.uint8, offset=1)
        sizes = small[n:2 * n]
        m = int(sizes.sum(dtype=np.int64))
        cells = np.repeat(np.arange(n) * 2 * classes, sizes) + small[2 * n:2 * n + m]
        return cls(small[:n], cells, np.frombuffer(packed, f"u{packed[0]}", offset=1 + 2 * n + m).astype(np.int64), classes)

    def assign(self, table: np.ndarray | None, types: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each unit whose members' neighbours in ``table`` are most like its own (without a table, its
        present class), and the new table: by class, the summed neighbours and ``types``."""
        classes = self.width // 2
        kinds, summed = self.own.astype(np.int64), np.zeros((classes, self.width + 1))
        if table is not None:
            sides = table[:, :-1].reshape(classes, 2, classes) + 0.01
            logs = np.log(sides / sides.sum(axis=2, keepdims=True)).reshape(classes, self.width)
        for a in range(0, len(kinds), _BLOCK):
            b = min(a + _BLOCK, len(kinds))
            i, j = np.searchsorted(self.cells, [a * self.width, b * self.width])
            around = np.bincount(self.cells[i:j] - a * self.width, weights=self.counts[i:j], minlength=(b - a) * self.width).reshape(b - a, self.width)
            if table is not None:
                kinds[a:b] = np.where(around.any(axis=1), (around @ logs.T).argmax(axis=1), kinds[a:b])
            summed += np.eye(classes)[kinds[a:b]].T @ np.column_stack([around, types[a:b]])
        return kinds, summed


def _assign_units(questions: DataFrame, pool_types: np.ndarray, classes: int, asked: int, passes: int = 12) -> tuple[DataFrame, np.ndarray]:
    """Assign all units to classes by their neighbours: the answers to the chunks, and the table of the classes.

    The neighbours' classes stay as they are, so each pass brings every unit
    closer to its class, and a unit's class follows from the last table alone.
    """

    def gather(rows: pa.Table) -> pa.Table:
        each = [np.frombuffer(k, np.uint64) for k in rows["keys"].to_pylist()]
        keys, of = np.unique(np.concatenate(each), return_inverse=True)
        places = np.split(of, np.cumsum([len(k) for k in each])[:-1])
        found = [Profiles.unpack(e, len(k), classes) for e, k in zip(rows["extra"].to_pylist(), each, strict=True)]
        own = np.zeros(len(keys), np.int64)
        own[of] = np.concatenate([p.own for p in found])
        width = 2 * classes
        cells, at = np.unique(np.concatenate([at[p.cells // width] * width + p.cells % width for at, p in zip(places, found, strict=True)]), return_inverse=True)
        counts = np.bincount(at, weights=np.concatenate([p.counts for p in found]), minlength=len(cells)).astype(np.int64)
        pools = keys % np.uint64(POOLS)
        # An unseen word counts once in each pool.
        types = np.where(keys == _pool_keys(pools), pool_types[pools.astype(np.int64)] + 1, 1)
        return pa.table({"part": rows["part"][:1], "chunks": [rows["chunk"].to_pylist()], "places": [[p.astype(np.uint32).tobytes() for p in places]],
                         "types": [types.astype(np.int64).tobytes()], "profiles": Profiles(own, cells, counts, classes).pack(np.zeros(0, np.int64))})

    units = materialise(questions.groupBy("part").applyInArrow(
        gather, "part int, chunks array<bigint>, places array<binary>, types binary, profiles binary"), "units")

    def assigned(batch: pa.RecordBatch, table: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for types, packed in zip(batch.column("types"), batch.column("profiles"), strict=True):
            numbers = np.frombuffer(types.as_py(), np.int64)
            yield Profiles.unpack(packed.as_py(), len(numbers), classes).assign(table, numbers)

    def summed(table: np.ndarray | None) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = sum((t for batch in batches for _, t in assigned(batch, table)), np.zeros((classes, 2 * classes + 1)))
            yield pa.RecordBatch.from_arrays([pa.array([own.tobytes()])], names=["sums"])

        rows = units.select("types", "profiles").mapInArrow(add, "sums binary").collect()
        return sum((np.frombuffer(r["sums"]).reshape(classes, -1) for r in rows), np.zeros((classes, 2 * classes + 1)))

    before = None
    table = summed(None)
    for _ in range(passes):
        before, table = table, summed(table)
        if np.array_equal(before, table):
            break

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (kinds, _) in enumerate(assigned(batch, before)):
                chunks, places = batch.column("chunks")[i].as_py(), batch.column("places")[i].as_py()
                answers = [kinds[np.frombuffer(p, np.uint32)].astype(np.uint8).tobytes() for p in places]
                yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), pa.array([batch.column("part")[i].as_py()] * len(chunks), pa.int32()),
                                                  pa.array(answers, pa.binary())], names=["chunk", "part", "answers"])

    return materialise(units.mapInArrow(reply, ANSWERS).withColumn("asked", F.lit(asked)), "classes"), table


def score_texts(documents: DataFrame, may_learn: Column, frequent_words: int = 700, classes: int = 48, share: float = 0.98,
                least: int = 3, rounds: int = 2) -> DataFrame:
    """Log10 probability of every whole text under a class bigram model, next to a plain word model.

    A, ..., Z are lower-cased; the tokens are the words and one end of text. The model is
    learnt from the documents for which ``may_learn`` is true. A word's
    probability is ``share`` times class transition times emission from its
    class, plus the rest times its plain probability (add-``ADDED`` counts).
    Each word that occurs ``least`` times has its own place in the ``classes``
    (at most 127), one as a neighbour and one as the word that follows; rarer
    words share that of their pool. ``frequent_words`` only start the classes,
    which are then formed anew in ``rounds`` (two or more) from those before.
    Returns ``doc_id``, ``row_key``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``. Null and empty texts have
    the end token alone; without training documents nothing is known and both
    scores are zero, as an unseen token is then the only one possible.
    """
    chunks = Chunks(documents.select("doc_id", row_key("doc_id", "text").alias("row_key"), F.coalesce(may_learn, F.lit(False)).alias("learn"), "text"))

    def question(chunk: pa.Table, _: list) -> tuple[np.ndarray, np.ndarray]:
        words, counts = word_hashes(_texts(chunk))
        keys, of = np.unique(words, return_inverse=True)
        learn = np.repeat(chunk["learn"].to_numpy(), counts)
        return keys.astype(np.uint64), np.bincount(of[learn], minlength=len(keys)).astype(np.int64)

    answers = answer(chunks.ask(question), lambda k, e: _count(k, e, frequent_words, least), 0)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        note = None
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                found = np.frombuffer(packed, np.int64)
                note = _merged([found] if note is None else [note, found], frequent_words)
        if note is not None:
            yield pa.RecordBatch.from_arrays([pa.array([note.tobytes()])], names=["note"])

    # Merged where they lie, then in a fixed number of tasks: the driver gets one note from each of these.
    notes = answers.where("chunk is null").select("answers").mapInArrow(merge, "note binary").repartition(MERGING_TASKS).mapInArrow(merge, "note binary").collect()
    summary = _merged([np.zeros(2 + POOLS, np.int64), *(np.frombuffer(r["note"], np.int64) for r in notes)], frequent_words)
    answers = answers.where("chunk is not null")
    sums, frequent = summary[:2 + POOLS], np.sort(np.split(summary[2 + POOLS:], 2)[0].view(np.uint64))
    ends = chunks.rows.where("learn").count()
    total, distinct, pool_types = int(sums[0]) + ends, int(sums[1]) + (ends > 0), sums[2:]
    size = len(frequent) + POOLS + 1

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            words, counts = word_hashes(_texts(batch))
            units = _with_ends(_first_units(words, frequent), counts, size - 1)
            table += np.bincount(units[:-1] * size + units[1:], minlength=size * size)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([r.tobytes() for r in table.reshape(size, size)])], names=["unit", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        summed = sum(np.frombuffer(r, np.int64) for r in rows["counts"].to_pylist())
        return pa.table({"unit": rows["unit"][:1], "counts": [summed.tobytes()]})

    neighbours = np.zeros((size, size), dtype=np.int64)
    for r in chunks.rows.where("learn").select("text").mapInArrow(pairs, "unit int, counts binary").groupBy("unit").applyInArrow(add, "unit int, counts binary").toLocalIterator():
        neighbours[r["unit"]] = np.frombuffer(r["counts"], np.int64)
    first = exchange_clustering(neighbours, classes)

    def describe(chunk: pa.Table, found: list) -> tuple[np.ndarray, Callable[[np.ndarray], list[bytes]]]:
        keys, units, _, counts = _units(chunk, found[0], least)
        kinds = (np.frombuffer(b"".join(found[-1]), np.uint8) if len(found) > 1
                 else first[np.where(keys == END, size - 1, _first_units(keys, frequent))]).astype(np.int64)
        learn = np.repeat(chunk["learn"].to_numpy(), counts + 1)
        left, right = units[:-1][learn], units[1:][learn]
        cells, n = np.unique(np.concatenate([left * 2 * classes + kinds[right], (right * 2 + 1) * classes + kinds[left]]), return_counts=True)
        return keys, Profiles(kinds, cells, n, classes).pack

    # First by the classes of the frequent words and pools around each unit, then by the classes that all units have got.
    for asked in range(1, rounds + 1):
        more, table = _assign_units(chunks.ask(describe, answers), pool_types, classes, asked)
        answers = answers.unionByName(more)

    # Tokens by class and the class before them, and the plain probability of each class.
    follows, types = table[:, classes:-1].T, table[:, -1]
    class_mass = (follows.sum(axis=0) + ADDED * types) / (total + ADDED * (distinct + 1))
    moves = (follows + 10 * class_mass) / np.maximum(follows.sum(axis=1, keepdims=True) + 10 * class_mass.sum(), 1e-300)
    lift = np.log10(share * moves / np.maximum(class_mass, 1e-300) + 1 - share) if total else np.zeros((classes, classes))

    def score(chunk: pa.Table, found: list) -> pa.Table:
        _, units, seen, counts = _units(chunk, found[0], least)
        text_of = np.repeat(np.arange(len(counts)), counts)
        scale = np.log10(total + ADDED * (distinct + 1))
        base = np.bincount(text_of, weights=np.log10(seen + ADDED) - scale, minlength=len(counts)) + np.log10(ends + ADDED) - scale
        before, after = (np.frombuffer(b"".join(f), np.uint8)[units] for f in found[-2:])
        gains = np.add.reduceat(lift[before[:-1], after[1:]], np.cumsum(counts + 1) - counts - 1)
        known = np.bincount(text_of, weights=seen > 0, minlength=len(counts)).astype(np.int64) + (ends > 0)
        return pa.table({"doc_id": chunk["doc_id"], "row_key": chunk["row_key"], "n_tokens": pa.array(counts + 1, pa.int64()), "n_known": known,
                         "train_tokens": pa.array([total] * len(counts), pa.int64()), "base_score": base, "score": base + gains})

    schema = (f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, row_key bigint, n_tokens bigint, n_known bigint, "
              "train_tokens bigint, base_score double, score double")
    return chunks.use(score, schema, answers)
