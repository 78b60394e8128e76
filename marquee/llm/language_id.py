"""Language of texts: one interpolated Kneser-Ney character model for each language, in sorted hash arrays.

Characters are hashed to 12 bits, so that five of them fit one number whose
lower bits are the shorter run and whose upper bits are what comes before the
last character. A text gets the language under which its characters have the
lowest mean cross-entropy. Texts set aside from training calibrate how sure
such a choice is, and too unsure ones are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import materialise, row_key
from marquee.operators.common import top_k_per_group

ORDER = 5
BITS = 12
GAP = 1  # stands for each run of characters other than letters; 0 stands for what lies before a text
UNKNOWN = "und"
SET_ASIDE = 10  # one text in so many calibrates instead of training
_AT_ONCE = 1 << 21


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    """The number of every code point: equal for both cases of a letter, ``GAP`` for all that are no letters."""
    points = np.full(0x110000, GAP, dtype=np.uint64)
    letters = [c for c in range(0x110000) if chr(c).isalpha()]
    lower = np.array([ord(chr(c).lower()[0]) for c in letters], dtype=np.uint64)
    points[letters] = lower * np.uint64(0x9E3779B97F4A7C15) % np.uint64((1 << 61) - 1) % np.uint64((1 << BITS) - 2) + np.uint64(2)
    return points


def runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' runs of up to ``ORDER`` characters, one ending at each place; places and letters of each text."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes, sizes = _codes()[points], np.array([len(t) for t in texts], dtype=np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    letter = codes != GAP
    keep = letter.copy()
    # Of a run of gaps only the first one counts; a text's first place always does.
    keep[1:] |= letter[:-1] | (text[1:] != text[:-1])
    keep[:1] = True
    codes, text, letter = codes[keep], text[keep], letter[keep]
    counts = np.bincount(text, minlength=len(texts))
    found = codes.copy()
    place = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    for back in range(1, ORDER):
        found[back:] |= np.where(place[back:] >= back, codes[:-back], 0).astype(np.uint64) << np.uint64(BITS * back)
    return found, counts, np.bincount(text, weights=letter, minlength=len(texts)).astype(np.int64)


def distinct_runs(grams: np.ndarray, slots: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs and, for each place, which of them it holds.

    Runs claim slots of a table by their hash. Only those that find another
    run in their slot are sorted, which spares sorting every character.
    """
    slot = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - slots)
    table = np.zeros(1 << slots, dtype=np.uint64)
    table[slot] = grams
    claimed = np.flatnonzero(table)
    others = np.flatnonzero(table[slot] != grams)
    distinct = np.unique(np.concatenate([table[claimed], grams[others]]))
    number = np.zeros(1 << slots, dtype=np.int64)
    number[claimed] = np.searchsorted(distinct, table[claimed])
    which = number[slot]
    which[others] = np.searchsorted(distinct, grams[others])
    return distinct, which


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of the last character of a run, given those before it."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        """``grams`` are distinct runs of ``ORDER`` characters and ``counts`` how often each occurs."""
        self.levels = []
        at = np.argsort(grams)
        grams, counts = grams[at], counts[at].astype(float)
        for length in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if twice else 0.5
            contexts, first = np.unique(grams >> np.uint64(BITS), return_index=True)
            if len(grams):
                total = np.add.reduceat(counts, first)
                kinds = np.diff(np.append(first, len(grams)))
                shares = (counts - discount) / np.repeat(total, kinds)
                self.levels.append((grams, shares, contexts, discount * kinds / total))
            # A shorter run counts once for each character seen before it.
            grams, counts = np.unique(grams & np.uint64((1 << BITS * (length - 1)) - 1), return_counts=True)
            counts = counts.astype(float)
        self.levels.reverse()

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each run's last character."""
        found = np.full(len(grams), 1 / (1 << BITS))
        for length, (known, shares, contexts, left) in enumerate(self.levels, 1):
            part = grams & np.uint64((1 << BITS * length) - 1)
            before = part >> np.uint64(BITS)
            at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            seen = contexts[at] == before
            own = np.minimum(np.searchsorted(known, part), len(known) - 1)
            found = np.where(seen, left[at] * found + np.where(known[own] == part, shares[own], 0), found)
        return np.log(found)


class LanguageModels:
    """The models of all languages, and how sharply their cross-entropies tell them apart."""

    def __init__(self, models: dict[str, CharacterModel]) -> None:
        self.names, self.models, self.sharpness = sorted(models), models, 1.0

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean cross-entropy of each text under each language, and each text's places and letters."""
        entropy, counts, letters = [np.zeros((0, len(self.names)))], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= _AT_ONCE or i == len(texts) - 1:
                grams, n, own = runs(texts[start:i + 1])
                distinct, which = distinct_runs(grams)
                text = np.repeat(np.arange(len(n)), n)
                total = [np.bincount(text, self.models[name].log_probability(distinct)[which], len(n)) for name in self.names]
                entropy.append(-np.column_stack(total) / np.maximum(n, 1)[:, None])
                counts.append(n), letters.append(own)
                start, size = i + 1, 0
        return np.concatenate(entropy), np.concatenate(counts), np.concatenate(letters)

    def certainty(self, entropy: np.ndarray, counts: np.ndarray, sharpness: float | None = None) -> np.ndarray:
        """Probability of each language for each text; the evidence grows with the square root of a text's length."""
        weight = (sharpness or self.sharpness) * np.sqrt(counts)[:, None]
        odds = np.exp(-weight * (entropy - entropy.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    def calibrate(self, texts: list[str], languages: list[str]) -> None:
        """Choose the sharpness under which the languages of ``texts`` are likeliest."""
        entropy, counts, letters = self.entropies(texts)
        told = (letters > 0) & np.isin(languages, self.names)
        if told.any():
            right = np.searchsorted(self.names, np.array(languages)[told])

            def loss(sharpness: float) -> float:
                sure = self.certainty(entropy[told], counts[told], sharpness)
                return -np.log(np.maximum(sure[np.arange(len(right)), right], 1e-9)).mean()

            self.sharpness = min(2.0 ** np.arange(-3, 8, 0.5), key=loss)


def train(documents: DataFrame, may_learn: Column, sample_rows: int, most_runs: int) -> LanguageModels:
    """Count runs in a sample of each language's documents with Spark, and fit the models to the counts."""
    known = documents.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", row_key("text").alias("row_key"))
    picked = top_k_per_group(known.select("lang", "row_key").distinct(), ["lang"], [F.col("row_key")], sample_rows)
    picked = materialise(picked.select("lang", "row_key", (F.col("rank") % SET_ASIDE == 0).alias("sets_aside")), "language-sample")
    sample = materialise(known.join(picked, ["lang", "row_key"]).dropDuplicates(["lang", "row_key"]).select("lang", "sets_aside", "text"), "language-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_language.setdefault(name, []).append(text)
            for name, texts in by_language.items():
                grams, times = np.unique(runs(texts)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams)), pa.array(grams.view(np.int64)), pa.array(times)], names=["lang", "run", "times"])

    counts = materialise(sample.where(~F.col("sets_aside")).select("lang", "text").mapInArrow(count, "lang string, run bigint, times bigint")
                         .groupBy("lang", "run").agg(F.sum("times").alias("times")), "language-runs")
    languages = counts.select("lang").distinct().count()
    share = max(1, most_runs // max(languages, 1))
    kept = top_k_per_group(counts, ["lang"], [F.desc("times"), F.col("run")], share).select("lang", "run", "times").toArrow()
    names = kept["lang"].combine_chunks().dictionary_encode()
    grams, times, of = kept["run"].to_numpy().view(np.uint64), kept["times"].to_numpy(), names.indices.to_numpy()
    models = LanguageModels({name: CharacterModel(grams[of == i], times[of == i]) for i, name in enumerate(names.dictionary.to_pylist())})
    aside = sample.where("sets_aside").select("lang", F.substring("text", 1, 200).alias("text")).toArrow()
    models.calibrate(aside["text"].to_pylist(), aside["lang"].to_pylist())
    return models


def identify(documents: DataFrame, may_learn: Column, least_score: float = 0.0, sample_rows: int = 2_000,
             most_runs: int = 4_000_000) -> DataFrame:
    """The language of every document's whole text: ``doc_id``, ``row_key``, ``language`` and ``score``.

    ``documents`` has ``doc_id``, ``text`` and ``lang``. Languages are learnt
    from documents for which ``may_learn`` is true and ``lang`` is given:
    ``sample_rows`` different texts of each language in the order of their
    hash, of which one in ten is set aside and its beginning calibrates the
    score. The models together hold at most ``most_runs`` runs of characters,
    the most frequent ones of each language.

    ``score`` is the calibrated probability of the language named. A text
    without letters, a null or empty one included, is ``und`` with score
    zero, as is every text if nothing could be learnt; a text whose score is
    below ``least_score`` is ``und`` with that score. Equal cross-entropies go
    to the name that sorts first. Very long texts are read whole, repeated
    rows get equal answers, other columns are ignored.
    """
    models = train(documents, F.coalesce(may_learn, F.lit(False)), sample_rows, most_runs)
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if known.names:
                entropy, counts, letters = known.entropies([t or "" for t in batch.column(2).to_pylist()])
                best, scores = entropy.argmin(axis=1), np.where(letters > 0, known.certainty(entropy, counts).max(axis=1), 0)
                names = [known.names[b] if n and s >= least_score else UNKNOWN for b, n, s in zip(best, letters, scores, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names), pa.array(scores)],
                                             names=["doc_id", "row_key", "language", "score"])

    rows = documents.select("doc_id", row_key("doc_id", "text").alias("row_key"), "text")
    return rows.mapInArrow(choose, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, row_key bigint, language string, score double")
