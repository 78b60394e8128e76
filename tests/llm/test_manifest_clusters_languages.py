"""Language identification, clustering and the manifest against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import clustering, language_id, manifest, queries

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_key string, place int"


def _digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(*values):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(leaves):
    """The root, and for each leaf the (left, right) siblings on its way up."""
    nodes, ways, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for way, i in zip(ways, at, strict=True):
            run = i // 8 * 8
            way.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 8])))
        nodes, at = [_digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], ways


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in groups of 1 to 150 rows, with nulls, empty and very long texts and other scripts."""
    rng = random.Random(4)
    langs = ["en"] * 150 + ["de"] * 65 + ["fr"] * 8 + ["xx", None, None, "é"]
    found = [(i, rng.choice(["Some TEXT", "Äpfel ÉTÉ A", "plain", "", None, "Long " * 40_000]), lang, rng.choice([None, "s1"]), i % 7 or None, "clash", 1)
             for i, lang in enumerate(langs)]
    rng.shuffle(found)
    return found


def test_manifest_matches_a_plain_build(spark, rows, tmp_path):
    spark.createDataFrame(rows, DOCUMENTS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    groups = {}
    for r in sorted(rows):
        groups.setdefault(r[2], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([_leaf(r[0], r[3], r[2], r[4], r[1]) for r in groups[g]]) for g in order}
    root, upper = _tree([trees[g][0] for g in order])
    want = set()
    for g, above in zip(order, upper, strict=True):
        for r, way in zip(groups[g], trees[g][1], strict=True):
            text = r[1]
            if text and zlib.crc32(str(r[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            folded = _leaf(r[0], r[3], r[2], r[4], text)
            for left, right in way + above:
                folded = _digest(left, folded, right)
            want.add((r[0], _leaf(r[0], r[3], r[2], r[4], r[1]), trees[g][0], root, _digest(*[a + b for a, b in way + above]), folded, folded == root))
    got = queries.document_manifest(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and set(map(tuple, got)) == want
    assert {r.verified for r in got} == {True, False}


def test_manifest_of_repeated_rows_one_row_and_none(spark, rows):
    frame = spark.createDataFrame([rows[0]] * 20 + [(None, *rows[0][1:])] * 2, DOCUMENTS)
    digests = manifest.dataset_manifest(frame, ["doc_id", "text"], "doc_id", "lang").collect()
    assert len(digests) == 22 and all(r.refolded == r.root == r.subroot for r in digests) and len({r.leaf for r in digests}) == 2
    single = manifest.dataset_manifest(frame.limit(1), ["doc_id", "text"], "doc_id", "lang").first()
    assert single.leaf == single.root == single.refolded and single.proof == _digest("")
    assert manifest.dataset_manifest(frame.where("false"), ["doc_id", "text"], "doc_id", "lang").count() == 0


def test_clusters_match_plain_rounds(spark, tmp_path):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(5, 64))
    # Made-up vectors around five centres, with copies that tie, and odd ones that take no part.
    vectors = [(i, (centres[i % 5] + rng.normal(scale=0.3, size=64)).tolist()) for i in range(300)]
    vectors += [(400 + i, vectors[i][1]) for i in range(30)]
    odd = [(500, None), (501, [None] * 64), (502, [math.nan] * 64), (503, [1.0] * 63), (504, [math.inf] * 64), (505, []), (None, [1.0] * 64)]
    frame = spark.createDataFrame([(i, v, 7) for i, v in vectors + odd], "vec_id bigint, embedding array<double>, cluster int")
    frame.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = np.floor(64 * np.array([v for _, v in vectors])).astype(int)
    first = sorted(range(len(vectors)), key=lambda i: _digest(f"1:{vectors[i][0]}"))[:16]
    centroids = whole[first]
    for last in (False, False, False, True):
        distances = ((whole[:, None] - centroids[None]) ** 2).sum(axis=2)
        of = distances.argmin(axis=1)
        if not last:
            centroids = np.array([whole[of == c].sum(axis=0) // (of == c).sum() if (of == c).any() else centroids[c] for c in range(16)])
    nearest = distances.min(axis=1)
    want = {(v[0], int(c), int(d), int(nearest[of == c].sum()), int(nearest.sum()), _digest(",".join(map(str, centroids[c].tolist()))))
            for v, c, d in zip(vectors, of, nearest, strict=True)}
    assert set(map(tuple, queries.vector_clusters(spark, str(tmp_path)).collect())) == want
    small = clustering.cluster_vectors(frame.where("vec_id < 3"), F.col("vec_id"), block=2)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in small.collect()) == [(0, 0, 0), (1, 1, 0), (2, 2, 0)]
    assert clustering.cluster_vectors(frame.where("false"), F.col("vec_id")).count() == 0


def test_languages_are_told_apart(spark, tmp_path):
    rng = random.Random(1)
    # Made-up languages with their own syllables; texts repeat, and some have no letters, no language or many words.
    syllables = {"aa": ["ka", "ro", "mi", "ten"], "bb": ["schu", "ver", "lich", "ten"], "cc": ["да", "ми", "ро", "ка"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)).capitalize() for _ in range(n))

    known = [(i, text(lang, rng.choice([2, 8, 30])), lang) for i, lang in enumerate(rng.choices(list(syllables), k=400))]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, " 12 -- 7!", "aa"), (903, text("bb", 40_000), None), (904, known[0][1], None), (904, known[0][1], None)]
    frame = spark.createDataFrame([(*r, "clash", 0.5) for r in known + odd], "doc_id bigint, text string, lang string, language string, score double")
    frame.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_languages(spark, str(tmp_path)).collect()}
    assert len(got) == 405 and all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in got.items())
    held = [r for r in known if got[r[0]].held_out]
    assert sum(got[i].lang_pred == lang for i, _, lang in held) >= 0.98 * len(held)
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901, 902)] == [("und", 0)] * 3
    assert got[903].lang_pred == "bb" and got[904].lang_pred == known[0][2]
    assert {r.language for r in language_id.identify(frame, F.lit(False)).collect()} == {"und"}
    assert {r.language for r in language_id.identify(frame, F.lit(True), least_score=1.1).collect()} == {"und"}
    assert language_id.identify(frame.where("false"), F.lit(True)).count() == 0


def test_probabilities_of_the_next_character_add_up_to_one():
    texts = ["the cat sat on the mat", "a cat and a hat", "then that is that"]
    grams, counts = np.unique(language_id.runs(texts)[0], return_counts=True)
    model = language_id.CharacterModel(grams, counts)
    for context in (grams[5], grams[20], np.uint64(12345)):
        every = (context << np.uint64(12) | np.arange(1 << 12, dtype=np.uint64)) & np.uint64((1 << 60) - 1)
        assert math.isclose(np.exp(model.log_probability(every)).sum(), 1, rel_tol=1e-9)


def test_runs_do_not_depend_on_neighbouring_texts():
    texts = ["Ab, c", "", "--", "xyz"]
    together, counts, letters = language_id.runs(texts)
    assert np.array_equal(together, np.concatenate([language_id.runs([t])[0] for t in texts]))
    assert counts.tolist() == [4, 0, 1, 3] and letters.tolist() == [3, 0, 0, 3]
    values, which = language_id.distinct_runs(together, slots=2)
    assert np.array_equal(values[which], together)
