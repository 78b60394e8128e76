"""The corpus pipeline on small made-up tables: its decisions take effect, and odd rows and empty tables pass."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, shard string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good and bad documents, copies, a leaked benchmark passage, repeated rows, nulls and an extra column."""
    rng, folder = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    words = [f"{a}{b}" for a in ("ba", "du", "ki", "lo", "me", "su") for b in ("ran", "tis", "vo", "zel", "mit")]

    def text(n=60):
        return " ".join(rng.choices(words, k=n))

    leak = text(20)
    rows = [(i, text() if i % 4 else " ".join(w + "###" for w in text().split())) for i in range(400)]
    rows += [(1000 + i, rows[1][1]) for i in range(5)] + [(2000, f"{text()} {leak} {text()}")]
    rows += [rows[2]] * 3 + [(None, rows[3][1])] * 2 + [(3000, None), (3001, "")]
    documents = [(i, t, "en", None if i is None else f"s{i % 3}", "clash") for i, t in rows]
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_filters_take_effect(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, documents, tables)
    ids = {r.doc_id for r in good.collect()}
    assert {i for i in range(400) if i % 4} <= ids and not {i for i in range(400) if i % 4 == 0} & ids
    assert good.columns == documents.columns

    single = corpus_pipeline.drop_near_duplicates(spark, documents, tables)
    left = [r.doc_id for r in single.collect()]
    assert len(left) == len(set(left)) and {1, 2, 3, 2000} <= set(left) and not {1000, 1001, None} & set(left)
    # Texts without words are near duplicates of each other.
    assert 3000 in left and 3001 not in left

    clean = {r.doc_id for r in corpus_pipeline.drop_leaks(spark, documents, tables).collect()}
    assert clean == {r.doc_id for r in documents.collect()} - {2000}


def test_whole_pipeline_and_empty_documents(spark, tables, tmp_path):
    result = corpus_pipeline.run(spark, tables)
    rows = result.collect()
    assert {r.doc_id for r in rows} <= {i for i in range(400) if i % 4} | {3000} and len(rows) > 250
    for s in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
