"""Store jobs against the reference SQL, plus codec edge cases."""

from __future__ import annotations

import datetime

import pytest

from marquee.operators import store as ops
from marquee.plans import store, store_sql
from tests.oracle import assert_same

CASES = [
    ("store_unpack", store.store_unpack, store_sql.STORE_UNPACK_SQL),
    ("recommendation_lookup", store.recommendation_lookup, store_sql.RECOMMENDATION_LOOKUP_SQL),
    ("user_key_listing", store.user_key_listing, store_sql.USER_KEY_LISTING_SQL),
    ("stale_store_users", store.stale_store_users, store_sql.STALE_STORE_USERS_SQL),
    ("store_quality_audit", store.store_quality_audit, store_sql.STORE_QUALITY_AUDIT_SQL),
    ("recs_already_rated", store.recs_already_rated, store_sql.RECS_ALREADY_RATED_SQL),
    ("store_catalogue_coverage", store.store_catalogue_coverage, store_sql.STORE_CATALOGUE_COVERAGE_SQL),
    ("lookup_hit_rate", store.lookup_hit_rate, store_sql.LOOKUP_HIT_RATE_SQL),
    ("store_upsert", store.store_upsert, store_sql.STORE_UPSERT_SQL),
    ("store_refresh_history", store.store_refresh_history, store_sql.STORE_REFRESH_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def _unpack(spark, packed):
    # Packed cells below are made up for the test.
    df = spark.createDataFrame([("k", packed)], "row_key string, packed string")
    return [(r.position, r.movie_id, r.title, r.score) for r in ops.unpack_store(df).collect()]


def test_unpack_delimiter_cases(spark):
    assert _unpack(spark, "1:Alpha:4.5|2:Beta:4.0") == [(1, "1", "Alpha", 4.5), (2, "2", "Beta", 4.0)]
    assert _unpack(spark, "1:Alpha: Two:4.5|2:Beta:4.0") == [(1, "2", "Beta", 4.0)]
    assert _unpack(spark, "1:A|B:4.5") == []
    assert _unpack(spark, "1:null:4.5") == [(1, "1", "null", 4.5)]
    assert _unpack(spark, "1:Alpha:4.5:") == [(1, "1", "Alpha", 4.5)]
    assert _unpack(spark, "1:Alpha:x|2:Beta:4.0") == [(1, "2", "Beta", 4.0)]


def test_upsert_keeps_absent_users_and_is_idempotent(spark):
    then = datetime.datetime(2025, 7, 1, 12)
    old = spark.createDataFrame([("1", "a", then), ("2", "b", then)], "row_key string, packed string, cell_ts timestamp")
    new = spark.createDataFrame([("2", "B"), ("3", "C")], "row_key string, packed string")
    once = ops.upsert(old, new)
    assert sorted((r.row_key, r.packed, r.source) for r in once.collect()) == [("1", "a", "kept"), ("2", "B", "new"), ("3", "C", "new")]
    assert {r.row_key for r in once.collect() if r.cell_ts == then} == {"1"}
    twice = ops.upsert(once, new)
    assert sorted(map(tuple, twice.drop("cell_ts").collect())) == sorted(map(tuple, once.drop("cell_ts").collect()))


def test_cards_round_half_up_and_fallback_title(spark):
    # A made-up cell: empty title, NaN score, negative score.
    df = spark.createDataFrame([("k", "7::4.45|8:T:NaN|9:U:-3")], "row_key string, packed string")
    cards = ops.recommendation_cards(ops.unpack_store(df)).orderBy("position").collect()
    assert [(c.display_title, c.score_text, c.stars) for c in cards] == [
        ("电影7", "4.5", 4), ("T", "0.0", 0), ("U", "-3.0", 0)]


def test_recommendations_for_one_key(spark, sf001):
    from tests.oracle import duck
    key = duck(sf001, "SELECT row_key FROM reco_store ORDER BY row_key LIMIT 1").row_key[0]
    cards = store.recommendations_for_key(spark, sf001, key).toPandas()
    want = duck(sf001, f"SELECT position, movie_id FROM ({store_sql.STORE_ITEMS_SQL}) WHERE row_key = '{key}'")
    assert sorted(zip(cards.position, cards.movie_id)) == sorted(zip(want.position, want.movie_id))
    assert store.recommendations_for_key(spark, sf001, "no such key").count() == 0


def test_a_refresh_rewrites_only_touched_buckets_and_keeps_old_versions(spark, tmp_path):
    from pyspark.sql import functions as F

    from marquee.sources import keyed

    root, schema = str(tmp_path), "user_id bigint, n int"

    def replace(stored, new):
        return stored.join(new, "user_id", "left_anti").unionByName(new)

    first = keyed.refresh_keyed(spark.range(50).select(F.col("id").alias("user_id"), F.lit(1).alias("n")), root, schema, "user_id", replace, 8)
    before = keyed._folders(spark, root, first)
    second = keyed.refresh_keyed(spark.createDataFrame([(7, 2), (99, 2)], schema), root, schema, "user_id", replace, 8)
    after = keyed._folders(spark, root, second)
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    now = {r.user_id: r.n for r in keyed.read_keyed(spark, root, schema).collect()}
    assert now == {**dict.fromkeys(range(50), 1), 7: 2, 99: 2}
    assert {r.n for r in keyed.read_keyed(spark, root, schema, first).collect()} == {1}
    found = keyed.read_key(spark, root, schema, "user_id", 7, 8)
    assert [tuple(r) for r in found.collect()] == [(7, 2)] and len(found.inputFiles()) == 1
    assert keyed.read_key(spark, root, schema, "user_id", 1234, 8).count() == 0

    # A made-up failure while a refresh is merged: the last version stays in use.
    def fail(stored, new):
        return new.withColumn("n", F.raise_error(F.lit("made-up failure")).cast("int"))

    with pytest.raises(Exception):
        keyed.refresh_keyed(spark.createDataFrame([(7, 3)], schema), root, schema, "user_id", fail, 8)
    assert {r.user_id: r.n for r in keyed.read_keyed(spark, root, schema).collect()} == now
