"""Property tests: window-count law, pack/unpack round trip, upsert idempotence."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import packed as codec
from marquee.operators import store as ops
from marquee.operators import trending

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
EPOCH = dt.datetime(2026, 3, 1)

clicks_strategy = st.lists(st.tuples(st.integers(1, 20), st.integers(0, 3 * 86_400)), min_size=1, max_size=300)
size_slide = st.sampled_from([(10, 5), (60, 15), (3600, 900), (30, 30)])


@SLOW
@given(clicks=clicks_strategy, window=size_slide)
def test_window_counts_sum_to_windows_per_click(spark, clicks, window):
    size, slide = window
    df = spark.createDataFrame([(m, EPOCH + dt.timedelta(seconds=s, microseconds=1)) for m, s in clicks],
                               "movie_id int, click_time timestamp")
    counts = trending.windowed_counts(df, f"{size} seconds", f"{slide} seconds")
    total = counts.agg(F.sum("click_count")).first()[0]
    assert total == (size // slide) * len(clicks)


# Titles without the two separators; made up for the test.
safe_title = st.text(st.characters(blacklist_characters=":|", blacklist_categories=("Cs",)), max_size=12)
item = st.tuples(st.integers(0, 10_000), safe_title, st.sampled_from(["4.5", "3.0", "5.4101048", "-0.25", "NaN"]))


@SLOW
@given(rows=st.lists(st.lists(item, min_size=1, max_size=3), min_size=1, max_size=40))
def test_unpack_inverts_pack_for_safe_titles(spark, rows):
    packed = ["|".join(f"{m}:{t}:{s}" for m, t, s in items) for items in rows]
    store = spark.createDataFrame([(str(i), p) for i, p in enumerate(packed)], "row_key string, packed string")
    items = ops.unpack_store(store)
    rebuilt = (items.groupBy("row_key")
               .agg(codec.pack_ranked(F.collect_list(F.struct(F.col("position").alias("rank"),
                    F.concat_ws(":", "movie_id", "title", "score_text").alias("item")))).alias("packed")))
    got = {r.row_key: r.packed for r in rebuilt.collect()}
    assert got == {str(i): p for i, p in enumerate(packed)}


keys = st.lists(st.sampled_from(["1", "2", "01", " 5", "5", "abc", "100"]), unique=True, max_size=6)


@SLOW
@given(old=keys, new=keys)
def test_upsert_is_idempotent_and_keeps_other_rows(spark, old, new):
    store = spark.createDataFrame([(k, f"old-{k}") for k in old], "row_key string, packed string")
    fresh = spark.createDataFrame([(k, f"new-{k}") for k in new], "row_key string, packed string")
    once = ops.upsert(store, fresh).drop("cell_ts")
    twice = ops.upsert(once, fresh).drop("cell_ts")
    rows = sorted(map(tuple, once.collect()))
    assert rows == sorted(map(tuple, twice.collect()))
    assert {r[0] for r in rows} == set(old) | set(new)
    assert all((r[2] == "new") == (r[0] in new) for r in rows)
