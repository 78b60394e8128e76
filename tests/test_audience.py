"""Click attribution and next clicks against the reference SQL, and on rows made up for the test."""

from __future__ import annotations

import datetime

import pytest
from pyspark.ml import PipelineModel

from marquee.operators import attribution as ops
from marquee.operators import audience as stored_days
from marquee.operators import click_model, explore
from marquee.plans import audience, audience_sql
from marquee.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    ("recommendation_click_through", audience.recommendation_click_through, audience_sql.RECOMMENDATION_CLICK_THROUGH_SQL),
    ("next_clicked_movies", audience.next_clicked_movies, audience_sql.NEXT_CLICKED_MOVIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def _at(minute, second=0):
    return datetime.datetime(2026, 3, 2, 10, tzinfo=datetime.timezone.utc) + datetime.timedelta(minutes=minute, seconds=second)


def test_clicks_belong_to_the_latest_earlier_look_up(spark):
    # Made-up look-ups: two at the same time, one typed with a space, one hours before the next click.
    requests = spark.createDataFrame([(1, _at(0), "7"), (2, _at(5), "7"), (3, _at(5), "7"), (4, _at(6), " 7"), (5, _at(0), "8")],
                                     "request_id bigint, requested_at timestamp, user_key string")
    clicks = [(10, 7, 100, _at(-1)), (11, 7, 100, _at(0)), (12, 7, 101, _at(4, 59)), (13, 7, 102, _at(5)), (13, 7, 102, _at(5)), (14, 7, 102, _at(300)),
              (15, 8, 103, _at(900)), (16, None, 104, _at(9)), (17, 7, None, _at(9)), (18, 9, 105, _at(9))]
    frame = spark.createDataFrame(clicks, "click_id bigint, user_id bigint, movie_id bigint, clicked_at timestamp")
    got = sorted(map(tuple, ops.clicked_requests(frame, requests).collect()))
    assert got == [(1, 100), (1, 101), (3, 102), (5, 103)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_category_audience_is_exact_but_for_the_estimate(spark, request, which):
    tables = request.getfixturevalue(which)
    got = audience.category_audience(spark, tables).toPandas()
    want = duck(tables, audience_sql.CATEGORY_AUDIENCE_SQL)
    for frame in (got, want):
        frame["key"] = [f"{str(d)[:10]} {c if isinstance(c, str) else None}" for d, c in zip(frame["day"], frame["category"], strict=True)]
    both = got.merge(want, on="key", suffixes=("", "_want"))
    assert len(both) == len(got) == len(want) and got["key"].is_unique
    assert (both["n_ratings"] == both["n_ratings_want"]).all() and ((both["avg_rating"] - both["avg_rating_want"]).abs() < 1e-9).all()
    off = (both["est_raters"] - both["n_raters"]).abs()
    assert (off <= 0.05 * both["n_raters"]).mean() >= 0.95 and (off <= 0.2 * both["n_raters"] + 1).all()


def test_later_loads_extend_the_audience_without_older_ratings(spark, sf0001, tmp_path):
    ratings = read_table(spark, sf0001, "ratings")
    catalogue = explore.clean_catalogue(read_table(spark, sf0001, "movies"))
    middle = ratings.approxQuantile("rated_at", [0.5], 0.01)[0]
    loads = {"older": ratings.where(f"rated_at < {middle}"), "newer": ratings.where(f"rated_at >= {middle}")}
    for name, rows in loads.items():
        stored_days.add_days(stored_days.daily_audience(rows, catalogue), f"{tmp_path}/parts", name)
    with pytest.raises(Exception):
        stored_days.add_days(stored_days.daily_audience(loads["newer"], catalogue), f"{tmp_path}/parts", "newer")
    stored_days.add_days(stored_days.daily_audience(ratings, catalogue), f"{tmp_path}/whole", "all")
    parts, whole = (sorted(((r.day, str(r.category), r.n_ratings, round(r.avg_rating, 9), r.est_raters) for r in stored_days.rolling_audience(spark, f"{tmp_path}/{p}").collect()))
                    for p in ("parts", "whole"))
    assert parts == whole and parts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_click_prediction_covers_every_later_item_and_beats_a_constant(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    got = audience.click_prediction(spark, tables, model_path=f"{tmp_path}/model")
    assert_same(got.select("request_id", "position", "movie_id", "clicked"), tables, audience_sql.LATER_SHOWN_ITEMS_SQL)
    rows = got.toPandas()
    assert rows["click_probability"].between(0, 1, inclusive="neither").all()
    ordered = rows.sort_values(["request_id", "click_probability", "position"], ascending=[True, False, True])
    assert (ordered["new_position"] == ordered.groupby("request_id").cumcount() + 1).all()
    share = click_model.click_share(click_model.shown_before(*(read_table(spark, tables, t) for t in ("reco_requests", "reco_store", "user_clicks")),
                                                             audience.PREDICTION_CUTOFF))
    losses = click_model.log_losses(got, share).first()
    assert losses.items == len(rows) and losses.model_loss < losses.constant_loss
    assert PipelineModel.load(f"{tmp_path}/model/regression").stages[-1].numFeatures == 3


# Made-up look-ups: every user is shown movies 1 and 2; movie 2, in second place, is what most of them click.
def _shop(spark, extra_clicks=()):
    users = range(1, 61)
    requests = [(u, _at(u), str(u)) for u in users] + [(100 + u, _at(1000 + u), str(u)) for u in users]
    store = [(str(u), "1:One:4.5|2:Two:4.0") for u in users]
    clicks = [(u, u, 2 if u % 3 else 1, _at(u, 5)) for u in users if u % 5]
    return (spark.createDataFrame(requests, "request_id bigint, requested_at timestamp, user_key string"),
            spark.createDataFrame(store, "row_key string, packed string"),
            spark.createDataFrame([*clicks, *extra_clicks], "click_id bigint, user_id bigint, movie_id bigint, clicked_at timestamp"))


def _write_shop(spark, folder, frames):
    for name, frame in zip(("reco_requests", "reco_store", "user_clicks"), frames, strict=True):
        frame.write.parquet(f"{folder}/{name}.parquet")


def test_click_prediction_learns_the_order_and_ignores_later_clicks(spark, tmp_path):
    later = [(1000 + u, u, 1, _at(1000 + u, 5)) for u in range(1, 61)] + [(2000, 5, 1, _at(990))]
    found = []
    for name, extra in (("quiet", []), ("busy", later)):
        _write_shop(spark, f"{tmp_path}/{name}", _shop(spark, extra))
        rows = audience.click_prediction(spark, f"{tmp_path}/{name}", cutoff=_at(980)).collect()
        assert len(rows) == 120 and all((r.new_position == 1) == (r.movie_id == "2") for r in rows)
        assert sum(r.clicked for r in rows) == (60 if extra else 0)
        found.append({(r.request_id, r.position): round(r.click_probability, 9) for r in rows})
    assert found[0] == found[1]


def test_click_prediction_without_earlier_look_ups_or_clicks(spark, tmp_path):
    _write_shop(spark, tmp_path, _shop(spark))
    unknown = audience.click_prediction(spark, str(tmp_path), cutoff=_at(-10)).collect()
    assert len(unknown) == 240 and {r.click_probability for r in unknown} == {0.5} and all(r.new_position == r.position for r in unknown)
    assert audience.click_prediction(spark, str(tmp_path), cutoff=_at(5000)).count() == 0
    requests, store, clicks = _shop(spark)
    _write_shop(spark, f"{tmp_path}/none", (requests, store, clicks.limit(0)))
    never = audience.click_prediction(spark, f"{tmp_path}/none", cutoff=_at(980)).collect()
    assert len(never) == 120 and all(0 < r.click_probability < 0.01 for r in never)
