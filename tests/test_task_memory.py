"""Ratings are dealt out over tasks before they are grouped by keys that hardly repeat."""

from __future__ import annotations

import random

import pytest

from reelforge.operators import ratings as RT


@pytest.fixture
def rows():
    rng = random.Random(5)
    return [(rng.choice([1, rng.randint(1, 30)]), rng.choice([None, 7, rng.randint(1, 50)]), rng.choice([None, 1.0, 4.5]), rng.randint(0, 9) * 50_000)
            for _ in range(600)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_epoch bigint")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_activity_does_not_multiply_ratings(spark, rows, monkeypatch):
    monkeypatch.setattr(RT, "ROWS_PER_TASK", 20)
    found = RT.user_activity(frame(spark, rows))
    assert "Expand" not in plan(found) and "REPARTITION_BY_NUM" in plan(found)
    for r in found.collect():
        own = [x for x in rows if x[0] == r.user_id]
        rated = [x[2] for x in own if x[2] is not None]
        assert (r.ratings, r.films, r.active_days) == (len(own), len({x[1] for x in own} - {None}), len({x[3] // 86400 for x in own}))
        assert r.mean_rating == (pytest.approx(sum(rated) / len(rated)) if rated else None)
    assert found.count() == len({x[0] for x in rows})


def test_sketches_of_films_are_shared_by_tasks(spark, rows, monkeypatch):
    monkeypatch.setattr(RT, "FILMS_PER_TASK", 5)
    # Film 7 is above a thousandth of all ratings, as are all films of so small a table; 2000 more are not.
    more = [(n, 1000 + n, 3.0, 0) for n in range(2000)]
    found = RT.approx_distinct_raters(frame(spark, rows + more))
    assert "REPARTITION_BY_NUM" in plan(found)
    raters = {}
    for user, film, _, _ in rows + more:
        raters.setdefault(film, set()).add(user)
    raters.pop(None)
    got = {r.movie_id: r.raters_estimate for r in found.collect()}
    assert got.keys() == raters.keys()
    assert all(abs(got[film] - len(users)) <= 0.05 * len(users) for film, users in raters.items())


def test_raters_of_genres_are_counted_per_user(spark, rows, monkeypatch):
    monkeypatch.setattr(RT, "ROWS_PER_TASK", 20)
    genres = {film: {f"g{film % 3}", f"g{film % 5}"} for film in range(1, 40)}
    catalog = spark.createDataFrame([(film, str([{"id": 1, "name": g} for g in sorted(names)])) for film, names in genres.items()], "id bigint, genres string")
    found = RT.genre_rating_stats(frame(spark, rows), catalog)
    assert "Expand" not in plan(found) and "REPARTITION_BY_NUM" in plan(found)
    for r in found.collect():
        own = [x for x in rows if r.genre in genres.get(x[1], ())]
        rated = [x[2] for x in own if x[2] is not None]
        assert (r.films, r.rated_films) == (sum(r.genre in names for names in genres.values()), len({x[1] for x in own}))
        assert (r.ratings, r.raters, r.mean_rating) == (len(own), len({x[0] for x in own}), pytest.approx(sum(rated) / len(rated)))
    assert found.count() == 5
