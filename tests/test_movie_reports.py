"""Reports over the movies table against brute force over its collected rows."""

from __future__ import annotations

import collections
import json
import os

import pytest

from reelforge.operators import movies as M
from reelforge.operators import ratings as RT
from reelforge.plans import movies, ratings
from reelforge.plans.inputs import raw_ratings


@pytest.fixture(scope="module")
def setup(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    df = movies.build_movies(spark, folder).cache()
    return folder, df, df.collect()


def _key(v):
    return json.dumps(v, default=str) if isinstance(v, list) else v


def test_constant_columns_and_languages(spark, setup):
    _, df, rows = setup
    got = {r.column_name: (r.distinct_values, r.constant) for r in M.constant_columns(df).collect()}
    assert len(got) == 31
    for c in df.columns:
        distinct = len({_key(r[c]) for r in rows})
        assert got[c] == (distinct, len(rows) > 0 and distinct == 1)
    langs = {r.original_language: r.movies for r in M.value_counts(df, "original_language", "movies").collect()}
    assert langs == dict(collections.Counter(r.original_language for r in rows))


def test_credits_and_people(spark, setup):
    _, df, rows = setup
    credits = M.film_credits(df)
    want = []
    for r in rows:
        for role in M.CREDIT_ROLES:
            for pos, name in enumerate(r[role] or [], start=1):
                if name is not None and name.strip():
                    want.append((r.imdb_id, r.kaggle_id, role, pos, name.strip()))
    got = [(r.imdb_id, r.kaggle_id, r.role, r.position, r.name) for r in credits.collect()]
    assert collections.Counter(got) == collections.Counter(want)
    votes = collections.defaultdict(set)
    for r in rows:
        if r.kaggle_id is not None:
            votes[r.kaggle_id].add(r.vote_average)
    people = collections.defaultdict(set)
    for _, kid, role, _, name in want:
        people[(role, name)].add(kid)
    got = {(r.role, r.name): (r.films, r.avg_vote) for r in M.credit_person_counts(credits, df).collect()}
    assert set(got) == set(people)
    for key, kids in people.items():
        pairs = [(k, v) for k in kids if k is not None for v in votes[k] if v is not None]
        films, avg = got[key]
        assert films == len({k for k in kids if k is not None})
        assert avg == (pytest.approx(sum(v for _, v in pairs) / len(pairs)) if pairs else None)


def test_years_and_rating_stats(spark, setup):
    folder, df, rows = setup
    got = {r.release_year: r for r in M.movies_by_release_year(df).collect()}
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r.release_date.year if r.release_date else None].append(r)
    assert set(got) == set(groups)
    for year, items in groups.items():
        budgets = [r.budget for r in items if r.budget not in (None, 0)]
        assert got[year].movies == len(items) and got[year].with_budget == len(budgets)
        assert got[year].total_budget == (pytest.approx(sum(budgets)) if budgets else None)
    stats = {r.movie_id: r for r in RT.movie_rating_stats(raw_ratings(spark, folder)).collect()}
    out = ratings.movies_with_rating_stats(spark, folder).collect()
    assert len(out) == len(rows)
    for r in out:
        s = stats.get(r.kaggle_id)
        assert (r.ratings, r.users) == ((s.ratings, s.users) if s else (0, 0))
