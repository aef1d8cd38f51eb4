"""Physical plan shapes: pruned scans, hash aggregation, no per-row Python and no unbounded cartesian joins."""

from __future__ import annotations

import os

import pytest

from reelforge.operators import ratings as RT
from reelforge.plans import catalog, movies, ratings, wiki
from reelforge.plans.inputs import raw_ratings

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "job",
    [
        ratings.rating_counts,
        ratings.rating_histogram,
        ratings.movie_rating_stats,
        ratings.user_activity,
        ratings.monthly_rating_volume,
        ratings.repeat_ratings,
        lambda spark, folder: RT.latest_ratings(raw_ratings(spark, folder)),
        ratings.orphan_ratings,
        ratings.genre_rating_stats,
    ],
)
def test_rating_jobs_use_hash_aggregation_in_the_jvm(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan
    assert not any(p in plan for p in PYTHON_EVAL)
    assert "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, folder):
    plan = _plan(ratings.rating_counts(spark, folder))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating)]" in plan


def test_bodies_are_parsed_once(spark, folder):
    from reelforge.operators import wiki as W
    from reelforge.plans.inputs import infobox_records

    films = W.cleaned_film_records(infobox_records(spark, folder)).filter("imdb_id is not null")
    plan = _plan(films)
    assert plan.count("from_json(") == 1
    assert not any(p in plan for p in PYTHON_EVAL)
    # The cleaned films are read from their checkpoint: no parse left in the plan.
    assert "from_json(" not in _plan(wiki.clean_wiki_films(spark, folder))


@pytest.mark.parametrize("job", [movies.build_movies, movies.unmatched_catalog_films, catalog.catalog_duplicate_ids])
def test_reconciliation_has_no_cartesian_product(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "CartesianProduct" not in plan
    assert not any(p in plan for p in PYTHON_EVAL)


def test_ratings_are_reduced_before_the_movies_join(spark, folder):
    from reelforge.operators import ratings as RT2
    from reelforge.plans.movies import build_movies

    plan = _plan(RT2.movies_with_ratings(build_movies(spark, folder), raw_ratings(spark, folder)))
    join_at = plan.find("Join")
    assert join_at >= 0
    # The rating scan feeds a partial aggregate that sits below the join.
    scan = plan.find("film_ratings")
    assert scan > join_at and "HashAggregate" in plan[join_at:scan]
    assert "CartesianProduct" not in plan
