"""Rating aggregates against brute-force Python versions on small, odd inputs."""

from __future__ import annotations

import collections
import random

import pytest

from reelforge.operators import ratings as RT

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_epoch bigint"


@pytest.fixture(scope="module")
def odd_rows():
    rnd = random.Random(7)
    rows = []
    for _ in range(400):
        rating = rnd.choice([0.5, 1.0, 3.0, 4.5, 5.0, None, 0.0, 5.5, 4.25])
        rows.append((rnd.randint(1, 6), rnd.choice([1, 1, 1, 2, 3, None]), rating, rnd.randint(820454000, 820460000)))
    rows += [(1, 2, 4.0, 820455000)] * 3 + [(None, 2, 4.0, 820455000)]
    return rows


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


def test_rating_counts_and_histogram(odd, odd_rows):
    want = collections.Counter((m, r) for u, m, r, _ in odd_rows if m is not None and r is not None and u is not None)
    groups = {(m, r) for u, m, r, _ in odd_rows if m is not None and r is not None}
    got = {(r.movie_id, r.rating): r["count"] for r in RT.rating_counts(odd).collect()}
    assert got == {g: want.get(g, 0) for g in groups}
    hist = {r.movie_id: r for r in RT.rating_histogram(odd).collect()}
    for m in {m for m, _ in groups}:
        for v in RT.RATING_SCALE:
            cell = hist[m][RT.scale_column_name(v)]
            assert cell == (want.get((m, v), 0) if (m, v) in groups else None)


def test_movies_with_ratings_cells_sum_to_on_scale_ratings(spark, odd, odd_rows):
    movies = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (7, "c"), (None, "d")], "kaggle_id bigint, t string")
    out = RT.movies_with_ratings(movies, odd).collect()
    assert len(out) == 5
    for row in out:
        want = sum(
            1 for u, m, r, _ in odd_rows
            if m is not None and m == row.kaggle_id and u is not None and r in RT.RATING_SCALE
        )
        assert sum(row[RT.scale_column_name(v)] for v in RT.RATING_SCALE) == want


def test_repeat_ratings(spark):
    rows = [(1, 1, 3.0, 10), (1, 1, None, 10), (1, 1, 4.0, 10), (1, 1, 2.0, 20), (1, 1, 2.0, 20),
            (2, 1, None, 5), (2, 1, None, 5), (3, 1, 1.0, 1)]
    out = {r.user_id: r for r in RT.repeat_ratings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(out) == {1, 2}
    one = out[1]
    assert (one.times, one.distinct_ratings, one.first_rating, one.last_rating, one.exact_repeats) == (5, 3, 4.0, 2.0, 1)
    two = out[2]
    assert (two.times, two.distinct_ratings, two.first_rating, two.last_rating, two.exact_repeats) == (2, 0, None, None, 1)


def test_latest_merge_is_order_free(spark, odd, odd_rows):
    full = {(r.user_id, r.movie_id): (r.rating, r.rated_epoch, r.versions) for r in RT.latest_ratings(odd).collect()}
    kept = [row for row in odd_rows if row[1] is not None and row[2] is not None]
    half = len(kept) // 2
    first = RT.latest_ratings(spark.createDataFrame(kept[half:], SCHEMA))
    second = RT.latest_ratings(spark.createDataFrame(kept[:half], SCHEMA))
    merged = RT.merge_latest(first.unionByName(second))
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_epoch, r.versions) for r in merged.collect()}
    assert got == full
    for (u, m), (rating, epoch, versions) in full.items():
        mine = [row for row in kept if row[0] == u and row[1] == m]
        best = max(mine, key=lambda row: (row[3], row[2]))
        assert (rating, epoch, versions) == (best[2], best[3], len(mine))


def test_validation_marks_k_minus_one_repeats(spark):
    rows = [(1, 1, 4.0, 900000000)] * 3 + [(1, None, None, 100), (1, 2, 4.25, 900000000), (1, 3, 3.0, 1798761600)]
    valid, quarantined = RT.split_validated(spark.createDataFrame(rows, SCHEMA))
    assert valid.count() == 1
    reasons = sorted(tuple(r.reasons) for r in quarantined.collect())
    assert reasons == [
        ("null_movie", "null_rating", "time_range"), ("off_scale",), ("repeat",), ("repeat",), ("time_range",)
    ]


def test_value_distribution(odd, odd_rows):
    out = {r.rating: r for r in RT.rating_value_distribution(odd).collect()}
    n = len(odd_rows)
    assert sum(r.ratings for r in out.values()) == n
    assert out[None].cumulative_share is None
    values = sorted(v for v in out if v is not None)
    assert out[values[-1]].cumulative_share == pytest.approx(1 - out[None].ratings / n)


def test_approximations_within_bounds(odd, odd_rows):
    kept = [row for row in odd_rows if row[1] is not None]
    for r in RT.approx_distinct_raters(odd).collect():
        exact = len({u for u, m, _, _ in kept if m == r.movie_id and u is not None})
        assert abs(r.raters_estimate - exact) <= 0.05 * exact
    for r in RT.approx_median_rating(odd).collect():
        vals = sorted(x for _, m, x, _ in kept if m == r.movie_id and x is not None)
        n = len(vals)
        positions = [i + 1 for i, v in enumerate(vals) if v == r.median_rating]
        target = (n + 1) // 2
        tol = -(-n // 100)
        assert r.ratings == n and any(abs(p - target) <= tol for p in positions)
    hits = {r.movie_id: r.ratings_estimate for r in RT.heavy_hitters(odd, 0.2).collect()}
    counts = collections.Counter(m for _, m, _, _ in kept)
    assert set(hits) == {m for m, c in counts.items() if c >= 0.2 * len(kept)}


def test_genre_rating_stats(spark):
    catalog = spark.createDataFrame(
        [
            (1, "[{'id': 18, 'name': 'Drama'}, {'id': 35, 'name': 'Comedy'}]"),
            (1, "[{'id': 18, 'name': 'Drama'}]"),
            (2, "[{'id': 10751, 'name': \"Children's\"}]"),
            (3, "[]"),
            (4, None),
            (5, "[{'id': 18, 'name': 'Drama'}]"),
        ],
        "id bigint, genres string",
    )
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, 1), (2, 1, 2.0, 2), (1, 2, 5.0, 3), (3, 3, 1.0, 4), (1, 1, None, 5)], SCHEMA
    )
    out = {r.genre: r for r in RT.genre_rating_stats(ratings, catalog).collect()}
    assert set(out) == {"Drama", "Comedy", "Children's"}
    drama = out["Drama"]
    assert (drama.films, drama.rated_films, drama.ratings, drama.raters) == (2, 1, 3, 2)
    assert drama.mean_rating == pytest.approx(3.0)
    assert out["Children's"].ratings == 1 and out["Comedy"].films == 1


def test_expand_copies_in_chunks(spark):
    df = spark.createDataFrame([("a", 25), ("b", 1), ("c", 10)], "k string, n bigint")
    out = collections.Counter(r.k for r in RT.expand_copies(df, "n", chunk=4).collect())
    assert out == {"a": 25, "b": 1, "c": 10}
