"""Frequent pairs against counting all pairs, and films matched by title; names and titles are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from reelforge.operators.people import frequent_pairs
from reelforge.operators.reconcile import match_by_title
from reelforge.plans import movies


@pytest.mark.parametrize("min_shared", [2, 3])
def test_frequent_pairs_match_counting_all_pairs(spark, min_shared):
    rng = random.Random(6)
    links = [(0, f"p{i}") for i in range(400)] + [(1, f"p{i}") for i in range(0, 300, 60)]
    links += [(rng.randint(1, 60), f"p{int(rng.paretovariate(0.6)) % 500}") for _ in range(900)]
    groups, expected = defaultdict(set), Counter()
    for g, m in links:
        groups[g].add(m)
    for members in groups.values():
        expected.update(itertools.combinations(sorted(members), 2))
    odd = [(None, "p1"), (None, "p2"), (3, None)]
    found = frequent_pairs(spark.createDataFrame(links + links[:50] + odd, "film long, who string").repartition(5), "film", "who", min_shared)
    assert {(r.a, r.b): r.shared for r in found.collect()} == {pair: n for pair, n in expected.items() if n >= min_shared}
    assert frequent_pairs(spark.createDataFrame([], "film long, who string"), "film", "who").count() == 0


def most_joined_rows(df) -> int:
    """The most rows that one join made while ``df`` was collected."""
    found, left = [0], [df._jdf.queryExecution().executedPlan()]
    while left:
        node = left.pop()
        name = node.nodeName()
        if "Join" in name:
            found.append(node.metrics().apply("numOutputRows").value())
        if name == "AdaptiveSparkPlan":
            left.append(node.executedPlan())
        elif "QueryStage" in name:
            left.append(node.plan())
        left += [node.children().apply(i) for i in range(node.children().size())]
    return max(found)


def test_pairs_are_not_joined_with_all_groups_of_a_member(spark):
    # Twenty people with 200 films of their own each, and one small film for every two of them.
    people = [f"p{i:02}" for i in range(20)]
    links = [(1000 * i + n, who) for i, who in enumerate(people) for n in range(200)]
    pairs = list(itertools.combinations(people, 2))
    links += [(100_000 + 2 * n + twice, who) for n, pair in enumerate(pairs) for twice in (0, 1) for who in pair]
    found = frequent_pairs(spark.createDataFrame(links, "film long, who string"), "film", "who")
    assert {(r.a, r.b): r.shared for r in found.collect()} == dict.fromkeys(pairs, 2)
    assert most_joined_rows(found) <= 2 * len(pairs)


def test_collaborators_of_the_movies_table(spark, small_dir):
    films = defaultdict(set)
    for r in movies.film_credits(spark, small_dir).collect():
        if r.kaggle_id is not None and r.role not in ("distributor", "country", "based_on"):
            films[r.kaggle_id].add(r.name)
    expected = Counter(pair for names in films.values() for pair in itertools.combinations(sorted(names), 2))
    found = {(r.person_a, r.person_b): r.films for r in movies.frequent_collaborators(spark, small_dir).collect()}
    assert found == {pair: n for pair, n in expected.items() if n >= 2} and found


def test_titles_and_years_match_what_ids_leave_open(spark):
    day = lambda year: dt.date(year, 5, 1)
    pages = spark.createDataFrame([
        (1, None, " The Élan ", day(1999)), (2, "tt0000001", "Linked", day(2000)), (3, "tt0000009", "the élan", day(1999)), (4, None, " ", day(1999)),
        (5, None, None, day(1999)), (6, None, "The Élan", None), (7, None, "The Élan", day(2001)), (8, None, "Linked", day(2000)),
    ], "record_seq long, imdb_id string, title string, release_date date")
    catalog = spark.createDataFrame([
        (20, "tt0000005", "THE ÉLAN", day(1999)), (10, None, "The Élan ", day(1999)), (10, None, "The Élan", day(1999)), (None, None, "The Élan", day(1999)),
        (30, "tt0000001", "Linked", day(2000)), (40, "tt0000006", " ", day(1999)), (50, None, "The Élan", None),
    ], "id long, imdb_id string, title string, release_date date")
    found = sorted(map(tuple, match_by_title(pages, catalog).collect()))
    assert found == [(1, " The Élan ", 1999, [10, 20]), (3, "the élan", 1999, [10, 20])]
    assert match_by_title(pages.limit(0), catalog).count() == match_by_title(pages, catalog.limit(0)).count() == 0


def test_open_pages_of_raw_records_find_films(spark, small_dir):
    found = movies.match_films_by_title(spark, small_dir).collect()
    known = {r.imdb_id for r in movies.catalog_films(spark, small_dir).collect()}
    linked = {r.record_seq: r.imdb_id for r in movies.W.film_pages(movies.infobox_records(spark, small_dir)).collect()}
    assert found and len({r.record_seq for r in found}) == len(found)
    assert all(linked[r.record_seq] is None or linked[r.record_seq] not in known for r in found)
