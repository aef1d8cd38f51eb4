"""Reconciliation: pairing on film id, date conflicts, zero fills and the golden pipeline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelforge.operators import catalog as C
from reelforge.operators import ratings as RT
from reelforge.operators import reconcile as R
from reelforge.operators import wiki as W
from tests.helpers import records_from
from tests.test_catalog import _frame, _row


def test_fill_zero_from(spark):
    df = spark.createDataFrame([(0.0, 7.0), (3.0, 7.0), (None, 7.0), (0.0, None)], "c double, w double")
    got = [r.v for r in df.select(R.fill_zero_from(F.col("c"), F.col("w")).alias("v")).collect()]
    assert got == [7.0, 3.0, None, None]


def test_null_ids_pair_with_null_ids(spark):
    wiki = spark.createDataFrame([(None, 1), ("a", 2)], "imdb_id string, record_seq bigint")
    cat = spark.createDataFrame([(None, 10), (None, 11), ("a", 12), ("b", 13)], "imdb_id string, id bigint")
    pairs = sorted((r.record_seq, r.id) for r in R.pair_on_key(wiki, cat).collect())
    assert pairs == [(1, 10), (1, 11), (2, 12)]
    unmatched = sorted(r.id for r in R.anti_match(cat, wiki).collect())
    assert unmatched == [13]
    lonely = spark.createDataFrame([(None, 1)], "imdb_id string, record_seq bigint")
    no_null = spark.createDataFrame([("a", 12)], "imdb_id string, id bigint")
    assert R.anti_match(lonely, no_null).count() == 1
    assert R.anti_match(lonely, cat).count() == 0


def test_date_conflicts_keep_null_dates(spark):
    df = spark.createDataFrame(
        [(dt.date(1996, 1, 1), dt.date(1950, 1, 1)), (dt.date(1996, 1, 2), dt.date(1950, 1, 1)),
         (None, dt.date(1950, 1, 1)), (dt.date(2000, 1, 1), dt.date(1965, 1, 1))],
        "release_date_wiki date, release_date_kaggle date",
    )
    flags = [r.c for r in df.select(R.date_conflict().alias("c")).collect()]
    assert flags == [False, True, False, False]


def _golden_inputs(spark):
    link = "https://x.example/title/tt{:07d}/"
    common = {"url": "u", "title": "t", "Starring": "s"}
    wiki = [
        {"Directed by": "A", "imdb_link": link.format(1), "Budget": "$10–12 million",
         "Box office": ["$21.5 million", "(US)"], "Release date": "July 11, 1990", "Running time": "102 minutes"},
        {"Director": "Z", "imdb_link": link.format(1), "Budget": "$1 million", "Release date": "1990",
         "Running time": "5 min"},
        {"Director": "B", "imdb_link": link.format(2), "Budget": "$3,000,000", "Release date": "March 15, 1998",
         "Running time": "1 hour 30 minutes"},
        {"Director": "C", "imdb_link": link.format(3), "Release date": "May 20, 2005"},
        {"Director": "D", "imdb_link": link.format(4), "No. of episodes": 3},
        {"Director": "E", "imdb_link": link.format(5), "Budget": "$1 million", "Running time": "80 min"},
        {"Director": "F", "imdb_link": link.format(6)},
    ]
    wiki = [dict(common, **w) for w in wiki]
    # Box office is held by one of six films: above the 10% line, so it is kept.
    catalog = [
        _row(id="1", imdb_id="tt0000001", budget="0", revenue="0", runtime="0", release_date="1990-07-11"),
        _row(id="2", imdb_id="tt0000002", budget="5000000", revenue="0", runtime=None, release_date="1998-03-15"),
        _row(id="3", imdb_id="tt0000003", budget="1", revenue="1", runtime="90", release_date="1950-01-01"),
        _row(id="4", imdb_id="tt0000004", budget="1", revenue="1", runtime="90", release_date="2000-01-01"),
        _row(id="5", imdb_id="tt0000005", budget="0", revenue="7", runtime="81", release_date="1940-01-01"),
        _row(id="6", imdb_id="tt0000006", adult="True", budget="1", revenue="1", runtime="90"),
        _row(id="x", imdb_id=None, adult="shifted text", budget="y"),
    ]
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, 1000000000), (2, 1, 4.0, 1000000001), (3, 1, 0.5, 1000000002), (1, 2, 5.0, 1000000003),
         (1, 99, 3.0, 1000000004)],
        "user_id bigint, movie_id bigint, rating double, rated_epoch bigint",
    )
    return records_from(spark, wiki), _frame(spark, catalog), ratings


def test_golden_pipeline(spark):
    records, catalog, ratings = _golden_inputs(spark)
    movies = R.build_movies(R.match_films(W.clean_wiki_films(records), C.clean_catalog(catalog)))
    assert len(movies.columns) == 31
    with_ratings = RT.movies_with_ratings(movies, ratings)
    rows = {r.kaggle_id: r for r in with_ratings.collect()}
    assert set(rows) == {1, 2, 5}
    one, two, five = rows[1], rows[2], rows[5]
    assert one.director == ["A"] and one.runtime == 102.0 and one.budget == 12e6 and one.revenue == 21.5e6
    assert (one.rating_0_5, one.rating_3_0, one.rating_4_0, one.rating_5_0) == (1, 0, 2, 0)
    assert two.director == ["B"] and two.runtime is None and two.budget == 5e6 and two.revenue is None
    assert two.rating_5_0 == 1 and two.rating_4_0 == 0
    assert five.director == ["E"] and five.runtime == 81.0 and five.budget == 1e6 and five.revenue == 7.0
    assert sum(five[c] for c in with_ratings.columns if c.startswith("rating_")) == 0
    assert with_ratings.columns[31:] == [RT.scale_column_name(v) for v in RT.RATING_SCALE]
