"""The related film tables: their keys fit together, no rating is lost, and a rerun changes nothing."""

from __future__ import annotations

import os

import pytest

from reelforge.operators.movies import PERSON_ROLES
from reelforge.operators.sinks import TableSet
from reelforge.operators.warehouse import TABLES, write_film_warehouse
from reelforge.plans import loads, movies, ratings
from reelforge.session import table_path


def contents(spark):
    tables = TableSet(table_path(spark, "film_warehouse"))
    return {name: sorted((tuple(r) for r in tables.read(spark, name).collect()), key=str) for name in TABLES}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tables_fit_together(spark, data_root, name):
    folder = os.path.join(data_root, name)
    counts = {r.table_name: r.rows_written for r in loads.build_film_warehouse(spark, folder).collect()}
    held = contents(spark)
    assert counts == {name: len(rows) for name, rows in held.items()}

    most = {}
    for film in movies.build_movies(spark, folder).collect():
        if film.kaggle_id is not None:
            most[film.kaggle_id] = max(most.get(film.kaggle_id, -1), -1 if film.vote_count is None else film.vote_count)
    films = TableSet(table_path(spark, "film_warehouse")).read(spark, "dim_film").collect()
    assert {f.kaggle_id: -1 if f.vote_count is None else f.vote_count for f in films} == most and len(films) == len(most)
    credits = {(r.kaggle_id, r.role, r.name) for r in movies.film_credits(spark, folder).collect() if r.role in PERSON_ROLES and r.kaggle_id in most}
    assert set(held["film_credit"]) == credits and held["dim_person"] == sorted({(name,) for _, _, name in credits}, key=str)
    assert {film for film, _ in held["film_genre"]} <= most.keys() and held["dim_genre"] == sorted({(name,) for _, name in held["film_genre"]}, key=str)
    loaded = sorted((tuple(r) for r in loads.load_ratings(spark, folder).collect()), key=str)
    assert held["fact_rating"] == [r for r in loaded if r[1] in most] and held["other_rating"] == [r for r in loaded if r[1] not in most]

    loads.build_film_warehouse(spark, folder)
    assert contents(spark) == held


def test_empty_inputs_leave_empty_tables(spark, small_dir, tmp_path):
    films = movies.build_movies(spark, small_dir).limit(0)
    rated = ratings.RT.with_rated_at(ratings.raw_ratings(spark, small_dir)).limit(5)
    entities = spark.createDataFrame([(1, "genres", 1, "1", "Drama")], "id long, field string, position int, code string, name string")
    target = TableSet(str(tmp_path / "set"))
    counts = write_film_warehouse(spark, target, films, movies.M.film_credits(films), entities, rated).collect()
    assert [tuple(r) for r in counts] == [(name, 5 if name == "other_rating" else 0) for name in TABLES]
    assert target.read(spark, "fact_rating").columns == rated.columns and target.read(spark, "fact_rating").count() == 0
    with pytest.raises(KeyError):
        target.read(spark, "missing")
