"""The whole film load and the movies export: what their tables hold, and that a rerun replaces them."""

from __future__ import annotations

import json
import os

import pytest

from reelforge.operators.reconcile import MOVIES_LIST_COLUMNS
from reelforge.plans import loads, movies, ratings, wiki
from reelforge.session import table_path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_load_fills_its_three_tables_and_a_rerun_replaces_them(spark, data_root, name):
    folder = os.path.join(data_root, name)
    wanted = {
        "movies": rows(movies.build_movies(spark, folder)),
        "movies_with_ratings": rows(ratings.movies_with_ratings(spark, folder)),
        "ratings": rows(ratings.RT.with_rated_at(ratings.raw_ratings(spark, folder))),
    }
    for _ in range(2):
        counts = {r.table_name: r.rows_written for r in loads.run_film_etl(spark, folder).collect()}
        held = {table: rows(spark.read.parquet(table_path(spark, table))) for table in wanted}
        assert held == wanted and counts == {table: len(r) for table, r in wanted.items()}
    bodies = rows(wiki.quarantined_bodies(wiki.raw_infobox(spark, folder)))
    assert rows(spark.read.parquet(table_path(spark, "infobox_quarantine"))) == bodies


def test_export_holds_the_movies_with_lists_as_json(spark, data_root):
    folder = os.path.join(data_root, "odd")
    built = movies.build_movies(spark, folder)
    as_text = lambda v: None if v is None else json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    wanted = sorted((tuple(as_text(r[c]) if c in MOVIES_LIST_COLUMNS else r[c] for c in built.columns) for r in built.collect()), key=str)
    for _ in range(2):
        exported = loads.export_movies(spark, folder)
        assert exported.columns == built.columns and rows(exported) == wanted
