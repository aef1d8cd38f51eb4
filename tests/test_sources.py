"""File readers and generic profiling."""

from __future__ import annotations

import os
import tempfile

from reelforge.operators import catalog as C
from reelforge.operators.profile import drop_sparse_columns, pattern_coverage
from reelforge.sources.files import read_catalog_csv, read_ratings_csv
from reelforge.sources.infobox import parse_bodies, read_infobox_json_array


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_json_array_files_keep_scrape_order(spark):
    folder = _scratch()
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('[{"title": "one", "Release Date": "x"}, {"title": "two", "Release date": "y"}]')
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('[{"title": "three"}]')
    raw = read_infobox_json_array(spark, folder)
    rows = parse_bodies(raw).orderBy("record_seq").collect()
    assert [r.rec["title"].toPython() for r in rows] == ["one", "two", "three"]
    assert "Release Date" in rows[0].rec and "Release date" in rows[1].rec


def test_catalog_csv_with_quotes_and_line_breaks(spark):
    folder = _scratch()
    header = ",".join(C.CATALOG_COLUMNS)
    cells = {c: "" for c in C.CATALOG_COLUMNS}
    cells.update({"id": "1", "adult": "False", "imdb_id": "tt0000001", "budget": "5",
                  "overview": '"He said ""hi"",\nthen left"', "title": "NA"})
    with open(os.path.join(folder, "catalog.csv"), "w") as f:
        f.write(header + "\n" + ",".join(cells[c] for c in C.CATALOG_COLUMNS) + "\n")
    df = read_catalog_csv(spark, folder)
    row = df.first()
    assert row.overview == 'He said "hi",\nthen left' and row.title is None and row.adult == "False"
    clean = C.clean_catalog(df).first()
    assert clean.id == 1 and clean.budget == 5


def test_ratings_csv(spark):
    folder = _scratch()
    with open(os.path.join(folder, "ratings.csv"), "w") as f:
        f.write("userId,movieId,rating,timestamp\n1,2,4.5,1000000000\n2,x,3.0,5\n")
    rows = sorted(tuple(r) for r in read_ratings_csv(spark, folder).collect())
    assert rows == [(1, 2, 4.5, 1000000000), (2, None, 3.0, 5)]


def test_drop_sparse_columns_and_coverage(spark):
    rows = [(i, i if i < 2 else None, i if i < 1 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    assert drop_sparse_columns(df).columns == ["a", "b"]
    kept = drop_sparse_columns(df, required=["c"])
    assert kept.columns == ["a", "b", "c"] and kept.filter("c is not null").count() == 0
    texts = spark.createDataFrame([("102 minutes",), ("1 h",), (None,)], "t string")
    cov = pattern_coverage(texts, "t", {"minutes": r"(?i)^\d*\s*minutes$", "any_m": r"(?i)m"}).first()
    assert (cov["values"], cov.minutes, cov.any_m) == (2, 1, 1)
