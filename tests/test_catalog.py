"""Catalog typing, audits and quarantine."""

from __future__ import annotations

from reelforge.operators import catalog as C

COLS = C.CATALOG_COLUMNS


def _row(**values):
    base = {c: None for c in COLS}
    base.update({"id": "1", "imdb_id": "tt0000001", "adult": "False", "title": "t", "budget": "0", "revenue": "0.0"})
    base.update(values)
    return tuple(base[c] for c in COLS)


def _frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLS))


def test_clean_catalog_casts_per_value(spark):
    rows = [
        _row(budget="10"),
        _row(budget="x", id="2"),
        _row(adult="True", id="3"),
        _row(adult="FALSE", id="4"),
        _row(adult=None, id="5"),
        _row(release_date="1990-02-31", popularity="NaN", runtime="1e3", vote_count="1.5", id="6"),
    ]
    out = {r.id: r for r in C.clean_catalog(_frame(spark, rows)).collect()}
    assert set(out) == {1, 2, 6}
    assert out[1].budget == 10 and out[2].budget is None
    assert out[6].release_date is None and out[6].popularity is None and out[6].runtime == 1000.0
    assert out[6].vote_count is None
    assert len(C.clean_catalog(_frame(spark, rows)).columns) == 23


def test_cast_failures_and_violations(spark):
    rows = [_row(budget="10"), _row(budget="x"), _row(adult="true"), _row(adult=""), _row(adult=" False")]
    df = _frame(spark, rows)
    fails = {r.column_name: (r.non_null, r.failed) for r in C.cast_failures(df).collect()}
    assert len(fails) == 8 and fails["budget"] == (2, 1) and fails["popularity"] == (0, 0)
    assert sorted(r.adult for r in C.adult_flag_violations(df).collect()) == ["", " False", "true"]


def test_quarantine_reasons_in_order(spark):
    rows = [
        _row(),
        _row(adult="x", id="2007-05-07", imdb_id="0", release_date="bad", budget="y"),
        _row(imdb_id=None),
        _row(imdb_id="tt12345678"),
    ]
    out = [r.reasons for r in C.quarantine_reasons(_frame(spark, rows)).collect()]
    assert out == [[], ["adult", "id", "imdb_id", "release_date", "number"], ["imdb_id"], []]


def test_null_profile_and_duplicates(spark):
    rows = [_row(), _row(), _row(id="2", title=""), _row(id="2", title=None, imdb_id=None)]
    df = _frame(spark, rows)
    prof = {r.column_name: r for r in C.null_profile(df, COLS).collect()}
    assert len(prof) == 24 and prof["title"].nulls == 1 and prof["title"].empty == 1 and prof["title"].rows == 4
    dups = {(r.id_kind, r.id_value): (r.rows, r.distinct_rows) for r in C.duplicate_ids(df).collect()}
    assert dups == {("id", "1"): (2, 1), ("id", "2"): (2, 2), ("imdb_id", "tt0000001"): (3, 2)}
