"""Infobox bodies that are almost JSON, repeated keys and colliding column names; all made up for the tests."""

from __future__ import annotations

import pytest
from helpers import raw_bodies
from reelforge.plans import wiki
from reelforge.plans.wiki import column_names
from reelforge.sources.files import read_ratings_csv
from reelforge.sources.infobox import parse_bodies, quarantined_bodies, read_infobox_json_array, valid_records

GOOD = ['{"a": 1}', ' {"a": {"x": 1, "x": 2}} ', '{"a": 1, "a": 2}', '{}', '{"a": "]\\"end"}']
BAD = ["{'a': 1}", '{"a": 1} trailing', '{"a": 1}{"b": 2}', '{"a": 1', "[1]", "null", '"{}"', "", '{"a": 1}, {"b": 2}',
       '{"a": 1}, "end"] junk', '{"a": 1}, "" ]']


def test_only_whole_json_objects_are_records(spark):
    raw = raw_bodies(spark, GOOD + BAD)
    assert [r.record_seq for r in valid_records(parse_bodies(raw)).orderBy("record_seq").collect()] == list(range(1, len(GOOD) + 1))
    assert {r.body for r in quarantined_bodies(raw).collect()} == set(BAD)


def test_the_last_of_repeated_keys_counts(spark):
    records = valid_records(parse_bodies(raw_bodies(spark, ['{"a": {"x": 1, "x": 2}}', '{"a": 1, "a": 3}']))).orderBy("record_seq")
    assert [r[0] for r in records.selectExpr("to_json(rec['a'])").collect()] == ['{"x":2}', "3"]


def test_an_odd_item_does_not_spoil_its_array_file(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"a": 1}, {"a": {"x": 1, "x": 2}}, "{broken", {"b": 3}]')
    assert [r.body for r in read_infobox_json_array(spark, str(tmp_path)).orderBy("record_seq").collect()][2] == "{broken"
    assert valid_records(parse_bodies(read_infobox_json_array(spark, str(tmp_path)))).count() == 3


def test_keys_that_differ_in_case_get_their_own_columns(spark, tmp_path):
    assert column_names(["b", "A", "a", "a (2)", "record_seq"]) == [
        ("A", "A"), ("a", "a (2)"), ("a (2)", "a (2) (2)"), ("b", "b"), ("record_seq", "record_seq (2)")]
    raw_bodies(spark, ['{"Release date": "x", "Release Date": "y"}', '{"Release date": [1, "z"]}']).write.parquet(
        str(tmp_path / "infobox_records.parquet"))
    table = wiki.records_to_table(spark, str(tmp_path)).orderBy("record_seq")
    assert table.columns == ["record_seq", "Release Date", "Release date (2)"]
    assert [tuple(r)[1:] for r in table.collect()] == [("y", "x"), (None, '[1,"z"]')]


def test_each_money_field_has_a_row_without_any_text(spark, tmp_path):
    raw_bodies(spark, ['{"Director": "x", "imdb_link": "https://filmdb.example/title/tt0000001/"}']).write.parquet(
        str(tmp_path / "infobox_records.parquet"))
    rows = wiki.money_form_coverage(spark, str(tmp_path)).orderBy("field").collect()
    assert [tuple(r) for r in rows] == [("Box office", 0, 0, 0, 0), ("Budget", 0, 0, 0, 0)]


def test_csv_columns_are_found_by_their_header(spark, tmp_path):
    (tmp_path / "r.csv").write_text("rating,timestamp,userId,movieId\n4.5,10,1,2\nx,11,1,3\n")
    rows = read_ratings_csv(spark, str(tmp_path / "r.csv")).orderBy("rated_epoch").collect()
    assert [tuple(r) for r in rows] == [(1, 2, 4.5, 10), (1, 3, None, 11)]
