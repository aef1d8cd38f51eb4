"""Infobox record operators: filtering, folding, consolidation, ids, dedupe and pruning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelforge.functions import value_text
from reelforge.operators import wiki as W
from reelforge.operators.records import (
    ALT_TITLE_KEYS,
    consolidate_keys,
    dedupe_keep_first,
    fold_keys_to_map,
    with_imdb_id,
)
from reelforge.sources.infobox import parse_bodies, quarantined_bodies
from tests.helpers import raw_bodies, records_from


def test_parse_quarantines_non_objects(spark):
    raw = raw_bodies(spark, ['{"a": 1}', "[1, 2]", '"text"', '{"a": ', "{}", '{"k": "caf\\u00e9", "l": "café"}'])
    parsed = parse_bodies(raw).orderBy("record_seq").collect()
    assert [r.rec is None for r in parsed] == [False, True, True, True, False, False]
    assert sorted(r.record_seq for r in quarantined_bodies(raw).collect()) == [2, 3, 4]
    # Escaped and raw Unicode decode alike.
    rec = parsed[5].rec
    assert rec["k"].toPython() == rec["l"].toPython() == "café"


def test_duplicate_key_last_wins(spark):
    recs = records_from(spark, ['{"a": 1, "b": 2, "a": 3}'])
    row = recs.select(value_text("rec['a']").alias("t"), F.col("rec")["a"].cast("int").alias("a")).first()
    assert row.a == 3
    assert recs.select(F.size("rec")).first()[0] == 2


def test_filter_keeps_present_null_director(spark):
    recs = records_from(
        spark,
        [
            {"Director": None, "imdb_link": "x"},
            {"Director": None, "imdb_link": "x", "No. of episodes": None},
            {"Directed by": "a", "imdb_link": "x"},
            {"director": "a", "imdb_link": "x"},
            {"Director": "a"},
        ],
    )
    kept = sorted(r.record_seq for r in W.film_records(recs).collect())
    assert kept == [1, 3]


def test_fold_alt_titles(spark):
    recs = records_from(spark, [{"French": "f", "Hangul": ["h"], "title": "t"}, {"title": "t"}, {"Mandarin": None}])
    out = fold_keys_to_map(recs, ALT_TITLE_KEYS).orderBy("record_seq").collect()
    assert out[0].alt_titles == {"French": "f", "Hangul": "h"} and out[0].other_keys == 1
    assert out[1].alt_titles is None and out[1].other_keys == 1
    assert out[2].alt_titles == {"Mandarin": None} and out[2].other_keys == 0
    assert "French" not in out[0].rec


def test_consolidate_precedence(spark):
    recs = records_from(
        spark,
        [
            {"Screenplay by": "a", "Story by": "b"},
            {"Director": "a", "Directed by": None},
            {"Released": "a", "Release Date": "b", "Release date": "c"},
            {"Productioncompany ": "p", "Production company(s)": "q"},
            {"Country": "c"},
        ],
    )
    out = consolidate_keys(recs).orderBy("record_seq")
    rows = out.select(
        value_text("rec['Writer(s)']").alias("w"),
        F.map_contains_key("rec", "Director").alias("has_dir"),
        value_text("rec['Director']").alias("d"),
        value_text("rec['Release date']").alias("r"),
        value_text("rec['Production company(s)']").alias("p"),
        value_text("rec['Country']").alias("c"),
        F.map_contains_key("rec", "Story by").alias("alias_left"),
    ).collect()
    assert rows[0].w == "b" and not rows[0].alias_left
    assert rows[1].has_dir and rows[1].d is None
    assert rows[2].r == "a"
    assert rows[3].p == "p"
    assert rows[4].c == "c"


def test_imdb_id_takes_seven_digits(spark):
    recs = records_from(
        spark,
        [
            {"imdb_link": "https://x.example/title/tt12345678/"},
            {"imdb_link": "https://x.example/title/tt00123/"},
            {"imdb_link": None},
            {"imdb_link": "TT1234567"},
        ],
    )
    ids = [r.imdb_id for r in with_imdb_id(recs).orderBy("record_seq").collect()]
    assert ids == ["tt1234567", None, None, None]


@pytest.mark.parametrize("partitions", [1, 8])
def test_dedupe_first_wins_and_nulls_collapse(spark, partitions):
    rows = [("a", 1, "x"), (None, 2, "y"), ("a", 3, "z"), (None, 4, "w")]
    df = spark.createDataFrame(rows, "k string, seq bigint, v string").repartition(partitions)
    out = {r.k: r for r in dedupe_keep_first(df, "k", "seq", ["v"]).collect()}
    assert out["a"].first_seq == 1 and out["a"].v == "x" and out["a"].records == 2
    assert out[None].first_seq == 2 and out[None].v == "y" and out[None].records == 2


def _film(i, **extra):
    base = {"Director": "d", "imdb_link": f"https://x.example/title/tt{i:07d}/", "title": f"t{i}"}
    base.update(extra)
    return base


def test_prune_drops_fields_held_by_at_most_ten_percent(spark):
    # 10 films: Budget held by 2 rows (kept), Box office by exactly 1 (pruned).
    films = [_film(i) for i in range(10)]
    films[0]["Budget"] = "$1 million"
    films[1]["Budget"] = "$2 million"
    films[2]["Box office"] = "$3 million"
    out = W.clean_wiki_films(records_from(spark, films)).collect()
    assert sum(r.budget is not None for r in out) == 2
    assert all(r.box_office is None for r in out)
    assert {f.name for f in W.clean_wiki_films(records_from(spark, films)).schema.fields} >= {"box_office", "budget"}


def test_clean_wiki_films_golden(spark):
    films = [
        {"Directed by": "A", "imdb_link": "https://x.example/title/tt0000001/", "Budget": "$10–12 million",
         "Box office": ["$21.5 million", "(US)"], "Release date": "July 11, 1990", "Running time": "102 minutes",
         "url": "u", "title": "One", "Starring": ["s1", "s2"]},
        {"Director": "Z", "imdb_link": "https://x.example/title/tt0000001/", "Budget": "$1 million",
         "Release date": "1990", "Running time": "5 min", "url": "u", "title": "Dup", "Starring": "s"},
        {"Director": "B", "imdb_link": "https://x.example/title/tt0000002/", "Budget": "$3,000,000",
         "Release date": "March 15, 1998", "Running time": "1 hour 30 minutes", "url": "u", "title": "Two",
         "Starring": "s", "Box office": "$1 million"},
    ]
    out = {r.imdb_id: r for r in W.clean_wiki_films(records_from(spark, films)).collect()}
    one = out["tt0000001"]
    assert one.record_seq == 1 and one.director == ["A"] and one.budget == 12e6 and one.box_office == 21.5e6
    assert str(one.release_date) == "1990-07-11" and one.running_time == 102.0 and one.starring == ["s1", "s2"]
    two = out["tt0000002"]
    assert two.budget == 3e6 and two.running_time == 90.0 and two.starring == ["s"]
