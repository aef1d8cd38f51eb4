"""Changes between successive records of a film, against plain Python."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from reelforge.operators.changes import film_changes, film_fields, predecessors
from reelforge.operators.records import KEY_PRECEDENCE
from reelforge.plans import wiki
from tests.helpers import records_from


def text_of(value):
    if isinstance(value, list) and all(isinstance(v, str) for v in value):
        return " ".join(value)
    return value if isinstance(value, str) else None


def fields_of(record):
    """Value texts by field name, aliases resolved by the first key present."""
    aliases = {key for _, keys in KEY_PRECEDENCE for key in keys}
    fields = {k: text_of(v) for k, v in record.items() if k not in aliases}
    for name, keys in KEY_PRECEDENCE:
        for key in keys:
            if key in record:
                fields[name] = text_of(record[key])
                break
    return fields


def changes_of(records):
    last, changes = {}, set()
    for seq, record in sorted(records):
        if not {"Director", "Directed by"} & record.keys() or "imdb_link" not in record or "No. of episodes" in record:
            continue
        film = re.search("tt[0-9]{7}", text_of(record["imdb_link"]) or "")
        if not film:
            continue
        new = fields_of(record)
        old = last.get(film[0])
        last[film[0]] = new
        if old is not None:
            changes |= {(seq, film[0], k, old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    return changes


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_change_log_matches_plain_python(spark, data_root, name):
    folder, records = os.path.join(data_root, name), []
    for row in pq.read_table(f"{folder}/infobox_records.parquet").to_pylist():
        try:
            body = json.loads(row["body"])
        except ValueError:
            continue
        if isinstance(body, dict):
            records.append((row["record_seq"], body))
    assert {tuple(r) for r in wiki.film_change_log(spark, folder).collect()} == changes_of(records)


def test_changes_turn_the_first_record_into_the_last(spark):
    link = {"imdb_link": "x/tt0000001/", "Director": "A"}
    films = [
        link | {"Budget": "$1 million", "French": "Un"}, link | {"Budget": None, "Directed by": ["B", "C"]}, {"Director": "A", "imdb_link": None},
        link | {"Budget": "", "Length": "9 minutes", "Running time": "8"}, link | {"Budget": "", "Length": "9 minutes", "Running time": "7"},
        {"imdb_link": "tt0000002", "Director": "Z"},
    ]
    records = records_from(spark, films, partitions=3)
    texts = {r.record_seq: r.fields for r in film_fields(records).collect()}
    state = dict(texts[1])
    for change in sorted(film_changes(records).collect()):
        assert state.get(change.field) == change.old_text and change.imdb_id == "tt0000001"
        state[change.field] = change.new_text
    assert {k: v for k, v in state.items() if v is not None} == {k: v for k, v in texts[5].items() if v is not None}
    assert film_changes(records.limit(0)).count() == 0


def test_predecessors_cross_stretches(spark):
    rows = [("a", n) for n in (1, 2, 3, 9, 40, 41)] + [("b", 5), ("b", 38), ("c", 7)]
    found = predecessors(spark.createDataFrame(rows, "k string, n long"), "k", "n", span=4)
    assert sorted(map(tuple, found.select("n", "previous").collect())) == [(2, 1), (3, 2), (9, 3), (38, 5), (40, 9), (41, 40)]
