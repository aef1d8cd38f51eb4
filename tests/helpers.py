"""Small builders shared by the tests."""

from __future__ import annotations

import json

from reelforge.sources.infobox import parse_bodies, valid_records


def records_from(spark, objects, start: int = 1, partitions: int = 1):
    """Valid records ``(record_seq, rec)`` from Python dicts (or raw body strings)."""
    rows = []
    for i, obj in enumerate(objects):
        body = obj if isinstance(obj, str) else json.dumps(obj, ensure_ascii=False)
        rows.append((start + i, body))
    raw = spark.createDataFrame(rows, "record_seq bigint, body string").repartition(partitions)
    return valid_records(parse_bodies(raw))


def raw_bodies(spark, objects, start: int = 1):
    rows = []
    for i, obj in enumerate(objects):
        body = obj if isinstance(obj, str) else json.dumps(obj, ensure_ascii=False)
        rows.append((start + i, body))
    return spark.createDataFrame(rows, "record_seq bigint, body string")
