"""Sinks: replace loads, per-year export, the restartable batched load and streaming jobs."""

from __future__ import annotations

import json
import os
import tempfile

from reelforge.operators import loads as LD
from reelforge.operators.reconcile import MOVIES_LIST_COLUMNS
from reelforge.operators.sinks import FolderTarget, lists_as_json
from reelforge.sources.files import list_files
from reelforge.streaming import ratings as ST

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_epoch bigint"
ROWS = [(1, 1, 4.0, 1000000000), (1, 1, 4.0, 1000000000), (2, None, None, 820454400), (3, 2, 0.5, 1798761599),
        (4, 3, 5.0, 500)]


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(tuple(r) for r in df.select("user_id", "movie_id", "rating", "rated_at").collect())


def test_load_replaces_and_reports(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    target = FolderTarget(os.path.join(_scratch(), "ratings"))
    first = LD.load_ratings(spark, df, target)
    second = LD.load_ratings(spark, df, target)
    assert first.rows_read == first.rows_written == len(ROWS) == second.rows_written
    assert target.read(spark).count() == len(ROWS)
    assert first.seconds > 0


def test_export_by_year_partitions(spark):
    path = os.path.join(_scratch(), "by_year")
    out = LD.export_by_year(spark, spark.createDataFrame(ROWS, SCHEMA), path)
    assert out.count() == len(ROWS)
    assert all(r.rating_year == r.rated_at.year for r in out.collect())
    assert sorted(d for d in os.listdir(path) if d.startswith("rating_year=")) == [
        "rating_year=1970", "rating_year=1996", "rating_year=2001", "rating_year=2026"
    ]


def _write_files(spark, path, parts):
    """One Parquet file for each list of rows."""
    for rows in parts:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_a_load_of_ordinary_size_has_several_batches():
    sizes = {f"part-{i}": 2**29 for i in range(20)}
    batches = list(LD.plan_batches(sizes, LD.BATCH_BYTES).values())
    assert len(batches) == 5 and sum(batches, []) == list(sizes)


def test_resumable_load_survives_stops_and_partial_batches(spark):
    source, target = os.path.join(_scratch(), "ratings"), os.path.join(_scratch(), "batched")
    _write_files(spark, source, [ROWS[:2], ROWS[2:3], ROWS[3:], ROWS[:1]])
    sizes = list_files(spark, source)
    assert len(sizes) == 4
    _, report = LD.resumable_load(spark, source, target, batch_bytes=1, stop_after=2)
    assert len(report["batches_loaded"]) == 2
    # A stopped attempt left a partial folder of the next batch behind, without a marker.
    next_batch = list(LD.plan_batches(dict(list(sizes.items())[2:]), 1))[0]
    FolderTarget(f"{target}/data/batch={next_batch}").write(LD.with_rated_at(spark.createDataFrame([(9, 9, 1.0, 1)], SCHEMA)))
    table, report = LD.resumable_load(spark, source, target, batch_bytes=1)
    assert next_batch in report["batches_loaded"] and report["batches_committed"] == 4
    table_again, again = LD.resumable_load(spark, source, target)
    assert again["batches_loaded"] == [] and again["rows_loaded"] == 0
    want = _rows(LD.with_rated_at(spark.createDataFrame([*ROWS, ROWS[0]], SCHEMA)))
    assert _rows(table) == want == _rows(table_again)
    # A file that arrives later is one more batch.
    _write_files(spark, source, [ROWS[3:]])
    more, report = LD.resumable_load(spark, source, target)
    assert report["rows_loaded"] == 2 and more.count() == len(want) + 2


def test_batches_hold_whole_files_up_to_a_size():
    assert list(LD.plan_batches({"a": 5, "b": 5, "c": 1, "d": 30, "e": 2}, 10).values()) == [["a", "b"], ["c"], ["d"], ["e"]]
    assert LD.plan_batches({}, 10) == {}


def test_latest_ratings_merge_new_files_once(spark):
    source, path = os.path.join(_scratch(), "ratings"), os.path.join(_scratch(), "latest")
    table = LD.LatestRatingsTable(spark, path)
    versions = lambda: [d for d in os.listdir(path) if d.startswith("v-")]
    found = lambda: sorted((r.user_id, r.movie_id, r.rating, r.versions) for r in table.read().collect())
    _write_files(spark, source, [[(1, 1, 4.0, 10)], [(1, 1, 2.0, 20), (2, 1, 3.0, 5)], [(1, 1, 5.0, 15)]])
    table.merge_files(source)
    assert found() == [(1, 1, 2.0, 3), (2, 1, 3.0, 1)] and len(versions()) == 1
    table.merge_files(source)
    assert len(versions()) == 1
    _write_files(spark, source, [[(2, 1, 1.0, 6)]])
    table.merge_files(source)
    assert found() == [(1, 1, 2.0, 3), (2, 1, 1.0, 2)] and len(versions()) == 2
    # The whole input is replaced, so nothing of the old one may stay.
    spark.createDataFrame([(7, 7, 1.0, 1)], SCHEMA).write.mode("overwrite").parquet(source)
    table.merge_files(source)
    assert found() == [(7, 7, 1.0, 1)]


def test_lists_as_json_text(spark):
    df = spark.createDataFrame([(["A", "Bé"], None)], "director array<string>, writers array<string>")
    out = lists_as_json(df, ["director", "writers"]).first()
    assert out.director == '["A","Bé"]' and out.writers is None
    assert json.loads(out.director) == ["A", "Bé"]
    assert "director" in MOVIES_LIST_COLUMNS


def test_stream_counts_equal_batch_and_survive_restart(spark):
    scratch = _scratch()
    src = os.path.join(scratch, "incoming")
    spark.createDataFrame(ROWS[:3], SCHEMA).write.parquet(os.path.join(src, "part1"))
    table, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")

    def run():
        q = ST.upsert_aggregate(ST.rating_counts_stream(ST.read_rating_stream(spark, f"{src}/*")), table, ckpt)
        q.awaitTermination()
        return {(r.movie_id, r.rating): r["count"] for r in ST.current_aggregate(spark, table, ["movie_id", "rating"]).collect()}

    assert run() == {(1, 4.0): 2}
    assert ST.snapshot_aggregate(spark, table, ["movie_id", "rating"]) is not None
    spark.createDataFrame(ROWS[3:] + [(7, 1, 4.0, 1)], SCHEMA).write.parquet(os.path.join(src, "part2"))
    assert run() == {(1, 4.0): 3, (2, 0.5): 1, (3, 5.0): 1}
    assert run() == {(1, 4.0): 3, (2, 0.5): 1, (3, 5.0): 1}


def test_stream_append_exactly_once(spark):
    scratch = _scratch()
    src = os.path.join(scratch, "incoming")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(os.path.join(src, "p"))
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    for _ in range(2):
        ST.append_ratings(ST.read_rating_stream(spark, f"{src}/*"), table, ckpt).awaitTermination()
    assert spark.read.parquet(table).count() == len(ROWS)


def test_latest_table_merges_batches_in_any_order(spark):
    from reelforge.operators import ratings as RT

    rows = [(1, 1, 4.0, 10), (1, 1, 5.0, 10), (1, 1, 2.0, 5), (2, 1, 3.0, 1), (2, 2, None, 9), (3, None, 4.0, 2)]
    batches = [spark.createDataFrame(rows[:3], SCHEMA), spark.createDataFrame(rows[3:], SCHEMA)]
    results = []
    for order in (batches, batches[::-1]):
        table = LD.LatestRatingsTable(spark, os.path.join(_scratch(), "latest"))
        for b in order:
            table.merge(RT.rating_versions(b))
        results.append(sorted(tuple(r) for r in table.read().collect()))
    assert results[0] == results[1] == [(1, 1, 5.0, 10, 3), (2, 1, 3.0, 1, 1)]


def test_stream_adds_up_days_without_state_in_memory(spark):
    scratch = _scratch()
    src, table, ckpt = (os.path.join(scratch, name) for name in ("incoming", "days", "ckpt"))
    day = 86_400

    def run(rows):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(os.path.join(src, "part"))
        q = ST.upsert_aggregate(ST.daily_counts_stream(ST.read_rating_stream(spark, f"{src}/*")), table, ckpt)
        q.awaitTermination()
        assert not q.lastProgress["stateOperators"]
        return {(r.day.isoformat(), r.movie_id): (r.ratings, r.rated, r.total) for r in ST.current_aggregate(spark, table, ["day", "movie_id"]).collect()}

    assert run([(1, 1, 4.0, 400 * day), (2, 1, None, 400 * day + 5), (2, None, 3.0, 5), (3, 2, None, 0)]) == {
        ("1971-02-05", 1): (2, 1, 4.0), ("1970-01-01", 2): (1, 0, None)}
    ST.snapshot_aggregate(spark, table, ["day", "movie_id"])
    # A row that comes more than a year late, and one for a day that the snapshot holds.
    assert run([(4, 1, 2.0, 1), (5, 1, 1.0, 400 * day)]) == {
        ("1971-02-05", 1): (3, 2, 5.0), ("1970-01-01", 2): (1, 0, None), ("1970-01-01", 1): (1, 1, 2.0)}
