"""Property tests: formatted values parse back, parsers never fail, dedupe ignores partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelforge import functions as RF
from reelforge.operators.records import dedupe_keep_first

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _run(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.v for r in df.select("i", fn(F.col("t")).alias("v")).orderBy("i").collect()]


amounts = st.lists(
    st.tuples(st.integers(min_value=1, max_value=999), st.integers(min_value=0, max_value=9), st.sampled_from(["million", "billion", "Million"])),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(amounts)
def test_scaled_money_parses_back(spark, values):
    texts = [f"${whole}.{tenth} {unit}" for whole, tenth, unit in values]
    got = _run(spark, texts, RF.parse_box_office)
    for (whole, tenth, unit), v in zip(values, got):
        factor = 1e9 if unit.lower() == "billion" else 1e6
        assert v == float(f"{whole}.{tenth}") * factor


@SETTINGS
@given(st.lists(st.integers(min_value=1000, max_value=10**12), min_size=1, max_size=40))
def test_grouped_money_parses_back(spark, values):
    got = _run(spark, [f"${v:,}" for v in values], RF.parse_budget)
    assert got == [float(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 59)), min_size=1, max_size=40))
def test_durations_parse_back(spark, values):
    texts = [f"{h} hours {m} minutes" if h else f"{m} minutes" for h, m in values]
    got = _run(spark, texts, RF.parse_running_time)
    for (h, m), v in zip(values, got):
        assert v == (h * 60 + m if h else m)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=1, max_size=40))
def test_parsers_never_fail(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    t = F.col("t")
    rows = df.select(
        RF.parse_box_office(t), RF.parse_budget(t), RF.parse_release_date(t), RF.parse_running_time(t),
        RF.to_integer(t), RF.to_decimal(t), RF.to_iso_date(t),
    ).collect()
    assert len(rows) == len(texts)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 10**6)), min_size=1, max_size=60, unique_by=lambda x: x[1]))
def test_dedupe_independent_of_partitioning(spark, rows):
    df = spark.createDataFrame(rows, "k string, seq bigint").withColumn("v", F.col("seq") * 2)
    results = []
    for parts in (1, 7):
        out = dedupe_keep_first(df.repartition(parts), "k", "seq", ["v"]).collect()
        results.append(sorted((r.k or "", r.first_seq, r.records, r.v) for r in out))
    assert results[0] == results[1]
    want = {}
    for k, seq in rows:
        want.setdefault(k, []).append(seq)
    assert sorted((k or "", min(s), len(s), 2 * min(s)) for k, s in want.items()) == results[0]
