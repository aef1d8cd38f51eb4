"""Streams go on where they stopped when a new Spark application runs them again."""

from __future__ import annotations

import json
import os
import subprocess
import sys

RUN = """
import json, sys
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from reelforge.plans import streams
data, tables = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.reelforge.tables.dir", tables).config("spark.checkpoint.dir", tables + "/checkpoints").getOrCreate())
first = int(sys.stdin.read())
rows = spark.range(first, first + 100).selectExpr(
    "id % 7 AS user_id", "id % 5 AS movie_id", "CAST(4 AS DOUBLE) AS rating", "1000000000 + id * 3600 AS rated_epoch")
rows.coalesce(1).write.mode("append").parquet(data + "/film_ratings.parquet")
print(json.dumps([
    streams.stream_ratings_load(spark, data).count(),
    streams.stream_rating_histogram(spark, data).agg(F.sum("count")).first()[0],
    streams.stream_daily_rating_counts(spark, data).agg(F.sum("ratings")).first()[0],
]))
"""


def test_a_second_application_counts_every_new_row(tmp_path):
    def run(first: int) -> list[int]:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        env = os.environ | {"PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
        out = subprocess.run([sys.executable, "-c", RUN, str(tmp_path / "data"), str(tmp_path / "tables")], input=str(first),
                             env=env, capture_output=True, text=True, timeout=300, check=True)
        return json.loads(out.stdout.strip().splitlines()[-1])

    assert run(0) == [100, 100, 100]
    assert run(100) == [200, 200, 200]
