"""Streaming jobs over the ratings input.  Each takes ``(spark, data_dir)``.

Each runs its query until the input available now is processed, then
returns the resulting table.  Tables and checkpoints are kept per input
folder at fixed places below the table root, so a later run, also in a new
Spark application, goes on where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.plans.inputs import RATINGS, source_tag, table_file
from reelforge.session import path_exists, table_path
from reelforge.streaming import ratings as ST


def _ratings_glob(data_dir: str) -> str:
    # A glob on the table file lets the file source watch a single file.
    path = table_file(data_dir, RATINGS)
    return path[:-1] + "[" + path[-1] + "]"


def _locations(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    tag = source_tag(data_dir)
    return table_path(spark, f"{name}_{tag}"), table_path(spark, f"_stream_progress/{name}_{tag}")


def stream_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _locations(spark, "ratings_stream", data_dir)
    query = ST.append_ratings(ST.read_rating_stream(spark, _ratings_glob(data_dir)), table, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(table)


def _run_aggregate(spark: SparkSession, data_dir: str, name: str, build, keys: list[str]) -> DataFrame:
    table, checkpoint = _locations(spark, name, data_dir)
    query = ST.upsert_aggregate(build(ST.read_rating_stream(spark, _ratings_glob(data_dir))), table, checkpoint)
    query.awaitTermination()
    if not path_exists(spark, f"{table}/changes"):
        raise RuntimeError(f"streaming aggregate {name} produced no output")
    # Fold the change log into a snapshot so later reads start from it.
    ST.snapshot_aggregate(spark, table, keys)
    return ST.current_aggregate(spark, table, keys)


def stream_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_aggregate(
        spark, data_dir, "rating_count_sums", ST.rating_counts_stream, ["movie_id", "rating"]
    ).select("movie_id", "rating", "count")


def stream_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_aggregate(
        spark, data_dir, "daily_rating_sums", ST.daily_counts_stream, ["day", "movie_id"]
    ).select("day", "movie_id", "ratings", F.try_divide("total", "rated").alias("mean_rating"))


# ---------------------------------------------------------------------------
# DuckDB statements of what the streams above converge to.

DAILY_RATING_COUNTS_SQL = """
SELECT CAST(make_timestamp(CAST(rated_epoch AS BIGINT) * 1000000) AS DATE) AS day, movie_id,
       CAST(count(*) AS BIGINT) AS ratings, avg(rating) AS mean_rating
FROM film_ratings WHERE movie_id IS NOT NULL GROUP BY 1, 2
"""
