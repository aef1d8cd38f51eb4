"""Structured Streaming jobs over ratings arriving as files.

Progress lives in checkpoint folders, so a stopped query started again on the
same checkpoint resumes where it left off and counts every row exactly once.

Aggregates are counts and sums, which can be added up in any order.  Each
micro-batch adds up its own rows and appends the result to a change log, under
a folder of its own (written with ``overwrite``, so replaying a batch after a
failure is idempotent).  The log is the durable state: no group has to stay in
memory, and a rating arriving a year late still updates its own group.  The
current table is the sum of a group's rows across batches; a snapshot of it can
be written from time to time so readers start from the snapshot instead of the
whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelforge.functions import epoch_to_timestamp
from reelforge.session import path_exists

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_epoch bigint"


def read_rating_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Ratings Parquet files under ``path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if any(ch in path for ch in "*?[") and "/" in path:
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
    return reader.parquet(path)


def append_ratings(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append converted ratings to a Parquet table exactly once (file sink with its commit log)."""
    loaded = stream.select(
        "user_id", "movie_id", "rating", epoch_to_timestamp(F.col("rated_epoch")).alias("rated_at")
    )
    return (
        loaded.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _add_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group with the sums of all other columns.

    Groups hardly repeat among the rows of one task, so rows are dealt out by group first.
    """
    return rows.repartition(*keys).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def _changelog_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        keys = [c for c in batch.columns if c != "sums"]
        _add_up(batch.select(*keys, "sums.*"), keys).write.mode("overwrite").parquet(f"{table}/changes/batch_id={batch_id}")

    return write


def upsert_aggregate(rows: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Add up a stream of group columns and a struct ``sums`` of numbers, appending each batch's groups to the log."""
    return (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_changelog_writer(table))
        .trigger(availableNow=True)
        .start()
    )


def _latest_snapshot(spark: SparkSession, table: str) -> int | None:
    pointer = f"{table}/_snapshot"
    if not path_exists(spark, pointer):
        return None
    row = spark.read.schema("batch_id bigint").json(pointer).first()
    return int(row.batch_id) if row else None


def _newest_batch(spark: SparkSession, table: str) -> int | None:
    return spark.read.parquet(f"{table}/changes").agg(F.max("batch_id")).first()[0]


def current_aggregate(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The sums per group: the newest snapshot plus the change batches after it."""
    log = spark.read.parquet(f"{table}/changes")
    snap = _latest_snapshot(spark, table)
    if snap is None:
        return _add_up(log.drop("batch_id"), keys)
    base = spark.read.parquet(f"{table}/snapshots/batch_id={snap}")
    if snap == _newest_batch(spark, table):
        return base
    return _add_up(base.unionByName(log.filter(F.col("batch_id") > F.lit(snap)).drop("batch_id")), keys)


def snapshot_aggregate(spark: SparkSession, table: str, keys: list[str]) -> int | None:
    """Write the current rows as a snapshot so readers skip older change batches.

    The snapshot is tagged with the newest batch it covers and becomes
    current only when a pointer naming it is written after it; old change
    batches stay in place (nothing is deleted) but are no longer read.
    Returns the batch id covered, or None when there is no change yet.
    """
    if not path_exists(spark, f"{table}/changes"):
        return None
    newest = _newest_batch(spark, table)
    if newest is None or newest == _latest_snapshot(spark, table):
        return newest
    current = current_aggregate(spark, table, keys)
    current.write.mode("overwrite").parquet(f"{table}/snapshots/batch_id={newest}")
    spark.createDataFrame([(int(newest),)], "batch_id bigint").coalesce(1).write.mode("overwrite").json(
        f"{table}/_snapshot"
    )
    return int(newest)


def rating_counts_stream(stream: DataFrame) -> DataFrame:
    kept = stream.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return kept.select("movie_id", "rating", F.struct(F.col("user_id").isNotNull().cast("bigint").alias("count")).alias("sums"))


def daily_counts_stream(stream: DataFrame) -> DataFrame:
    """Per UTC day and film: ``ratings``, and ``rated`` and ``total`` of the rows that have a rating."""
    kept = stream.filter(F.col("movie_id").isNotNull())
    day = F.to_date(epoch_to_timestamp(F.col("rated_epoch")))
    sums = F.struct(F.lit(1).cast("bigint").alias("ratings"), F.col("rating").isNotNull().cast("bigint").alias("rated"), F.col("rating").alias("total"))
    return kept.select(day.alias("day"), "movie_id", sums.alias("sums"))
