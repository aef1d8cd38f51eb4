"""Loading ratings into tables: one-shot replace, per-year export and a restartable batched load."""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.ratings import merge_latest, rating_versions, with_rated_at
from reelforge.operators.sinks import FolderTarget, observed_write
from reelforge.session import path_exists
from reelforge.sources.files import list_files, read_files

LOADED_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


@dataclass(frozen=True)
class LoadReport:
    table_name: str
    rows_read: int
    rows_written: int
    seconds: float

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.table_name, self.rows_read, self.rows_written, float(self.seconds))],
            "table_name string, rows_read bigint, rows_written bigint, seconds double",
        )


def load_ratings(spark: SparkSession, ratings: DataFrame, target, table_name: str = "ratings") -> LoadReport:
    """Replace ``target`` with every rating, epoch seconds as UTC timestamps, in one overwrite.

    Rows are counted as they enter the writer; the table is then counted as
    written.  A difference means rows were lost or doubled and fails the load.
    """
    start = time.perf_counter()
    rows_read, _ = observed_write(with_rated_at(ratings), target)
    rows_written = target.read(spark).count()
    seconds = time.perf_counter() - start
    if rows_written != rows_read:
        raise RuntimeError(f"load of {table_name} read {rows_read} rows but the table holds {rows_written}")
    return LoadReport(table_name, rows_read, rows_written, seconds)


def export_by_year(spark: SparkSession, ratings: DataFrame, path: str) -> DataFrame:
    """Replace the folder with ratings partitioned by UTC rating year; return it read back.

    Rows are first brought together by year, with large years split over several
    tasks, so the number of files follows the size of the data.
    """
    loaded = with_rated_at(ratings).withColumn("rating_year", F.year("rated_at"))
    loaded.hint("rebalance", "rating_year").write.mode("overwrite").partitionBy("rating_year").parquet(path)
    back = spark.read.parquet(path)
    return back.select(*LOADED_COLUMNS, F.col("rating_year").cast("int").alias("rating_year"))


COMMIT_SCHEMA = "batch string, rows bigint, files array<string>, committed_at timestamp_ntz"
# A stopped load loses at most one batch of work.
BATCH_BYTES = 2 * 2**30


def plan_batches(sizes: dict[str, int], batch_bytes: int) -> dict[str, list[str]]:
    """Files in batches of about ``batch_bytes``, each named after the files it holds."""
    batches, room = [], 0
    for name, size in sizes.items():
        if not batches or size > room:
            batches.append([])
            room = batch_bytes
        batches[-1].append(name)
        room -= size
    return {hashlib.sha1("\n".join(files).encode()).hexdigest()[:16]: files for files in batches}


def committed_batches(spark: SparkSession, target: str) -> dict[str, list[str]]:
    """The files of every batch whose commit marker exists beside the target."""
    commits = f"{target}/_commits"
    if not path_exists(spark, commits):
        return {}
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(commits).collect()
    except AnalysisException:
        return {}
    return {r.batch: r.files for r in rows}


def resumable_load(
    spark: SparkSession, source: str, target: str, batch_bytes: int = BATCH_BYTES, stop_after: int | None = None
) -> tuple[DataFrame, dict]:
    """Load the rating files under ``source`` in batches, so a stopped load can simply be run again.

    A batch is a group of whole files, so every row is read once.  It is
    written to its own folder with ``overwrite`` (which also discards whatever
    a stopped attempt left there), and only after that write commits is a
    marker with the names of its files written to ``_commits`` beside the data.
    A restart groups only files that no marker names.  The table is the
    committed batch folders.

    ``stop_after`` ends the run after that many new batches (to exercise a
    restart).  Returns the table and this run's report.
    """
    done = {file for files in committed_batches(spark, target).values() for file in files}
    left = {name: size for name, size in list_files(spark, source).items() if name not in done}
    loaded_rows, loaded_batches = 0, []
    for name, files in list(plan_batches(left, batch_bytes).items())[:stop_after]:
        rows, _ = observed_write(with_rated_at(read_files(spark, files)), FolderTarget(f"{target}/data/batch={name}"))
        marker = spark.createDataFrame(
            [(name, rows, files, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], COMMIT_SCHEMA
        )
        marker.coalesce(1).write.mode("overwrite").json(f"{target}/_commits/{name}")
        loaded_rows += rows
        loaded_batches.append(name)
    committed = committed_batches(spark, target)
    report = {"batches_loaded": loaded_batches, "rows_loaded": loaded_rows, "batches_committed": len(committed)}
    paths = [f"{target}/data/batch={b}" for b in sorted(committed)]
    if paths:
        table = spark.read.option("basePath", f"{target}/data").parquet(*paths).select(*LOADED_COLUMNS)
    else:
        table = spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz")
    return table, report


class LatestRatingsTable:
    """A table of current ratings per (user, film) maintained by merging batches.

    Each merge writes a new version folder and then a small pointer naming it
    and the files it holds, so readers always see a complete version and a
    merge stopped half way leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.pointer = f"{path}/_current"

    def _current(self) -> tuple[str | None, list[str]]:
        if not path_exists(self.spark, self.pointer):
            return None, []
        row = self.spark.read.schema("version string, files array<string>").json(self.pointer).first()
        return (row.version, row.files or []) if row else (None, [])

    def read(self) -> DataFrame | None:
        version, _ = self._current()
        return self.spark.read.parquet(f"{self.path}/{version}") if version else None

    def merge(self, batch: DataFrame, files: Sequence[str] = (), replace: bool = False) -> None:
        """Merge one batch of rating versions (see ``rating_versions``) by key, or start anew with it.

        ``files`` names the input files that the batch was read from.
        """
        current, held = (None, []) if replace else (self.read(), self._current()[1])
        rows = batch if current is None else current.unionByName(batch)
        version = f"v-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}"
        merge_latest(rows).write.parquet(f"{self.path}/{version}")
        marker = self.spark.createDataFrame([(version, [*held, *files])], "version string, files array<string>")
        marker.coalesce(1).write.mode("overwrite").json(self.pointer)

    def merge_files(self, source: str) -> None:
        """Merge all rating files under ``source`` that the table does not hold yet, as one batch.

        If a file that it holds was rewritten or removed, the table is built anew.
        """
        files, held = list_files(self.spark, source), set(self._current()[1])
        replace = not held <= files.keys()
        new = [name for name in files if replace or name not in held]
        if new:
            self.merge(rating_versions(read_files(self.spark, new)), new, replace)
