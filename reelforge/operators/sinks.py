"""Sinks: replace a table in a folder or a database, load ratings, report what was written.

Folder writes go through Spark's file commit protocol: task output becomes
visible only when the job commits, so a retried or lost task never leaves a
row twice, and ``overwrite`` replaces the table as a whole.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelforge.session import path_exists


def replace_folder(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def read_status_partition(spark: SparkSession, path: str, status: str, schema: str) -> DataFrame:
    """The rows of one ``status`` partition of a table, or none when no row had that status."""
    part = f"{path}/status={status}"
    if not path_exists(spark, part):
        return spark.createDataFrame([], schema)
    names = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    return spark.read.parquet(part).select(*names)


@dataclass(frozen=True)
class JdbcTarget:
    """A database table reached over JDBC.  Credentials come from the caller."""

    url: str
    table: str
    properties: dict

    def write(self, df: DataFrame, batch_size: int = 10_000) -> None:
        (
            df.write.mode("overwrite")
            .option("batchsize", batch_size)
            .option("truncate", "false")
            .jdbc(self.url, self.table, properties=self.properties)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)


@dataclass(frozen=True)
class FolderTarget:
    """A Parquet table in a folder on shared storage."""

    path: str

    def write(self, df: DataFrame, batch_size: int = 0) -> None:
        df.write.mode("overwrite").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


@dataclass(frozen=True)
class TableSet:
    """Related tables in one folder that are replaced together.

    Every run writes all tables to a folder of its own.  Then one small file,
    ``_current``, is replaced to name that folder, so readers see either all of the
    old tables or all of the new ones, and a run that stops half way changes
    nothing.  Folders of earlier runs stay until they are removed by hand.
    """

    path: str

    def start(self) -> str:
        """A new folder to write the tables to, each under its name."""
        return f"{self.path}/run-{uuid.uuid4().hex}"

    def commit(self, spark: SparkSession, folder: str, tables: Mapping[str, str]) -> None:
        """Make ``tables``, which maps names to places below ``folder``, the current ones."""
        rows = [(folder.rpartition("/")[2], name, place) for name, place in tables.items()]
        spark.createDataFrame(rows, "run string, name string, place string").coalesce(1).write.mode("overwrite").json(f"{self.path}/_current")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        current = spark.read.schema("run string, name string, place string").json(f"{self.path}/_current")
        found = current.filter(F.col("name") == name).first()
        if found is None:
            raise KeyError(f"{self.path} has no table {name}")
        return spark.read.parquet(f"{self.path}/{found.run}/{found.place}")


def lists_as_json(df: DataFrame, columns: list[str]) -> DataFrame:
    """List columns as compact JSON array text (non-ASCII kept as is); a null list stays null."""
    return df.select(
        *[F.when(F.col(c).isNotNull(), F.to_json(F.col(c))).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def observed_write(df: DataFrame, target, name: str = "rows") -> tuple[int, float]:
    """Write ``df`` to ``target`` counting rows as they are written; returns (rows, seconds)."""
    obs = Observation(name)
    start = time.perf_counter()
    target.write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    seconds = time.perf_counter() - start
    return int(obs.get["rows"]), seconds
