"""Readers for the catalog and ratings files as they are usually delivered, and the listing of a table's files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.catalog import CATALOG_COLUMNS

# Cell texts that mean "missing" in the catalog file.
CATALOG_NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"]

RATINGS_CSV_COLUMNS = [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "double"), ("rated_epoch", "bigint")]


def list_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Size of every data file under ``path``, by a name that also changes when the file is rewritten.

    The names are ``<path>#<length>#<modification time>``, in order.  No file is opened.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    name = F.concat_ws("#", "path", "length", F.unix_micros("modificationTime"))
    return {r["name"]: r["length"] for r in found.select(name.alias("name"), "length").orderBy("name").collect()}


def read_files(spark: SparkSession, names: list[str]) -> DataFrame:
    """The rows of some Parquet files that :func:`list_files` has named."""
    return spark.read.parquet(*[name.rsplit("#", 2)[0] for name in names])


def read_catalog_csv(spark: SparkSession, path: str, null_tokens=None) -> DataFrame:
    """The catalog file with every column as text.

    Quoted fields may hold commas, doubled quotes and line breaks, so the
    file is read with ``multiLine`` (one task per file: large catalogs
    should arrive as several files).  Typing is left to the catalog
    operators, which cast per value.  Columns are found by their header.  The listed tokens become null.
    """
    df = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
        .select(*CATALOG_COLUMNS)
    )
    tokens = CATALOG_NULL_TOKENS if null_tokens is None else null_tokens
    return df.replace(list(tokens), None) if tokens else df


def read_ratings_csv(spark: SparkSession, path: str, header_names=("userId", "movieId", "rating", "timestamp")) -> DataFrame:
    """The ratings file with a fixed schema; ``header_names`` are its columns, in any order.

    Lines are independent, so the file splits across many tasks; a malformed
    number becomes null instead of failing the load.
    """
    lines = spark.read.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    return lines.select(*[F.col(f"`{name}`").try_cast(kind).alias(column) for name, (column, kind) in zip(header_names, RATINGS_CSV_COLUMNS)])
