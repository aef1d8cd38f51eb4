"""Read scraped infobox records into ``(record_seq, rec MAP<STRING,VARIANT>)``.

A body is one JSON object.  Keys keep their case, spacing and Unicode, a
JSON null stays distinguishable from an absent key, and a value keeps
whether it was a string or a list.  Schema inference is avoided on purpose:
keys that differ only in case would collide as columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = "map<string,variant>"
# Scheme and authority of a file URI ('file://', 'hdfs://host:8020'), so paths compare alike.
_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let a key that occurs twice in an object have its last value.

    Spark offers this as a session setting only; by default such a body is an error.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_records(raw: DataFrame, seq_col: str = "record_seq", body_col: str = "body") -> DataFrame:
    """``(record_seq, body, rec)``; ``rec`` is null unless the whole body is one JSON object.

    The body is read as the first of two items of an array.  It must end where
    it should, or the second item is not found; read on its own, text after the
    object would go unnoticed.  The second item is a digest of the body, which a
    body that closes the array itself can't hold.

    Both steps come out of a one-element ``explode`` so that later filters and
    projections refer to a column: without that barrier the optimizer copies the
    whole ``from_json`` call into every pushed-down predicate and field lookup,
    and each body would be parsed many times.
    """
    keep_last_of_repeated_keys(raw.sparkSession)
    wrapped = F.concat(F.lit("["), F.col(body_col), F.lit(',"'), F.md5(body_col), F.lit('"]'))
    items = raw.select(
        F.col(seq_col).alias("record_seq"), F.col(body_col).alias("body"),
        F.explode(F.array(F.from_json(wrapped, "array<variant>", {"allowSingleQuotes": "false"}))).alias("_items"),
    )
    whole = (F.size("_items") == 2) & (F.try_variant_get(F.get("_items", F.lit(1)), "$", "string") == F.md5("body"))
    rec = F.when(whole, F.try_variant_get(F.get("_items", F.lit(0)), "$", RECORD_SCHEMA))
    return items.select("record_seq", "body", F.explode(F.array(rec)).alias("rec"))


def parse_bodies(raw: DataFrame, seq_col: str = "record_seq", body_col: str = "body") -> DataFrame:
    """Parse each body once; ``rec`` is null when the body is not one JSON object."""
    return with_records(raw, seq_col, body_col).select("record_seq", "rec")


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("rec").isNotNull())


def quarantined_bodies(raw: DataFrame, seq_col: str = "record_seq", body_col: str = "body") -> DataFrame:
    """Bodies that do not parse as one JSON object, with their position."""
    return with_records(raw, seq_col, body_col).filter(F.col("rec").isNull()).select("record_seq", "body")


def read_infobox_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of ``(record_seq BIGINT, body STRING)``, one JSON object per row.

    Parsing JSON is the costly per-row step.  When the table arrives as
    fewer input splits than the session can run at once (one large row
    group, say), rows are spread round-robin over that many partitions
    first; an input with many splits is read as it is.
    """
    df = spark.read.parquet(path).select("record_seq", "body")
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        df = df.repartition(slots)
    return df


def read_infobox_json_array(spark: SparkSession, path: str) -> DataFrame:
    """JSON files each holding one array of objects, as ``(record_seq, body)``.

    Scrape order is the file order (sorted paths) then the position in the
    array: ``record_seq = file_rank * 2^32 + position``.  Items are kept as their
    own text, so one odd record cannot spoil its file.  An array file is
    read whole by one task, so large scrapes should be split into many files.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.regexp_replace(F.col("_metadata.file_path"), _SCHEME, "").alias("file"), "value"
    )
    # The file list is metadata, not data: it is listed once on the driver.
    names = sorted(re.sub(_SCHEME, "", n) for n in files.inputFiles())
    rank = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("file")) - 1
    items = files.select(
        rank.alias("file_rank"),
        F.posexplode(F.from_json("value", "array<string>")).alias("pos", "body"),
    )
    return items.select(
        (F.col("file_rank") * F.lit(1 << 32) + F.col("pos")).cast("bigint").alias("record_seq"),
        "body",
    )
