"""Locate and read the three raw inputs of the film load inside a data folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from reelforge.sources.infobox import parse_bodies, read_infobox_table, valid_records

INFOBOX = "infobox_records"
CATALOG = "film_catalog"
RATINGS = "film_ratings"


def source_tag(data_dir: str) -> str:
    """A short stable tag for an input folder, so state kept for one input never mixes with another's."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_infobox(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_infobox_table(spark, table_file(data_dir, INFOBOX))


def infobox_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid infobox records ``(record_seq, rec)``."""
    return valid_records(parse_bodies(raw_infobox(spark, data_dir)))


def raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_file(data_dir, CATALOG))


def raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_file(data_dir, RATINGS))
