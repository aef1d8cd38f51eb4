"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.jobs import read_table, word_tokenizer
from reelforge.llm.language_id import identify, train_language_model
from reelforge.llm.line_dedup import drop_boilerplate_lines
from reelforge.llm.packing import pack_pieces, token_pieces
from reelforge.llm.simhash import drop_near_duplicates
from reelforge.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and give the others the language found."""
    found = docs.withColumn("lang", identify(F.col("text"), train_language_model(docs)))
    return found.filter(~F.col("lang.ambiguous")).withColumn("lang", F.col("lang.lang"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out the lines that a source repeats on many of its pages."""
    return drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return pack_pieces(token_pieces(docs, word_tokenizer()))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
