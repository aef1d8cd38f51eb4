"""Named jobs over whole tables: each is a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.batches import in_small_batches
from reelforge.llm.html_text import extract_main_text
from reelforge.llm.katz import score_texts, train_katz_model
from reelforge.llm.language_id import identify, train_language_model
from reelforge.llm.line_dedup import drop_boilerplate_lines
from reelforge.llm.packing import pack_pieces, token_pieces
from reelforge.llm.permutation_index import nearest_vectors
from reelforge.llm.segmentation import sampled_encodings
from reelforge.llm.simhash import near_duplicate_groups
from reelforge.llm.url_filter import judge_urls
from reelforge.llm.vector_file import scaled_components, top_inner_products

URL_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
    ("allow", "com/fr/"), ("block", "com/de/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold of a document; it depends on nothing but its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a bigram model of the documents not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_katz_model(docs.filter(fold_of("doc_id", 5) != 1))
    return score_texts(docs, model).select(
        "doc_id", (fold_of("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned without the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", fold_of("doc_id", 4) == 2)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return docs.select("doc_id", "held_out", identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.filter("id % 20 = 0"), k=20).withColumnRenamed("id", "vec_id")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def clean_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return drop_boilerplate_lines(read_table(spark, data_dir, "documents")).withColumn("n_chars", F.length("text").cast("bigint"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    pages = in_small_batches(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def find_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest integer inner products of every 100th vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    whole = scaled_components(vectors, 1024)
    return top_inner_products(whole, whole.filter("id % 100 = 0"), k=10).withColumnRenamed("id", "vec_id")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def word_tokenizer() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), word_tokenizer(), with_ids=False)
    return pack_pieces(pieces.drop("ids"))


def sample_document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four different segmentations of every document, for training with subword noise."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sampled_encodings(read_table(spark, data_dir, "documents"), ["doc_id"], "text", model_file, k=4)
