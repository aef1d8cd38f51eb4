"""Jobs that reconcile wiki films with the catalog.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators import catalog as C
from reelforge.operators import movies as M
from reelforge.operators import people
from reelforge.operators import reconcile as R
from reelforge.operators import wiki as W
from reelforge.plans.inputs import infobox_records, raw_catalog
from reelforge.session import materialize


def wiki_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.clean_wiki_films(infobox_records(spark, data_dir))


def catalog_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_catalog(raw_catalog(spark, data_dir))


def film_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.match_films(wiki_films(spark, data_dir), catalog_films(spark, data_dir))


def match_wiki_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.matched_pairs_view(film_pairs(spark, data_dir))


def catalog_wiki_field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reconciled pair, which fields the wiki and the catalog agree on."""
    return R.field_agreement(film_pairs(spark, data_dir))


def date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = film_pairs(spark, data_dir)
    return pairs.filter(R.date_conflict()).select(
        "imdb_id", "record_seq", F.col("id").alias("kaggle_id"), "release_date_wiki", "release_date_kaggle",
        "title_wiki", "title_kaggle",
    )


def blank_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = film_pairs(spark, data_dir)
    blank = F.col("title_kaggle").isNull() | (F.col("title_kaggle") == F.lit(""))
    return pairs.filter(blank).select("imdb_id", "record_seq", F.col("id").alias("kaggle_id"), "title_wiki")


def unmatched_wiki_films(spark: SparkSession, data_dir: str) -> DataFrame:
    w = wiki_films(spark, data_dir)
    c = catalog_films(spark, data_dir)
    return R.anti_match(w, c).select("record_seq", "imdb_id", "title")


def unmatched_catalog_films(spark: SparkSession, data_dir: str) -> DataFrame:
    w = wiki_films(spark, data_dir)
    c = catalog_films(spark, data_dir)
    return R.anti_match(c, w).select("id", "imdb_id", "title")


def build_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.build_movies(film_pairs(spark, data_dir))


def source_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.source_fill_counts(film_pairs(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.constant_columns(build_movies(spark, data_dir))


def language_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.value_counts(build_movies(spark, data_dir), "original_language", "movies")


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.film_credits(build_movies(spark, data_dir))


def credit_person_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = build_movies(spark, data_dir)
    return M.credit_person_counts(M.film_credits(movies), movies)


def movies_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.movies_by_release_year(build_movies(spark, data_dir))


def match_films_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog films for the film pages that have no usable film id."""
    # The pages are read twice: for their ids and for their titles.
    pages = materialize(W.film_pages(infobox_records(spark, data_dir)), "film-pages")
    return R.match_by_title(pages, catalog_films(spark, data_dir))


def frequent_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of people who worked on two or more films together, in any role."""
    credits = M.film_credits(build_movies(spark, data_dir)).filter(F.col("role").isin(M.PERSON_ROLES))
    pairs = people.frequent_pairs(credits.select(F.col("kaggle_id").alias("film"), F.col("name").alias("person")), "film", "person")
    return pairs.select(F.col("a").alias("person_a"), F.col("b").alias("person_b"), F.col("shared").alias("films"))
