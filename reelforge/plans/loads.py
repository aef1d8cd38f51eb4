"""Jobs that write tables: the ratings load, exports and the whole film load.

Each takes ``(spark, data_dir)`` and writes under the session's table root
(see :mod:`reelforge.session`).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from reelforge.operators import loads as LD
from reelforge.operators import ratings as RT
from reelforge.operators.reconcile import MOVIES_LIST_COLUMNS
from reelforge.operators.movies import film_credits
from reelforge.operators.sinks import FolderTarget, TableSet, lists_as_json, replace_folder
from reelforge.operators.warehouse import write_film_warehouse
from reelforge.plans.catalog import catalog_entities
from reelforge.plans.inputs import RATINGS, raw_ratings, source_tag, table_file
from reelforge.plans.movies import build_movies
from reelforge.plans.wiki import write_infobox_quarantine
from reelforge.session import materialize, table_path


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ratings table with every input row; return the table.

    The load's report (rows read, rows written, seconds) is appended to
    ``load_reports``.
    """
    target = FolderTarget(table_path(spark, "ratings"))
    report = LD.load_ratings(spark, raw_ratings(spark, data_dir), target)
    report.as_frame(spark).write.mode("append").parquet(table_path(spark, "load_reports"))
    return target.read(spark)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings table and report rows read, rows written and seconds taken."""
    target = FolderTarget(table_path(spark, "ratings"))
    report = LD.load_ratings(spark, raw_ratings(spark, data_dir), target)
    return report.as_frame(spark)


def export_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the movies table with list columns as JSON text; return it read back."""
    movies = lists_as_json(build_movies(spark, data_dir), MOVIES_LIST_COLUMNS)
    target = FolderTarget(table_path(spark, "movies"))
    target.write(movies)
    return target.read(spark)


def export_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return LD.export_by_year(spark, raw_ratings(spark, data_dir), table_path(spark, "ratings_by_year"))


def resume_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run (or resume) the batched ratings load of this input; return the loaded table."""
    target = table_path(spark, f"ratings_batches_{source_tag(data_dir)}")
    table, report = LD.resumable_load(spark, table_file(data_dir, RATINGS), target)
    spark.createDataFrame(
        [(len(report["batches_loaded"]), int(report["rows_loaded"]), int(report["batches_committed"]))],
        "batches_loaded int, rows_loaded bigint, batches_committed int",
    ).write.mode("append").parquet(f"{target}/_runs")
    return table


def run_film_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole film load: movies, movies_with_ratings and ratings, each replaced.

    movies is written first and movies_with_ratings is built from the
    written table, so the reconciliation runs once.  Returns the rows each
    table holds; a row with the elapsed seconds per run is appended to
    ``film_etl_runs``.
    """
    start = time.perf_counter()
    write_infobox_quarantine(spark, data_dir)
    movies_path = table_path(spark, "movies")
    build_movies(spark, data_dir).write.mode("overwrite").parquet(movies_path)
    movies = spark.read.parquet(movies_path)
    ratings = raw_ratings(spark, data_dir)
    with_ratings = replace_folder(spark, RT.movies_with_ratings(movies, ratings), table_path(spark, "movies_with_ratings"))
    report = LD.load_ratings(spark, ratings, FolderTarget(table_path(spark, "ratings")))
    counts = [
        ("movies", movies.count()),
        ("movies_with_ratings", with_ratings.count()),
        ("ratings", report.rows_written),
    ]
    seconds = time.perf_counter() - start
    spark.createDataFrame(
        [(name, int(n), float(seconds)) for name, n in counts], "table_name string, rows_written bigint, seconds double"
    ).write.mode("append").parquet(table_path(spark, "film_etl_runs"))
    return spark.createDataFrame([(name, int(n)) for name, n in counts], "table_name string, rows_written bigint")


def build_film_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the related tables under ``film_warehouse`` together; return the rows that each holds."""
    movies = materialize(build_movies(spark, data_dir), "movies")
    ratings = RT.with_rated_at(raw_ratings(spark, data_dir))
    target = TableSet(table_path(spark, "film_warehouse"))
    return write_film_warehouse(spark, target, movies, film_credits(movies), catalog_entities(spark, data_dir), ratings)


# ---------------------------------------------------------------------------
# DuckDB statements of the tables the loads above leave behind.

LOADED_RATINGS_SQL = """
SELECT user_id, movie_id, rating, make_timestamp(CAST(rated_epoch AS BIGINT) * 1000000) AS rated_at
FROM film_ratings
"""

RATINGS_BY_YEAR_SQL = """
SELECT user_id, movie_id, rating, make_timestamp(CAST(rated_epoch AS BIGINT) * 1000000) AS rated_at,
       CAST(year(make_timestamp(CAST(rated_epoch AS BIGINT) * 1000000)) AS INTEGER) AS rating_year
FROM film_ratings
"""
