"""Films, people, credits, genres and ratings as related tables with one row per film."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.movies import PERSON_ROLES
from reelforge.operators.sinks import TableSet

TABLES = ["dim_film", "film_credit", "dim_person", "film_genre", "dim_genre", "fact_rating", "other_rating"]


def one_row_per_film(movies: DataFrame) -> DataFrame:
    """For each non-null ``kaggle_id`` the row with the most votes; of equals always the same one."""
    order = F.struct(F.coalesce("vote_count", F.lit(-1)), F.xxhash64(*movies.columns))
    best = movies.filter("kaggle_id IS NOT NULL").groupBy("kaggle_id").agg(F.max_by(F.struct(*movies.columns), order).alias("film"))
    return best.select("film.*")


def write_film_warehouse(spark: SparkSession, target: TableSet, movies: DataFrame, credits: DataFrame, entities: DataFrame, ratings: DataFrame) -> DataFrame:
    """Replace all tables of ``target`` together; return the rows that each holds.

    ``credits`` has a row per film, role and name of ``movies``; ``entities``
    names the genres of films, and ``ratings`` are as loaded.  Ratings whose film is not
    in ``dim_film``, or null, go to ``other_rating``, so none is lost.  Both rating
    tables are written in one pass.
    """
    folder = target.start()

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    films = write(one_row_per_film(movies), "dim_film")
    ids = films.select("kaggle_id")
    credits = credits.filter(F.col("role").isin(PERSON_ROLES)).join(ids, "kaggle_id", "left_semi")
    credits = write(credits.select("kaggle_id", "role", "name").distinct(), "film_credit")
    people = write(credits.select("name").distinct(), "dim_person")
    named = entities.filter("field = 'genres' AND name IS NOT NULL").select(F.col("id").alias("kaggle_id"), "name")
    film_genres = write(named.join(ids, "kaggle_id", "left_semi").distinct(), "film_genre")
    genres = write(film_genres.select("name").distinct(), "dim_genre")

    known = ids.withColumn("known", F.lit(True))
    split = ratings.join(known, ratings["movie_id"] == known["kaggle_id"], "left").select(ratings["*"], F.coalesce("known", F.lit(False)).alias("has_film"))
    split.write.partitionBy("has_film").parquet(f"{folder}/rating")
    places = {t: t for t in TABLES[:5]}
    counts = {"dim_film": films, "film_credit": credits, "dim_person": people, "film_genre": film_genres, "dim_genre": genres}
    rows = {name: df.count() for name, df in counts.items()}
    written = {r.has_film: r["count"] for r in spark.read.schema(split.schema).parquet(f"{folder}/rating").groupBy("has_film").count().collect()}
    for name, has_film in (("fact_rating", True), ("other_rating", False)):
        rows[name] = written.get(has_film, 0)
        places[name] = f"rating/has_film={str(has_film).lower()}"
        if not rows[name]:  # Spark makes no folder for a value without rows
            ratings.limit(0).write.parquet(f"{folder}/{places[name]}")
    target.commit(spark, folder, places)
    return spark.createDataFrame([(name, rows[name]) for name in TABLES], "table_name string, rows_written bigint")
