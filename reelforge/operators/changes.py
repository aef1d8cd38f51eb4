"""What changed between successive records of one thing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelforge.functions.values import value_text_sql
from reelforge.operators.records import consolidate_keys, with_imdb_id
from reelforge.operators.wiki import film_records
from reelforge.session import materialize


def predecessors(rows: DataFrame, key: str, order: str, span: int = 1 << 20) -> DataFrame:
    """``(order, previous)`` for every row of ``rows`` that follows another with the same ``key``.

    ``order`` holds different whole numbers.  Rows are taken in stretches of ``span``
    numbers, and the first of a stretch follows the last of the stretch before, so a
    key with very many rows is spread over many tasks.
    """
    placed = rows.select(key, order, F.floor(F.col(order) / span).alias("stretch"))
    inside = placed.select(order, F.lag(order).over(Window.partitionBy(key, "stretch").orderBy(order)).alias("previous"))
    ends = placed.groupBy(key, "stretch").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    between = ends.select(F.col("first").alias(order), F.lag("last").over(Window.partitionBy(key).orderBy("stretch")).alias("previous"))
    return inside.unionByName(between).filter("previous IS NOT NULL")


def film_fields(records: DataFrame) -> DataFrame:
    """``(record_seq, imdb_id, fields)`` of film records with an id: every field's text by its resolved name."""
    films = consolidate_keys(with_imdb_id(film_records(records))).filter("imdb_id IS NOT NULL")
    return films.select("record_seq", "imdb_id", F.expr(f"transform_values(rec, (k, v) -> {value_text_sql('v')})").alias("fields"))


def film_changes(records: DataFrame) -> DataFrame:
    """One row per field whose text differs from that in the film's record before; an absent field counts as null.

    Applied in order to the first record of a film, its changes give the last one.
    Records are paired by number and then joined by it, so a film that was scraped
    very often does not gather in one task.
    """
    # Read twice below; parsing the bodies is the costly part.
    films = materialize(film_fields(records), "film-fields")
    later = films.join(predecessors(films, "imdb_id", "record_seq"), "record_seq")
    earlier = films.select(F.col("record_seq").alias("previous"), F.col("fields").alias("old"))
    names = F.array_distinct(F.concat(F.map_keys("old"), F.map_keys("fields")))
    differing = F.filter(names, lambda k: ~F.col("old")[k].eqNullSafe(F.col("fields")[k]))
    return later.join(earlier, "previous").select("record_seq", "imdb_id", "old", "fields", F.explode(differing).alias("field")).select(
        "record_seq", "imdb_id", "field", F.col("old")[F.col("field")].alias("old_text"), F.col("fields")[F.col("field")].alias("new_text"))
