"""The film catalog: every field arrives as text, some rows are broken or adult."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions import to_decimal, to_integer, to_iso_date
from reelforge.functions.literals import dictionaries, dictionary_value, is_dictionary_list

# Columns of the raw catalog file, in file order.
CATALOG_COLUMNS = [
    "id", "imdb_id", "adult", "title", "original_title", "belongs_to_collection", "budget", "genres",
    "homepage", "original_language", "overview", "popularity", "poster_path", "production_companies",
    "production_countries", "release_date", "revenue", "runtime", "spoken_languages", "status",
    "tagline", "video", "vote_average", "vote_count",
]
INTEGER_COLUMNS = ["id", "budget", "vote_count"]
DECIMAL_COLUMNS = ["popularity", "revenue", "runtime", "vote_average"]
DATE_COLUMNS = ["release_date"]
# Numeric fields whose failed cast marks a row for quarantine.
NUMBER_COLUMNS = ["budget", "revenue", "runtime", "popularity", "vote_average", "vote_count"]
ADULT_VALUES = ["True", "False"]
# Fields that hold named things as a list of dictionaries or one dictionary, and the keys of their codes.
ENTITY_COLUMNS = ["genres", "production_companies", "production_countries", "spoken_languages", "belongs_to_collection"]
CODE_KEYS = ["id", "iso_3166_1", "iso_639_1"]
FULL_IMDB_ID = r"^tt[0-9]{7,}\z"


def typed_value(name: str) -> Column:
    """The strict typed value of a catalog column (text columns unchanged)."""
    c = F.col(name)
    if name in INTEGER_COLUMNS:
        return to_integer(c)
    if name in DECIMAL_COLUMNS:
        return to_decimal(c)
    if name in DATE_COLUMNS:
        return to_iso_date(c)
    return c


def typed_catalog(raw: DataFrame) -> DataFrame:
    """All catalog rows with typed columns (``adult`` kept as text)."""
    return raw.select(*[typed_value(c).alias(c) for c in CATALOG_COLUMNS])


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Rows whose ``adult`` is exactly 'False', typed; repeated rows and ids stay."""
    kept = raw.filter(F.col("adult") == F.lit("False"))
    return kept.select(*[typed_value(c).alias(c) for c in CATALOG_COLUMNS if c != "adult"])


def adult_flag_violations(raw: DataFrame) -> DataFrame:
    """Rows whose ``adult`` is neither 'True' nor 'False', null included."""
    ok = F.coalesce(F.col("adult").isin(*ADULT_VALUES), F.lit(False))
    return raw.filter(~ok).select("id", "imdb_id", "adult")


def cast_failures(raw: DataFrame) -> DataFrame:
    """Per typed column of the kept rows: non-null texts and how many failed their cast."""
    kept = raw.filter(F.col("adult") == F.lit("False"))
    typed = INTEGER_COLUMNS + DECIMAL_COLUMNS + DATE_COLUMNS
    aggs = []
    for c in typed:
        aggs.append(F.count(c).alias(f"{c}__non_null"))
        aggs.append(F.count_if(F.col(c).isNotNull() & typed_value(c).isNull()).alias(f"{c}__failed"))
    wide = kept.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__non_null").alias("non_null"),
                    F.col(f"{c}__failed").alias("failed"),
                )
                for c in typed
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Every row with ``reasons``: the checks it fails, in a fixed order (empty when clean)."""
    numbers_bad = F.lit(False)
    for c in NUMBER_COLUMNS:
        numbers_bad = numbers_bad | (F.col(c).isNotNull() & typed_value(c).isNull())
    checks = [
        ("adult", ~F.coalesce(F.col("adult").isin(*ADULT_VALUES), F.lit(False))),
        ("id", to_integer(F.col("id")).isNull()),
        ("imdb_id", ~F.coalesce(F.col("imdb_id").rlike(FULL_IMDB_ID), F.lit(False))),
        ("release_date", F.col("release_date").isNotNull() & to_iso_date(F.col("release_date")).isNull()),
        ("number", numbers_bad),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return raw.withColumn("reasons", reasons)


def null_profile(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: all rows, null values and empty strings, in one pass."""
    columns = columns or raw.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(F.col(c) == F.lit("")).alias(f"{c}__empty"))
    wide = raw.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("__rows").alias("rows"),
                    F.col(f"{c}__nulls").alias("nulls"),
                    F.col(f"{c}__empty").alias("empty"),
                )
                for c in columns
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Catalog ids and imdb ids held by two or more rows, with how many distinct rows hold them.

    Whole rows are first grouped (null equal to null) so each id then counts
    its distinct rows without a second pass over the text columns.
    """
    full = raw.groupBy(*CATALOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    parts = []
    for kind in ["id", "imdb_id"]:
        parts.append(
            full.filter(F.col(kind).isNotNull())
            .groupBy(F.col(kind).alias("id_value"))
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("rows") >= 2)
            .select(F.lit(kind).alias("id_kind"), "id_value", "rows", "distinct_rows")
        )
    return parts[0].unionByName(parts[1])


def entity_texts(films: DataFrame) -> DataFrame:
    """``(id, field, value_text)`` for every non-null text that names genres, companies and the like."""
    texts = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value_text")) for c in ENTITY_COLUMNS])
    return films.select("id", F.explode(texts).alias("t")).select("id", "t.*").filter("value_text IS NOT NULL")


def malformed_entities(texts: DataFrame) -> DataFrame:
    """The rows of :func:`entity_texts` that are neither a list of dictionaries nor one dictionary."""
    return texts.filter(~is_dictionary_list(F.col("value_text")))


def entities(texts: DataFrame) -> DataFrame:
    """One row per dictionary of the well-formed rows of :func:`entity_texts`, with its place, code and name."""
    listed = texts.select("id", "field", F.posexplode(dictionaries(F.col("value_text"))).alias("place", "entries"))
    return listed.select("id", "field", (F.col("place") + 1).cast("int").alias("position"),
                         dictionary_value(F.col("entries"), *CODE_KEYS).alias("code"), dictionary_value(F.col("entries"), "name").alias("name"))


def entity_names(text: Column) -> Column:
    """The different names in one quoted list, in order; null if it is null or can't be read."""
    names = F.transform(dictionaries(text), lambda entries: dictionary_value(entries, "name"))
    return F.array_distinct(F.filter(names, lambda name: name.isNotNull()))


def market_report(films: DataFrame) -> DataFrame:
    """Films and revenue by genre, production country and release decade, with every subtotal.

    A null genre, country or decade stands for all of them together; films without a
    genre or country have the name '', those without a date decade 0.  A film has one
    row for each of its combinations, subtotals included, so plain sums count it once
    in every figure and Spark adds up most of them before the shuffle.
    """
    names = {"genres": "genre", "production_countries": "country"}
    rows = films.filter("id IS NOT NULL").select("id", "release_date", "revenue", *[entity_names(F.col(c)).alias(n) for c, n in names.items()])
    merged = rows.groupBy("id").agg(F.min("release_date").alias("released"), F.max("revenue").alias("revenue"),
                                    *[F.array_distinct(F.flatten(F.collect_set(n))).alias(n) for n in names.values()])
    decade = F.coalesce(F.floor(F.year("released") / 10) * 10, F.lit(0)).cast("int")
    groups = {n: F.when(F.size(n) > 0, F.array_append(n, None)).otherwise(F.array(F.lit(""), F.lit(None))) for n in names.values()}
    spread = merged.select(F.nullif("revenue", F.lit(0.0)).alias("revenue"), F.array(decade, F.lit(None)).alias("decade"), *[g.alias(n) for n, g in groups.items()])
    for name in (*groups, "decade"):
        spread = spread.withColumn(name, F.explode(name))
    return spread.groupBy("genre", "country", "decade").agg(
        F.count("*").alias("films"), F.count("revenue").alias("films_with_revenue"), F.sum("revenue").alias("revenue"))
