"""Jobs over the film catalog.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators import catalog as C
from reelforge.plans.inputs import raw_catalog
from reelforge.operators.sinks import read_status_partition
from reelforge.session import table_path


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_catalog(raw_catalog(spark, data_dir))


def adult_flag_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.adult_flag_violations(raw_catalog(spark, data_dir))


def catalog_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_failures(raw_catalog(spark, data_dir))


def catalog_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.null_profile(raw_catalog(spark, data_dir), C.CATALOG_COLUMNS)


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_ids(raw_catalog(spark, data_dir))


def quarantine_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined rows (with reasons) in one pass; return the quarantine.

    One table partitioned by ``status`` ('clean' or 'quarantined') holds both.
    """
    tagged = C.quarantine_reasons(raw_catalog(spark, data_dir))
    path = table_path(spark, "catalog_checked")
    status = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
    tagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(path)
    return read_status_partition(spark, path, "quarantined", "id string, imdb_id string, reasons array<string>")


def catalog_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre, company, country, language and collection that a kept catalog row names.

    Texts that can't be read replace the table ``catalog_entities_quarantine``, with film id and field.
    """
    texts = C.entity_texts(clean_catalog(spark, data_dir))
    C.malformed_entities(texts).write.mode("overwrite").parquet(table_path(spark, "catalog_entities_quarantine"))
    return C.entities(texts)


def film_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films and revenue of the kept catalog rows by genre, country and decade, with every subtotal."""
    return C.market_report(clean_catalog(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over the raw tables.


def _int_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') "
        f"THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS BIGINT) END"
    )


def _dec_sql(c: str) -> str:
    value = f"TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"AND isfinite({value}) THEN {value} END"
    )


def _date_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"


def _typed_sql(c: str) -> str:
    if c in C.INTEGER_COLUMNS:
        return _int_sql(c)
    if c in C.DECIMAL_COLUMNS:
        return _dec_sql(c)
    if c in C.DATE_COLUMNS:
        return _date_sql(c)
    return c


ADULT_FLAG_VIOLATIONS_SQL = """
SELECT id, imdb_id, adult FROM film_catalog WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

CLEAN_CATALOG_SQL = (
    "SELECT "
    + ", ".join(f"{_typed_sql(c)} AS {c}" for c in C.CATALOG_COLUMNS if c != "adult")
    + " FROM film_catalog WHERE adult = 'False'"
)

CATALOG_CAST_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count_if({c} IS NOT NULL AND ({_typed_sql(c)}) IS NULL) AS BIGINT) AS failed "
    "FROM film_catalog WHERE adult = 'False'"
    for c in C.INTEGER_COLUMNS + C.DECIMAL_COLUMNS + C.DATE_COLUMNS
)

CATALOG_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if({c} IS NULL) AS BIGINT) AS nulls, "
    f"CAST(count_if({c} = '') AS BIGINT) AS empty FROM film_catalog"
    for c in C.CATALOG_COLUMNS
)

CATALOG_DUPLICATE_IDS_SQL = " UNION ALL ".join(
    f"""SELECT '{kind}' AS id_kind, {kind} AS id_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT ({", ".join(C.CATALOG_COLUMNS)})) AS BIGINT) AS distinct_rows
    FROM film_catalog WHERE {kind} IS NOT NULL GROUP BY {kind} HAVING count(*) >= 2"""
    for kind in ["id", "imdb_id"]
)

_NUMBER_FAILS = " OR ".join(f"({c} IS NOT NULL AND ({_typed_sql(c)}) IS NULL)" for c in C.NUMBER_COLUMNS)

QUARANTINE_CATALOG_ROWS_SQL = f"""
SELECT id, imdb_id, reasons FROM (
  SELECT id, imdb_id, list_filter([
    CASE WHEN adult IS NULL OR adult NOT IN ('True', 'False') THEN 'adult' END,
    CASE WHEN ({_int_sql('id')}) IS NULL THEN 'id' END,
    CASE WHEN imdb_id IS NULL OR NOT regexp_full_match(imdb_id, 'tt[0-9]{{7,}}') THEN 'imdb_id' END,
    CASE WHEN release_date IS NOT NULL AND ({_date_sql('release_date')}) IS NULL THEN 'release_date' END,
    CASE WHEN {_NUMBER_FAILS} THEN 'number' END], lambda x: x IS NOT NULL) AS reasons
  FROM film_catalog)
WHERE len(reasons) > 0
"""
