"""Operators on ragged key-value records ``(record_seq, rec MAP<STRING,VARIANT>)``.

Every step is a narrow projection except :func:`dedupe_keep_first`, which is
one aggregation with map-side partial aggregation, so a hot key (such as
the null id) is reduced before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions import patterns as P
from reelforge.functions.values import map_value, quoted, sql_string, value_text, value_text_sql

# The 20 alternate-title keys of a film infobox.
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn",
    "Japanese", "Literally", "Mandarin", "McCune–Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional", "Yiddish",
]

# Canonical infobox fields and the keys that may hold them, in precedence
# order: the first key present wins, even when its value is JSON null.
KEY_PRECEDENCE = [
    ("Writer(s)", ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"]),
    ("Country", ["Country of origin", "Country"]),
    ("Director", ["Directed by", "Director"]),
    ("Distributor", ["Distributed by", "Distributor"]),
    ("Editor(s)", ["Edited by", "Editor(s)"]),
    ("Running time", ["Length", "Running time"]),
    ("Release date", ["Released", "Release Date", "Original release", "Release date"]),
    ("Composer(s)", ["Theme music composer", "Music by", "Composer(s)"]),
    ("Producer(s)", ["Producer", "Produced by", "Producer(s)"]),
    ("Production company(s)", ["Productioncompany ", "Productioncompanies ", "Production company(s)"]),
]

# Film records: a director key and a film link, but no episode count.
FILM_ANY_OF = ["Director", "Directed by"]
FILM_ALL_OF = ["imdb_link"]
FILM_NONE_OF = ["No. of episodes"]


def _has(rec: Column, key: str) -> Column:
    return F.map_contains_key(rec, F.lit(key))


def filter_by_keys(
    df: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
    col: str = "rec",
) -> DataFrame:
    """Keep records by key presence.  A key holding JSON null is present; keys match exactly."""
    rec = F.col(col)
    cond = F.lit(True)
    if any_of:
        any_cond = F.lit(False)
        for k in any_of:
            any_cond = any_cond | _has(rec, k)
        cond = cond & any_cond
    for k in all_of:
        cond = cond & _has(rec, k)
    for k in none_of:
        cond = cond & ~_has(rec, k)
    return df.filter(cond)


def _key_array_sql(keys: Sequence[str]) -> str:
    return "array(" + ", ".join(sql_string(k) for k in keys) + ")"


def fold_keys_to_map(df: DataFrame, keys: Sequence[str], into: str = "alt_titles", col: str = "rec") -> DataFrame:
    """Move ``keys`` out of the record into one ``MAP<STRING,STRING>`` of value texts.

    ``into`` is null when the record has none of the keys; ``other_keys``
    counts the keys left in the record.
    """
    rec = quoted(col)
    key_array = _key_array_sql(keys)
    folded = f"map_filter({rec}, (k, v) -> array_contains({key_array}, k))"
    kept = f"map_filter({rec}, (k, v) -> NOT array_contains({key_array}, k))"
    as_text = f"transform_values({folded}, (k, v) -> {value_text_sql('v')})"
    return df.withColumns(
        {
            into: F.expr(f"CASE WHEN size({folded}) > 0 THEN {as_text} END"),
            "other_keys": F.expr(f"CAST(size({kept}) AS INT)"),
            col: F.expr(kept),
        }
    )


def resolved_value_sql(rec: str, precedence: Sequence[str]) -> str:
    """SQL text: the value of the first key present in ``precedence`` (JSON null included); null when none."""
    cases = " ".join(
        f"WHEN map_contains_key({rec}, {sql_string(k)}) THEN {map_value(rec, k)}" for k in precedence
    )
    return f"CASE {cases} END"


def resolved_value(rec: str, precedence: Sequence[str]) -> Column:
    """The value of the first key present in ``precedence`` (JSON null included); null when none."""
    return F.expr(resolved_value_sql(rec, precedence))


def consolidate_keys(df: DataFrame, rules=KEY_PRECEDENCE, col: str = "rec") -> DataFrame:
    """Resolve aliased keys into canonical ones by fixed precedence; values are never merged.

    Alias keys are removed and each canonical key holds the winner's value
    when any of its keys was present.
    """
    rec = quoted(col)
    all_keys = sorted({k for _, keys in rules for k in keys} | {t for t, _ in rules})
    rest = f"map_filter({rec}, (k, v) -> NOT array_contains({_key_array_sql(all_keys)}, k))"
    targets = _key_array_sql([t for t, _ in rules])
    values = "array(" + ", ".join(resolved_value_sql(rec, keys) for _, keys in rules) + ")"
    winners = f"map_filter(map_from_arrays({targets}, {values}), (k, v) -> v IS NOT NULL)"
    return df.withColumn(col, F.expr(f"map_concat({rest}, {winners})"))


def with_imdb_id(df: DataFrame, link_key: str = "imdb_link", col: str = "rec") -> DataFrame:
    """Add ``imdb_link`` (value text) and ``imdb_id``: 'tt' and exactly the first seven digits."""
    link = value_text(map_value(quoted(col), link_key))
    return df.withColumn("imdb_link", link).withColumn("imdb_id", F.regexp_substr("imdb_link", F.lit(P.IMDB_ID)))


def dedupe_keep_first(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Keep the row with the smallest ``order`` per ``key`` (nulls form one group).

    Returns ``key``, ``first_seq`` (the smallest order value), ``records``
    (the group size) and ``columns`` of the surviving row.  The result does
    not depend on partitioning.
    """
    payload = F.struct(*[F.col(c) for c in columns if c != order])
    agg = df.groupBy(key).agg(
        F.min(order).alias("first_seq"),
        F.count(F.lit(1)).alias("records"),
        F.min_by(payload, F.col(order)).alias("_first"),
    )
    kept = [c for c in columns if c != order]
    return agg.select(key, "first_seq", "records", *[F.col("_first")[c].alias(c) for c in kept])
