"""Scraped film records: from parsed infobox objects to one typed row per film id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions import (
    as_string_list,
    is_present_value,
    parse_box_office,
    parse_budget,
    parse_release_date,
    parse_running_time,
    value_text,
)
from reelforge.session import materialize
from reelforge.operators.records import (
    ALT_TITLE_KEYS,
    FILM_ALL_OF,
    FILM_ANY_OF,
    FILM_NONE_OF,
    KEY_PRECEDENCE,
    consolidate_keys,
    dedupe_keep_first,
    filter_by_keys,
    fold_keys_to_map,
    resolved_value_sql,
    with_imdb_id,
)
from reelforge.functions.values import map_value

# Output text columns and the infobox keys they come from.
TEXT_FIELDS = [("url", "url"), ("imdb_link", "imdb_link"), ("title", "title")]
# Parsed columns: output name, source key, parser.
PARSED_FIELDS = [
    ("box_office", "Box office", parse_box_office),
    ("budget", "Budget", parse_budget),
    ("release_date", "Release date", parse_release_date),
    ("running_time", "Running time", parse_running_time),
]
# Credit and origin list columns and their canonical keys.
LIST_FIELDS = [
    ("country", "Country"),
    ("distributor", "Distributor"),
    ("producers", "Producer(s)"),
    ("director", "Director"),
    ("starring", "Starring"),
    ("cinematography", "Cinematography"),
    ("editors", "Editor(s)"),
    ("writers", "Writer(s)"),
    ("composers", "Composer(s)"),
    ("based_on", "Based on"),
    ("language", "Language"),
    ("production_companies", "Production company(s)"),
]
# A field is kept when more than this share of surviving rows hold a value.
KEEP_SHARE = 0.1


def film_records(records: DataFrame) -> DataFrame:
    """Valid records that describe films: a director key and a film link, no episode count."""
    return filter_by_keys(records, any_of=FILM_ANY_OF, all_of=FILM_ALL_OF, none_of=FILM_NONE_OF)


def cleaned_film_records(records: DataFrame) -> DataFrame:
    """Film records with alternate titles folded, aliases consolidated and the film id extracted.

    Columns: record_seq, rec, alt_titles, other_keys, imdb_link, imdb_id.
    """
    # The link key is neither an alternate title nor an alias, so the id can be
    # read before the map is rewritten; filters on it then stay cheap.
    identified = with_imdb_id(film_records(records))
    return consolidate_keys(fold_keys_to_map(identified, ALT_TITLE_KEYS))


def film_pages(records: DataFrame) -> DataFrame:
    """Title, film id and release date of every film page, with or without a link to a film id.

    Pages are told by a director key and no episode count.  Columns: record_seq,
    imdb_id, title, release_date.
    """
    pages = with_imdb_id(filter_by_keys(records, any_of=FILM_ANY_OF, none_of=FILM_NONE_OF))
    dates = dict(KEY_PRECEDENCE)["Release date"]
    texts = pages.select("record_seq", "imdb_id", value_text(map_value("rec", "title")).alias("title"),
                         F.expr(f"explode(array({resolved_value_sql('rec', dates)}))").alias("released"))
    return texts.select("record_seq", "imdb_id", "title", parse_release_date(value_text("released")).alias("release_date"))


def surviving_records(records: DataFrame) -> DataFrame:
    """The first film record per film id in scrape order, with how many records the id had.

    Columns: imdb_id, first_seq, records, record_seq, rec, alt_titles, imdb_link.
    """
    films = cleaned_film_records(records)
    kept = dedupe_keep_first(films, "imdb_id", "record_seq", ["rec", "alt_titles", "imdb_link"])
    return kept.withColumn("record_seq", F.col("first_seq"))


def _needed_keys() -> list[str]:
    keys = [k for _, k in TEXT_FIELDS] + [k for _, k, _ in PARSED_FIELDS] + [k for _, k in LIST_FIELDS]
    return list(dict.fromkeys(keys))


def clean_wiki_films(records: DataFrame) -> DataFrame:
    """One typed row per film id from parsed infobox records.

    Only the values the output needs travel through the dedupe shuffle.  A
    field held (present and not null) by at most 10% of the surviving rows is
    pruned: its column stays, typed, and is null everywhere.  The surviving
    rows are materialized once before the field counts.  Text is
    extracted, then parsed, in separate projections so every regular
    expression runs once per value.
    """
    keys = _needed_keys()
    slots = {k: f"v{i}" for i, k in enumerate(keys)}
    # Each needed field is read straight from the parsed record: a canonical
    # key by its alias precedence (what consolidation would leave there),
    # any other key as is.  Alternate titles never feed these fields, so the
    # full map rewrites of the record are not needed here.
    precedence = dict(KEY_PRECEDENCE)
    fields = ", ".join(
        f"{resolved_value_sql('rec', precedence[k]) if k in precedence else map_value('rec', k)} AS {slots[k]}"
        for k in keys
    )
    films = with_imdb_id(film_records(records)).select(
        "record_seq", "imdb_id", F.expr(f"struct({fields})").alias("vals"),
    )
    kept = dedupe_keep_first(films, "imdb_id", "record_seq", ["record_seq", "vals"])

    def raw(key: str) -> str:
        return f"vals.{slots[key]}"

    text_keys = [k for _, k in TEXT_FIELDS] + [k for _, k, _ in PARSED_FIELDS]
    staged = kept.select(
        F.col("first_seq").alias("record_seq"),
        "imdb_id",
        *[value_text(raw(k)).alias(f"t_{slots[k]}") for k in dict.fromkeys(text_keys)],
        *[as_string_list(raw(k)).alias(name) for name, k in LIST_FIELDS],
        *[is_present_value(raw(k)).alias(f"p_{slots[k]}") for k in keys],
    )
    # One row per film id, read twice below (field counts and the output):
    # written once under the checkpoint folder so bodies are parsed and
    # deduplicated once, and the lineage is cut.
    staged = materialize(staged, "wiki_films")
    stats = staged.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(f"p_{slots[k]}").alias(f"_c{slots[k]}") for k in keys]
    )
    parsed = staged.select(
        "*", *[parser(F.col(f"t_{slots[k]}")).alias(name) for name, k, parser in PARSED_FIELDS]
    )
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    joined = parsed.crossJoin(F.broadcast(stats))

    def keep(key: str, expr: Column, dtype: str) -> Column:
        alive = F.col(f"_c{slots[key]}") > F.col("_n") * F.lit(KEEP_SHARE)
        return F.when(alive, expr).otherwise(F.lit(None).cast(dtype))

    cols = [F.col("record_seq"), F.col("imdb_id")]
    cols += [keep(k, F.col(f"t_{slots[k]}"), "string").alias(name) for name, k in TEXT_FIELDS]
    cols += [
        keep(k, F.col(name).cast("date" if name == "release_date" else "double"), "date" if name == "release_date" else "double").alias(name)
        for name, k, _ in PARSED_FIELDS
    ]
    cols += [keep(k, F.col(name), "array<string>").alias(name) for name, k in LIST_FIELDS]
    return joined.select(*cols)
