"""Jobs over scraped infobox records.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelforge import functions as RF
from reelforge.functions import collapse_range, list_items, scalar_text, value_kind, value_text
from reelforge.functions.values import map_value
from reelforge.functions import patterns as P
from reelforge.operators import wiki as W
from reelforge.operators.changes import film_changes
from reelforge.operators.records import KEY_PRECEDENCE
from reelforge.plans.inputs import infobox_records, raw_infobox
from reelforge.session import table_path
from reelforge.sources.infobox import quarantined_bodies


def write_infobox_quarantine(spark: SparkSession, data_dir: str) -> str:
    """Replace the table of bodies that are not one JSON object; returns its path."""
    path = table_path(spark, "infobox_quarantine")
    quarantined_bodies(raw_infobox(spark, data_dir)).write.mode("overwrite").parquet(path)
    return path


def read_infobox_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value rows of every valid infobox body; invalid bodies go to the quarantine table."""
    write_infobox_quarantine(spark, data_dir)
    parsed = infobox_records(spark, data_dir)
    kv = parsed.select("record_seq", F.explode("rec").alias("key", "value"))
    return kv.select(
        "record_seq",
        "key",
        value_kind("value").alias("value_kind"),
        scalar_text("value").alias("value_text"),
        list_items("value").alias("value_items"),
    )


def flatten_infobox_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text form per infobox value: strings kept, string lists joined by spaces, others null."""
    kv = infobox_records(spark, data_dir).select("record_seq", F.explode("rec").alias("key", "value"))
    return kv.select("record_seq", "key", value_text("value").alias("value_text"))


def filter_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.film_records(infobox_records(spark, data_dir)).select("record_seq")


def fold_alt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    from reelforge.operators.records import ALT_TITLE_KEYS, fold_keys_to_map

    folded = fold_keys_to_map(W.film_records(infobox_records(spark, data_dir)), ALT_TITLE_KEYS)
    return folded.select("record_seq", "alt_titles", "other_keys")


# Output names of the canonical fields, in rule order.
CONSOLIDATED_NAMES = {
    "Writer(s)": "writers",
    "Country": "country",
    "Director": "director",
    "Distributor": "distributor",
    "Editor(s)": "editors",
    "Running time": "running_time_text",
    "Release date": "release_date_text",
    "Composer(s)": "composers",
    "Producer(s)": "producers",
    "Production company(s)": "production_companies",
}


def consolidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    films = W.cleaned_film_records(infobox_records(spark, data_dir))
    return films.select(
        "record_seq",
        *[value_text(map_value("rec", t)).alias(CONSOLIDATED_NAMES[t]) for t, _ in KEY_PRECEDENCE],
    )


def extract_imdb_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.cleaned_film_records(infobox_records(spark, data_dir)).select("record_seq", "imdb_link", "imdb_id")


def dedupe_wiki_first(spark: SparkSession, data_dir: str) -> DataFrame:
    films = W.cleaned_film_records(infobox_records(spark, data_dir))
    return films.groupBy("imdb_id").agg(
        F.min("record_seq").alias("first_seq"), F.count(F.lit(1)).alias("records")
    )


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid record, one column per key seen in any record (null where absent).

    Strings are kept as text and other values as compact JSON.  The key list
    is schema-sized and is the only thing brought to the driver.  A key that
    differs from an earlier one in case alone, or is called like the record's
    number, gets a column with a numbered suffix (see :func:`column_names`).
    """
    from reelforge.functions.values import element_text_sql

    records = infobox_records(spark, data_dir)
    keys = sorted(r.key for r in records.select(F.explode(F.map_keys("rec")).alias("key")).distinct().collect())
    # Values are turned into text once per record; each column is then a plain lookup.
    texts = records.select("record_seq", F.expr(f"transform_values(rec, (k, v) -> {element_text_sql('v')})").alias("t"))
    return texts.select("record_seq", *[F.col("t")[k].alias(name) for k, name in column_names(keys)])


def column_names(keys: list[str]) -> list[tuple[str, str]]:
    """Each key with a column name that no other has, whatever the case; keys in code-point order.

    The first of some colliding keys keeps its name; the next ones end in
    `` (2)``, `` (3)`` and so on.
    """
    used, named = {"record_seq"}, []
    for key in sorted(keys):
        name, n = key, 2
        while name.lower() in used:
            name, n = f"{key} ({n})", n + 1
        used.add(name.lower())
        named.append((key, name))
    return named


def wiki_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fields of the cleaned film records, with record counts and code-point rank."""
    films = W.cleaned_film_records(infobox_records(spark, data_dir))
    keys = films.select(
        F.explode(
            F.when(F.col("alt_titles").isNotNull(), F.array_append(F.map_keys("rec"), F.lit("alt_titles"))).otherwise(
                F.map_keys("rec")
            )
        ).alias("key")
    )
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    # One row per distinct key: a schema-sized set, so a global rank is cheap.
    rank = F.row_number().over(Window.orderBy("key")).cast("int")
    return counts.select("key", "records", rank.alias("position"))


def wiki_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field of the surviving records: rows, non-null rows and whether the 90% null rule keeps it."""
    survivors = W.surviving_records(infobox_records(spark, data_dir))
    fields = survivors.select(
        F.explode(
            F.map_concat(
                F.transform_values("rec", lambda k, v: (v.isNotNull() & ~F.is_variant_null(v)).cast("int")),
                F.map_from_arrays(
                    F.array(F.lit("imdb_id")), F.array(F.col("imdb_id").isNotNull().cast("int"))
                ),
                F.when(
                    F.col("alt_titles").isNotNull(),
                    F.map_from_arrays(F.array(F.lit("alt_titles")), F.array(F.lit(1))),
                ).otherwise(F.create_map().cast("map<string,int>")),
            )
        ).alias("field", "held")
    )
    counts = fields.groupBy("field").agg(F.sum("held").cast("bigint").alias("non_null"))
    n = survivors.agg(F.count(F.lit(1)).alias("rows"))
    # A global count is one row; the broadcast is bounded.
    out = counts.crossJoin(F.broadcast(n))
    return out.select(
        "field", "rows", "non_null", (F.col("non_null") > F.col("rows") * F.lit(W.KEEP_SHARE)).alias("kept")
    )


def non_string_values(spark: SparkSession, data_dir: str) -> DataFrame:
    survivors = W.surviving_records(infobox_records(spark, data_dir))
    v = map_value("rec", "Box office")
    kind = value_kind(v)
    return survivors.filter(kind.isin("list", "number", "bool", "object")).select(
        "record_seq", "imdb_id", kind.alias("value_kind"), value_text(v).alias("value_text")
    )


def _survivor_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    survivors = W.surviving_records(infobox_records(spark, data_dir))
    return survivors.select(
        "record_seq",
        "imdb_id",
        value_text(map_value("rec", "Box office")).alias("box_office_text"),
        value_text(map_value("rec", "Budget")).alias("budget_text"),
        value_text(map_value("rec", "Release date")).alias("release_date_text"),
        value_text(map_value("rec", "Running time")).alias("running_time_text"),
    )


def parse_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _survivor_texts(spark, data_dir)
    return t.select("record_seq", "imdb_id", RF.parse_box_office(F.col("box_office_text")).alias("box_office"))


def parse_wiki_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _survivor_texts(spark, data_dir)
    return t.select("record_seq", "imdb_id", RF.parse_budget(F.col("budget_text")).alias("budget"))


def parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _survivor_texts(spark, data_dir)
    return t.select(
        "record_seq", "imdb_id", RF.parse_release_date(F.col("release_date_text")).alias("release_date")
    )


def parse_running_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _survivor_texts(spark, data_dir)
    return t.select(
        "record_seq", "imdb_id", RF.parse_running_time(F.col("running_time_text")).alias("running_time")
    )


def _money_forms(t: DataFrame) -> DataFrame:
    """Rows of (record_seq, imdb_id, field, value_text, form_one, form_two) as tested."""
    box = t.select(
        "record_seq",
        "imdb_id",
        F.lit("Box office").alias("field"),
        F.col("box_office_text").alias("value_text"),
        F.col("box_office_text").rlike(P.FLAGS_NOCASE + P.BOX_OFFICE_FORM_ONE).alias("form_one"),
        F.col("box_office_text").rlike(P.FLAGS_NOCASE + P.BOX_OFFICE_FORM_TWO).alias("form_two"),
    )
    collapsed = collapse_range(F.col("budget_text"))
    budget = t.select(
        "record_seq",
        "imdb_id",
        F.lit("Budget").alias("field"),
        collapsed.alias("value_text"),
        collapsed.rlike(P.FLAGS_NOCASE + P.MONEY_SCALED).alias("form_one"),
        collapsed.rlike(P.FLAGS_NOCASE + P.MONEY_GROUPED).alias("form_two"),
    )
    return box.unionByName(budget).filter(F.col("value_text").isNotNull())


def money_form_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many Box office and Budget texts match each money form, and neither."""
    forms = _money_forms(_survivor_texts(spark, data_dir))
    counts = forms.groupBy("field").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if("form_one").alias("form_one"),
        F.count_if("form_two").alias("form_two"),
        F.count_if(~F.col("form_one") & ~F.col("form_two")).alias("neither"),
    )
    # A field without any text still has its row.
    fields = spark.createDataFrame([("Box office",), ("Budget",)], "field string")
    return fields.join(counts, on="field", how="left").na.fill(0)


def unmatched_money(spark: SparkSession, data_dir: str) -> DataFrame:
    forms = _money_forms(_survivor_texts(spark, data_dir))
    return forms.filter(~F.col("form_one") & ~F.col("form_two")).select(
        "record_seq", "imdb_id", "field", "value_text"
    )


DURATION_PATTERNS = [
    ("exact_minutes", P.DURATION_EXACT_MINUTES),
    ("starts_m", P.DURATION_STARTS_M),
    ("has_m", P.DURATION_HAS_M),
]


def running_time_form_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _survivor_texts(spark, data_dir).filter(F.col("running_time_text").isNotNull())
    text = F.col("running_time_text")
    return t.agg(
        F.count(F.lit(1)).alias("values"),
        *[F.count_if(text.rlike(P.FLAGS_NOCASE + p)).alias(name) for name, p in DURATION_PATTERNS],
    )


def unmatched_running_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _survivor_texts(spark, data_dir).filter(F.col("running_time_text").isNotNull())
    text = F.col("running_time_text")
    tagged = t.select(
        "record_seq",
        "imdb_id",
        "running_time_text",
        F.explode(
            F.filter(
                F.array(
                    *[F.when(~text.rlike(P.FLAGS_NOCASE + p), F.lit(name)) for name, p in DURATION_PATTERNS]
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("pattern"),
    )
    return tagged.select("record_seq", "imdb_id", "pattern", F.col("running_time_text").alias("value_text"))


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present money, date or running time texts that parse to nothing (0 minutes for running time)."""
    t = _survivor_texts(spark, data_dir)
    checks = [
        ("box_office", F.col("box_office_text"), RF.parse_box_office(F.col("box_office_text")).isNull()),
        ("budget", F.col("budget_text"), RF.parse_budget(F.col("budget_text")).isNull()),
        ("release_date", F.col("release_date_text"), RF.parse_release_date(F.col("release_date_text")).isNull()),
        ("running_time", F.col("running_time_text"), RF.parse_running_time(F.col("running_time_text")) == 0),
    ]
    failures = F.filter(
        F.array(
            *[
                F.when(text.isNotNull() & failed, F.struct(F.lit(name).alias("field"), text.alias("value_text")))
                for name, text, failed in checks
            ]
        ),
        lambda x: x.isNotNull(),
    )
    exploded = t.select("record_seq", "imdb_id", F.explode(failures).alias("f"))
    return exploded.select("record_seq", "imdb_id", F.col("f.field").alias("field"), F.col("f.value_text").alias("value_text"))


def id_truncation_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ids that several distinct links reduce to, since ids are cut to seven digits."""
    films = W.cleaned_film_records(infobox_records(spark, data_dir)).filter(F.col("imdb_id").isNotNull())
    per_link = films.groupBy("imdb_id", "imdb_link").agg(F.min("record_seq").alias("seq"))
    return (
        per_link.groupBy("imdb_id")
        .agg(
            F.count("imdb_link").alias("links"),
            F.count_if(F.col("imdb_link").rlike(P.LONG_IMDB_ID)).alias("long_links"),
            F.min("seq").alias("first_seq"),
        )
        .filter(F.col("links") >= 2)
    )


def clean_wiki_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per film id; unparsable bodies are written to the quarantine table first."""
    write_infobox_quarantine(spark, data_dir)
    return W.clean_wiki_films(infobox_records(spark, data_dir))


def film_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that changed between successive scrapes of a film."""
    return film_changes(infobox_records(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of what some jobs above return, over the raw tables.

_FILM_RECORD_SQL = """
json_valid(body) AND json_type(body) = 'OBJECT'
AND (json_exists(body, '$."Director"') OR json_exists(body, '$."Directed by"'))
AND json_exists(body, '$."imdb_link"') AND NOT json_exists(body, '$."No. of episodes"')
"""

FILTER_FILM_RECORDS_SQL = f"SELECT record_seq FROM infobox_records WHERE {_FILM_RECORD_SQL}"

_LINK_TEXT_SQL = """
CASE json_type(body, '$."imdb_link"')
  WHEN 'VARCHAR' THEN json_extract_string(body, '$."imdb_link"')
  WHEN 'ARRAY' THEN CASE WHEN list_bool_and(list_transform(CAST(json_extract(body, '$."imdb_link"') AS JSON[]),
                                                           lambda x: json_type(x) = 'VARCHAR'))
                         OR json_array_length(body, '$."imdb_link"') = 0
                    THEN array_to_string(CAST(json_extract(body, '$."imdb_link"') AS VARCHAR[]), ' ') END
END
"""

EXTRACT_IMDB_ID_SQL = f"""
SELECT record_seq, link AS imdb_link, nullif(regexp_extract(link, 'tt[0-9]{{7}}'), '') AS imdb_id
FROM (SELECT record_seq, {_LINK_TEXT_SQL} AS link FROM infobox_records WHERE {_FILM_RECORD_SQL})
"""

DEDUPE_WIKI_FIRST_SQL = f"""
SELECT imdb_id, min(record_seq) AS first_seq, CAST(count(*) AS BIGINT) AS records
FROM ({EXTRACT_IMDB_ID_SQL}) GROUP BY imdb_id
"""
