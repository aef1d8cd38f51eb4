"""Reconcile wiki films with catalog films into the movies table.

The wiki side has one row per film id (it is deduplicated), so its null-id
group holds at most one row.  Pairing therefore splits the join: non-null
ids are an ordinary equi-join (AQE splits a hot catalog id), and catalog rows
with a null id meet the single null-id wiki row through a broadcast of at
most one row, instead of all landing in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "imdb_id"
WIKI_SUFFIX = "_wiki"
CATALOG_SUFFIX = "_kaggle"

# Wiki release after this and catalog release before the next bound marks a bad match.
WIKI_RECENT_AFTER = "1996-01-01"
CATALOG_OLD_BEFORE = "1965-01-01"

# (catalog column after the join, wiki column that fills its zeros, output name)
ZERO_FILLS = [
    ("runtime", "running_time", "runtime"),
    ("budget_kaggle", "budget_wiki", "budget"),
    ("revenue", "box_office", "revenue"),
]

# The 31 columns of the movies table, in order, with their source after the join.
MOVIES_COLUMNS = [
    ("imdb_id", "imdb_id"), ("kaggle_id", "id"), ("title", "title_kaggle"),
    ("original_title", "original_title"), ("tagline", "tagline"),
    ("belongs_to_collection", "belongs_to_collection"), ("wikipedia_url", "url"),
    ("imdb_link", "imdb_link"), ("runtime", None), ("budget", None), ("revenue", None),
    ("release_date", "release_date_kaggle"), ("popularity", "popularity"),
    ("vote_average", "vote_average"), ("vote_count", "vote_count"), ("genres", "genres"),
    ("original_language", "original_language"), ("overview", "overview"),
    ("spoken_languages", "spoken_languages"), ("country", "country"),
    ("production_companies", "production_companies_kaggle"),
    ("production_countries", "production_countries"), ("distributor", "distributor"),
    ("producers", "producers"), ("director", "director"), ("starring", "starring"),
    ("cinematography", "cinematography"), ("editors", "editors"), ("writers", "writers"),
    ("composers", "composers"), ("based_on", "based_on"),
]
MOVIES_LIST_COLUMNS = [
    "country", "distributor", "producers", "director", "starring", "cinematography", "editors",
    "writers", "composers", "based_on",
]


def _suffixed(df: DataFrame, overlap: set[str], suffix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(c + suffix) if c in overlap else F.col(c) for c in df.columns])


def pair_on_key(unique_side: DataFrame, other: DataFrame, key: str = KEY) -> DataFrame:
    """Inner join where equal keys pair and a null key pairs with null keys.

    ``unique_side`` holds at most one row per key (null included); rows of
    ``other`` may repeat keys and each gives its own pair.  The null-safe
    equality plans as an ordinary shuffle join on (key, key is null); a hot
    key on ``other`` -- such as many rows without an id -- is split by AQE's
    skew-join handling, since the unique side contributes one row to it.
    """
    u = unique_side.withColumnRenamed(key, "_u_key")
    joined = u.join(other, u["_u_key"].eqNullSafe(other[key]), "inner")
    return joined.drop("_u_key")


def match_films(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (wiki, catalog) pair on equal film id; shared names get _wiki / _kaggle."""
    overlap = (set(wiki.columns) & set(catalog.columns)) - {KEY}
    w = _suffixed(wiki, overlap, WIKI_SUFFIX)
    c = _suffixed(catalog, overlap, CATALOG_SUFFIX)
    return pair_on_key(w, c)


def date_conflict(pairs: DataFrame | None = None) -> Column:
    """A recent wiki date with an old catalog date (both strict); null dates never conflict."""
    cond = (F.col("release_date_wiki") > F.lit(WIKI_RECENT_AFTER).cast("date")) & (
        F.col("release_date_kaggle") < F.lit(CATALOG_OLD_BEFORE).cast("date")
    )
    return F.coalesce(cond, F.lit(False))


def fill_zero_from(catalog_value: Column, wiki_value: Column) -> Column:
    """The catalog value, or the wiki value when the catalog holds 0; a null stays null."""
    return F.when(catalog_value == 0, wiki_value).otherwise(catalog_value)


def build_movies(pairs: DataFrame) -> DataFrame:
    """The 31-column movies table from matched pairs, date conflicts removed."""
    kept = pairs.filter(~date_conflict())
    fills = {out: fill_zero_from(F.col(c).cast("double"), F.col(w).cast("double")) for c, w, out in ZERO_FILLS}
    cols = []
    for name, source in MOVIES_COLUMNS:
        expr = fills[name] if source is None else F.col(source)
        cols.append(expr.alias(name))
    return kept.select(*cols)


def matched_pairs_view(pairs: DataFrame) -> DataFrame:
    """The competing values of each pair side by side."""
    return pairs.select(
        "imdb_id", "record_seq", F.col("id").alias("kaggle_id"), "title_wiki", "title_kaggle",
        "budget_wiki", "budget_kaggle", "release_date_wiki", "release_date_kaggle",
        "running_time", "runtime", "box_office", "revenue",
    )


def folded_title(title: Column) -> Column:
    """A title without white space at its ends and regardless of case; null if blank."""
    return F.nullif(F.lower(F.regexp_replace(title, r"(?U)^\s+|\s+$", "")), F.lit(""))


def match_by_title(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog films for the pages that no film id leads to, by equal title and release year.

    ``pages`` has record_seq, imdb_id, title and release_date.  Only pages and catalog
    rows whose film id is null or unknown to the other side take part.  Returns
    record_seq, title, release_year and kaggle_ids, the ids of all films that fit.
    """
    page_ids, film_ids = (side.filter("imdb_id IS NOT NULL").select("imdb_id").distinct() for side in (pages, catalog))
    keys = [folded_title(F.col("title")).alias("folded"), F.year("release_date").alias("release_year")]
    open_pages = pages.join(film_ids, "imdb_id", "left_anti").select("record_seq", "title", *keys)
    open_films = catalog.filter("id IS NOT NULL").join(page_ids, "imdb_id", "left_anti").select("id", *keys)
    # Reduced before the join, so that repeated catalog rows do not multiply pages.
    films = open_films.dropna().groupBy("folded", "release_year").agg(F.array_sort(F.collect_set("id")).alias("kaggle_ids"))
    return open_pages.join(films, ["folded", "release_year"]).select("record_seq", "title", "release_year", "kaggle_ids")


def field_agreement(pairs: DataFrame) -> DataFrame:
    """Per pair that reconciliation keeps, whether the two sources agree on each field; null if one is silent.

    Blank titles and amounts or running times of 0 mean unknown.  Budgets agree
    within a twentieth of the catalog's, as wiki amounts are rounded.
    """
    amount = lambda c: F.nullif(F.col(c).cast("double"), F.lit(0.0))
    wiki, catalog = amount("budget_wiki"), amount("budget_kaggle")
    return pairs.filter(~date_conflict()).select(
        "imdb_id", "record_seq", F.col("id").alias("kaggle_id"),
        (folded_title(F.col("title_wiki")) == folded_title(F.col("title_kaggle"))).alias("title_agrees"),
        (F.col("release_date_wiki") == F.col("release_date_kaggle")).alias("release_date_agrees"),
        (F.year("release_date_wiki") == F.year("release_date_kaggle")).alias("release_year_agrees"),
        (20 * F.abs(wiki - catalog) <= F.abs(catalog)).alias("budget_agrees"),
        (amount("running_time") == amount("runtime")).alias("running_time_agrees"),
    )


def source_fill_counts(pairs: DataFrame) -> DataFrame:
    """Per filled column: how many rows took the catalog value, the wiki value or a null."""
    kept = pairs.filter(~date_conflict())

    def classify(c: Column, w: Column) -> Column:
        return (
            F.when(c.isNull(), "null")
            .when(c != 0, "catalog")
            .when(w.isNotNull(), "wiki")
            .otherwise("null_from_zero")
        )

    tagged = kept.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(out).alias("column_name"), classify(F.col(c), F.col(w)).alias("source"))
                    for c, w, out in ZERO_FILLS
                ]
            )
        ).alias("t")
    )
    return tagged.groupBy("t.column_name", "t.source").agg(F.count(F.lit(1)).alias("rows"))


def anti_match(side: DataFrame, other_keys: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``side`` whose key equals no key of ``other_keys``, a null matching a null."""
    keys = other_keys.select(F.col(key).alias("_o_key"))
    return side.join(keys, side[key].eqNullSafe(keys["_o_key"]), "left_anti")
