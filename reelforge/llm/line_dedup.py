"""Drop lines that a site repeats on many of its pages.

Menus, notices and other boilerplate are not rare lines of the corpus but
frequent lines of one site.  For each site the pages that contain a line are
divided by all pages of the site; a line above the boilerplate ratio is dropped
from all of that site's pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.session import materialize


def _line_key(line: Column) -> Column:
    """Lines are compared without surrounding white space."""
    return F.xxhash64(F.trim(line))


def _site_key(site: Column) -> Column:
    """Never null: pages without a site have a key of their own."""
    return F.xxhash64(site)


def copy_keys(text: Column) -> Column:
    """Keys of a page, of which near copies share at least one and other pages seldom any.

    They are the pairs of four marks, the hashes of word triples that lie nearest to
    four fixed places.  A changed word alters a mark only if it is in that triple, so
    near copies keep two marks or more; pages that have a menu in common do so rarely.
    """
    words = F.split(F.trim(text), r"\s+", -1)
    join = lambda a, b: F.xxhash64(a, b)
    # Each step is bound as an argument, so that it is computed once.
    triples = F.transform(F.array(words), lambda w: F.zip_with(F.zip_with(w, F.slice(w, 2, F.size(w)), join), F.slice(w, 3, F.size(w)), join))[0]

    def marks(hashes: Column) -> Column:
        turned = F.transform(hashes, lambda h: h.bitwiseXOR(F.lit(0x2545F4914F6CDD1D)))
        return F.transform(F.array(turned), lambda t: F.array(F.array_min(hashes), F.array_max(hashes), F.array_min(t), F.array_max(t)))[0]

    pairs = [(a, b) for a in range(4) for b in range(a)]
    return F.transform(F.array(F.transform(F.array(triples), marks)[0]), lambda m: F.array(*[F.xxhash64(m[a], m[b]) for a, b in pairs]))[0]


def page_weights(pages: DataFrame) -> DataFrame:
    """``(site, page, weight)``: near copies of one page weigh 1 together, any other page weighs 1 alone."""
    keys = pages.select("site", "page", F.posexplode("copy_keys").alias("place", "key"))
    sizes = keys.groupBy("site", "place", "key").agg(F.count("*").alias("size")).filter("size > 1")
    largest = keys.join(sizes, ["site", "place", "key"]).groupBy("site", "page").agg(F.max("size").alias("size"))
    return pages.join(largest, ["site", "page"], "left").select("site", "page", (1 / F.coalesce("size", F.lit(1))).alias("weight"))


def boilerplate_lines(docs: DataFrame, ratio: float, min_pages: int, text_col: str = "text",
                      site_col: str = "source") -> DataFrame:
    """One row per site with ``lines``, the keys of its boilerplate lines.

    The pages of a site that hold a line are divided by all of its pages.  On both
    sides near copies count as one page: otherwise a much-copied article would look
    like boilerplate.  A site holds at most (mean lines per page) / ``ratio`` such
    lines, so each row stays small however many pages the site has.  Counting goes
    through map-side combined aggregations, so a site with a third of all pages is
    spread over its lines and pages.
    """
    text = F.col(text_col)
    lines = F.array_distinct(F.transform(F.filter(F.split(text, "\n", -1), lambda x: F.trim(x) != ""), _line_key))
    pages = docs.filter(text.isNotNull()).select(
        _site_key(F.col(site_col)).alias("site"), F.xxhash64(text).alias("page"), copy_keys(text).alias("copy_keys"), lines.alias("lines"))
    # Stored without the texts, since it is read for lines and for copies.
    pages = materialize(pages.dropDuplicates(["site", "page"]), "page-lines")
    weights = materialize(page_weights(pages), "page-weights")
    totals = weights.groupBy("site").agg(F.sum("weight").alias("n_pages"))

    held = pages.select("site", "page", F.explode("lines").alias("line"))
    often = held.groupBy("site", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages).select("site", "line")
    weighed = held.join(often, ["site", "line"], "left_semi").join(weights, ["site", "page"])
    counted = weighed.groupBy("site", "line").agg(F.sum("weight").alias("n")).filter(F.col("n") >= min_pages - 0.5)
    frequent = counted.join(totals, "site").filter(F.col("n") > ratio * F.col("n_pages"))
    return frequent.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate_lines(docs: DataFrame, ratio: float = 0.02, min_pages: int = 5, text_col: str = "text",
                           site_col: str = "source") -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text_col``; no row is dropped.

    A line is boilerplate if more than ``ratio`` of its site's pages, and at least
    ``min_pages`` of them, contain it; near copies of a page count as one page.  By
    default that is one page in fifty: what authors happen to repeat is rarer, while
    menus, notices and the headers of a site's sections are on more.  Blank lines are
    never counted and stay.  A null text stays null, a text of boilerplate alone
    becomes empty, and rows without a site count as one site.  All other columns pass
    through.
    """
    # Stored first, so that Spark knows its size and need not move the texts if it is small.
    sites = materialize(boilerplate_lines(docs, ratio, min_pages, text_col, site_col), "boilerplate-lines")
    quoted = ["`" + c.replace("`", "``") + "`" for c in docs.columns]
    whole = docs.select(F.struct("*").alias("doc"))
    text, site = (F.col("doc.`" + c.replace("`", "``") + "`") for c in (text_col, site_col))
    joined = whole.join(sites, _site_key(site) == sites["site"], "left")
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda x: ~F.array_contains("lines", _line_key(x)) | (F.trim(x) == "")), "\n")
    cleaned = F.when(F.col("lines").isNull(), text).otherwise(kept)
    return joined.select(*[cleaned.alias(c) if c == text_col else F.col(f"doc.{q}") for c, q in zip(docs.columns, quoted)])
