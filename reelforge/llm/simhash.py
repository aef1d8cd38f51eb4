"""Find near-duplicate texts with SimHash fingerprints and multi-index hashing.

Texts with few differing words have fingerprints that differ in few bits.  To find
all fingerprints within ``max_bits`` of each other without comparing all pairs,
a fingerprint is cut into segments.  Two that are near must nearly agree in one
segment, so every fingerprint asks a table keyed by segment for all values in a
small Hamming ball around its own segment, and the complete distance is verified
for what the table returns.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.llm.batches import in_small_batches
from reelforge.session import materialize

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
SEGMENTS, SEGMENT_BITS = 2, 32
BLOCK = 1 << 15


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; no word gives 0."""
    words = WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest, set_bits, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(words) - size + 1
    spans = zip(starts[:n].tolist(), ends[size - 1:].tolist())
    while block := [digest(joined[a:b], 42) for a, b in itertools.islice(spans, BLOCK)]:
        hashes = np.array(block, dtype="<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(hashes, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a whole text as a signed 64-bit number; a null text counts as empty."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return run(text)


def _segment(fingerprint_: Column, place: int) -> Column:
    return F.shiftrightunsigned(fingerprint_, place * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))


def table_entries(fingerprint_: Column, place: int, radius: int) -> Column:
    """The table entries (place and value) within ``radius`` bits of the fingerprint's segment at ``place``."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in itertools.combinations(range(SEGMENT_BITS), r)]
    segment = _segment(fingerprint_, place)
    return F.transform(F.array(*[F.lit(m).cast("long") for m in masks]),
                       lambda mask: F.struct(F.lit(place).alias("place"), segment.bitwiseXOR(mask).alias("value")))


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(src, dst)`` that join all ``fingerprint`` values within ``max_bits`` of each other.

    ``prints`` has distinct ``fingerprint`` and its ``node``.  Every table entry
    (a segment's place and value) gathers the fingerprints that hold it and those
    that ask for it.  An entry returns links that connect the same fingerprints
    as its near pairs do, one per fingerprint at most, not the pairs themselves:
    a large family of close copies gives no more links than it has members.
    """
    own, near = (F.explode(F.concat(*[table_entries(F.col("fingerprint"), place, radius) for place in range(SEGMENTS)]))
                 for radius in (0, max_bits // SEGMENTS))
    asked, held = prints.select("node", "fingerprint", near.alias("entry")), prints.select(own.alias("entry"))
    # Only entries that someone else asks for can give a link.
    wanted = asked.join(held.distinct(), "entry", "left_semi")
    shared = wanted.groupBy("entry").agg(F.count("*").alias("n")).filter("n > 1")
    members = wanted.join(shared, "entry").select("entry", "node", "fingerprint")

    def link(table: pa.Table) -> pa.Table:
        nodes, values = table.column("node").to_numpy(), table.column("fingerprint").to_numpy().view(np.uint64)
        src, dst = spanning_links(values, max_bits)
        return pa.table({"src": nodes[src], "dst": nodes[dst]})

    return members.groupBy("entry").applyInArrow(link, "src long, dst long").distinct()


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked pairs that connect ``values`` just as all pairs within ``max_bits`` do.

    Grows each component from its first member: the values reached last are
    compared with those not reached yet, so each value is linked once.
    """
    left, src, dst = np.arange(len(values)), [], []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= max_bits
            found = left[near]
            src.append(np.full(len(found), at))
            dst.append(found)
            frontier.extend(found.tolist())
            left = left[~near]
    none = np.empty(0, np.int64)
    return np.concatenate([none, *src]), np.concatenate([none, *dst])


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is called after its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest one, then its smaller neighbours are.  Each step
    is one aggregation and its result is written to shared storage.  The number
    of rounds grows with the logarithm of the longest chain of links.
    """
    edges = materialize(links.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).filter("u <> v").distinct(), name)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        after = materialize(small.select("e.u", "e.v").filter("u <> v").distinct(), name)
        if not after.exceptAll(edges).limit(1).count() and after.count() == edges.count():
            break
        edges = after
    nodes = after.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(after.select("v", "v").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """One row per document with an id: the id, ``fingerprint`` (long) and ``component_id``.

    Documents belong together if a chain of fingerprints, each within
    ``max_bits`` of the next, joins them; the component is named after its
    smallest id.  Shingles are ``shingle_words`` lower-cased (A-Z) words, or the
    whole text if it has fewer.  Null texts and texts without a word have
    fingerprint 0, which is linked like any other.
    """
    known = in_small_batches(docs).filter(F.col(id_col).isNotNull())
    marked = materialize(known.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("node")), "distinct-fingerprints")
    found = components(near_fingerprints(prints, max_bits))
    named = prints.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         max_bits: int = 3) -> DataFrame:
    """Keep of each group of near duplicates the document with the smallest id, with all columns.

    Rows without an id belong to no group and stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    dropped = groups.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("dropped_id"))
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")
