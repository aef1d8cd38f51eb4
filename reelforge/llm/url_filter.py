"""Allow and block URLs by host and path rules held in Bloom filter cascades.

A rule such as ``example.org/es/`` fits a host, all its subdomains and every
path that starts with the rule's.  A URL therefore has a short list of keys
that a rule could be, and judging it means finding its longest listed key.

A plain Bloom filter would also accept some keys that are not listed.  The
cascade removes these errors: its first level holds the listed keys, the second
holds the keys of the whole corpus that the first accepts wrongly, the third
the listed keys that the second accepts, and so on until a level makes no error.
Over the keys of that corpus membership is exact, and it needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"


@dataclass
class BloomLevel:
    """A Bloom filter over 64-bit hashes; ``salt`` makes the levels independent."""

    salt: int
    n_hashes: int
    bits: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, bits_per_key: float, salt: int) -> BloomLevel:
        size = max(64, math.ceil(len(hashes) * bits_per_key))
        level = cls(salt, max(1, round(bits_per_key * math.log(2))), np.zeros(size, dtype=bool))
        level.bits[level._places(hashes).ravel()] = True
        return level

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        mixed = hashes.astype(np.uint64) ^ np.uint64((self.salt * 0x9E3779B97F4A7C15) % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        first, step = mixed >> np.uint64(32), (mixed & np.uint64(0xFFFFFFFF)) | np.uint64(1)
        turns = np.arange(self.n_hashes, dtype=np.uint64)[:, None]
        return ((first + turns * step) % np.uint64(len(self.bits))).astype(np.int64)

    def accepts(self, hashes: np.ndarray) -> np.ndarray:
        return self.bits[self._places(hashes)].all(axis=0)


@dataclass
class Cascade:
    """Levels in order; a key is listed if the first level that rejects it is an even one."""

    levels: list[BloomLevel] = field(default_factory=list)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        listed = np.full(len(hashes), len(self.levels) % 2 == 1)
        open_ = np.arange(len(hashes))
        for depth, level in enumerate(self.levels):
            accepted = level.accepts(hashes[open_])
            listed[open_[~accepted]] = depth % 2 == 1
            open_ = open_[accepted]
        return listed


def build_cascade(listed: Sequence[int], universe: DataFrame, bits_per_key: float = 12.0,
                  max_errors: int = 100_000) -> Cascade:
    """The cascade that tells ``listed`` from every other hash in ``universe``.

    ``universe`` has one column of 64-bit hashes and stays distributed: only the
    first level's errors come to the driver.  They number at most ``max_errors``;
    if there are more, the first level is made again with more bits per key.
    """
    keys = np.unique(np.asarray(listed, dtype=np.int64))
    if not len(keys):
        return Cascade()
    name = universe.columns[0]
    while True:
        first = BloomLevel.of(keys, bits_per_key, salt=1)

        @F.pandas_udf("boolean")
        def wrongly_accepted(hashes: pd.Series) -> pd.Series:
            values = hashes.to_numpy(dtype=np.int64)
            return pd.Series(first.accepts(values) & ~np.isin(values, keys))

        found = universe.filter(wrongly_accepted(F.col(name))).distinct().limit(max_errors + 1).collect()
        if len(found) <= max_errors:
            break
        bits_per_key *= 1.5
    levels, inside, outside = [first], keys, np.array([r[0] for r in found], dtype=np.int64)
    while len(outside):
        levels.append(BloomLevel.of(outside, bits_per_key, salt=len(levels) + 1))
        inside, outside = outside, inside[levels[-1].accepts(inside)]
    return Cascade(levels)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty if there is none."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, label_counts: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Every key a rule for this URL could have, longest first.

    ``label_counts`` and ``path_lengths`` are those of the rules; no other key can match.
    """
    hosts = [F.substring_index(host, ".", -n) for n in label_counts]
    keys = F.array_distinct(F.array_compact(F.array(*[
        F.when(F.length(path) >= n, F.concat(h, F.substring(path, 1, n))) for h in hosts for n in path_lengths])))
    by_length = F.transform(keys, lambda k: F.struct((-F.length(k)).alias("order"), k.alias("key")))
    return F.transform(F.array_sort(by_length), lambda x: x["key"])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` are pairs of a verdict (``allow`` or ``block``) and a key (host
    and path prefix).  The longest rule that fits decides.  A URL that no rule fits
    has a null rule and is allowed.  So is a null URL, or one without ``://``, which
    has an empty host and path.  Columns of the input that have one of the four
    names are replaced.
    """
    rules = [(verdict, _lower_host(key)) for verdict, key in rules]
    if len({key for _, key in rules}) < len(rules):
        raise ValueError("a rule is listed twice")
    hosts = {key: key.split("/", 1)[0] for _, key in rules}
    label_counts = sorted({host.count(".") + 1 for host in hosts.values()}) or [1]
    lengths = sorted({len(key) - len(host) for key, host in hosts.items()}) or [0]
    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col(_quoted(url_col))
    split = pages.select(F.struct("*").alias("page"), url_host(url).alias("host"), url_path(url).alias("path"))
    keyed = split.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), label_counts, lengths))
    hashed = keyed.withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k)))
    # Stored, so that the URLs are read once for both lists.
    universe = materialize(hashed.select(F.explode("hashes").alias("hash")).distinct(), "url-keys")
    lists = {v: build_cascade([_spark_hash(k) for verdict, k in rules if verdict == v], universe) for v in (ALLOW, BLOCK)}

    @F.pandas_udf("allow int, block int")
    def first_listed(hashes: pd.Series) -> pd.DataFrame:
        sizes = np.array([len(h) for h in hashes], dtype=np.int64)
        flat = np.concatenate([np.empty(0, np.int64), *hashes]).astype(np.int64)
        row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out = {}
        for verdict, cascade in lists.items():
            first = np.full(len(sizes), np.iinfo(np.int32).max, dtype=np.int64)
            hit = cascade.contains(flat)
            np.minimum.at(first, row[hit], place[hit])
            out[verdict] = first.astype(np.int32)
        return pd.DataFrame(out)

    found = hashed.withColumn("first", first_listed("hashes"))
    allow, block = F.col("first.allow"), F.col("first.block")
    return found.select(
        *[F.col(f"page.{_quoted(c)}") for c in others], "host", "path",
        F.get("keys", F.least(allow, block)).alias("rule"), F.when(block < allow, BLOCK).otherwise(ALLOW).alias("verdict"),
    )


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lower_host(key: str) -> str:
    host, slash, path = key.partition("/")
    return host.translate(str.maketrans(UPPER, LOWER)) + slash + path


def _spark_hash(key: str) -> int:
    """The value of Spark's ``xxhash64`` for a string, so that rules and URLs are hashed alike."""
    return int(np.uint64(xxhash.xxh64_intdigest(key.encode(), 42)).astype(np.int64))
