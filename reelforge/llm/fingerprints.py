"""Fingerprint texts by winnowing, so that shared passages can be found later.

Every sequence of ``k`` words is hashed.  From each window of neighbouring hashes the
smallest is chosen, the rightmost of equal ones, and kept with its position.  Two texts
that share a passage of at least ``window + k - 1`` words therefore share a chosen
hash, and its positions tell where; passages of fewer than ``k`` words never match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Positions take the low bits of a sort key: more than the words of the longest string that Spark can hold.
POSITION_BITS = 30


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _over_windows(items: Column, width: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over every ``width`` neighbours; fewer items than that make one window.

    Windows grow by joining two shorter ones, which may overlap, so it takes about
    log2(width) passes instead of ``width``.
    """
    def grow(spans: Column, covered: int) -> Column:
        if covered == width:
            return spans
        step = min(covered, width - covered)
        return _let(spans, lambda x: grow(F.zip_with(x, F.slice(x, step + 1, F.size(x)), combine), covered + step))

    return _let(items, lambda x: F.slice(grow(x, 1), 1, F.greatest(F.lit(1), F.size(x) - (width - 1))))


def winnow(text: Column, k: int = 5, window: int = 8) -> Column:
    """The chosen ``hash`` and ``position`` (a word's number from 0) pairs of a text, in order of position.

    Case is ignored, and words are separated by ASCII white space.  A text of fewer
    than ``k`` words is hashed as a whole.  A null or blank text has no fingerprint:
    the array is empty.
    """
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+", -1))
    grams = _over_windows(F.transform(words, lambda w: F.xxhash64(w)), k, lambda a, b: F.xxhash64(a, b))
    last = (1 << POSITION_BITS) - 1

    def choose(hashes: Column) -> Column:
        keys = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~last)).bitwiseOR(F.lit(last) - i))
        chosen = F.array_distinct(_over_windows(keys, window, lambda a, b: F.least(a, b)))
        places = F.transform(chosen, lambda x: (F.lit(last) - x.bitwiseAND(F.lit(last))).cast("int"))
        return F.transform(places, lambda p: F.struct(F.get(hashes, p).alias("hash"), p.alias("position")))

    return _let(grams, choose)


def likeness(a: Column, b: Column) -> Column:
    """The share of different hashes of two fingerprints that both have, 0 to 1; two empty ones are alike."""
    return _let(a["hash"], lambda x: _let(b["hash"], lambda y: _let(
        F.size(F.array_union(x, y)), lambda n: F.when(n == 0, 1.0).otherwise(F.size(F.array_intersect(x, y)) / n))))
