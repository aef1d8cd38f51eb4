"""Find passages that repeat themselves, and keep each repeated part once.

A run is a stretch of words in which words one period apart are equal and that
can't be made longer on either side.  Every run holds a Lyndon word as long as its
period, under the order of the words or under the opposite order.  So for each word
the longest Lyndon word that starts there is tried as a root and extended to both
sides.  How far two places agree comes from a suffix tree of the words and one of the
words in reverse: the agreement is the depth of the lowest common ancestor of two
leaves, read off an Euler tour of the tree in constant time.

Trees are built for the parts of a text that can hold a run.  In a run that repeats
often enough every short sequence of words occurs again, so a sequence that the text
has only once ends such a part.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

RUNS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>"


def suffix_tree(symbols: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Ukkonen's tree: where each node's edge starts and ends in ``symbols``, and its children by first symbol.

    The last symbol must occur nowhere else.  Node 0 is the root; a leaf has no children.
    """
    n = len(symbols)
    start, end, link = [0], [0], [0]
    children: list[dict[int, int] | None] = [{}]
    node = edge = length = waiting = 0
    for place, symbol in enumerate(symbols):
        waiting += 1
        inner = 0
        while waiting:
            if not length:
                edge = place
            below = children[node]
            first = symbols[edge]
            child = below.get(first)
            if child is None:
                below[first] = len(start)
                start.append(place)
                end.append(n)
                link.append(0)
                children.append(None)
                if inner:
                    link[inner] = node
                inner = 0
            else:
                size = end[child] - start[child]
                if length >= size:
                    edge += size
                    length -= size
                    node = child
                    continue
                middle = start[child] + length
                if symbols[middle] == symbol:
                    length += 1
                    if inner:
                        link[inner] = node
                    break
                split = len(start)
                start += [start[child], place]
                end += [middle, n]
                link += [0, 0]
                children += [{symbols[middle]: child, symbol: split + 1}, None]
                start[child] = middle
                below[first] = split
                if inner:
                    link[inner] = split
                inner = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = place - waiting + 1
    return start, end, children


class CommonPrefixes:
    """Tells how many symbols two suffixes of ``symbols`` share, for many pairs at once.

    Symbols are positive; the end of the text counts as symbol 0.  ``order`` has the
    places of the suffixes in sorted order, and ``end_last`` the same if the end of the
    text came after every symbol.
    """

    def __init__(self, symbols: list[int]) -> None:
        start, end, children = suffix_tree([*symbols, 0])
        n = len(symbols) + 1
        tour, first, order = [], [0] * n, []
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if node >= 0 and (below := children[node]) is not None:
                for i, symbol in enumerate(sorted(below, reverse=True)):
                    if i:
                        stack.append((-1, depth))
                    child = below[symbol]
                    stack.append((child, depth + end[child] - start[child]))
            elif node >= 0:
                first[n - depth] = len(tour)
                order.append(n - depth)
            tour.append(depth)
        self.order = order
        self.end_last = self._with_end_last(children, start, end, n)
        self.first = np.array(first)
        self.least = [np.array(tour, dtype=np.int32)]
        while 2 << len(self.least) - 1 <= len(tour):
            half, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(half[:-step], half[step:]))

    @staticmethod
    def _with_end_last(children: list, start: list[int], end: list[int], n: int) -> list[int]:
        found, stack = [], [(0, 0)]
        while stack:
            node, depth = stack.pop()
            below = children[node]
            if below is None:
                found.append(n - depth)
                continue
            if 0 in below:
                stack.append((below[0], depth + end[below[0]] - start[below[0]]))
            for symbol in sorted(below, reverse=True):
                if symbol:
                    stack.append((below[symbol], depth + end[below[symbol]] - start[below[symbol]]))
        return found

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        left, right = np.minimum(self.first[a], self.first[b]), np.maximum(self.first[a], self.first[b]) + 1
        level = np.frexp(right - left)[1] - 1
        out = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][left[at]], self.least[k][right[at] - (1 << k)])
        return out


def _next_lower(order: list[int]) -> np.ndarray:
    """For each place the next one whose suffix comes earlier in ``order``; the longest Lyndon word there ends before it."""
    rank = [0] * len(order)
    for i, place in enumerate(order):
        rank[place] = i
    following, open_places = [len(order) - 1] * len(order), []
    for place, r in enumerate(rank):
        while open_places and rank[open_places[-1]] > r:
            following[open_places.pop()] = place
        open_places.append(place)
    return np.array(following[:-1], dtype=np.int64)


def runs_between(symbols: list[int], min_length: int, min_exponent: int) -> set[tuple[int, int, int]]:
    """All runs of ``symbols``, positive numbers, as (start, length, period)."""
    n = len(symbols)
    ahead = CommonPrefixes(symbols)
    at = np.arange(n)
    # The end of the text comes first under either order, so under the opposite one it is the last of the places turned round.
    roots = [_next_lower(ahead.order), _next_lower(ahead.end_last[::-1])]
    starts, stops = np.concatenate([at, at]), np.concatenate(roots)
    longer = ahead.shared(starts, stops)
    del ahead
    behind = CommonPrefixes(symbols[::-1]).shared(n - starts, n - stops)
    period, length = stops - starts, stops + longer - starts + behind
    kept = length >= np.maximum(min_length, min_exponent * period)
    return set(zip((starts - behind)[kept].tolist(), length[kept].tolist(), period[kept].tolist(), strict=True))


def repeated_parts(words: Sequence[Hashable], min_length: int, min_exponent: int) -> list[tuple[int, int]]:
    """The parts, as start and end, that hold every run; all short sequences in them occur at least twice.

    A sequence of k words in a run of length L and period p occurs again one period
    before or after if L >= 2 p + k.
    """
    n, k = len(words), min_length - 2 * min_length // min_exponent
    if n < min_length:
        return []
    if k < 1:
        return [(0, n)]
    windows, covered = np.fromiter(map(hash, words), dtype=np.int64, count=n).view(np.uint64), 1
    while covered < k:
        step = min(covered, k - covered)
        mixed = (windows ^ (windows >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        windows, covered = mixed[:-step] + windows[step:], covered + step
    ordered = np.sort(windows)
    if not (ordered[1:] == ordered[:-1]).any():
        return []
    order = np.argsort(windows)
    same = np.concatenate([[False], windows[order][1:] == windows[order][:-1], [False]])
    again = np.zeros(len(windows) + 2, dtype=np.int8)
    again[order + 1] = same[1:] | same[:-1]
    change = np.diff(again)
    parts = zip(np.flatnonzero(change == 1).tolist(), (np.flatnonzero(change == -1) + k - 1).tolist(), strict=True)
    return [(a, b) for a, b in parts if b - a >= min_length]


def find_runs(words: Sequence[Hashable], min_length: int = 24, min_exponent: int = 3) -> list[tuple[int, int, int]]:
    """Runs of at least ``min_length`` words and ``min_exponent`` periods as (start, length, period), by start, then period."""
    found = []
    for a, b in repeated_parts(words, min_length, min_exponent):
        numbers: dict[Hashable, int] = {}
        symbols = [numbers.setdefault(w, len(numbers) + 1) for w in words[a:b]]
        found += [(a + start, length, period) for start, length, period in runs_between(symbols, min_length, min_exponent)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with only the first period of every run."""
    if not runs:
        return words
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [w for w, k in zip(words, kept.tolist(), strict=True) if k]


def collapse_runs(text: Column, min_length: int = 24, min_exponent: int = 3) -> Column:
    """A struct of ``runs`` and of ``text``, the words that are left, joined by one space.

    ``runs`` lists start (a word's number from 0), length and period.  Words are
    separated by ASCII white space.  A null or blank text has no runs and becomes
    empty.  A text is read whole; a part of it that repeats needs about 1 KB of
    memory a word while it is searched.
    """
    if min_exponent < 2 or min_length < 1:
        raise ValueError("a run has at least two periods and one word")

    @F.arrow_udf(RUNS_TYPE)
    def run(texts: pa.Array) -> pa.Array:
        spans, kept = [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = (text or b"").split()  # of bytes: at ASCII white space alone
            runs = find_runs(words, min_length, min_exponent)
            spans.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            kept.append(b" ".join(without_repeats(words, runs)))
        span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary()).cast(pa.string())], names=["runs", "text"])

    return run(text)
