"""Pack tokenised documents into training sequences of a fixed size.

How documents combine depends on their lengths alone, and there are no more
lengths than a sequence has places.  So the plan is made on the histogram of
lengths: patterns of a few documents that fill a sequence are listed, non-negative
least squares finds how often to repeat each so that together they use up the
histogram, and what rounding leaves over is packed best fit first.  Spark then
numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import math
import os
import string
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelforge.llm.batches import in_small_batches
from reelforge.session import materialize

END_ID = 0
WORD_END = "</w>"
# Punctuation that the tokenizer parts from a word before it; an apostrophe can begin a piece such as 's.
MARKS = string.punctuation.replace("'", "")
# A word takes about 40 bytes.  Beyond so many, only those of the texts at hand are kept.
MAX_KNOWN = 200_000
PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long, ids binary"


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1``, ... of all runs, one run after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class TextCoder:
    """Token ids of many whole texts; distinct words are encoded once and kept as columns.

    The tokenizer lower-cases and never joins letters with punctuation after
    them, so a word is encoded without its marks.  Words of letters alone skip
    the tokenizer's normaliser and pattern, which would only lower-case them;
    they are encoded many at a time and parted again at their last pieces.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.plain = Tokenizer.from_file(tokenizer_file), Tokenizer.from_file(tokenizer_file)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith(WORD_END)]] = True
        self.known, self.ids, self.lengths = pa.array([], pa.string()), np.empty(0, "<u4"), np.empty(0, np.int64)

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-case words, and how many each has."""
        lines = [" ".join(words[at:at + 500]) for at in range(0, len(words), 500)]
        coded = [np.array(e.ids, dtype="<u4") for e in self.plain.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate([*coded, np.empty(0, "<u4")])
        lengths = np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)
        if len(lengths) != len(words):
            raise ValueError("the tokenizer does not end each word with a word-end piece")
        return ids, lengths

    def _learn(self, words: pa.Array) -> np.ndarray:
        """The places of distinct lower-case words among the known ones."""
        if len(self.known) > MAX_KNOWN:
            kept = pc.is_in(self.known, value_set=words)
            chosen = kept.to_numpy(zero_copy_only=False)
            starts = np.cumsum(self.lengths) - self.lengths
            self.known, self.ids = self.known.filter(kept), self.ids[_runs(starts[chosen], self.lengths[chosen])]
            self.lengths = self.lengths[chosen]
        new = words.filter(pc.invert(pc.is_in(words, value_set=self.known)))
        ids, lengths = self._encode_plain(new.to_pylist())
        self.known = pa.concat_arrays([self.known, new])
        self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        return pc.index_in(words, value_set=self.known).to_numpy(zero_copy_only=False)

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, and how many each has."""
        stems = pc.utf8_rtrim(words, MARKS)
        chosen = pc.utf8_is_alpha(stems).to_numpy(zero_copy_only=False).copy()
        # The lower case of a capital sigma depends on its place in the word, and that of a dotted capital I is two characters.
        other = np.flatnonzero(chosen & ~pc.string_is_ascii(stems).to_numpy(zero_copy_only=False))
        chosen[other] = [unicodedata.is_normalized("NFC", w) and "Σ" not in w and "İ" not in w for w in stems.take(pa.array(other)).to_pylist()]
        plain = pa.array(chosen)
        letters = pc.utf8_lower(stems.filter(plain)).dictionary_encode()
        # Marks are ASCII, so the last bytes of a word are its marks.
        marks = pc.if_else(plain, pc.replace_substring_regex(words, r"^.*[^!-&(-/:-@\[-`{-~]", ""), words)
        others = marks.dictionary_encode()
        places = self._learn(letters.dictionary)
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(others.dictionary.to_pylist(), add_special_tokens=False)]
        all_ids = np.concatenate([self.ids, np.array([i for e in coded for i in e], dtype="<u4")])
        all_lengths = np.concatenate([self.lengths, np.array([len(e) for e in coded] + [0], dtype=np.int64)])
        # Two parts for each word: its letters, or nothing, and then its marks, or the whole word.
        parts = np.full((len(words), 2), len(all_lengths) - 1)
        parts[chosen, 0] = places[letters.indices.to_numpy()]
        parts[:, 1] = len(self.lengths) + others.indices.to_numpy()
        starts = np.cumsum(all_lengths) - all_lengths
        return all_ids[_runs(starts[parts.ravel()], all_lengths[parts.ravel()])], all_lengths[parts].sum(axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts with an end id after each, and how many each text has."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = pc.list_flatten(words).dictionary_encode()
        ids, lengths = self._encode_distinct(coded.dictionary)
        ids, lengths = np.append(ids, np.uint32(END_ID)), np.append(lengths, 1)
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        order = np.insert(coded.indices.to_numpy(), ends, len(lengths) - 1)
        reached = np.cumsum(lengths[order])[ends + np.arange(len(ends))]
        return ids[_runs((np.cumsum(lengths) - lengths)[order], lengths[order])], np.diff(reached, prepend=0)


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """Whole texts as token ids with an end id after each, cut into pieces of at most ``size`` ids.

    Only texts that are longer than ``size`` are cut; a null or empty text is one
    piece with the end id alone.  Per piece: the document's id, ``piece`` (from 0),
    ``start`` (ids before it), ``length``, ``ids_crc32`` and ``ids``, both over
    little-endian unsigned 32-bit ids; ``ids`` is null without ``with_ids``.
    The tokenizer is a word-level BPE that drops white space; ``tokenizer_file``
    must exist under the same path on every executor.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder = TextCoder(tokenizer_file)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, totals = coder.encode(batch.column(1))
            counts = -(-totals // size)
            source = np.repeat(np.arange(len(totals)), counts)
            piece = _runs(np.zeros(len(totals), np.int64), counts)
            lengths = np.minimum(totals[source] - piece * size, size)
            ends = np.cumsum(lengths)
            data = memoryview(ids.tobytes())
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
            kept = pa.nulls(len(ends), pa.binary())
            if with_ids:
                offsets = np.concatenate([[0], 4 * ends]).astype(np.int64)
                kept = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source)), pa.array(piece, pa.int32()), pa.array(piece * size), pa.array(lengths),
                 pa.array(sums, pa.int64()), kept],
                [id_col, "piece", "start", "length", "ids_crc32", "ids"])

    wanted = in_small_batches(docs).select(F.col(id_col), F.col(text_col).cast("string"))
    kind = wanted.schema[0].dataType.simpleString()
    return wanted.mapInArrow(cut, f"`{id_col}` {kind}, {PIECE_SCHEMA}")


@dataclass
class PackingPlan:
    """Where the pieces go: one row per slot of a pattern, sorted by length and first rank.

    Pieces of ``length`` with ranks from ``rank`` on go to consecutive sequences
    from ``sequence`` on, each at ``offset``.
    """

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = lambda length, rank: length.astype(np.int64) << 44 | rank.astype(np.int64)
        slot = np.searchsorted(key(self.length, self.rank), key(lengths, ranks), side="right") - 1
        return self.sequence[slot] + ranks - self.rank[slot], self.offset[slot]


def list_patterns(lengths: np.ndarray, size: int, per_length: int = 4) -> np.ndarray:
    """Patterns of up to four documents that fill a sequence as well as the given lengths allow.

    Every length is combined with partners spread evenly over the lengths that
    still fit; the longest lengths that fit fill up the rest.  Rows have places
    in ``lengths``, and -1 for none.
    """
    first = np.repeat(np.arange(len(lengths)), per_length)
    fits = np.searchsorted(lengths, size - lengths[first], side="right")
    second = np.where(fits > 0, (fits * np.tile(np.arange(1, per_length + 1) / per_length, len(lengths))).astype(int).clip(1) - 1, -1)
    columns, room = [first, second], size - lengths[first] - np.where(second >= 0, lengths[second], 0)
    for _ in range(2):
        following = np.searchsorted(lengths, room, side="right") - 1
        columns.append(following)
        room = room - np.where(following >= 0, lengths[following], 0)
    return np.unique(np.sort(np.stack(columns, axis=1), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeats of the patterns that come closest to ``counts`` in least squares.

    Multiplicative updates keep the repeats non-negative and never raise the error.
    """
    used = patterns >= 0
    apply = lambda x: np.bincount(patterns[used], np.broadcast_to(x[:, None], patterns.shape)[used], len(counts))
    back = lambda y: np.where(used, y[patterns], 0).sum(axis=1)
    repeats, target = np.full(len(patterns), counts.sum() / max(1, used.sum())), back(counts.astype(float))
    for _ in range(steps):
        repeats *= target / np.maximum(back(apply(repeats)), 1e-12)
    return repeats


def plan_packing(histogram: dict[int, int], size: int) -> PackingPlan:
    """Use up ``histogram`` (pieces by length) in as few sequences of ``size`` as the method finds."""
    lengths = np.array(sorted(histogram), dtype=np.int64)
    if not len(lengths):
        return PackingPlan(*[np.empty(0, np.int64)] * 4, 0)
    if lengths[0] < 1 or lengths[-1] > size:
        raise ValueError(f"lengths must be from 1 to {size}")
    left = np.array([histogram[n] for n in lengths.tolist()], dtype=np.int64)
    patterns = list_patterns(lengths, size)
    fills = np.where(patterns >= 0, lengths[patterns], 0).sum(axis=1) == size
    chosen: list[tuple[list[int], int]] = []
    if fills.any():
        repeats = np.floor(fit_repeats(patterns[fills], left)).astype(np.int64)
        for row in np.argsort(-repeats, kind="stable"):
            if not repeats[row]:
                break
            places, uses = np.unique(patterns[fills][row][patterns[fills][row] >= 0], return_counts=True)
            if times := min(repeats[row], (left[places] // uses).min()):
                left[places] -= times * uses
                chosen.append((np.repeat(places, uses).tolist(), int(times)))
    while (present := np.flatnonzero(left)).size:
        # Best fit: the longest piece left, then always the longest that still fits; repeated while pieces last.
        free, places, taken = size, [], left.copy()
        while (fit := np.searchsorted(lengths[present], free, side="right")) and (open_ := present[:fit][taken[present[:fit]] > 0]).size:
            places.append(int(open_[-1]))
            taken[places[-1]] -= 1
            free -= int(lengths[places[-1]])
        used, uses = np.unique(places, return_counts=True)
        times = int((left[used] // uses).min())
        left[used] -= times * uses
        chosen.append((places, times))
    slots, ranks, sequence = [], np.zeros(len(lengths), dtype=np.int64), 0
    for places, times in chosen:
        offset = 0
        for place in places:
            slots.append((int(lengths[place]), int(ranks[place]), sequence, offset))
            ranks[place] += times
            offset += int(lengths[place])
        sequence += times
    return PackingPlan(*np.array(sorted(slots), dtype=np.int64).T, sequence)


def pack_pieces(pieces: DataFrame, size: int = 2048, rows_per_bucket: int = 100_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no piece is cut, dropped or overlapped.

    ``pieces`` has ``length`` (1 to ``size``); other columns may hold anything,
    and repeated rows are packed like others.  Each sequence is filled from 0 on
    without a gap.  The pieces are stored with a row number, and only that and the
    length are ranked and placed; token ids meet their places in one last join.
    Pieces of one length are ranked in buckets of about ``rows_per_bucket``, so a
    very common length is shared by many tasks.  What reaches the driver is one
    count per length and the plan, both bounded by ``size``.
    """
    stored = materialize(pieces.select(F.struct("*").alias("row"), "length", F.monotonically_increasing_id().alias("row_no")), "pieces")
    n_buckets = max(1, math.ceil(stored.count() / rows_per_bucket))
    keyed = stored.select("row_no", "length", F.pmod(F.xxhash64("row_no"), F.lit(n_buckets)).alias("bucket"))
    counts = keyed.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    plan = plan_packing({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(lengths.to_numpy(), ranks.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    order = Window.partitionBy("length", "bucket").orderBy("row_no")
    ranked = keyed.withColumn("rank", F.row_number().over(order) - 1).join(shifts, ["length", "bucket"])
    places = ranked.select("row_no", place("length", F.col("rank") + F.col("shift")).alias("at"))
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Hashing the narrow side leaves the wide one unsorted.
    return stored.select("row_no", "row").join(places.hint("shuffle_hash"), "row_no").select(
        *[F.col(f"row.`{c}`") for c in kept], "at.sequence_id", "at.offset")
