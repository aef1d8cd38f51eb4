"""Sample different SentencePiece segmentations of a text, without replacement.

A text can be cut into vocabulary pieces in many ways, which form a lattice.  A
model trained on several of them is less sensitive to how words are cut.  Adding
Gumbel noise to the log-probability of every path and taking the k best gives k
different paths, drawn without replacement.  The search never lists all paths: it
knows the best noisy value in a whole group of paths, always opens the best group,
and splits off as new groups the paths that leave the one found at each piece.

Texts are searched many at a time.  Each opens its best group in every round, and
all their words then take their steps through the lattice together.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.llm.batches import in_small_batches

SPACE = "▁"
TEXTS_AT_ONCE = 250
# The branches of a vocabulary are looked up in a table of 2**SLOT_BITS slots.
SLOT_BITS, SPREAD = 20, 0x1E3779B97F4A7C15
# Stands after the last character of a word; no piece has it.
NO_CHAR = 2**21 - 1


class Vocabulary:
    """Pieces with their ids and scores, as a trie whose branches are looked up many at a time."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: Sequence[int], byte_score: float) -> None:
        branches, ends = {}, [(-1, 0.0)]
        for piece, end in pieces.items():
            state = 0
            for char in piece:
                state = branches.setdefault(state << 21 | ord(char), len(ends))
                if state == len(ends):
                    ends.append((-1, 0.0))
            ends[state] = end
        self.keys, self.states = np.array(sorted(branches.items()), dtype=np.int64).reshape(-1, 2).T.copy()
        slots = self._slots(self.keys)
        self.table = np.zeros(2**SLOT_BITS, np.int32)
        self.table[slots] = np.where(np.bincount(slots)[slots] > 1, -1, np.arange(len(slots)))
        self.ids, self.scores = np.array([e[0] for e in ends]), np.array([e[1] for e in ends])
        self.byte_ids, self.byte_score = byte_ids, byte_score

    @classmethod
    def from_file(cls, model_file: str) -> Vocabulary:
        """A BPE vocabulary is in the order of its merges, so a piece's probability is
        taken to fall with its rank, as word frequencies do."""
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=model_file)
        ranked = [i for i in range(processor.get_piece_size())
                  if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))
                  and SPACE not in processor.id_to_piece(i)[1:]]
        pieces = {processor.id_to_piece(i): (i, -math.log(rank + 2)) for rank, i in enumerate(ranked)}
        return cls(pieces, [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], -math.log(len(ranked) + 2))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys * SPREAD >> (63 - SLOT_BITS) & (2**SLOT_BITS - 1)

    def follow(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The states after one more character, or -1."""
        keys = states << 21 | chars
        at = self.table[self._slots(keys)]
        # Branches that share a slot are searched for among all.
        shared = np.flatnonzero(at < 0)
        at[shared] = np.minimum(np.searchsorted(self.keys, keys[shared]), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.states[at], -1)


class Lattice:
    """The lattices of many words.

    Every character is a node, followed by one without choices at the end of each
    word.  Nodes equally far from the ends of their words lie together, those of long
    words first, so that one step through all words reads memory in order.  The
    choices of a node lie together, from ``first`` on; each has its piece, the node
    after it, its probability there, and the log of that of all the others.
    A character without a piece is spelled in byte pieces over nodes of its own.
    """

    def __init__(self, words: pa.StringArray, vocabulary: Vocabulary) -> None:
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)[order]
        # How many words have a node so far from their end, and the first of these nodes.
        counts = len(words) - np.concatenate([[0], np.cumsum(np.bincount(lengths))])[:-1]
        column = np.concatenate([[0], np.cumsum(counts)])
        self.roots = np.empty(len(words), np.int64)
        self.roots[order] = column[lengths[order]] + np.arange(len(words))
        inner, n_ends = int(column[-1]), len(words)
        following = np.arange(inner) - np.repeat(np.concatenate([[0], counts[:-1]]), counts)
        joined = pc.binary_join(pa.LargeListArray.from_arrays([0, len(words)], words), "")[0].as_py()
        text = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        chars = np.full(inner, NO_CHAR, np.int64)
        for back, (a, b) in enumerate(zip(column[1:-1].tolist(), column[2:].tolist()), 1):
            chars[a:b] = text[ends[:b - a] - back]

        # By size of the piece; no node has two choices of one size.
        found, at = [], np.arange(n_ends, inner)
        end, states = at, np.zeros(len(at), np.int64)
        while len(at):
            states = vocabulary.follow(states, chars[end])
            on = np.flatnonzero(states >= 0)
            at, end, states = at[on], following[end[on]], states[on]
            ids = vocabulary.ids[states]
            hit = np.flatnonzero(ids >= 0)
            found.append((at[hit], end[hit], ids[hit], vocabulary.scores[states[hit]]))
        unspelled = np.ones(inner, dtype=bool)
        unspelled[:n_ends] = False
        if found:
            unspelled[found[0][0]] = False
        places = np.flatnonzero(unspelled)
        spelled = [[vocabulary.byte_ids[b] for b in chr(char).encode("utf-8")] for char in chars[places].tolist()]
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        found.append((places, following[places], np.array([ids[0] for ids in spelled], np.int64), vocabulary.byte_score * sizes))

        self.degree = np.ones(inner + int((sizes - 1).sum()), np.int64)
        self.degree[:inner] = 0
        for start, *_ in found:
            self.degree[start] += 1
        self.first = np.cumsum(self.degree) - self.degree
        n = int(self.degree.sum())
        self.start = np.repeat(np.arange(len(self.degree), dtype=np.int32), self.degree)
        self.after, self.piece = np.zeros(n, np.int64), np.zeros(n, np.int32)
        self.log_chance, free = np.zeros(n), self.first.copy()
        # Long pieces are likelier, so they come first.
        for start, end, ids, scores in reversed(found):
            place = free[start]
            free[start] = place + 1
            self.after[place], self.piece[place], self.log_chance[place] = end, ids, scores

        # From the ends of all words back to their beginnings: the weight of all paths from a node.
        weight, choices = np.zeros(inner), np.append(self.first, n)[column].tolist()
        for back, (a, b) in enumerate(zip(choices[1:-1], choices[2:]), 1):
            nodes = slice(column[back], column[back + 1])
            self.log_chance[a:b] += weight[self.after[a:b]]
            weight[nodes] = np.logaddexp.reduceat(self.log_chance[a:b], self.first[nodes] - a)
        self.log_chance[:choices[-1]] -= np.repeat(weight, self.degree[:inner])

        node = inner
        for place, ids in zip(places.tolist(), spelled):
            choice = self.first[place]
            for piece in ids[1:]:
                follower = self.first[node]
                self.after[follower], self.piece[follower] = self.after[choice], piece
                self.after[choice] = node
                choice, node = follower, node + 1
        self.chance = np.exp(self.log_chance)
        degree = np.repeat(self.degree, self.degree)
        others = np.where(degree > 1, 1 - self.chance, 0.0)
        # Next to a near certain choice the others' small sum would be lost in rounding.
        sure = np.flatnonzero((degree > 1) & (self.chance > 0.9))
        others[sure], turn = 0.0, 1
        while len(sure := sure[degree[sure] > turn]):
            first = self.first[self.start[sure]]
            others[sure] += self.chance[first + (sure - first + turn) % degree[sure]]
            turn += 1
        with np.errstate(divide="ignore"):
            self.log_others = np.log(others)

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random choices from each node to the end of its word, one after another, and how many each took."""
        degree, steps, counts = self.degree[nodes], [], np.zeros(len(nodes), np.int64)
        at = np.flatnonzero(degree)
        node, degree = nodes[at], degree[at]
        while len(at):
            choice = self.first[node]
            still = np.flatnonzero(degree > 1)
            trial, left = choice[still], uniform(keys[at[still]], len(steps))
            last = trial + degree[still] - 1
            while len(still):
                left -= self.chance[trial]
                on = np.flatnonzero((left >= 0) & (trial < last))
                still, trial, last, left = still[on], trial[on] + 1, last[on], left[on]
                choice[still] = trial
            steps.append((at, choice))
            node = self.after[choice]
            degree = self.degree[node]
            counts[at[degree == 0]] = len(steps)
            on = np.flatnonzero(degree)
            at, node, degree = at[on], node[on], degree[on]
        first, path = np.cumsum(counts) - counts, np.empty(counts.sum(), np.int32)
        for n, (at, choice) in enumerate(steps):
            path[first[at] + n] = choice
        return path, counts


def uniform(keys: np.ndarray, number: int) -> np.ndarray:
    """A random number between 0 and 1 for every key, always the same for one key and ``number``."""
    x = keys + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    x >>= np.uint64(11)
    return x * 2.0**-53 + 2.0**-54


@dataclass
class Sample:
    path: np.ndarray
    log_prob: float
    noisy: float
    log_inclusion: float = 0.0


@dataclass
class Search:
    """The search in one text: ``words`` are places in the lattice's list of words."""

    words: np.ndarray
    key: int
    samples: list[Sample] = field(default_factory=list)
    # Paths that share the first steps of a known path and then take none of the excluded choices.
    groups: list[tuple[float, int, np.ndarray, int, float, tuple[int, ...]]] = field(default_factory=list)
    made: int = 0

    def first_key(self, purpose: int) -> int:
        """Where the keys for random numbers begin that no other purpose gets (see :func:`spread_keys`)."""
        return (self.key + purpose * 0xA0761D6478BD642F) % 2**64

    def add_group(self, value: float, path: np.ndarray, step: int, log_prob: float, excluded: tuple[int, ...]) -> None:
        heapq.heappush(self.groups, (-value, self.made, path, step, log_prob, excluded))
        self.made += 1


def spread_keys(first: Sequence[int], sizes: np.ndarray) -> np.ndarray:
    """For each text as many keys for random numbers as ``sizes`` says, from its first one on."""
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95) + np.repeat(np.array(first, dtype=np.uint64), sizes)


def sample_segmentations(searches: Sequence[Search], lattice: Lattice, k: int) -> None:
    """Find ``k`` different paths of every text, in the order of their noisy values; all paths if there are fewer.

    ``log_inclusion`` is the log of the probability that a path is among the
    ``k``, given the best noisy value outside them; it is 0 if all paths are taken.
    """
    nothing = np.empty(0, np.int32)
    chances_for = lambda purpose: uniform(np.array([s.first_key(purpose) for s in searches], np.uint64), 0).tolist()
    for search, chance in zip(searches, chances_for(0)):
        search.add_group(-math.log(-math.log(chance)), nothing, 0, 0.0, ())
    for turn in range(k):
        opened, nodes = [], []
        for search, chance in zip(searches, chances_for(3 * turn + 1)):
            if not search.groups:
                continue
            negative, _, path, step, before, excluded = heapq.heappop(search.groups)
            head, rest, starts, chosen = path[:step], 0.0, lattice.roots[search.words], nothing
            if excluded:
                node = lattice.start[path[step]]
                options = [c for c in range(lattice.first[node], lattice.first[node] + lattice.degree[node]) if c not in excluded]
                chances = np.cumsum(lattice.chance[options])
                pick = int(np.searchsorted(chances, chance * chances[-1], side="right"))
                choice = options.pop(min(pick, len(options) - 1))
                rest, chosen = float(lattice.chance[options].sum()), np.array([choice], np.int32)
                word = np.count_nonzero(lattice.degree[lattice.after[head]] == 0)
                starts = np.append(lattice.after[choice], starts[word + 1:])
            opened.append((search, -negative, head, chosen, before, excluded, rest))
            nodes.append(starts)
        if not opened:
            break
        sizes = np.fromiter(map(len, nodes), np.int64, len(nodes))
        steps, counts = lattice.walk(np.concatenate(nodes), spread_keys([o[0].first_key(3 * turn + 2) for o in opened], sizes))
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *sizes])].tolist()
        # The new steps of all texts, one text after another.
        new = np.concatenate([part for o, a, b in zip(opened, ends, ends[1:]) for part in (o[3], steps[a:b])])
        sizes = np.diff(ends) + np.fromiter((len(o[3]) for o in opened), np.int64, len(opened))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        logs = lattice.log_chance[new]
        reached = np.empty(len(new))
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            np.cumsum(logs[a:b], out=reached[a:b])
        reached += np.repeat([o[4] for o in opened], sizes)
        earlier = reached - logs
        # The highest noisy value in each group that leaves a path at a step, given that it is below that of the group opened.
        mass = lattice.log_others[new]
        split = [i for i, o in enumerate(opened) if o[5]]
        mass[ends[split]] = [math.log(opened[i][6]) if opened[i][6] > 0 else -math.inf for i in split]
        mass += earlier
        noise = -np.log(uniform(spread_keys([o[0].first_key(3 * turn + 3) for o in opened], sizes), 0))
        values = mass - np.log(np.exp(mass - np.repeat([o[1] for o in opened], sizes)) + noise)
        ends = ends.tolist()
        for (search, bound, head, _, before, excluded, _), a, b in zip(opened, ends, ends[1:]):
            path = np.concatenate([head, new[a:b]])
            search.samples.append(Sample(path, float(reached[b - 1]) if b > a else before, bound))
            wanted, own = k + 1 - len(search.samples), values[a:b]
            best = np.argpartition(-own, wanted - 1)[:wanted] if len(own) > wanted else np.arange(len(own))
            for at in best.tolist():
                if own[at] > -math.inf:
                    out = (*(excluded if at == 0 else ()), int(new[a + at]))
                    search.add_group(float(own[at]), path, len(head) + at, float(earlier[a + at]), out)
    for search in searches:
        if search.groups:
            threshold = -search.groups[0][0]
            for s in search.samples:
                rate = math.exp(min(s.log_prob - threshold, 700.0))
                s.log_inclusion = math.log(-math.expm1(-rate)) if rate > 1e-12 else s.log_prob - threshold


def search_texts(texts: pa.Array, noise: Sequence[int], vocabulary: Vocabulary, k: int) -> tuple[list[Search], Lattice]:
    """Sampled paths of every text.  No piece reaches over a space, so each distinct word has one lattice."""
    texts = pc.fill_null(texts, "")
    words = pc.split_pattern(pc.replace_substring(texts, SPACE, " "), " ")
    coded = pc.list_flatten(words).dictionary_encode()
    lattice = Lattice(pc.binary_join_element_wise(SPACE, coded.dictionary, ""), vocabulary)
    codes, ends = coded.indices.to_numpy(), np.cumsum(pc.list_value_length(words).to_numpy()).tolist()
    searches = [Search(codes[a:b] if size else codes[:0], key)
                for a, b, size, key in zip([0, *ends], ends, pc.binary_length(texts).to_pylist(), noise)]
    sample_segmentations(searches, lattice, k)
    return searches, lattice


def sampled_encodings(rows: DataFrame, key_cols: Sequence[str], text_col: str, model_file: str, k: int = 4,
                      seed: int = 0) -> DataFrame:
    """Up to ``k`` different segmentations of every whole text, best noisy value first.

    Returns the key columns, ``sample`` (from 0), ``ids``, ``log_prob`` (of the
    segmentation) and ``log_inclusion``.  The noise depends on the key columns
    and ``seed`` alone, so a retried task gives the same rows.  A null or empty
    text has one segmentation, without ids.  ``model_file`` must exist under the
    same path on every executor.
    """
    names = [*key_cols, "sample", "ids", "log_prob", "log_inclusion"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.from_file(model_file)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                searches, lattice = search_texts(part.column(1), part.column(0).to_pylist(), vocabulary, k)
                found = [(row, n, s) for row, search in enumerate(searches) for n, s in enumerate(search.samples)]
                source, numbers, samples = zip(*found)
                ids = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *[len(s.path) for s in samples]]), pa.int32()),
                    pa.array(lattice.piece[np.concatenate([s.path for s in samples])]))
                columns = [pa.array(numbers, pa.int32()), ids, pa.array([s.log_prob for s in samples]), pa.array([s.log_inclusion for s in samples])]
                keys = [part.column(i + 2).take(pa.array(source)) for i in range(len(key_cols))]
                yield pa.RecordBatch.from_arrays([*keys, *columns], names)

    wanted = in_small_batches(rows).select(
        F.xxhash64(F.lit(seed), *key_cols).alias("_noise"), F.col(text_col).cast("string").alias("_text"), *key_cols)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema[2:])
    return wanted.mapInArrow(run, f"{kinds}, sample int, ids array<int>, log_prob double, log_inclusion double")


def decode(ids: Column, model_file: str) -> Column:
    """The text that an array of piece ids spells; any segmentation of a text gives that text back.

    Null ids give null, and an empty array an empty text.
    """
    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            yield pa.array([None if x is None else processor.decode(x) for x in batch.to_pylist()], pa.string())

    return run(ids)
