"""Score texts with a Katz backoff language model that Spark counts and stores.

For every order the model has a table of n-grams and a table of backoff weights.
A seen n-gram gets its Good-Turing discounted share of its context.  What the
discounts free is given to the words not seen there, in proportion to the next
lower order; the weight is set so that each context's probabilities sum to 1.
Below single words lies a uniform distribution over all known words and one
unknown word.

Scoring goes down the orders: each table answers for the tokens it has seen, and
only the rest, with its context's backoff weight added, goes on to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.llm.batches import in_small_batches
from reelforge.session import materialize

END, START = xxhash.xxh64_intdigest(b" end"), xxhash.xxh64_intdigest(b" start")
MIX = np.uint64(0x9E3779B97F4A7C15)


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint64).view(np.int64)


def text_tokens(texts: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row of each token, and hashes of the token and of its last 1 to ``order - 1`` words.

    Words are runs without ASCII white space, with A-Z in lower case; each text
    ends with an end token, and contexts reach back to a start mark.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat, row = pc.list_flatten(words), pc.list_parent_indices(words).to_numpy()
    coded = flat.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    row, token = row[filled], hashes[coded.indices.to_numpy()][filled]
    ends = np.cumsum(np.bincount(row, minlength=len(texts)))
    token, row = np.insert(token, ends, np.uint64(END)), np.insert(row, ends, np.arange(len(texts)))
    first = np.concatenate([[0], ends[:-1] + np.arange(1, len(texts))]).astype(np.int64)
    place = np.arange(len(token)) - first[row]
    columns, context = [_signed(token)], np.zeros(len(token), np.uint64)
    for back in range(1, order):
        earlier = np.full(len(token), np.uint64(START))
        earlier[back:] = np.where(place[back:] >= back, token[:-back], np.uint64(START))
        context = (context ^ earlier) * MIX
        context ^= context >> np.uint64(29)
        columns.append(_signed(context))
    return row, columns


def token_rows(docs: DataFrame, order: int, id_col: str, text_col: str) -> DataFrame:
    """One row per token: ``id``, ``word``, and ``context1`` (no word, always 0) to ``context<order>``."""
    names = ["id", "word", *[f"context{m}" for m in range(2, order + 1)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                row, columns = text_tokens(part.column(1), order)
                ids = part.column(0).take(pa.array(row))
                table = pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names)
                yield from (table.slice(at, 100_000) for at in range(0, len(row), 100_000))

    wanted = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = wanted.schema["id"].dataType.simpleString()
    rows = wanted.mapInArrow(run, f"id {kind}, " + ", ".join(f"{n} long" for n in names[1:]))
    return rows.withColumn("context1", F.lit(0).cast("long"))


def discounts(frequencies: dict[int, int], k: int = 5) -> dict[int, float]:
    """Good-Turing discount of counts 1 to ``k``, from how many n-grams have each count.

    ``k`` is lowered until all discounts lie between 0 and 1.  If none are left,
    as in very small or odd corpora, a half is taken off every count up to 5.
    """
    n = lambda r: frequencies.get(r, 0)
    for top in range(k, 0, -1):
        if not all(n(r) for r in range(1, top + 1)):
            continue
        common = (top + 1) * n(top + 1) / n(1)
        if common >= 1:
            continue
        found = {r: ((r + 1) * n(r + 1) / (r * n(r)) - common) / (1 - common) for r in range(1, top + 1)}
        if all(0 < d < 1 for d in found.values()):
            return found
    return {r: (r - 0.5) / r for r in range(1, 6)}


@dataclass
class KatzModel:
    """``grams[m]``: context, word, word_count, log_prob; ``backoffs[m]``: context, log_backoff."""

    grams: dict[int, DataFrame]
    backoffs: dict[int, DataFrame]
    n_tokens: int
    n_words: int


def train_katz_model(docs: DataFrame, order: int = 2, id_col: str = "doc_id", text_col: str = "text") -> KatzModel:
    """Count all texts of ``docs`` in one pass and store the model's tables."""
    contexts = [f"context{m}" for m in range(1, order + 1)]
    longest = token_rows(docs, order, id_col, text_col).groupBy("word", *contexts).agg(F.count("*").alias("count"))
    longest = materialize(longest, f"counts-{order}")
    model = KatzModel({}, {}, 0, 0)
    for m in range(1, order + 1):
        counts = longest.withColumnRenamed(f"context{m}", "context").withColumn("shorter", F.col(f"context{m - 1}" if m > 1 else "context"))
        if m < order:
            counts = materialize(counts.groupBy("context", "shorter", "word").agg(F.sum("count").alias("count")), f"counts-{m}")
        if m == 1:
            model.n_tokens, model.n_words = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
            known = counts.withColumns({"lower_log": F.lit(-float(np.log10(model.n_words + 1))), "word_count": F.col("count")})
        else:
            lower = model.grams[m - 1].select(F.col("context").alias("shorter"), "word", F.col("log_prob").alias("lower_log"), "word_count")
            known = counts.join(lower, ["shorter", "word"])
        rare = counts.filter("count <= 6").groupBy("count").agg(F.count("*").alias("n")).collect()
        kept = F.lit(1.0)
        for r, share in discounts({r["count"]: r["n"] for r in rare}).items():
            kept = F.when(F.col("count") == r, share).otherwise(kept)
        known = known.withColumn("kept", kept * F.col("count"))
        model.backoffs[m], model.grams[m] = _stored_order(known, m)
    return model


def _stored_order(known: DataFrame, m: int) -> tuple[DataFrame, DataFrame]:
    """Backoff weights of all contexts, and the discounted probabilities of their words."""
    sums = known.groupBy("context").agg(
        F.sum("count").alias("total"), F.sum("kept").alias("kept"), F.sum(F.pow(F.lit(10.0), "lower_log")).alias("lower"))
    # Where all counts are too high for a discount nothing is left for other words, so one more count is set aside.
    total = F.col("total") + F.when(F.col("total") - F.col("kept") < 1e-9, 1).otherwise(0)
    sums = sums.select("context", total.alias("total"), "kept", "lower").select(
        "context", "total", F.log10((1 - F.col("kept") / F.col("total")) / F.greatest(1 - F.col("lower"), F.lit(1e-12))).alias("log_backoff"))
    sums = materialize(sums, f"backoffs-{m}")
    grams = known.join(sums, "context").select(
        "context", "word", "word_count", F.log10(F.col("kept") / F.col("total")).alias("log_prob"))
    return sums.select("context", "log_backoff"), materialize(grams, f"grams-{m}")


def score_texts(docs: DataFrame, model: KatzModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text: the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    A null or empty text is its end token alone.  Words that the model does not
    know count as one unknown word.  ``n_known`` tokens are known; ``base_score``
    is what plain counts of single words, each raised by a half, would give.
    """
    order = max(model.grams)
    unigram = lambda count: F.log10((count + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))
    left = token_rows(docs, order, id_col, text_col).withColumns({"n": F.lit(1), "log_prob": F.lit(0.0)})
    scored = []
    for m in range(order, 0, -1):
        grams = model.grams[m].select(F.col("context").alias(f"context{m}"), "word", "word_count", F.col("log_prob").alias("found"))
        looked = left.join(grams, [f"context{m}", "word"], "left")
        # Seen tokens melt into one row per text; the others keep their word and contexts for the next order.
        unseen = [F.when(F.col("found").isNull(), F.col(c)).alias(c) for c in ("word", *[f"context{i}" for i in range(1, m + 1)])]
        step = materialize(looked.groupBy("id", *unseen).agg(
            F.sum("n").alias("n"), F.sum(F.col("log_prob") + F.coalesce("found", F.lit(0.0)) * F.col("n")).alias("log_prob"),
            F.sum(F.col("n") * unigram(F.coalesce("word_count", F.lit(0)))).alias("base_score")), f"scored-{m}")
        scored.append(step.filter("word IS NULL").select("id", "n", F.col("n").alias("n_known"), "base_score", F.col("log_prob").alias("score")))
        weights = model.backoffs[m].withColumnRenamed("context", f"context{m}")
        left = step.filter("word IS NOT NULL").drop("base_score").join(weights, f"context{m}", "left").withColumn(
            "log_prob", F.col("log_prob") + F.col("n") * F.coalesce("log_backoff", F.lit(0.0))).drop("log_backoff")
    unknown = F.col("log_prob") - F.col("n") * F.lit(float(np.log10(model.n_words + 1)))
    scored.append(left.select("id", "n", F.lit(0).alias("n_known"), (F.col("n") * unigram(F.lit(0))).alias("base_score"), unknown.alias("score")))
    totals = reduce(DataFrame.union, scored).groupBy("id").agg(
        F.sum("n").alias("n_tokens"), *[F.sum(c).alias(c) for c in ("n_known", "base_score", "score")])
    return totals.withColumnRenamed("id", id_col)
