"""Tell the language of texts with error-correcting output codes.

Every language has a codeword of +1 and -1.  For each place of the codewords a
linear classifier on character n-grams learns to tell the languages that have +1
there from the others.  A text goes to the language whose codeword fits the
classifiers' outputs with the smallest loss, so a few wrong bits do no harm; if
a second codeword fits almost as well, the text is flagged as ambiguous.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.llm.batches import in_small_batches

UNDETERMINED = "und"
WORDS = re.compile(r"[^\W\d_]+")
N_FEATURES = 4096


def ngram_features(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of 1- to 3-grams of the letters, hashed; None without a letter."""
    words = WORDS.findall((text or "").lower())
    # The pattern also takes numbers such as \u00b2 and \u00bd for letters.
    if not any(c.isalpha() for w in words for c in w):
        return None
    b = np.frombuffer(f" {' '.join(words)} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    pairs = b[:-1] * np.uint32(263) + b[1:]
    triples = pairs[:-1] * np.uint32(269) + b[2:]
    counts = np.zeros(N_FEATURES)
    for grams in (b, pairs + np.uint32(1 << 20), triples + np.uint32(1 << 28)):
        places = (grams * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount(places, minlength=N_FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per language; any two rows differ in about half of the places.

    Up to seven languages get the exhaustive code, which has every way to part
    them in two; more get random codes of ten places per binary digit of ``n``.
    """
    if n <= 7:
        splits = np.arange(1, max(2, 2 ** (n - 1)))
        bits = (splits[None, :] >> np.arange(n)[:, None]) & 1
    else:
        bits = np.random.default_rng(n).integers(0, 2, (n, 10 * math.ceil(math.log2(n))))
    return (2 * bits - 1).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The share of belief that each language gets, from the losses of its codeword."""
        outputs = features @ self.weights + self.offset
        loss = np.logaddexp(0, -4 * outputs[:, None, :] * self.codes[None]).sum(axis=2)
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return belief / belief.sum(axis=1, keepdims=True)


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         rows_per_language: int = 500, ridge: float = 0.02) -> LanguageModel:
    """Learn from at most ``rows_per_language`` whole texts of each language.

    The rows are those with the smallest hash of their id, so the sample does
    not depend on the order of the rows.  Rows without a language or without a
    letter teach nothing.
    """
    rows = in_small_batches(docs).select(F.xxhash64(id_col).alias("order"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 1.3 * rows_per_language / n))])
    sample = rows.filter(F.col("order") / F.lit(2.0**64) + 0.5 <= share[F.col("lang")]) if counts else rows

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if (x := ngram_features(t)) is None else x.astype(np.float16).tobytes())

    most = 2 * rows_per_language * max(1, len(counts))
    taken = sample.select("order", "lang", packed("text").alias("x")).filter("x IS NOT NULL").limit(most).collect()
    taken = pd.DataFrame(taken, columns=["order", "lang", "x"]).sort_values("order").groupby("lang").head(rows_per_language)
    languages = sorted(taken["lang"].unique())
    codes = codewords(len(languages))
    if not languages:
        return LanguageModel([], codes, np.zeros((N_FEATURES, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32))
    x = np.stack([np.frombuffer(b, dtype=np.float16) for b in taken["x"]]).astype(np.float64)
    place = taken["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    y = codes[place].astype(np.float64)
    # Each language weighs the same, however many rows it has.
    weight = np.sqrt(1 / np.bincount(place)[place])[:, None]
    weight = weight / weight.mean()
    centre = x.mean(axis=0)
    xw, yw = np.hstack([x - centre, np.ones((len(x), 1))]) * weight, y * weight
    solved = xw.T @ np.linalg.solve(xw @ xw.T + ridge * np.eye(len(x)), yw)
    return LanguageModel(languages, codes, solved[:-1].astype(np.float32), (solved[-1] - centre @ solved[:-1]).astype(np.float32))


def identify(text: Column, model: LanguageModel, least_margin: float = 0.1) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for a whole text.

    A null text, or one without a letter, is ``und`` with score 0 and counts as
    ambiguous.  So is a text whose two best languages are closer than
    ``least_margin`` in score.
    """
    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [pd.DataFrame({"lang": pd.Series(dtype=str), "score": pd.Series(dtype=float), "ambiguous": pd.Series(dtype=bool)})]
            for start in range(0, len(texts), 1000):
                parts.append(_identify(texts.iloc[start:start + 1000], model, least_margin))
            yield pd.concat(parts, ignore_index=True)

    return run(text)


def _identify(texts: pd.Series, model: LanguageModel, least_margin: float) -> pd.DataFrame:
    found = [ngram_features(t) if model.languages else None for t in texts]
    known = np.array([x is not None for x in found], dtype=bool)
    out = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0, "ambiguous": True}, index=range(len(found)))
    if known.any():
        belief = model.decode(np.stack([x for x in found if x is not None]))
        ranked = np.sort(np.hstack([np.zeros((len(belief), 1)), belief]), axis=1)
        out.loc[known, "lang"] = np.array(model.languages, dtype=object)[belief.argmax(axis=1)]
        out.loc[known, "score"] = ranked[:, -1].astype(float)
        out.loc[known, "ambiguous"] = ranked[:, -1] - ranked[:, -2] < least_margin
    return out
