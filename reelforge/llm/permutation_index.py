"""Approximate nearest neighbours with a permutation index.

A vector is described by its nearest pivots in order.  Two near vectors see the
pivots in a similar order, so the footrule distance of these orders (the sum of
the differences in rank) stands in for the real distance.  Each block keeps one
inverted file per pivot with the vectors that have it among their nearest; a
query reads only the files of its own nearest pivots, and the candidates that
are best by footrule are then ranked by their real inner product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.llm.vector_blocks import of_common_length, search_blocks, top_rows, usable


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The places of each vector's ``length`` nearest pivots, nearest first."""
    scores = vectors @ pivots.T
    near = np.argpartition(-scores, length - 1, axis=1)[:, :length]
    order = np.argsort(-np.take_along_axis(scores, near, axis=1), axis=1, kind="stable")
    return np.take_along_axis(near, order, axis=1)


def sample_pivots(vectors: DataFrame, n_pivots: int) -> np.ndarray:
    """``n_pivots`` different vectors at unit length, chosen by a hash of their id."""
    rows = vectors.select("vector", F.xxhash64("id").alias("order")).orderBy("order").limit(n_pivots).collect()
    if not rows:
        return np.empty((0, 0))
    pivots = np.unique(np.array([r["vector"] for r in rows], dtype=np.float64), axis=0)
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, n_pivots: int = 512, length: int = 96,
                    rerank_share: float = 0.1) -> DataFrame:
    """Each query's ``k`` nearest vectors found, by inner product in double precision.

    Inputs have ``id`` and ``vector``.  Returns ``query_id``, ``rank`` (from 1),
    ``id`` and ``score``; equal scores go to the smaller id, and the query's own
    id is left out.  Every vector is posted.  Null and zero vectors, and those
    with a null or non-finite component or an unusual length, take no part.

    The pivots are a sample of ``n_pivots`` vectors.  ``length`` pivots describe
    a vector.  The best ``rerank_share`` of each block by footrule, with all that
    tie with the last of them, are compared exactly.
    """
    as_double = lambda df: df.select(F.col("id").cast("long"), F.col("vector").cast("array<double>").alias("vector")).filter(
        usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    vectors = of_common_length(as_double(vectors))
    pivots = sample_pivots(vectors, n_pivots)
    if not len(pivots):
        return search_blocks(vectors, vectors, k, lambda *_: None, "double")
    length = min(length, len(pivots))
    queries = as_double(queries).filter(F.size("vector") == pivots.shape[1])

    def search(ids, rows, query_ids, query_vectors):
        posted = nearest_pivots(rows, pivots, length)
        by_pivot = np.argsort(posted.ravel(), kind="stable")
        members, weights = by_pivot // length, (length - by_pivot % length).astype(np.float32)
        starts = np.searchsorted(posted.ravel()[by_pivot], np.arange(len(pivots) + 1))
        n_exact = max(50 * k, int(len(ids) * rerank_share))
        found = []
        for q, seen in enumerate(nearest_pivots(query_vectors, pivots, length)):
            # Footrule distance = a constant less twice the sum of the smaller weights over shared pivots.
            shared = np.zeros(len(ids), dtype=np.float32)
            for rank, pivot in enumerate(seen):
                part = slice(starts[pivot], starts[pivot + 1])
                shared[members[part]] += np.minimum(weights[part], length - rank)
            if len(ids) > n_exact:
                near = np.flatnonzero(shared >= np.partition(shared, len(ids) - n_exact)[len(ids) - n_exact])
            else:
                near = np.arange(len(ids))
            near = near[ids[near] != query_ids[q]]
            scores = rows[near] @ query_vectors[q]
            best = top_rows(scores, k)
            found.append((np.full(len(best), q), near[best], scores[best]))
        return tuple(np.concatenate(x) for x in zip(*found))

    return search_blocks(vectors, queries, k, search, "double")
