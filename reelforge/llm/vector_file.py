"""Exact top-k inner products with vector-approximation files.

Beside its vectors, a block holds an approximation: each component's cell out of
256 equal ones.  A scan of the cells bounds every inner product from both sides.
The vectors are then read in the order of their bounds, best first, until the
k-th score is at least as good as the bound of all that is unread.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.llm.vector_blocks import of_common_length, search_blocks, top_rows, usable

CELLS = 256


def quantise(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of each component, and per component the lowest value and the width of a cell."""
    low = rows.min(axis=0)
    width = np.maximum((rows.max(axis=0) - low) / CELLS, 1e-9)
    return np.minimum((rows - low) / width, CELLS - 1).astype(np.uint8), low, width


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, read_rows: int = 64) -> DataFrame:
    """Each query's ``k`` highest integer inner products over all vectors, exactly.

    Inputs have ``id`` and ``vector`` with whole numbers.  Returns ``query_id``,
    ``rank`` (from 1), ``id`` and ``score`` (long); equal scores go to the smaller
    id, and the query's own id is left out.  Null vectors, and those with a null
    component or an unusual length, take no part; a zero vector does.
    Vectors are read ``read_rows`` at first, then twice as many each time.
    """
    as_long = lambda df: df.select(F.col("id").cast("long"), F.col("vector").cast("array<bigint>").alias("vector")).filter(
        F.coalesce((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()), F.lit(False)))
    vectors = of_common_length(as_long(vectors))
    first = vectors.first()
    queries = as_long(queries).filter(F.size("vector") == (len(first["vector"]) if first else 0))

    def search(ids, rows, query_ids, query_vectors):
        cells, low, width = quantise(rows.astype(np.float64))
        centres = (cells + 0.5) * width + low
        found = []
        for q, query in enumerate(query_vectors.astype(np.float64)):
            middle, slack = centres @ query, np.abs(query) @ width / 2
            bound = middle + slack * (1 + 1e-6) + np.abs(middle) * 1e-9 + 1e-6
            bound[ids == query_ids[q]] = -np.inf
            order = np.argsort(-bound, kind="stable")[: np.count_nonzero(ids != query_ids[q])]
            read, scores, step = 0, np.empty(0, np.int64), read_rows
            while read < len(order):
                scores = np.concatenate([scores, rows[order[read:read + step]] @ query_vectors[q]])
                read, step = read + step, step * 2
                if read < len(order) and len(scores) >= k and np.partition(scores, len(scores) - k)[len(scores) - k] > bound[order[read]]:
                    break
            seen = np.sort(order[:len(scores)])
            by_row = scores[np.argsort(order[:len(scores)], kind="stable")]
            best = top_rows(by_row, k)
            found.append((np.full(len(best), q), seen[best], by_row[best]))
        return tuple(np.concatenate(x) for x in zip(*found))

    return search_blocks(vectors, queries, k, search, "long")


def scaled_components(vectors: DataFrame, factor: int) -> DataFrame:
    """``vector`` with each component x as floor(``factor`` * x); unusable vectors are left out."""
    exact = vectors.select("id", F.col("vector").cast("array<double>").alias("vector")).filter(usable(F.col("vector")))
    return exact.select("id", F.transform("vector", lambda x: F.floor(F.lit(float(factor)) * x)).alias("vector"))
