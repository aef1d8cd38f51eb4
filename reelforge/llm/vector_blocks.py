"""Search a set of query vectors against all vectors, block by block.

Vectors and queries are dealt into blocks of bounded size by a hash of their id,
so no value, cluster or group of copies can make one task large.  Each block of
vectors meets each block of queries once; what a search keeps there is at most
``k`` rows per query, and the best ``k`` of these over all blocks are the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# (ids, vectors, query ids, query vectors) -> (query row, vector row, score) arrays
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector is present, not empty and made of finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def of_common_length(vectors: DataFrame) -> DataFrame:
    """Keep the vectors that have the most frequent length; ties go to the shorter length."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").first()
    return vectors.filter(F.size("vector") == (common["length"] if common else 0))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ids := table.column("id").to_numpy(), kind="stable")
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids[order], flat.reshape(len(ids), -1)[order] if len(ids) else flat.reshape(0, 0)


def search_blocks(vectors: DataFrame, queries: DataFrame, k: int, search: BlockSearch, score_type: str,
                  block_rows: int = 16_384, query_rows: int = 4_096) -> DataFrame:
    """The ``k`` highest scores of each query: ``query_id``, ``rank`` (from 1), ``id`` and ``score``.

    Both inputs have ``id`` (long) and ``vector`` (array).  A vector with the
    query's own id is never a result.  Equal scores go to the smaller id.
    ``search`` gets the rows of a block in order of id.
    """
    n_blocks = max(1, math.ceil(vectors.count() / block_rows))
    n_batches = max(1, math.ceil(queries.count() / query_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = vectors.select("id", "vector", part(n_blocks).alias("block"), every(n_batches).alias("batch"))
    right = queries.select("id", "vector", every(n_blocks).alias("block"), part(n_batches).alias("batch"))
    kind = pa.int64() if score_type == "long" else pa.float64()

    def run(block: pa.Table, batch: pa.Table) -> pa.Table:
        (ids, rows), (query_ids, query_vectors) = _matrix(block), _matrix(batch)
        if len(ids) and len(query_ids):
            query, row, score = search(ids, rows, query_ids, query_vectors)
        else:
            query, row, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        return pa.table({"query_id": pa.array(query_ids[query], pa.int64()), "id": pa.array(ids[row], pa.int64()),
                         "score": pa.array(score, kind)})

    found = left.groupBy("block", "batch").cogroup(right.groupBy("block", "batch")).applyInArrow(
        run, f"query_id long, id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def top_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, ties to the earlier place."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")][:k]
