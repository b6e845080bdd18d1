"""Exact search for the largest inner products, by elimination with a pivot table.

Every vector's distances to a few pivots are computed once. By the triangle
inequality the largest difference between a query's and a vector's distances is
a lower bound of their own distance, and so gives an upper bound of their inner
product. The candidates with the highest bounds are scored first. Those whose
bound is below the k-th best of these scores are ruled out, and the others are
scored together, so the result is exact whatever the pivots are.

Components become ``floor(scale * x)``; scores are exact integers. Vectors that
are null, empty or hold a null or non-finite component take no part, shorter
ones count as filled up with zeros. Ties go to the smaller id. Repeated ids are
candidates each, but never for a query of the same id. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.frames import stored
from jsonloom.llm.vector_blocks import finite, packed, search, unpacked, width_of

PIVOTS = 24
STEP = 64


def distances(values: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((values - p) ** 2).sum(axis=1) for p in pivots], axis=1))


def upper_bounds(queries: np.ndarray, values: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """At least the inner product of each query with each vector."""
    to_queries, to_values = distances(queries, pivots), np.ascontiguousarray(distances(values, pivots).T)
    squares = (values ** 2).sum(axis=1)
    out = np.empty((len(queries), len(values)))
    difference = np.empty(len(values))
    for own, place, square in zip(out, to_queries, (queries ** 2).sum(axis=1)):
        own[:] = 0
        for a, b in zip(place, to_values):
            np.abs(np.subtract(b, a, out=difference), out=difference)
            np.maximum(own, difference, out=own)
        both = squares + square
        own[:] = (both - own ** 2) / 2 + 1e-9 * both + 1
    return out


def best_of_block(pivots: np.ndarray, k: int):
    """The best ``k`` of one block for each query of another."""
    def find(row: dict) -> tuple:
        ids, values = unpacked(row)
        query_ids, queries = unpacked(row, "query_")
        exact = max(np.abs(values).max(), np.abs(queries).max()) ** 2 * values.shape[1] < 2 ** 52
        bound = upper_bounds(queries, values, pivots)
        other = query_ids[:, None] != ids
        bound[~other] = -np.inf
        if len(ids) > STEP >= k:
            near = np.argpartition(bound, -STEP, axis=1)[:, -STEP:]
            first = np.einsum("qd,qnd->qn", queries, values[near])
            first[~np.take_along_axis(other, near, 1)] = -np.inf
            other &= ~(bound < np.partition(first, -k, axis=1)[:, -k, None])
        if exact:
            scores = np.where(other, queries @ values.T, -np.inf)
            if len(ids) > k:
                other &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
            q, n = np.nonzero(other)
            score = scores[q, n]
        else:
            q, n = np.nonzero(other)
            score = np.array([sum(int(a) * int(b) for a, b in zip(queries[i], values[j])) for i, j in zip(q, n)], object)
        order = np.argsort(-score, kind="stable")  # ids rise within a block, so ties stay in their order
        order = order[np.argsort(q[order], kind="stable")]
        order = order[np.arange(len(q)) - np.searchsorted(q, q) < k]
        limit = np.iinfo(np.int64)
        return query_ids[q[order]], ids[n[order]], [max(limit.min, min(limit.max, int(s))) for s in score[order]]
    return find


def largest_inner_products(df: DataFrame, queries: str, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                           vector_column: str = "embedding", block: int = 4096) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for the rows that the condition ``queries`` on ``id`` selects."""
    whole = finite(df, id_column, vector_column).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    width = width_of(whole)
    blocks = stored(packed(whole, block, width), "vector-blocks")
    some = whole.orderBy(F.xxhash64("id"), "id").limit(PIVOTS - 1).collect()
    pivots = np.zeros((len(some) + 1, width))
    for i, r in enumerate(some):
        pivots[i, :len(r["vector"])] = r["vector"]
    asked = packed(whole.where(queries), 512, width)
    return search(blocks, asked, k, best_of_block(pivots, k), "long", descending=True)


def embedding_inner_products(spark, sf_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    return largest_inner_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "id % 50 = 0")
