"""Approximate nearest neighbours through robust-pruned directed graphs.

Vectors are dealt by hash into shards of bounded size, and each shard gets a
graph. Greedy searches from a central vector propose neighbours for each
vector; pruning drops a candidate that a kept neighbour is nearer to by the
factor ``ALPHA``, which leaves short links and a few long, diverse ones. A beam
search answers each query in every shard, and the best of all shards go on.

Equal vectors of a shard share one node, which keeps the smallest ids. The
result is approximate in which vectors it finds, never in their distances.
Vectors that are null, empty, zero or hold a null or non-finite component take
no part, shorter ones count as filled up with zeros. Ties go to the smaller id.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.frames import stored
from jsonloom.llm.vector_blocks import BLOCK_SCHEMA, finite, packed, search, unpacked, width_of

LINKS, BEAM, ALPHA = 32, 48, 1.2
SEARCH_BEAM = 96
BATCH, AT_ONCE = 512, 4


def beam_search(points: np.ndarray, links: np.ndarray, start: int, asked: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes met on the way from ``start`` to each asked vector, and their squared distances.

    Each step follows the links of the nearest nodes not yet visited. Missing nodes are -1.
    """
    n = len(asked)
    rows = np.arange(n)
    nodes = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    nodes[:, 0], done[:, 0] = start, False
    far[:, 0] = ((asked - points[start]) ** 2).sum(axis=1)
    met = np.zeros((n, len(points) + 1), bool)
    met[:, start] = met[:, -1] = True
    norms = np.r_[(points ** 2).sum(axis=1), 0].astype(np.float32)
    own = (asked ** 2).sum(axis=1)
    while len(rows):
        rank = np.where(done[rows], np.inf, far[rows])
        pick = np.argpartition(rank, AT_ONCE, axis=1)[:, :AT_ONCE]
        open_ = np.take_along_axis(rank, pick, 1) < np.inf
        going = open_.any(axis=1)
        rows, pick, open_ = rows[going], pick[going], open_[going]
        if not len(rows):
            break
        done[rows[:, None], pick] = True
        new = np.where(open_[:, :, None], links[nodes[rows[:, None], pick]], -1).reshape(len(rows), -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[met[rows[:, None], new]] = -1
        met[rows[:, None], new] = True
        apart = norms[new] + own[rows, None] - 2 * np.matmul(points[new], asked[rows][:, :, None])[:, :, 0]
        apart[new < 0] = np.inf
        every = np.hstack([far[rows], apart])
        keep = np.argpartition(every, beam, axis=1)[:, :beam]
        far[rows] = np.take_along_axis(every, keep, 1)
        nodes[rows] = np.take_along_axis(np.hstack([nodes[rows], new]), keep, 1)
        done[rows] = np.take_along_axis(np.hstack([done[rows], new < 0]), keep, 1)
    return nodes, far


def robust_prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most ``LINKS`` diverse neighbours of each node in ``of``; missing ones are -1."""
    near = np.sort(candidates, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == of[:, None]] = -1
    there = points[near]
    apart = ((there - points[of][:, None]) ** 2).sum(axis=2)
    apart[near < 0] = np.inf
    squares = (there ** 2).sum(axis=2)
    between = squares[:, :, None] + squares[:, None] - 2 * np.matmul(there, there.transpose(0, 2, 1))
    rows = np.arange(len(of))
    out = np.full((len(of), LINKS), -1)
    left = apart.copy()
    for k in range(LINKS):
        best = left.argmin(axis=1)
        some = left[rows, best] < np.inf
        if not some.any():
            break
        out[some, k] = near[rows, best][some]
        left[ALPHA ** 2 * between[rows, best] <= apart] = np.inf
        left[rows, best] = np.inf
    return out


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Links of every node, and the node where searches start."""
    n = len(points)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    rng = np.random.default_rng(1)
    links = rng.integers(0, n, (n, LINKS))
    for turn in range(2):
        order = rng.permutation(n)
        for at in range(0, n, BATCH):
            of = order[at:at + BATCH]
            found, _ = beam_search(points, links, start, points[of], BEAM)
            links[of] = robust_prune(points, of, np.hstack([found, links[of]]))
            back, to = np.repeat(of, LINKS), links[of].ravel()
            back, to = back[to >= 0], to[to >= 0]
            by = np.argsort(to, kind="stable")
            back, to = back[by], to[by]
            place = np.arange(len(to)) - np.searchsorted(to, to)
            hit, row = np.unique(to, return_inverse=True)
            coming = np.full((len(hit), int(place.max(initial=0)) + 1), -1)
            coming[row, place] = back
            links[hit] = robust_prune(points, hit, np.hstack([links[hit], coming]))
    return links, start


def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each shard's graph over its distinct vectors."""
    for batch in batches:
        for i in range(batch.num_rows):
            _, values = unpacked({n: batch.column(n)[i].as_py() for n in ("ids", "values")})
            links, start = build_graph(np.unique(values, axis=0).astype(np.float32))
            yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([links.astype(np.int32).tobytes()], pa.binary()),
                                              pa.array([start], pa.int32())], [*batch.schema.names, "links", "start"])


def nearest_of_shard(k: int):
    """The ``k`` nearest vectors of one shard that a beam search finds for each query."""
    def find(row: dict) -> tuple:
        ids, values = unpacked(row)
        query_ids, queries = unpacked(row, "query_")
        points, node = np.unique(values, axis=0, return_inverse=True)
        by = np.lexsort((ids, node.ravel()))
        first = np.searchsorted(node.ravel()[by], np.arange(len(points) + 1))
        links = np.frombuffer(row["links"], np.int32).reshape(len(points), LINKS).astype(np.int64)
        nodes, far = beam_search(points.astype(np.float32), links, row["start"], queries.astype(np.float32), SEARCH_BEAM)
        out: tuple[list, list, list] = ([], [], [])
        for q, own, query in zip(query_ids.tolist(), nodes, queries):
            own = own[own >= 0]
            apart = np.sqrt(((points[own] - query) ** 2).sum(axis=1))
            near = [(d, i) for d, p in zip(apart.tolist(), own) for i in ids[by[first[p]:min(first[p + 1], first[p] + k + 1)]].tolist() if i != q]
            for d, i in sorted(near)[:k]:
                for column, value in zip(out, (q, i, d)):
                    column.append(value)
        return out
    return find


def nearest_neighbours(df: DataFrame, queries: str, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding", shard: int = 8192) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for the rows that the condition ``queries`` on ``id`` selects."""
    whole = finite(df, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
    width = width_of(whole)
    shards = stored(packed(whole, shard, width).mapInArrow(index_shards, f"{BLOCK_SCHEMA}, links binary, start int"), "vector-graphs")
    return search(shards, packed(whole.where(queries), 512, width), k, nearest_of_shard(k), "double", descending=False)


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "id % 100 = 0")
