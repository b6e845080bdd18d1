"""Mine hard negatives: rows of another label that score close to an anchor's positives.

An anchor's positives are its best rows of the same label. For each of them, the
negatives are the best rows of other labels whose scores lie between two shares
of the positive's score: near enough to be hard, and far enough below it not to
be positives with a wrong label. Scores are integer inner products of
``floor(scale * x)``.

Anchors are dealt into blocks, and those of a block are joined by a minimum
spanning tree. A row's score with an anchor differs from its score with the
anchor's parent by at most the length of the edge times the row's norm. Going
down the tree, these bounds tell which rows can fall between the two shares, and
only such rows are scored again. Every block of anchors meets every block of
rows once; positives are looked for in blocks of the same group of labels alone.

Rows whose id, label or vector is null or whose vector holds a null or
non-finite component take no part; shorter vectors count as filled up with
zeros. Ties go to the smaller id. Rows with the anchor's own id are no
candidates for it, and of several anchors with one id the one with the smallest
label and vector counts. Repeated rows are candidates each. An anchor without positives gives no rows, and so does an empty
table. Scores are exact up to 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsonloom.llm.frames import stored
from jsonloom.llm.vector_blocks import width_of

GROUPS = 64  # labels are dealt over so many groups by hash
ROWS, ANCHORS = 4096, 256
BLOCK = "block int, label_group int, ids binary, labels binary, parents binary, edges binary, values binary"


def spanning_tree(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, edge length and depth of each vector in a minimum spanning tree; the root is the first one."""
    n = len(values)
    parent, edge, depth = np.zeros(n, np.int64), np.zeros(n), np.zeros(n, np.int64)
    near, by = np.sqrt(((values - values[0]) ** 2).sum(axis=1)), np.zeros(n, np.int64)
    near[0] = np.inf
    outside = np.ones(n, bool)
    outside[0] = False
    for _ in range(n - 1):
        i = int(np.argmin(near))
        parent[i], edge[i], depth[i] = by[i], near[i], depth[by[i]] + 1
        outside[i], near[i] = False, np.inf
        far = np.sqrt(((values - values[i]) ** 2).sum(axis=1))
        closer = outside & (far < near)
        near[closer], by[closer] = far[closer], i
    return parent, edge, depth


def pack(width: int, tree: bool):
    """The rows of one block as arrays: rows by id, or anchors by their depth in the tree."""
    def run(table: pa.Table) -> pa.Table:
        values = np.zeros((table.num_rows, width))
        for i, v in enumerate(table.column("vector").to_pylist()):
            values[i, :len(v)] = v
        ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
        order = np.argsort(ids, kind="stable")
        parent, edge = np.zeros(0, np.int64), np.zeros(0)
        if tree:
            parent, edge, depth = spanning_tree(values[order])
            by_depth = np.argsort(depth, kind="stable")
            place = np.argsort(by_depth)
            parent, edge, order = place[parent][by_depth], edge[by_depth], order[by_depth]
        return pa.table({"block": table.column("block")[:1], "label_group": table.column("label_group")[:1]} | {
            k: pa.array([v.tobytes()], pa.binary()) for k, v in
            (("ids", ids[order]), ("labels", labels[order]), ("parents", parent), ("edges", edge), ("values", values[order]))})
    return run


def blocks_of(rows: DataFrame, size: int, width: int, tree: bool = False) -> DataFrame:
    """Rows packed by label group, about ``size`` to a block; blocks are numbered from 0."""
    before = Window.orderBy("label_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = (rows.groupBy("label_group").agg(F.ceil(F.count("*") / size).alias("shares"))
              .withColumn("first", F.coalesce(F.sum("shares").over(before), F.lit(0))))
    block = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("shares"))).cast("int")
    dealt = rows.join(F.broadcast(groups), "label_group").withColumn("block", block)  # at most GROUPS rows
    return stored(dealt.groupBy("block").applyInArrow(pack(width, tree), BLOCK), "label-blocks")


def unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, ...]:
    ids, labels, parents = (np.frombuffer(row[prefix + c], np.int64) for c in ("ids", "labels", "parents"))
    return ids, labels, parents, np.frombuffer(row[prefix + "edges"]), np.frombuffer(row[prefix + "values"]).reshape(len(ids), -1)


def window_scores(anchors: np.ndarray, parents: np.ndarray, edges: np.ndarray, rows: np.ndarray,
                  low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, int]:
    """Scores of anchors with rows, and how many were computed.

    Every score from ``low`` to ``high`` of its anchor is there; others may be minus infinity.
    """
    norms = np.sqrt((rows ** 2).sum(axis=1))
    least = np.empty((len(anchors), len(rows)))
    most = np.empty_like(least)
    least[0] = most[0] = rows @ anchors[0]
    start, computed = 1, len(rows)
    while start < len(anchors):
        deeper = parents[start:] >= start
        stop = start + int(np.argmax(deeper)) if deeper.any() else len(anchors)
        reach = edges[start:stop, None] * norms * (1 + 1e-9) + 1
        lower, upper = least[parents[start:stop]] - reach, most[parents[start:stop]] + reach
        near = np.flatnonzero(((upper >= low[start:stop, None]) & (lower <= high[start:stop, None])).any(axis=0))
        lower[:, near] = upper[:, near] = anchors[start:stop] @ rows[near].T
        least[start:stop], most[start:stop] = lower, upper
        computed += (stop - start) * len(near)
        start = stop
    return np.where(least == most, least, -np.inf), computed


def best_positives(k: int):
    """The best ``k`` rows of the same label in one block for each anchor of another."""
    def find(row: dict) -> Iterator[tuple]:
        ids, labels, *_, values = unpack(row)
        anchor_ids, anchor_labels, *_, anchors = unpack(row, "anchor_")
        scores = np.where((anchor_labels[:, None] == labels) & (anchor_ids[:, None] != ids), anchors @ values.T, -np.inf)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        scores = np.take_along_axis(scores, order, axis=1)
        for i, j in zip(*np.nonzero(scores > -np.inf)):
            yield int(anchor_ids[i]), int(ids[order[i, j]]), None, int(scores[i, j]), None
    return find


def best_negatives(k: int, least: int, most: int):
    """The best ``k`` rows of other labels in one block for each positive of another's anchors."""
    def find(row: dict) -> Iterator[tuple]:
        ids, labels, *_, values = unpack(row)
        anchor_ids, anchor_labels, parents, edges, anchors = unpack(row, "anchor_")
        place = {a: i for i, a in enumerate(anchor_ids.tolist())}
        wanted = [(place[p["anchor_id"]], p["positive_id"], p["score"], -(-least * p["score"] // 100), most * p["score"] // 100)
                  for p in row["positives"]]
        low, high = np.full(len(anchors), np.inf), np.full(len(anchors), -np.inf)
        for i, _, _, a, b in wanted:
            if a <= b:
                low[i], high[i] = min(low[i], a), max(high[i], b)
        scores, _ = window_scores(anchors, parents, edges, values, low, high)
        scores[(anchor_labels[:, None] == labels) | (anchor_ids[:, None] == ids) | (scores < low[:, None]) | (scores > high[:, None])] = -np.inf
        order = np.argsort(-scores, axis=1, kind="stable")
        falling = -np.take_along_axis(scores, order, axis=1)
        for i, positive, score, a, b in wanted:
            first, last = np.searchsorted(falling[i], -b), np.searchsorted(falling[i], -a, side="right")
            for j in range(first, min(last, first + k)):
                yield int(anchor_ids[i]), positive, int(ids[order[i, j]]), score, int(-falling[i, j])
    return find


def meetings(pairs: DataFrame, find) -> DataFrame:
    """What ``find`` gives for each pair of an anchor block and a row block."""
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = list(find({c: batch.column(c)[i].as_py() for c in batch.schema.names}))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column("anchor_block")[i].as_py()] * len(found), pa.int32())]
                        + [pa.array(v, pa.int64()) for v in zip(*found)], ["anchor_block", *names])

    return pairs.mapInArrow(run, "anchor_block int, " + ", ".join(f"{n} long" for n in names))


def ranked(found: DataFrame, keys: list[str], score: str, id_column: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), id_column)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(df: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                        scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` is a condition on ``id``; ``window`` holds the percentages of a
    positive's score between which its negatives score.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = df.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & (F.size(vector) > 0)
                    & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(label_column).alias("label"),
        F.transform(vector, lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    rows = rows.withColumn("label_group", F.pmod("label", F.lit(GROUPS)).cast("int"))
    width = width_of(rows)
    row_blocks = blocks_of(rows, ROWS, width)
    chosen = rows.where(anchors).groupBy("id").agg(F.min(F.struct("label", "vector", "label_group")).alias("r")).select("id", "r.*")
    anchor_blocks = blocks_of(chosen, ANCHORS, width, tree=True)
    anchor_blocks = anchor_blocks.select(F.col("block").alias("anchor_block"), "label_group", *(
        F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "parents", "edges", "values")))
    n_blocks = row_blocks.count()
    found = meetings(anchor_blocks.join(row_blocks, "label_group").repartition(n_blocks + 1, "anchor_block", "block"), best_positives(positives))
    best = ranked(found, ["anchor_id"], "positive_score", "positive_id", positives)
    wanted = best.groupBy("anchor_block").agg(F.collect_list(F.struct(
        "anchor_id", "positive_id", F.col("positive_score").alias("score"))).alias("positives"))
    asked = (anchor_blocks.drop("label_group").join(wanted, "anchor_block")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, n_blocks - 1))))))
    met = asked.repartition(n_blocks + 1, "block").join(row_blocks.repartition(n_blocks + 1, "block"), "block")
    found = meetings(met, best_negatives(negatives, *window))
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
