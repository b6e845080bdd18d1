"""Vectors packed into blocks, so that numpy compares thousands of them at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SCHEMA = "block int, n int, ids binary, values binary"


def finite(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of rows whose id is known and whose components are all finite numbers."""
    vector = F.col(vector_column).cast("array<double>")
    return df.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def width_of(vectors: DataFrame) -> int:
    """Length of the longest vector; 0 if there is none."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 0


def packed(vectors: DataFrame, size: int, width: int) -> DataFrame:
    """Blocks of about ``size`` vectors each, dealt by hash. Shorter vectors are filled up with zeros."""
    blocks = max(1, -(-vectors.count() // size))

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        values = np.zeros((len(ids), width))
        for chunk, at in zip(table.column("vector").chunks, np.cumsum([0] + [len(c) for c in table.column("vector").chunks])):
            ends = np.r_[0, np.cumsum(chunk.value_lengths().to_numpy())]
            row = np.repeat(np.arange(len(chunk)), np.diff(ends))
            values[at + row, np.arange(len(row)) - ends[row]] = chunk.flatten().to_numpy()
        order = np.argsort(ids, kind="stable")
        return pa.table({"block": pa.array([table.column("block")[0].as_py()], pa.int32()), "n": pa.array([len(ids)], pa.int32()),
                         "ids": pa.array([ids[order].tobytes()], pa.binary()), "values": pa.array([values[order].tobytes()], pa.binary())})

    return vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("block").applyInArrow(pack, BLOCK_SCHEMA)


def unpacked(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block."""
    ids = np.frombuffer(row[f"{prefix}ids"], np.int64)
    return ids, np.frombuffer(row[f"{prefix}values"]).reshape(len(ids), -1)


def search(blocks: DataFrame, queries: DataFrame, k: int, find: Callable[[dict], Iterator[tuple]],
           score_type: str, descending: bool) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the best ``k`` of all blocks for each query.

    Every block of queries meets every block of vectors once; ``find`` gives the
    best of one such meeting, and only those go on. Each task receives one block of
    vectors and then, one by one, the blocks of queries. They are dealt out rather
    than joined, as Spark takes the copies of the queries for small and would
    broadcast them all.
    """
    last = blocks.agg(F.max("block")).first()[0] or 0
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(last))).alias("block"),
                           F.col("ids").alias("query_ids"), F.col("values").alias("query_values"))
    score = pa.int64() if score_type == "long" else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {"block": None}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                if row["query_ids"] is None:
                    held = row
                elif row["block"] == held["block"]:  # a number may have no vectors
                    query, vec, scores = find(held | {n: row[n] for n in ("query_ids", "query_values")})
                    yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(vec, pa.int64()), pa.array(scores, score)],
                                                     ["query_id", "vec_id", "score"])

    best = F.desc("score") if descending else F.asc("score")
    dealt = (blocks.unionByName(asked, allowMissingColumns=True).repartitionById(last + 1, "block")
             .sortWithinPartitions("block", F.col("query_ids").isNotNull()))
    found = dealt.mapInArrow(run, f"query_id long, vec_id long, score {score_type}")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(best, "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
