"""Whiten embeddings: project them on the directions of largest variance, each scaled to variance one.

Components become whole numbers ``floor(scale * x)``, so that equal vectors can
be told exactly. Each distinct vector is kept once with its number of rows. It
enters the fit with weight one, or with that number; it is whitened once, and a
join gives the result to its rows. A vector that many rows share therefore costs
no more than a rare one until that join, where its rows are dealt over several tasks.

Sums are whole numbers. The covariance adds up products of centred vectors, one
matrix per task. Only matrices of the vectors' width reach Spark's driver.

Rows whose vector is null, empty or holds a null or non-finite component take no
part; shorter vectors count as filled up with zeros. Rows with null or repeated
ids each have their result. A direction in which the vectors don't differ has no component, so
a single distinct vector gives no rows, and neither does an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.frames import stored
from jsonloom.llm.vector_blocks import width_of

SHARES = 256  # a vector with more than one in so many rows is dealt over several tasks
BATCH = 4096


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of lists of equal length as one matrix."""
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def total(df: DataFrame, add: Callable[[pa.RecordBatch], np.ndarray], rows: int, width: int, kind: type) -> np.ndarray:
    """The sum over all batches of the ``rows`` by ``width`` matrices that ``add`` makes of them.

    Each task sends its own sum, and the tasks' sums are added row by row.
    """
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((rows, width), kind)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                found += add(batch.slice(at, BATCH))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(rows)), pa.array([r.tobytes() for r in found], pa.binary())], ["line", "sums"])

    def of_line(table: pa.Table) -> pa.Table:
        found = sum(np.frombuffer(v.as_py(), kind) for v in table.column("sums"))
        return pa.table({"line": table.column("line")[:1], "sums": pa.array([found.tobytes()], pa.binary())})

    out = np.zeros((rows, width), kind)
    for r in df.mapInArrow(of_task, "line long, sums binary").groupBy("line").applyInArrow(of_line, "line long, sums binary").collect():
        out[r["line"]] = np.frombuffer(r["sums"], kind)
    return out


def squared_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[Decimal]:
    """Sum of ``(n * x - sums) ** 2`` for each row, exactly."""
    small = (n * float(np.abs(x).max(initial=0)) + float(np.abs(sums).max(initial=0))) ** 2 * len(sums) < 2 ** 62
    apart = (x if small else x.astype(object)) * n - (sums if small else sums.astype(object))
    return [Decimal(int(v)) for v in (apart * apart).sum(axis=1)]


def whiten(df: DataFrame, components: int = 4, by_count: bool = False, scale: int = 256, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """``(id_column, component, n, deviation, whitened, explained, identity_error)``.

    One row per input row and component, of which the first has the largest
    variance. ``n`` is the total weight of the fit, ``deviation`` the sum over
    all dimensions of ``(n * x - sum of all x) ** 2``, ``explained`` the
    component's share of all variance, and ``identity_error`` how far the
    covariance of the whitened vectors is from the identity. With ``by_count``
    a vector weighs as many as its rows.
    """
    vector = F.col(vector_column).cast("array<double>")
    fit = df.where((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = fit.select(F.col(id_column), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"))
    width = width_of(whole)
    if not width:
        return whole.select(id_column, *(F.lit(None).cast(t).alias(c) for c, t in RESULT.items())).limit(0)
    x = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = whole.select(id_column, x.alias("x"))
    names = [F.xxhash64("x").alias("_a"), F.xxhash64(F.lit(width), "x").alias("_b")]  # 128 bits that name a vector
    weight = F.col("n_rows") if by_count else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("x").agg(F.count("*").alias("n_rows")).select("x", "n_rows", weight.alias("weight"), *names), "distinct-vectors")

    n, n_rows = distinct.agg(F.sum("weight"), F.sum("n_rows")).first()
    sums = total(distinct, lambda b: b.column("weight").to_numpy() @ matrix(b, "x"), 1, width, np.int64)[0]
    mean = sums / n

    def spread(of: str, centre: np.ndarray):
        def add(batch: pa.RecordBatch) -> np.ndarray:
            apart = matrix(batch, of) - centre
            return (apart * batch.column("weight").to_numpy()[:, None]).T @ apart
        return add

    variances, directions = np.linalg.eigh(total(distinct, spread("x", mean), width, width, float) / n)
    kept = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > variances.max() * width * 1e-14]
    project = directions[:, kept] / np.sqrt(variances[kept])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch, "x")
            found = (values - mean) @ project
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("_a", "_b", "n_rows", "weight")), pa.array(squared_deviations(values, n, sums), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, max(1, len(kept)))[:len(found) + 1].astype(np.int32)), pa.array(found.ravel()))],
                ["_a", "_b", "n_rows", "weight", "deviation", "white"])

    if not kept:
        return rows.select(id_column, *(F.lit(None).cast(t).alias(c) for c, t in RESULT.items())).limit(0)
    white = stored(distinct.mapInArrow(make, "_a long, _b long, n_rows long, weight long, deviation decimal(38,0), white array<double>"), "whitened-vectors")
    centre = total(white, lambda b: b.column("weight").to_numpy() @ matrix(b, "white"), 1, len(kept), float)[0] / n
    error = np.abs(total(white, spread("white", centre), len(kept), len(kept), float) / n - np.eye(len(kept))).max()

    shares = F.ceil(F.col("n_rows") * SHARES / n_rows).cast("int")
    common = white.where(shares > 1).select("_a", "_b", shares.alias("_shares"))  # fewer than SHARES rows
    named = rows.select(id_column, *names)
    dealt = named.join(F.broadcast(common), ["_a", "_b"], "left").withColumn(
        "_share", F.coalesce(F.pmod(F.xxhash64(id_column), F.col("_shares")).cast("int"), F.lit(0))).drop("_shares")
    copies = white.withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1))).select("_a", "_b", "_share", "deviation", "white")
    explained = F.array(*(F.lit(float(variances[i] / variances.sum())) for i in kept))
    return (dealt.join(copies, ["_a", "_b", "_share"])
            .select(id_column, "deviation", F.posexplode("white").alias("_at", "whitened"))
            .select(id_column, (F.col("_at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("_at")].alias("explained"), F.lit(float(error)).alias("identity_error")))


RESULT = {"component": "int", "n": "long", "deviation": "decimal(38,0)", "whitened": "double", "explained": "double", "identity_error": "double"}


def whitened_embeddings(spark, sf_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    white = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return white.withColumn("deviation", F.col("deviation").cast("long"))
