"""Mix sources to target weights by entropy balancing.

Among all document rates that meet every source's token target, entropy
balancing picks those nearest to the original corpus. They have the form
``exp(m * size)``, at most ``MOST``, with one multiplier ``m`` per source: to grow
a source, its longer documents are repeated more, and to shrink it, its shorter
ones are kept. Newton steps on the convex dual find the multipliers of all
sources together. Each step is one grouped pass over the numbers of documents by
source and size. Rates are then rounded to whole copies.

Rounding works in strata of about ``STRATUM`` documents of one source, chosen by
hash. Each stratum gives its larger documents their copies first and lets the
smaller ones settle what is still missing, so a source ends within a few words
per stratum of its target. Copies are always the rate rounded up or down. The
result depends only on the rows, not on their order.

Null texts have no words. A null source is a source of its own and comes last.
A source without words has the target 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsonloom.llm.frames import stored

STRATUM = 10_000
MOST = 3
NEWTON_STEPS = 60
CLOSE = 1e-9  # of a source's size


def word_count(text: str) -> F.Column:
    """Number of words, parted by the space and the characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    All sizes are shared out by weight. What exceeds ``MOST`` times a source's
    size goes to the others, again by weight. A source is full if its size per
    weight is low, so the full ones are the first in that order, and one running
    sum settles every case.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sources
            .withColumn("_left", F.sum("source_size").over(all_rows) - MOST * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
            .withColumn("_weights", F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
            .withColumn("_share", F.col("_left") / F.col("_weights"))
            .withColumn("_full", MOST * F.col("source_size") <= F.col("_share") * F.col("weight"))
            .withColumn("_level", F.max(F.when(~F.col("_full"), F.struct("_weights", "_share"))).over(all_rows)["_share"])
            .withColumn("target", F.when(F.col("_full"), MOST * F.col("source_size"))
                        .otherwise(F.col("_level") * F.col("weight")).cast("double"))
            .drop("_left", "_weights", "_share", "_full", "_level"))


def rate_of(size: str, multiplier: str) -> F.Column:
    """The exponential tilt of a document, at most ``MOST``."""
    return F.exp(F.least(F.col(size) * F.col(multiplier), F.lit(math.log(MOST))))


def balanced(sources: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``multiplier`` to ``sources``, so that the rates of its documents give each source its ``target``.

    ``sizes`` has the number ``n`` of documents by ``rank`` of the source and
    ``size``. The slope of the dual is what the rates take beyond the target. A
    Newton step that leaves the interval known to hold the solution is replaced
    by its middle. A source whose target is ``MOST`` times its size has no
    finite solution and gets a null multiplier.
    """
    open_ = (F.col("target") > 0) & (F.col("target") < MOST * F.col("source_size") * (1 - CLOSE))
    state = stored(sources.where(open_).select("rank", "target", "source_size", F.lit(0.0).alias("m"), F.lit(None).cast("double").alias("low"),
                                               F.lit(None).cast("double").alias("high"), F.lit(False).alias("done")), "multipliers")
    for _ in range(NEWTON_STEPS):
        rate = rate_of("size", "m")
        taken = F.col("n") * F.col("size") * rate
        sums = (sizes.join(state, "rank").groupBy("rank", "target", "source_size", "m", "low", "high").agg(
            F.sum(taken).alias("taken"), F.sum(F.when(rate < MOST, taken * F.col("size")).otherwise(0.0)).alias("curvature")))
        gap = F.col("taken") - F.col("target")
        done = F.abs(gap) <= CLOSE * F.col("source_size")
        moved = sums.select("rank", "target", "source_size", "m", gap.alias("gap"), "curvature", done.alias("done"),
                            F.when(gap < 0, F.col("m")).otherwise(F.col("low")).alias("low"),
                            F.when(gap > 0, F.col("m")).otherwise(F.col("high")).alias("high"))
        newton = F.when(F.col("curvature") > 0, F.col("m") - F.col("gap") / F.col("curvature"))
        inside = (newton > F.coalesce("low", F.lit(-math.inf))) & (newton < F.coalesce("high", F.lit(math.inf)))
        step = F.when(F.col("done"), F.col("m")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = stored(moved.select("rank", "target", "source_size", F.coalesce(step, "m").alias("m"), "low", "high", "done"), "multipliers")
        if state.where("not done").isEmpty():
            break
    return sources.join(state.select("rank", F.col("m").alias("multiplier")), "rank", "left")


def whole_copies(sizes: list[int], rates: list[float]) -> list[int]:
    """Each rate rounded up or down, so that the copies take as many words as the rates; largest documents first."""
    low = [math.floor(r + 1e-9) for r in rates]
    high = [min(MOST, math.ceil(r - 1e-9)) for r in rates]
    copies, owed = [], 0.0
    for size, rate, least, most in zip(sizes, rates, low, high):
        owed += rate * size
        copies.append(min(most, max(least, math.floor(owed / size + 0.5))) if size else min(MOST, int(rate + 0.5)))
        owed -= copies[-1] * size
    # One document more and one less, or only one of both, can settle what is still owed.
    more = sorted([(0, -1)] + [(s, i) for i, s in enumerate(sizes) if copies[i] < high[i]])
    less = sorted([(0, -1)] + [(s, i) for i, s in enumerate(sizes) if copies[i] > low[i]])
    up, down = np.array([s for s, _ in more], float), np.array([s for s, _ in less], float)
    near = np.searchsorted(down, up - owed)
    left = [np.abs(owed - up + down[np.clip(near + k, 0, len(down) - 1)]) for k in (-1, 0)]
    k, i = np.unravel_index(np.argmin(left), (2, len(up)))
    for change, at in ((1, more[i][1]), (-1, less[int(np.clip(near[i] + k - 1, 0, len(down) - 1))][1])):
        if at >= 0:
            copies[at] += change
    return copies


def round_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole copies for rows that arrive by stratum, largest first."""
    held: list[pa.RecordBatch] = []
    stratum, rows = None, 0

    def settled() -> Iterator[pa.RecordBatch]:
        sizes, rates = ([v for b in held for v in b.column(c).to_pylist()] for c in ("size", "rate"))
        copies = pa.array(whole_copies(sizes, rates), pa.int32())
        at = 0
        for b in held:
            yield pa.RecordBatch.from_arrays([*b.columns, copies.slice(at, b.num_rows)], [*b.schema.names, "copies"])
            at += b.num_rows

    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("_rank", "_stratum")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and (stratum != tuple(keys[:, a]) or rows > 2 * STRATUM):
                yield from settled()
                held, rows = [], 0
            stratum = tuple(keys[:, a])
            held.append(batch.slice(a, b - a))
            rows += b - a
    if held:
        yield from settled()


def mix_sources(df: DataFrame, weights: tuple[int, ...] = (1, 2, 3), id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``(id, size, source, source_size, target, rate, copies)`` for each row.

    Sources in code-point order take the ``weights`` in turn.
    """
    rows = df.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(text_column).alias("size"),
                     F.xxhash64(id_column, text_column).alias("_hash"))
    rows = stored(rows, "document-sizes")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[F.col("rank") % len(weights)]
    sources = (rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
               .withColumn("rank", F.row_number().over(by_name) - 1).withColumn("weight", turn))
    sources = stored(targets(sources), "source-targets")
    named = rows.join(sources.select("rank", F.col("source").alias("_source")), F.col("source").eqNullSafe(F.col("_source")))
    sizes = stored(named.where("size > 0").groupBy("rank", "size").agg(F.count("*").alias("n")), "source-sizes")
    rated = stored(balanced(sources, sizes), "source-rates")
    rate = (F.when(F.col("target") <= 0, 0.0).when(F.col("multiplier").isNull(), float(MOST)).otherwise(rate_of("size", "multiplier")))
    joined = (rows.join(rated.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("rate", rate).withColumn("_stratum", F.pmod("_hash", F.ceil(F.col("_rows") / STRATUM)))
              .select("id", "size", "source", "source_size", "target", "rate", F.col("rank").alias("_rank"), "_stratum", "_hash"))
    ordered = joined.repartition("_rank", "_stratum").sortWithinPartitions("_rank", "_stratum", F.desc("size"), "_hash", "id")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema) + ", copies int"
    return ordered.mapInArrow(round_rates, schema).drop("_rank", "_stratum", "_hash")


def mixed_documents(spark, sf_dir: str) -> DataFrame:
    """How many words of each document a mix with the sources' weights 1, 2, 3 takes."""
    mix = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"), "copies")
