"""Bounded load batches: runs of input lines per file packed into NDJSON payloads.

A batch is ``floor(line_no / batch_size)`` within one file, so batches never
span files and their content does not depend on how files were split across
tasks.  Each group holds at most ``batch_size`` lines, so a file holding a
large share of all lines still spreads over many groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.functions import jsonvalue as jv
from jsonloom.operators import hits

DEFAULT_BATCH_SIZE = 10_000


def batch_number(line_no: str = "line_no", batch_size: int = DEFAULT_BATCH_SIZE):
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    return F.floor(F.col(line_no) / F.lit(batch_size)).cast("long")


def line_payloads(lines: DataFrame, *, now=None, on_error: str = "drop",
                  batch_size: int = DEFAULT_BATCH_SIZE, value: str = "value") -> DataFrame:
    """Every input line with its ``batch_no`` and ``json``: the enriched
    document as compact JSON, NULL for bad lines and hits without one."""
    parsed = hits.parse_hits(lines, on_error=on_error, value=value, keep_bad=True)
    docs = hits.enrich_documents(hits.unwrap_source(parsed), now)
    return (docs.withColumn("json", jv.serialize(F.col(hits.DOC))).drop(hits.DOC, hits.QUOTED)
            .withColumn("batch_no", batch_number("line_no", batch_size)))


def document_counts(lines: DataFrame, *, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """``documents`` per (path, batch_no); batches without any are left out."""
    docs = hits.documents(lines, on_error="drop")
    return (docs.groupBy("path", batch_number("line_no", batch_size).alias("batch_no"))
            .agg(F.count(F.lit(1)).alias("documents")))


def pack(line_rows: DataFrame) -> DataFrame:
    """Group ``line_payloads`` rows into one row per (path, batch_no):
    ``first_line_no``, ``line_count`` (all lines), ``record_count``
    (documents) and ``payload`` (documents in line order, each followed by a
    newline; empty when there are none)."""
    entry = F.when(F.col("json").isNotNull(), F.struct("line_no", "json"))
    grouped = (line_rows.groupBy("path", "batch_no")
               .agg(F.min("line_no").alias("first_line_no"),
                    F.count(F.lit(1)).alias("line_count"),
                    F.count("json").alias("record_count"),
                    F.sort_array(F.collect_list(entry)).alias("__jl_docs")))
    payload = F.array_join(F.transform("__jl_docs", lambda d: F.concat(d["json"], F.lit("\n"))), "")
    return grouped.withColumn("payload", payload).drop("__jl_docs")


def pack_batches(lines: DataFrame, *, now=None, on_error: str = "drop",
                 batch_size: int = DEFAULT_BATCH_SIZE, value: str = "value") -> DataFrame:
    """Cut each file into runs of ``batch_size`` input lines and join each
    run's enriched documents into one NDJSON payload."""
    return pack(line_payloads(lines, now=now, on_error=on_error,
                              batch_size=batch_size, value=value))
