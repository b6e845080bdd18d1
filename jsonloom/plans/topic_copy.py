"""Capped, resumable copy of a topic: the next N records, unchanged.

A run starts at the stored next offsets (a partition without one starts at
its earliest record), takes the first N remaining records in
``(offset, partition)`` order, writes their keys and values to the target,
and only then stores, per partition, the last copied offset + 1.

A folder target gains one folder per run.  It is written under a name that
readers skip and renamed when complete, next offsets included, so a run that
stopped anywhere can be repeated: nothing is copied twice and nothing is
skipped.  (The store needs a file system that renames folders in one step.)
A broker has no such step: a run that stops between writing and storing its
offsets sends the same records again.

The cap is applied as per-partition cut-off offsets computed first (a table
with one row per partition); the copied records are then a filter of the
source, so whole records never pass through a single task and the write and
the stored offsets agree exactly.
"""

from __future__ import annotations

import sys
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from jsonloom import session
from jsonloom.functions import labels
from jsonloom.operators import offsets
from jsonloom.sinks import topics as topic_sink
from jsonloom.sources import topics

RUN = "copy_run"
NEXT = "_next_offsets"

STORE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
])


@dataclass
class CopyResult:
    copied: int
    next_offsets: dict[int, int]


def _versions(spark: SparkSession, store: str) -> DataFrame | None:
    if not session.path_exists(spark, store):
        return None
    try:
        return spark.read.parquet(store)
    except AnalysisException:
        return None


def read_store(spark: SparkSession, store: str, topic: str) -> list[tuple[str, int, int]]:
    """Stored next offsets of ``topic`` (one row per partition), from the
    newest version of the store.  Versions are only ever added, never
    rewritten, so an interrupted run leaves the previous version intact."""
    df = _versions(spark, store)
    if df is None:
        return []
    df = df.where(F.col("topic") == topic)
    newest = df.agg(F.max("version")).first()[0]
    if newest is None:
        return []
    rows = df.where(F.col("version") == newest).collect()
    return [(r.topic, r.partition, r.next_offset) for r in rows]


def _offset_rows(spark: SparkSession, topic: str, offsets_by_partition: dict[int, int]) -> DataFrame:
    rows = [(topic, p, o) for p, o in sorted(offsets_by_partition.items())]
    return spark.createDataFrame(rows, STORE_SCHEMA).coalesce(1)


def _write_store(spark: SparkSession, store: str, topic: str, offsets_by_partition: dict[int, int]) -> None:
    df = _versions(spark, store)
    newest = df.agg(F.max("version")).first()[0] if df is not None else None
    version = 0 if newest is None else int(newest) + 1
    (_offset_rows(spark, topic, offsets_by_partition).withColumn("version", F.lit(version))
     .write.mode("append").partitionBy("version").parquet(store))


def copy_topic(spark: SparkSession, source: DataFrame, topic: str, target_topic: str, store: str, *,
               max_records: int = 10_000, target_path: str | None = None,
               bootstrap_servers: str | None = None) -> CopyResult:
    """Copy the next ``max_records`` records of ``topic`` from ``source`` (a
    DataFrame in the Kafka source schema) to ``target_topic``."""
    stored = {p: o for _, p, o in read_store(spark, store, topic)}
    run = None
    if target_path is not None:
        run = f"{target_path.rstrip('/')}/{RUN}={labels.copy_label(store, topic, stored)}"
        if session.path_exists(spark, run):
            # An earlier try published this run and stopped before storing its offsets.
            rows = spark.read.parquet(f"{run}/{NEXT}").collect()
            after = {r.partition: r.next_offset for r in rows}
            _write_store(spark, store, topic, after)
            return CopyResult(spark.read.parquet(run).count(), after)
    stored_df = spark.createDataFrame([(topic, p, o) for p, o in stored.items()], STORE_SCHEMA) if stored else None
    remaining = offsets.after_offsets(source.where(F.col("topic") == topic), stored_df)
    cut = [(r.topic, r.partition, r.last_offset) for r in offsets.cutoffs(remaining, max_records).collect()]
    if not cut:
        return CopyResult(0, stored)
    cut_df = spark.createDataFrame(cut, "topic string, partition int, last_offset long")
    batch = (remaining.join(F.broadcast(cut_df), ["topic", "partition"])
             .where(F.col("offset") <= F.col("last_offset")))
    after = stored | {p: last + 1 for _, p, last in cut}
    if run is None:
        copied = topic_sink.write_topic(batch, target_topic, bootstrap_servers=bootstrap_servers)
    else:
        staged = f"{target_path.rstrip('/')}/_unfinished-{uuid.uuid4().hex}"
        copied = topic_sink.write_topic(batch, target_topic, path=staged)
        _offset_rows(spark, topic, after).write.parquet(f"{staged}/{NEXT}")
        session.publish(spark, staged, run)
    _write_store(spark, store, topic, after)
    return CopyResult(copied, after)


def main(argv: list[str] | None = None) -> int:
    """Entry point: ``python -m jsonloom.plans.topic_copy SETTINGS_FILE``.

    Settings: ``source.topic``, ``target.topic``, ``offset.store``; the source
    as ``source.servers`` or ``source.path`` (captured records), the target as
    ``target.servers`` or ``target.path``; optional ``max.records``.
    """
    argv = sys.argv[1:] if argv is None else argv
    if len(argv) != 1:
        print("usage: python -m jsonloom.plans.topic_copy SETTINGS_FILE", file=sys.stderr)
        return 2
    cfg = session.read_settings(argv[0])
    spark = SparkSession.builder.appName("jsonloom-copy-topic").getOrCreate()
    session.apply_defaults(spark)
    if "source.path" in cfg:
        source = spark.read.parquet(cfg["source.path"])
    else:
        source = topics.read_topic(spark, cfg["source.servers"], cfg["source.topic"])
    done = copy_topic(spark, source, cfg["source.topic"], cfg["target.topic"], cfg["offset.store"],
                      max_records=int(cfg.get("max.records", 10_000)), target_path=cfg.get("target.path"),
                      bootstrap_servers=cfg.get("target.servers"))
    print(f"copied {done.copied} records; next offsets {done.next_offsets}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
