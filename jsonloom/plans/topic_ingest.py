"""A topic loaded into the warehouse as one restartable job.

The first start begins where a consumer group stopped; those positions are
kept beside the checkpoint, so that later starts, which go on from the
checkpoint, still know them.  Partitions added later are read from their
beginning.  Bad messages are set aside and never stop the job.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jsonloom import session
from jsonloom.operators import offsets
from jsonloom.sources import topics
from jsonloom.streaming import topics as topic_stream


def first_starts(spark: SparkSession, checkpoint: str, records: DataFrame, commits: DataFrame,
                 group: str) -> DataFrame:
    """The group's resume positions at the job's first start."""
    kept = checkpoint.rstrip("/") + "-starts"
    if not session.path_exists(spark, kept + "/_SUCCESS"):
        offsets.start_offsets(records, commits, group).coalesce(1).write.mode("append").parquet(kept)
    return spark.read.parquet(kept).groupBy(*offsets.PARTITION_KEYS).agg(F.min("start_offset").alias("start_offset"))


def start(stream: DataFrame, starts: DataFrame, target: str, set_aside: str, checkpoint: str,
          **options) -> StreamingQuery:
    """Start loading ``stream`` from ``starts`` on; returns the running query."""
    return topic_stream.ingest(topic_stream.resume_from(stream, starts), target, checkpoint,
                               set_aside=set_aside, **options)


def main(argv: list[str] | None = None) -> int:
    """Entry point: ``python -m jsonloom.plans.topic_ingest SETTINGS_FILE``.

    Settings: ``topic``, ``group``, ``group.offsets`` (table of the groups'
    commits), ``target``, ``set.aside``, ``checkpoint``; the source as
    ``servers`` or ``source.path`` (captured records); optional
    ``trigger.interval`` (such as ``1 minute``; without it the job loads what
    is there and ends).
    """
    argv = sys.argv[1:] if argv is None else argv
    if len(argv) != 1:
        print("usage: python -m jsonloom.plans.topic_ingest SETTINGS_FILE", file=sys.stderr)
        return 2
    cfg = session.read_settings(argv[0])
    spark = SparkSession.builder.appName("jsonloom-ingest-topic").getOrCreate()
    session.apply_defaults(spark)
    if "source.path" in cfg:
        records = spark.read.parquet(cfg["source.path"])
        stream = topics.stream_captured(spark, cfg["source.path"])
    else:
        records = topics.read_topic(spark, cfg["servers"], cfg["topic"])
        stream = topics.stream_topic(spark, cfg["servers"], cfg["topic"])
    starts = first_starts(spark, cfg["checkpoint"], topics.of_topic(records, cfg["topic"]),
                          spark.read.parquet(cfg["group.offsets"]), cfg["group"])
    interval = cfg.get("trigger.interval")
    topic_stream.run(start(topics.of_topic(stream, cfg["topic"]), starts, cfg["target"], cfg["set.aside"],
                           cfg["checkpoint"], available_now=interval is None, processing_time=interval))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
