"""Offsets of topic partitions: capped reads, resume positions and consumer lag.

Tables here are per topic partition (or per group and partition), so their
size is bounded by the topic's partition count, never by the record count.
That bound is what makes the ``broadcast`` joins below safe: record tables
are never shuffled to apply a per-partition start or cut-off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_KEYS = ("topic", "partition")


def partition_bounds(records: DataFrame) -> DataFrame:
    """Per partition: ``log_start`` (smallest offset) and ``log_end``
    (largest offset + 1) of the records present."""
    return (records.groupBy(*PARTITION_KEYS)
            .agg(F.min("offset").alias("log_start"),
                 (F.max("offset") + 1).alias("log_end")))


def group_positions(commits: DataFrame, group: str | None = None) -> DataFrame:
    """Each group's position per partition: the ``committed_offset`` of its
    latest commit (largest ``committed_at``; ties: the larger offset).
    Duplicate commit rows change nothing."""
    if group is not None:
        commits = commits.where(F.col("group_id") == group)
    latest = F.struct("committed_at", "committed_offset")
    return (commits.groupBy("group_id", *PARTITION_KEYS)
            .agg(F.max_by("committed_offset", latest).alias("committed_offset")))


def _valid_position(position, log_start, log_end):
    inside = (position >= log_start) & (position <= log_end)
    return F.when(position.isNotNull() & inside, position).otherwise(log_start)


def start_offsets(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Where ``group`` resumes in each partition: its position when it lies
    between log start and log end inclusive, else (or without a commit) the
    log start."""
    bounds = partition_bounds(records)
    pos = group_positions(commits, group).drop("group_id")
    joined = bounds.join(F.broadcast(pos), list(PARTITION_KEYS), "left")
    start = _valid_position(F.col("committed_offset"), F.col("log_start"), F.col("log_end"))
    return joined.select(*PARTITION_KEYS, start.alias("start_offset"))


def resume_records(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records at or after the group's resume position in their partition."""
    starts = start_offsets(records, commits, group)
    return (records.join(F.broadcast(starts), list(PARTITION_KEYS))
            .where(F.col("offset") >= F.col("start_offset")).drop("start_offset"))


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """For every group in ``commits`` and every partition in ``records``:
    ``has_commit``, the resume ``position``, ``end_offset`` (log end), ``lag``
    and ``pending`` (records at or above the position).

    The records are read once.  The groups' positions cut each partition into
    a few intervals; records are counted per interval, before any shuffle, and
    every group then adds up the intervals from its position on.
    """
    pos = group_positions(commits)
    cuts = pos.groupBy(*PARTITION_KEYS).agg(F.collect_set("committed_offset").alias("cuts"))
    passed = F.filter(F.coalesce("cuts", F.array().cast("array<long>")), lambda c: c <= F.col("offset"))
    intervals = (records.select(*PARTITION_KEYS, "offset").join(cuts, list(PARTITION_KEYS), "left")
                 .groupBy(*PARTITION_KEYS, F.size(passed).alias("interval"))
                 .agg(F.min("offset").alias("first"), F.max("offset").alias("last"), F.count(F.lit(1)).alias("n")))
    logs = (intervals.groupBy(*PARTITION_KEYS)
            .agg(F.min("first").alias("log_start"), (F.max("last") + 1).alias("log_end"),
                 F.collect_list(F.struct("first", "n")).alias("intervals")))
    # Groups x partitions is the report's own row set.
    grid = (logs.crossJoin(commits.select("group_id").distinct())
            .join(pos, ["group_id", *PARTITION_KEYS], "left")
            .withColumn("position", _valid_position(F.col("committed_offset"), F.col("log_start"), F.col("log_end"))))
    ahead = F.filter("intervals", lambda i: i["first"] >= F.col("position"))
    return grid.select("group_id", *PARTITION_KEYS, F.col("committed_offset").isNotNull().alias("has_commit"),
                       "position", F.col("log_end").alias("end_offset"),
                       (F.col("log_end") - F.col("position")).alias("lag"),
                       F.aggregate(ahead, F.lit(0).cast("long"), lambda total, i: total + i["n"]).alias("pending"))


def cutoffs(records: DataFrame, n: int) -> DataFrame:
    """Per partition, the last offset among the first ``n`` records in
    ``(offset, partition)`` order.  Only the two key columns go through the
    top-n; the result has at most one row per partition."""
    if n < 0:
        raise ValueError("n must be >= 0")
    keys = records.select(*PARTITION_KEYS, "offset").orderBy("offset", "partition").limit(n)
    return keys.groupBy(*PARTITION_KEYS).agg(F.max("offset").alias("last_offset"))


def first_records(records: DataFrame, n: int) -> DataFrame:
    """The first ``n`` records in arrival order ``(offset, partition)``, or
    all when fewer exist.  This is a prefix of every partition, applied as a
    per-partition offset cut-off so that whole records never pass through a
    single task."""
    cut = cutoffs(records, n)
    return (records.join(F.broadcast(cut), list(PARTITION_KEYS))
            .where(F.col("offset") <= F.col("last_offset")).drop("last_offset"))


def next_offsets(copied: DataFrame) -> DataFrame:
    """Per partition with a copied record: the offset to resume from, last
    copied offset + 1 (gaps in the offsets are skipped)."""
    return copied.groupBy(*PARTITION_KEYS).agg((F.max("offset") + 1).alias("next_offset"))


def after_offsets(records: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Records at or after the stored next offsets; partitions without a
    stored offset start at their earliest record."""
    if stored is None:
        return records
    return (records.join(F.broadcast(stored.select(*PARTITION_KEYS, "next_offset")),
                         list(PARTITION_KEYS), "left")
            .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
            .drop("next_offset"))
