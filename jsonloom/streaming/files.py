"""A watched export folder loaded into the warehouse table, file by file.

The file stream source records every file it has handed out in the query's
checkpoint, so a file is never read twice, also across a stop and restart.
Each micro-batch is numbered into lines exactly as in a batch read (per-split
counts, see :mod:`jsonloom.sources.files`), enriched with one clock reading
for the batch, and written with ``overwrite`` into its own ``load_label=...``
folder of the target: a micro-batch replayed after a failure replaces its
own earlier output instead of adding rows twice, and other loads into the
same target keep theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jsonloom.functions import labels
from jsonloom.plans import ingest
from jsonloom.sinks import warehouse
from jsonloom.sources import files


def line_stream(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFileAge", files.ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("__jl_block"),
        F.col("_metadata.file_size").alias("__jl_size"))


def number_batch(batch: DataFrame) -> DataFrame:
    """Exact per-file line numbers for one micro-batch of the line stream."""
    raw = batch.select(
        F.lit(0).alias("list_pos"), "path", "__jl_block", "__jl_size",
        F.monotonically_increasing_id().alias("__jl_row"),
        (F.octet_length("value") + 1).alias("__jl_bytes"),
        files.strip_carriage_return(F.col("value")).alias("value"))
    return files.number_lines(raw).select("path", "line_no", "value")


def ingest_folder(spark: SparkSession, folder: str, target: str, checkpoint: str, *,
                  now=None, on_error: str = "fail", max_files_per_trigger: int | None = None,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; returns the running query."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = ingest.enriched_rows(number_batch(batch), now=now, on_error=on_error)
        warehouse.replace_load(rows, target, labels.stream_label(checkpoint, batch_id))

    w = (line_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
         .writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()
