"""Jobs over a folder of captured raw tables.

A capture folder holds Parquet tables named ``hit_lines`` (export lines:
``path``, ``line_no``, ``value``), ``topic_records`` (topic records in the
source schema of Spark's Kafka connector), ``group_offsets`` (consumer-group
commits) and ``load_attempts`` (one row per HTTP bulk-load request).  Each
function here takes ``(spark, tables_dir)``, runs one job over the whole
capture and returns its result as a DataFrame.

Replays stamp documents with the fixed instant :data:`REPLAY_NOW` (session
time zone), so that replaying the same capture twice yields identical rows;
the production entry points default to the wall clock instead.  Jobs that
write tables write them under the shared ``spark.checkpoint.dir`` folder and
return the rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonloom import session
from jsonloom.functions import metadata
from jsonloom.functions import stamps
from jsonloom.operators import batches, hits, loads, offsets, quality, typed
from jsonloom.plans import ingest
from jsonloom.sinks import warehouse
from jsonloom.sources import topics

REPLAY_NOW = "2024-06-26 20:41:00"
HITS_TOPIC = "ws.hits"
META_TOPIC = "ws.meta"
RESUME_GROUP = "ws-ingest"
MAX_RECORDS = 10_000
BATCH_SIZE = batches.DEFAULT_BATCH_SIZE


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def hit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "hit_lines").select("path", "line_no", "value")


def topic_records(spark: SparkSession, tables_dir: str, topic: str | None = HITS_TOPIC) -> DataFrame:
    return topics.of_topic(table(spark, tables_dir, "topic_records"), topic)


# --- lines and documents -------------------------------------------------------------

def parse_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope of every good line: _index, _type, _id, _score, source_kind."""
    parsed = hits.parse_hits(hit_lines(spark, tables_dir), on_error="drop")
    return hits.hit_envelope(parsed).select("path", "line_no", "_index", "_type", "_id",
                                            "_score", "source_kind")


def unwrap_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each good line's document as compact JSON, NULL when it has none."""
    docs = hits.unwrap_source(hits.parse_hits(hit_lines(spark, tables_dir), on_error="drop"))
    return docs.select("path", "line_no", F.to_json(hits.DOC).alias("doc"))


def drop_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only lines with a document ({} kept), the document as compact JSON."""
    docs = hits.documents(hit_lines(spark, tables_dir), on_error="drop")
    return docs.select("path", "line_no", F.to_json(hits.DOC).alias("doc"))


def copy_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """c_md5 as text and the copied c_md5_source of every document."""
    docs = hits.copy_field(hits.documents(hit_lines(spark, tables_dir), on_error="drop"))
    d = F.col(hits.DOC)
    return docs.select("path", "line_no", stamps.md5_copy(d, F.col(hits.QUOTED)).alias("c_md5"),
                       d.getItem(stamps.MD5_COPY_FIELD).cast("string").alias("c_md5_source"))


def stamp_audit_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = hits.stamp_audit_times(hits.documents(hit_lines(spark, tables_dir), on_error="drop"),
                                  REPLAY_NOW)
    d = F.col(hits.DOC)
    return docs.select("path", "line_no",
                       d.getItem(stamps.CREATE_TIME_FIELD).cast("string").alias("create_time"),
                       d.getItem(stamps.UPDATE_TIME_FIELD).cast("string").alias("update_time"))


def stamp_load_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = hits.stamp_load_date(hits.documents(hit_lines(spark, tables_dir), on_error="drop"),
                                REPLAY_NOW)
    d = F.col(hits.DOC)
    return docs.select("path", "line_no", d.getItem(stamps.LOAD_DATE_FIELD).cast("string").alias("c_dt"))


def serialize_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every good line's document as one JSON line (top-level nulls omitted)."""
    docs = hits.unwrap_source(hits.parse_hits(hit_lines(spark, tables_dir), on_error="drop"))
    return hits.serialize_json(docs, "json").select("path", "line_no", "json")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad lines with their reason, written to a quarantine folder and read back."""
    bad = quality.quarantine_bad_lines(hit_lines(spark, tables_dir))
    target = session.scratch_path(spark, "quarantine")
    bad.select("path", "line_no", "value", "reason").write.parquet(target)
    return spark.read.parquet(target)


def validate_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_export(hit_lines(spark, tables_dir))


def profile_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each field of the documents holds, beside the columns of the typed table."""
    return quality.profile_fields(hit_lines(spark, tables_dir), [*metadata.FIELDS, *stamps.STAMPED_FIELDS])


def typed_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = typed.typed_records(hit_lines(spark, tables_dir), now=REPLAY_NOW, on_error="drop")
    return recs.select("path", "line_no", "data", *metadata.FIELDS)


def ingest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: append every document, enriched, to a warehouse table
    (partitioned by c_dt) and return the table's rows."""
    target = session.scratch_path(spark, "warehouse")
    ingest.ingest_lines(hit_lines(spark, tables_dir), target, now=REPLAY_NOW, on_error="drop",
                        label_prefix="replay", run_id="ingest_files")
    return warehouse.read(spark, target).select(*ingest.DOCUMENT_COLUMNS)


def warehouse_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append enriched documents to a c_dt-partitioned table; rows read back."""
    target = session.scratch_path(spark, "warehouse")
    ingest.ingest_lines(hit_lines(spark, tables_dir), target, now=REPLAY_NOW, on_error="drop",
                        label_prefix="replay", run_id="warehouse_sink")
    return warehouse.read(spark, target).select("doc", "c_dt")


def ingest_typed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = session.scratch_path(spark, "typed")
    ingest.ingest_typed(hit_lines(spark, tables_dir), target, now=REPLAY_NOW)
    cols = ["path", "line_no", *metadata.FIELDS, "create_time", "update_time", "c_dt"]
    return warehouse.read(spark, target).select(*cols)


def ingest_paragraph_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one row per paragraph to a typed table; rows read back."""
    target = session.scratch_path(spark, "paragraphs")
    ingest.ingest_paragraphs(hit_lines(spark, tables_dir), target, now=REPLAY_NOW)
    return warehouse.read(spark, target).select("path", "line_no", "paragraph_no", "rowkey_source", "tag", "content", "c_dt")


def ingest_files_fail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A strict load into a new table: whether it raised, where the bad line
    is that the error names, and how many rows a reader then finds."""
    target = session.scratch_path(spark, "strict")
    bad = None
    try:
        ingest.ingest_lines(hit_lines(spark, tables_dir), target, now=REPLAY_NOW, on_error="fail")
    except Exception as error:
        bad = hits.bad_line_position(error)
        if bad is None:
            raise
    rows = warehouse.read(spark, target).count() if warehouse.exists(spark, target) else 0
    return spark.createDataFrame([(bad is not None, rows, *(bad or (None, None)))],
                                 "raised boolean, target_rows long, bad_path string, bad_line_no long")


def upsert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = session.scratch_path(spark, "upsert")
    ingest.upsert_documents(hit_lines(spark, tables_dir), target, now=REPLAY_NOW)
    return warehouse.read(spark, target).select("rowkey_source", "path", "line_no", "doc")


def pack_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    packed = batches.pack_batches(hit_lines(spark, tables_dir), now=REPLAY_NOW,
                                  on_error="drop", batch_size=BATCH_SIZE)
    return packed.select("path", "batch_no", "first_line_no", "line_count", "record_count", "payload")


# --- bulk-load attempts ---------------------------------------------------------------

def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    rep = loads.load_report(table(spark, tables_dir, "load_attempts"))
    return rep.select("attempt_id", "label", "http_status", "verdict")


def retry_failed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.retry_failed_loads(table(spark, tables_dir, "load_attempts"))


def load_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.load_run_summary(table(spark, tables_dir, "load_attempts"))


def reconcile_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of each run's files that the warehouse never confirmed.  The
    lines are parsed once; what is kept has one row per batch."""
    sizes = session.scratch_path(spark, "batch-sizes")
    lines = table(spark, tables_dir, "bulk_lines")
    batches.document_counts(lines, batch_size=BATCH_SIZE).write.parquet(sizes)
    return loads.reconcile(spark.read.parquet(sizes), table(spark, tables_dir, "bulk_attempts"))


# --- topics ---------------------------------------------------------------------------

def topic_record_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = topics.decode(topic_records(spark, tables_dir))
    return recs.select("partition", "offset", "key", "value", "timestamp")


def limit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    first = offsets.first_records(topic_records(spark, tables_dir), MAX_RECORDS)
    return topics.decode(first).select("partition", "offset", "key", "value")


def next_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    first = offsets.first_records(topic_records(spark, tables_dir), MAX_RECORDS)
    return offsets.next_offsets(first).select("topic", "partition", "next_offset")


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.consumer_lag(topic_records(spark, tables_dir, None),
                                table(spark, tables_dir, "group_offsets"))


def resume_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = offsets.resume_records(topic_records(spark, tables_dir),
                                  table(spark, tables_dir, "group_offsets"), RESUME_GROUP)
    return topics.decode(recs, key=False).select("partition", "offset", "value")


def typed_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = topic_records(spark, tables_dir, META_TOPIC).select("partition", "offset", "value")
    return typed.typed_messages(recs)
