"""``bulk_load``: a Spark format that loads documents into the warehouse over HTTP.

After :func:`register`, ``df.write.format("bulk_load")`` and
``stream.writeStream.format("bulk_load")`` send the column ``json``, one document
per row, in bodies of bounded size. Each task streams its rows, so it holds one body
at a time. Rows without a document are skipped.

Options: ``endpoint``, ``db``, ``table``, ``user``, ``password``, ``report``, and
``run_id`` for batch writes; optional ``label_prefix``, ``allowed_hosts`` (comma
list), ``batch_size`` (documents of a body) and ``batch_bytes`` (a larger document
goes alone).

* Labels name the run (of a stream: the query and its micro-batch), the part and the
  body. A retried task, a run that is started again and a replayed micro-batch send
  only what was not loaded before, and under the old labels.
* That needs parts with the same rows in the same order. Sort within partitions
  where a shuffle comes first. A body that differs from the one loaded under its
  label raises; it is neither lost nor loaded twice.
* The input of a killed task just ends, as if there were no more rows. Its last body
  therefore waits for ``settle_seconds`` (3), within which Spark ends the worker of
  such a task. Keep it above ``spark.python.task.killTimeout``.
* ``report``, a folder named with its scheme, gets one JSON file per body with the
  warehouse's answer; :func:`outcomes` reads them. A body that is not loaded fails its
  task, and after Spark's retries the write. What happened in the end is in
  ``_loaded*.json`` or ``_stopped*.json`` beside the answers.
"""

from __future__ import annotations

import hashlib
import sys
import time
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.types import StringType, StructType

from jsonloom.functions import labels, verdicts
from jsonloom.session import Secret
from jsonloom.sinks import stream_load

DOCUMENT = "json"
BATCH_DOCUMENTS, BATCH_BYTES, SETTLE_SECONDS = 10_000, 64 << 20, 3.0
OUTCOMES = "label string, documents long, http_status int, body string, error string, started_us long, finished_us long, digest string"

# Task properties with which Spark names a stream's query and micro-batch.
QUERY_ID, MICRO_BATCH = "sql.streaming.queryId", "streaming.sql.batchId"


@dataclass
class Part(WriterCommitMessage):
    """What one task loaded."""

    part: int
    bodies: int
    documents: int


def bodies(batches: Iterator[pa.RecordBatch], most_documents: int, most_bytes: int, settle: float = 0) -> Iterator[tuple[int, bytes]]:
    """Documents packed line by line: the number of documents and the body. The last one comes ``settle`` seconds late."""
    held, size = [], 0
    for batch in batches:
        for value in batch.column(DOCUMENT):
            if not value.is_valid:
                continue
            line = value.as_py().encode("utf-8") + b"\n"
            if held and (len(held) >= most_documents or size + len(line) > most_bytes):
                yield len(held), b"".join(held)
                held, size = [], 0
            held.append(line)
            size += len(line)
    if held:
        time.sleep(settle)
        yield len(held), b"".join(held)


class Sender:
    """Sends the bodies of one task; shared by batch and streaming writes."""

    def __init__(self, options: dict, transport: stream_load.Transport):
        self.target = stream_load.StreamLoadTarget(
            endpoint=options["endpoint"], db=options["db"], table=options["table"], user=options["user"],
            password=Secret(options["password"]),
            allowed_hosts=tuple(h.strip() for h in options.get("allowed_hosts", "").split(",") if h.strip()))
        self.report, self.transport = options["report"], transport
        if ":/" not in self.report:
            raise ValueError(f"name the report folder with its scheme, as in file:///reports/run-1: {self.report}")
        self.prefix = labels.checked(options.get("label_prefix", "jsonloom"))
        self.most = int(options.get("batch_size", BATCH_DOCUMENTS)), int(options.get("batch_bytes", BATCH_BYTES))
        self.settle = float(options.get("settle_seconds", SETTLE_SECONDS))
        if min(self.most) < 1:
            raise ValueError("batch_size and batch_bytes must be at least 1")

    def send(self, run: str, part: int, batches: Iterator[pa.RecordBatch]) -> Part:
        answers, sent = stream_load.Markers(self.report), Part(part, 0, 0)
        for number, (documents, body) in enumerate(bodies(batches, *self.most, self.settle)):
            label, digest = f"{self.prefix}_{labels.clean(run)}_{part}_{number}", hashlib.sha256(body).hexdigest()
            known = answers.get(label)
            if known is None or not verdicts.is_loaded(known["http_status"], known["body"]):
                if known is not None and known["http_status"] is None and known["digest"] != digest:
                    raise ValueError(f"{label} may have been loaded with other documents")
                # Noted first, so that a later try knows what this one may have loaded.
                known = {"label": label, "documents": documents, "digest": digest, "http_status": None, "body": None, "error": None}
                answers.put(label, known)
                known |= stream_load.attempt(self.target, self.transport, label, body)
                answers.put(label, known)
                if not verdicts.is_loaded(known["http_status"], known["body"]):
                    raise RuntimeError(f"{label} was not loaded: {known['error'] or known['body']}")
            elif known["digest"] != digest:
                raise ValueError(f"{label} was loaded with other documents; sort rows within partitions before the write")
            sent.bodies, sent.documents = sent.bodies + 1, sent.documents + documents
        return sent

    def conclude(self, name: str, messages: list[Part | None]) -> None:
        """Leave a summary beside the answers. Its name keeps it out of reads of the folder."""
        parts = [asdict(m) for m in messages if m is not None]
        stream_load.Markers(self.report).put(name, {
            "parts": len(parts), "bodies": sum(p["bodies"] for p in parts), "documents": sum(p["documents"] for p in parts)})


class BatchWriter(DataSourceArrowWriter):
    def __init__(self, sender: Sender, run: str):
        self.sender, self.run = sender, run

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Part:
        return self.sender.send(self.run, TaskContext.get().partitionId(), iterator)

    def commit(self, messages: list[Part | None]) -> None:
        self.sender.conclude("_loaded", messages)

    def abort(self, messages: list[Part | None]) -> None:
        self.sender.conclude("_stopped", messages)


class StreamWriter(DataSourceStreamArrowWriter):
    def __init__(self, sender: Sender):
        self.sender = sender

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Part:
        task = TaskContext.get()
        query, batch = task.getLocalProperty(QUERY_ID), task.getLocalProperty(MICRO_BATCH)
        if query is None or batch is None:
            raise RuntimeError("Spark did not name the micro-batch, so its loads cannot be told from others")
        return self.sender.send(f"{query}-{batch}", task.partitionId(), iterator)

    def commit(self, messages: list[Part | None], batchId: int) -> None:
        self.sender.conclude(f"_loaded-{batchId}", messages)

    def abort(self, messages: list[Part | None], batchId: int) -> None:
        self.sender.conclude(f"_stopped-{batchId}", messages)


class BulkLoadFormat(DataSource):
    """The format as Spark sees it."""

    transport = staticmethod(stream_load.exchange)

    @classmethod
    def name(cls) -> str:
        return "bulk_load"

    def _sender(self, schema: StructType, overwrite: bool) -> Sender:
        if overwrite:
            raise ValueError("bulk loads only append")
        if DOCUMENT not in schema.names or schema[DOCUMENT].dataType != StringType():
            raise ValueError(f"bulk loads need a string column named {DOCUMENT}")
        return Sender(self.options, self.transport)

    def writer(self, schema: StructType, overwrite: bool) -> BatchWriter:
        return BatchWriter(self._sender(schema, overwrite), self.options["run_id"])

    def streamWriter(self, schema: StructType, overwrite: bool) -> StreamWriter:
        return StreamWriter(self._sender(schema, overwrite))


def register(spark: SparkSession, transport: stream_load.Transport | None = None) -> None:
    """Make the format known to a session; ``transport`` replaces the HTTP exchange."""
    stream_load.refuse_speculation(spark)
    stream_load.ship_to_workers()
    for module in (sys.modules[__name__], verdicts):
        cloudpickle.register_pickle_by_value(module)
    made = {} if transport is None else {"transport": staticmethod(transport)}
    spark.dataSource.register(type("BulkLoadFormat", (BulkLoadFormat,), made))


def outcomes(spark: SparkSession, report: str) -> DataFrame:
    """The warehouse's last answer for each body of a report folder."""
    return spark.read.schema(OUTCOMES).json(report)
