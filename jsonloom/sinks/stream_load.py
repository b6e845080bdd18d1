"""HTTP bulk loads (Stream Load) of packed NDJSON batches, sent from executors.

Each batch with at least one document is sent once as
``PUT {endpoint}/api/{db}/{table}/_stream_load`` with Basic authentication,
a UTF-8 body, its label and the headers ``format: json``,
``read_json_by_line: true``, ``Expect: 100-continue`` and
``Content-Type: application/json``.

* Labels are deterministic per (run, file, batch), so the warehouse refuses
  a second load of the same batch; a replay reports ``Label Already Exists``
  with the finished job, which counts as loaded.
* Before a batch is sent its outcome is looked up in a marker folder beside
  the report; a retried task, or a run that is started again, therefore reuses
  the outcome of an earlier attempt instead of sending the batch again.
* The body is sent only after the server has asked for it (see
  :mod:`jsonloom.sinks.http_exchange`), so a redirect costs no upload.
* A 307 (or 308) redirect is followed only to the endpoint's own host or to
  ``allowed_hosts``; credentials never go anywhere else.
* The password is a :class:`~jsonloom.session.Secret`: it never appears in
  reprs, logs, error texts or the report.
* The outcome table is written once; reports are read from it, because
  running the lazy send plan again would send again.
"""

from __future__ import annotations

import base64
import http.client
import json
import sys
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonloom.functions import labels
from jsonloom.session import Secret, path_exists, publish, qualified_path
from jsonloom.sinks import http_exchange
from jsonloom.sinks.http_exchange import Response, exchange

FORMAT_HEADERS = {
    "format": "json",
    "read_json_by_line": "true",
    "Expect": "100-continue",
    "Content-Type": "application/json",
}
REDIRECTS = (307, 308)

LINE_COLUMNS = ["run_id", "label", "path", "batch_no", "line_no", "json"]
LAST_LINE = "is_last_line"
NO_LINE = -1  # line number of a row that only names its label

OUTCOME_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("line_count", T.LongType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("sent", T.BooleanType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("started_us", T.LongType()),
    T.StructField("finished_us", T.LongType()),
    T.StructField("first_line_no", T.LongType()),
    T.StructField("last_line_no", T.LongType()),
])
NOT_SENT = {"sent": False, "http_status": None, "body": None, "error": None, "started_us": None, "finished_us": None}


# transport(method, url, headers, body, timeout) -> Response; raises OSError
# when no HTTP answer arrives.
Transport = Callable[[str, str, dict, bytes, float], Response]


@dataclass(frozen=True)
class StreamLoadTarget:
    """Where and how to load: ``endpoint`` like ``http://fe.example:8030``."""

    endpoint: str
    db: str
    table: str
    user: str
    password: Secret = field(repr=False)
    allowed_hosts: tuple[str, ...] = ()
    timeout: float = 600.0
    max_redirects: int = 3

    def url(self) -> str:
        return f"{self.endpoint.rstrip('/')}/api/{self.db}/{self.table}/_stream_load"

    def may_receive_credentials(self, url: str) -> bool:
        host = urlsplit(url).hostname
        return host == urlsplit(self.endpoint).hostname or host in self.allowed_hosts

    def headers(self, label: str) -> dict:
        secret = self.password.reveal() if isinstance(self.password, Secret) else str(self.password)
        token = base64.b64encode(f"{self.user}:{secret}".encode("utf-8")).decode("ascii")
        return {"Authorization": f"Basic {token}", "label": label, **FORMAT_HEADERS}


def send(target: StreamLoadTarget, label: str, payload: bytes,
         transport: Transport = exchange) -> tuple[int | None, str | None, str | None]:
    """Send one batch; returns ``(http_status, body, error)``."""
    url = target.url()
    headers = target.headers(label)
    for hop in range(target.max_redirects + 1):
        try:
            resp = transport("PUT", url, headers, payload, target.timeout)
        except (OSError, http.client.HTTPException) as exc:
            error = f"{type(exc).__name__}: {exc}"
            secret = target.password.reveal() if isinstance(target.password, Secret) else str(target.password)
            return None, None, error.replace(secret, "***") if secret else error
        if resp.status in REDIRECTS and hop < target.max_redirects:
            location = next((v for k, v in resp.headers.items() if k.lower() == "location"), None)
            if location and target.may_receive_credentials(location):
                url = location
                continue
        return resp.status, resp.body, None
    return None, None, "too many redirects"


def attempt(target: StreamLoadTarget, transport: Transport, label: str, payload: bytes) -> dict:
    """Send one batch and say what came of it, and when."""
    started = time.time_ns() // 1000
    status, body, error = send(target, label, payload, transport)
    return {"http_status": status, "body": body, "error": error,
            "started_us": started, "finished_us": time.time_ns() // 1000}


class Markers:
    """Outcomes already recorded for labels of this load (one small file each)."""

    def __init__(self, marker_dir: str):
        from pyarrow import fs as pafs
        self._file = pafs.FileType.File
        self.fs, root = pafs.FileSystem.from_uri(marker_dir)
        self.root = root.rstrip("/")
        self.fs.create_dir(self.root, recursive=True)

    def get(self, label: str):
        path = f"{self.root}/{label}.json"
        if self.fs.get_file_info(path).type != self._file:
            return None
        with self.fs.open_input_stream(path) as fh:
            try:
                return json.loads(fh.read().decode("utf-8"))
            except ValueError:
                return None  # cut short: nothing is known of that load

    def put(self, label: str, result: dict) -> None:
        """Store an outcome under another name first, so that it is there whole or not at all."""
        draft = f"{self.root}/{label}.{uuid.uuid4().hex}.draft"
        with self.fs.open_output_stream(draft) as fh:
            fh.write(json.dumps(result).encode("utf-8"))
        self.fs.move(draft, f"{self.root}/{label}.json")


def _send_once(target, transport, markers: Markers, label: str, payload: bytes) -> dict:
    prev = markers.get(label)
    if prev is not None:
        return prev
    result = attempt(target, transport, label, payload)
    markers.put(label, result)
    return result


def _frame(rows: list[dict], schema: T.StructType) -> pd.DataFrame:
    """Outcome rows with nullable integers, so that a missing number stays NULL."""
    whole = {f.name: "Int32" if f.dataType == T.IntegerType() else "Int64" for f in schema
             if isinstance(f.dataType, (T.IntegerType, T.LongType))}
    return pd.DataFrame(rows, columns=schema.fieldNames()).astype(whole)


def _streaming_sender(target: StreamLoadTarget, transport: Transport | None, marker_dir: str):
    """Consume lines sorted by (run_id, label, line_no); emit one outcome per label.

    The input of a killed task just ends, so a batch goes out only after its last line was seen.
    """
    def run(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        markers = Markers(marker_dir)
        tr = transport or exchange
        key, lines, docs, numbers, out, whole = None, 0, [], [], [], False

        def flush():
            if not whole:
                raise RuntimeError(f"the lines of {key[1]} ended early; the batch was not sent")
            run_id, label, path, batch_no = key
            row = dict(run_id=run_id, label=label, path=path, batch_no=batch_no, line_count=lines,
                       record_count=len(docs), first_line_no=min(numbers, default=None),
                       last_line_no=max(numbers, default=None))
            if not docs:
                return {**row, **NOT_SENT}
            payload = "".join(d + "\n" for d in docs).encode("utf-8")
            return {**row, "sent": True, **_send_once(target, tr, markers, label, payload)}

        for pdf in chunks:
            for *row_key, line_no, doc, is_last in pdf[[*LINE_COLUMNS, LAST_LINE]].itertuples(index=False, name=None):
                if key != row_key:
                    if key is not None:
                        out.append(flush())
                    key, lines, docs, numbers = row_key, 0, [], []
                lines, whole = lines + (line_no != NO_LINE), is_last
                if isinstance(doc, str):
                    docs.append(doc)
                    numbers.append(line_no)
            if out:
                yield _frame(out, OUTCOME_SCHEMA)
                out = []
        if key is not None:
            yield _frame([flush()], OUTCOME_SCHEMA)
    return run


def marker_uri(spark: SparkSession, report_path: str, markers: str | None) -> str:
    """Where outcomes are remembered: beside the report, on the same storage.
    Resolved here, because a worker would take a bare path for its own disk."""
    uri = qualified_path(spark, markers or report_path.rstrip("/") + "-sent")
    return uri.replace("file:/", "file:///", 1) if not uri.startswith("file://") else uri


def refuse_speculation(spark: SparkSession) -> None:
    """A speculative copy of a task would send its batches a second time."""
    if spark.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
        raise ValueError("bulk loads need spark.speculation=false")


def ship_to_workers() -> None:
    """Send the sender's code with the task, so Python workers need not have
    this package installed (it still may be; then nothing changes)."""
    from pyspark import cloudpickle
    from jsonloom import session as _session
    for module in (sys.modules[__name__], http_exchange, labels, _session):
        cloudpickle.register_pickle_by_value(module)


def load_lines_by_batch(line_rows: DataFrame, target: StreamLoadTarget, report_path: str, *,
                        run_id: str, label_prefix: str = "jsonloom",
                        transport: Transport | None = None, markers: str | None = None) -> DataFrame:
    """Send batches straight from per-line rows, without building payload rows.

    ``line_rows`` has one row per input line: ``path``, ``batch_no``,
    ``line_no`` and ``json`` (the enriched document, NULL when the line has
    none).  With ``list_pos``, a file that is listed twice gives two sets of
    batches with labels of their own.  Lines are shuffled by batch and sorted by line within
    each task (an external sort, which spills instead of holding a batch in
    one row); each task then assembles and sends its batches one at a time.
    One outcome row per batch (``sent`` false when it has no documents) is
    written to ``report_path`` (a new path; an existing one raises), and the
    written table is returned.
    """
    listing = F.col("path")
    if "list_pos" in line_rows.columns:
        listing = F.when(F.col("list_pos") > 0, F.concat_ws("\n", "path", "list_pos")).otherwise(listing)
    label = labels.batch_label(label_prefix, run_id, listing, F.col("batch_no"))
    return load_labelled_lines(line_rows.withColumn("run_id", F.lit(run_id)).withColumn("label", label),
                               target, report_path, transport=transport, markers=markers)


def load_labelled_lines(line_rows: DataFrame, target: StreamLoadTarget, report_path: str, *,
                        transport: Transport | None = None, markers: str | None = None) -> DataFrame:
    """The same for rows that carry their own ``run_id`` and ``label``.  A label
    without input lines is reported, too, when one row names it with
    ``line_no`` :data:`NO_LINE`.

    A run that stopped can be started again with the same ``report_path``.
    Batches whose outcome was recorded are not sent again; those that were on
    their way go out once more under their old labels, which the warehouse
    refuses if it has them.  The report appears only when it is complete."""
    spark: SparkSession = line_rows.sparkSession
    refuse_speculation(spark)
    if path_exists(spark, report_path):
        raise ValueError(f"there is a report already: {report_path}")
    batch = Window.partitionBy("run_id", "label").orderBy("line_no")
    rows = (line_rows.select(*LINE_COLUMNS)
            .repartition("run_id", "label")
            .withColumn(LAST_LINE, F.lead(F.lit(1)).over(batch).isNull())
            .sortWithinPartitions("run_id", "label", "line_no"))
    ship_to_workers()
    sender = _streaming_sender(target, transport, marker_uri(spark, report_path, markers))
    written = f"{report_path.rstrip('/')}-unfinished-{uuid.uuid4().hex[:12]}"
    rows.mapInPandas(sender, OUTCOME_SCHEMA).write.parquet(written)
    publish(spark, written, report_path)
    return spark.read.parquet(report_path)
