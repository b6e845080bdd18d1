"""Batch report of the bulk-load job with an in-process transport.

The transport and its answers are made up for the test; no socket is opened.
"""

import json
import os
import sys
import uuid

from pyspark import cloudpickle

from jsonloom.plans import batched
from jsonloom.session import Secret
from jsonloom.sinks.stream_load import Response, StreamLoadTarget

H = '{"_source":{"k":1}}'
D = '{"_id":"none"}'


class RecordingTransport:
    def __init__(self, folder):
        self.folder = folder

    def __call__(self, method, url, headers, body, timeout):
        os.makedirs(self.folder, exist_ok=True)
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as fh:
            json.dump({"label": headers["label"], "docs": body.decode().count("\n")}, fh)
        return Response(200, {}, '{"Status": "Success"}')


# Python workers cannot import this test module; ship the transport by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_skipped_and_loaded_batches(spark, tmp_path):
    rows = [("f", i, v) for i, v in enumerate([H, D, H, H])] + [("g", i, v) for i, v in enumerate([D, D, D, H])]
    lines = spark.createDataFrame(rows, "path string, line_no long, value string")
    target = StreamLoadTarget("http://fe.invalid:8030", "db", "t", "u", Secret("made-up"))
    rec = str(tmp_path / "requests")
    report = batched.load_lines(lines, target, str(tmp_path / "report"), run_id="r1", now="2024-06-26 20:41:00",
                                on_error="drop", batch_size=3, transport=RecordingTransport(rec))
    got = sorted((r.path, r.batch_no, r.line_count, r.record_count, r.verdict) for r in report.collect())
    assert got == [("f", 0, 3, 2, "loaded"), ("f", 1, 1, 1, "loaded"),
                   ("g", 0, 3, 0, "skipped"), ("g", 1, 1, 1, "loaded")]
    sent = [json.load(open(os.path.join(rec, f))) for f in os.listdir(rec)]
    assert sorted(s["docs"] for s in sent) == [1, 1, 2]
    labels = {r.label for r in report.collect()}
    assert len(labels) == 4 and all(lb.startswith("jsonloom_r1_") for lb in labels)
