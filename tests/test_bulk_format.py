"""The bulk-load format, with a made-up warehouse that answers in the task."""

import glob
import json
import os
import sys
import uuid

import pandas as pd
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from jsonloom.functions import verdicts
from jsonloom.sinks import bulk_format, stream_load
from jsonloom.sinks.http_exchange import Response

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Warehouse:
    """Keeps each body under its label once; refuses bodies that hold ``refused`` while the file ``closed`` exists."""

    def __init__(self, folder, refused=None):
        self.folder, self.refused = str(folder), refused
        os.makedirs(self.folder)

    def __call__(self, method, url, headers, body, timeout):
        with open(f"{self.folder}/{uuid.uuid4().hex}.request", "w") as fh:
            fh.write(headers["label"])
        if self.refused and self.refused in body and os.path.exists(f"{self.folder}/closed"):
            return Response(200, {}, json.dumps({"Status": "Fail", "Message": "too many filtered rows"}))
        path = f"{self.folder}/{headers['label']}.body"
        if os.path.exists(path):
            return Response(200, {}, json.dumps({"Status": "Label Already Exists", "ExistingJobStatus": "FINISHED"}))
        with open(path, "wb") as fh:
            fh.write(body)
        return Response(200, {}, json.dumps({"Status": "Success"}))

    def bodies(self):
        return [open(p, "rb").read() for p in glob.glob(f"{self.folder}/*.body")]

    def documents(self):
        return sorted(int(line) for body in self.bodies() for line in body.splitlines())

    def requests(self):
        return len(glob.glob(f"{self.folder}/*.request"))


def options(tmp_path, **more):
    # Made-up credentials for the test.
    return {"endpoint": "http://fe.warehouse.invalid:8030", "db": "ws", "table": "documents", "user": "loader",
            "password": "made-up-password", "report": f"file://{tmp_path}/report", "run_id": "run 1", "settle_seconds": "0", **more}


def save(df, tmp_path, **more):
    df.write.format("bulk_load").mode("append").options(**options(tmp_path, **more)).save()


def numbers(spark, n, parts=3):
    return spark.range(0, n, 1, parts).selectExpr("cast(id as string) as json", "id as other")


def test_every_document_is_loaded_once_in_bounded_bodies(spark, tmp_path):
    house = Warehouse(tmp_path / "house")
    bulk_format.register(spark, house)
    rows = numbers(spark, 1000).unionByName(spark.sql("select cast(null as string) as json, 0L as other"))
    save(rows, tmp_path, batch_size=100, batch_bytes=200)
    assert house.documents() == list(range(1000))
    assert all(len(b) <= 200 and b.count(b"\n") <= 100 for b in house.bodies())
    report = bulk_format.outcomes(spark, f"{tmp_path}/report").collect()
    assert sum(r.documents for r in report) == 1000 and len(report) == house.requests()
    assert json.load(open(tmp_path / "report/_loaded.json"))["documents"] == 1000
    assert not any("made-up-password" in open(p).read() for p in glob.glob(f"{tmp_path}/report/*.json"))
    before = house.requests()
    save(rows, tmp_path, batch_size=100, batch_bytes=200)
    assert house.requests() == before


def test_a_refused_body_fails_the_write_and_is_all_that_a_second_run_sends(spark, tmp_path):
    house = Warehouse(tmp_path / "house", refused=b"\n299\n")
    (tmp_path / "house/closed").touch()
    bulk_format.register(spark, house)
    rows = numbers(spark, 300)
    with pytest.raises(Exception, match="was not loaded"):
        save(rows, tmp_path, batch_size=50)
    assert os.path.exists(tmp_path / "report/_stopped.json")
    answers = bulk_format.outcomes(spark, f"{tmp_path}/report").collect()
    assert [verdicts.is_loaded(r.http_status, r.body) for r in answers].count(False) == 1
    (tmp_path / "house/closed").rename(tmp_path / "open")
    save(rows, tmp_path, batch_size=50)
    assert house.documents() == list(range(300))


def test_the_last_body_waits(monkeypatch):
    waited = []
    monkeypatch.setattr(bulk_format.time, "sleep", waited.append)
    found = bulk_format.bodies(iter([pa.record_batch({"json": ["1", None, "2", "3"]})]), 2, 100, 3.0)
    assert next(found) == (2, b"1\n2\n") and waited == []
    assert next(found) == (1, b"3\n") and waited == [3.0]


def test_a_batch_whose_lines_end_early_is_not_sent(tmp_path):
    def unexpected(*request):
        raise AssertionError("sent")
    target = stream_load.StreamLoadTarget("http://fe.warehouse.invalid:8030", "ws", "documents", "loader", "made-up-password")
    lines = pd.DataFrame([["run", "label", "file", 0, 0, "{}", False]], columns=[*stream_load.LINE_COLUMNS, stream_load.LAST_LINE])
    with pytest.raises(RuntimeError, match="ended early"):
        list(stream_load._streaming_sender(target, unexpected, f"file://{tmp_path}/sent")(iter([lines])))


def test_other_documents_under_a_loaded_label_raise(spark, tmp_path):
    bulk_format.register(spark, Warehouse(tmp_path / "house"))
    save(numbers(spark, 10, 1), tmp_path)
    with pytest.raises(Exception, match="loaded with other documents"):
        save(numbers(spark, 11, 1), tmp_path)


def test_wrong_use_is_named(spark, tmp_path):
    bulk_format.register(spark, Warehouse(tmp_path / "house"))
    with pytest.raises(Exception, match="string column named json"):
        save(spark.range(3), tmp_path)
    with pytest.raises(Exception, match="with its scheme"):
        save(numbers(spark, 3), tmp_path, report="report")
    save(numbers(spark, 0), tmp_path)
    assert bulk_format.outcomes(spark, f"{tmp_path}/report").count() == 0


@pytest.mark.parametrize("report_kept", [True, False])
def test_a_replayed_micro_batch_loads_nothing_twice(spark, tmp_path, report_kept):
    house = Warehouse(tmp_path / "house")
    bulk_format.register(spark, house)

    def run(report):
        stream = spark.readStream.schema("json string").option("maxFilesPerTrigger", 1).json(str(tmp_path / "in"))
        more = options(tmp_path, report=f"file://{tmp_path}/{report}", batch_size=7)
        (stream.writeStream.format("bulk_load").options(**more).option("checkpointLocation", str(tmp_path / "state"))
         .trigger(availableNow=True).start().awaitTermination())

    for first in (0, 20):
        spark.range(first, first + 20, 1, 1).selectExpr("cast(id as string) as json").write.mode("append").json(str(tmp_path / "in"))
    run("report")
    assert house.documents() == list(range(40))
    last = max(int(os.path.basename(p)) for p in glob.glob(f"{tmp_path}/state/commits/[0-9]*"))
    # As if the query had stopped before it noted that its last micro-batch was done.
    os.rename(tmp_path / f"state/commits/{last}", tmp_path / "commit")
    os.rename(tmp_path / f"state/commits/.{last}.crc", tmp_path / "commit.crc")
    before = house.requests()
    run("report" if report_kept else "new-report")
    assert house.documents() == list(range(40))
    assert (house.requests() == before) == report_kept
