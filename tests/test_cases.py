"""Hand-written edge cases for lines, documents, batches and load verdicts.

All inputs are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from jsonloom.functions import verdicts as vd
from jsonloom.operators import batches, hits, loads, quality

NOW = "2024-06-26 20:41:00"
STAMPS = {"create_time": NOW, "update_time": NOW, "c_dt": "2024-06-26"}

TRANSFORM = [
    ('{"_id":"1","_source":{"c_md5":"ab"}}', {"c_md5": "ab", "c_md5_source": "ab"}),
    ('{"_source":{"n":1,"p":[{"tag":"正文","ok":true}]}}', {"n": 1, "p": [{"tag": "正文", "ok": True}]}),
    ('{"_source":{}}', {}),
    ('{"_source":{"c_md5":"new","c_md5_source":"old","c_dt":"1999-01-01"}}', {"c_md5": "new", "c_md5_source": "new"}),
    ('{"_source":{"c_md5_source":"old"}}', {}),
    ('{"_source":{"c_md5":42}}', {"c_md5": 42, "c_md5_source": "42"}),
    ('{"_source":{"a":null,"b":{"c":null},"d":[null]}}', {"b": {"c": None}, "d": [None]}),
    ('{"_source":{"a.b":1,"A":2,"a":3}}', {"a.b": 1, "A": 2, "a": 3}),
    ('{"_source":"{\\"a\\":1}"}', {"a": 1}),
    ('{"_id":"2"}', None),
    ('{"_source":null}', None),
    ('{"_SOURCE":{"a":1}}', None),
    ('{"_source":5}', None),
    ('{"_source":[1]}', None),
    ('{"_source":"not json"}', None),
    ('\ufeff  {"_source":{"x":"y"}} \t', {"x": "y"}),
]
BAD = ['{"_source":{"a":1}', "[1]", "null", " ", "", "{'_source':{}}", '{"_source":{"a":1}} trailing',
       '{"a":1}}', '{"a":1}]]', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '42', '"s"']


def lines_df(spark, values):
    return spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "path string, line_no long, value string")


@pytest.mark.parametrize("line, expected", TRANSFORM)
def test_transform_cases(spark, line, expected):
    rows = hits.enriched_documents(lines_df(spark, [line]), now=NOW, on_error="drop").collect()
    if expected is None:
        assert rows == []
    else:
        assert len(rows) == 1
        assert json.loads(rows[0].doc) == {**expected, **STAMPS}
        assert rows[0].c_md5_source == expected.get("c_md5_source")


@pytest.mark.parametrize("line", BAD)
def test_bad_lines_fail_or_drop(spark, line):
    df = lines_df(spark, ['{"_source":{}}', line])
    assert hits.enriched_documents(df, now=NOW, on_error="drop").count() == 1
    with pytest.raises(Exception, match="bad export line"):
        hits.enriched_documents(df, now=NOW, on_error="fail").collect()


def test_quarantine_reasons(spark):
    vals = ["", " \t", "\ufeff", "{", "{'a':1}", '{"a":1} x', "[1]", "null", "42", '{"a":1}', "\ufeff{}"]
    got = {r.line_no: r.reason for r in quality.quarantine_bad_lines(lines_df(spark, vals)).collect()}
    assert got == {0: "blank", 1: "blank", 2: "blank", 3: "not_json", 4: "not_json", 5: "not_json",
                   6: "not_object", 7: "not_object", 8: "not_object"}


def test_one_clock_reading(spark):
    rows = hits.enriched_documents(lines_df(spark, ['{"_source":{}}'] * 50), on_error="drop") \
        .select("create_time", "c_dt").distinct().collect()
    assert len(rows) == 1 and rows[0].create_time.startswith(rows[0].c_dt)


H = '{"_source":{"k":1}}'
D = '{"_id":"none"}'


@pytest.mark.parametrize("files, expected", [
    ({"e": []}, []),
    ({"f": [H, H, H]}, [(3, 3)]),
    ({"f": [H, H, H, H]}, [(3, 3), (1, 1)]),
    ({"f": [H, D, H, H]}, [(3, 2), (1, 1)]),
    ({"f": [D, D, D, H]}, [(3, 0), (1, 1)]),
    ({"f": [H, H], "g": [H, H]}, [(2, 2), (2, 2)]),
])
def test_batches_of_three(spark, files, expected):
    rows = [(p, i, v) for p, vs in files.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "path string, line_no long, value string")
    packed = batches.pack_batches(df, now=NOW, on_error="drop", batch_size=3)
    got = sorted((r.path, r.batch_no, r.line_count, r.record_count, r.payload) for r in packed.collect())
    assert [(g[2], g[3]) for g in got] == expected
    for g in got:
        assert g[4].count("\n") == g[3] and (g[4] == "" or g[4].endswith("\n"))


def test_batches_do_not_depend_on_partitioning(spark):
    rows = [("f", i, H if i % 4 else D) for i in range(50)]
    df = spark.createDataFrame(rows, "path string, line_no long, value string")
    a = batches.pack_batches(df.repartition(1), now=NOW, on_error="drop", batch_size=7)
    b = batches.pack_batches(df.repartition(7), now=NOW, on_error="drop", batch_size=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


RESPONSES = [
    (200, '{"Status":"Success"}', "loaded"),
    (200, '{"Status": "Success", "Message": "OK"}', "loaded"),
    (200, '{"Status":"Fail","Message":"too many filtered rows"}', "failed"),
    (200, '{"Status":"Fail","Message":"BAD TOKEN"}', "failed"),
    (200, '{"Status":"Publish Timeout"}', "loaded"),
    (200, '{"Status":"Label Already Exists","ExistingJobStatus":"FINISHED"}', "loaded"),
    (200, '{"Status":"Label Already Exists","ExistingJobStatus":"RUNNING"}', "failed"),
    (200, '{"status":"Success"}', "failed"),
    (200, "OK", "failed"),
    (200, "<html>Success</html>", "failed"),
    (200, '{"Status":"Success"} trailing', "failed"),
    (401, "Unauthorized", "failed"),
    (204, None, "failed"),
    (307, None, "failed"),
    (None, None, "error"),
]


def test_load_verdicts(spark):
    df = spark.createDataFrame([(i, s, b) for i, (s, b, _) in enumerate(RESPONSES)],
                               "attempt_id long, http_status int, body string")
    got = {r.attempt_id: r.verdict for r in vd.with_verdict(df).collect()}
    assert got == {i: v for i, (_, _, v) in enumerate(RESPONSES)}


def test_raise_if_not_loaded(spark):
    ok = spark.createDataFrame([("loaded",), ("skipped",)], "verdict string")
    loads.raise_if_not_loaded(ok)
    bad = spark.createDataFrame([("loaded",), ("failed",)], "verdict string")
    with pytest.raises(RuntimeError, match="failed=1"):
        loads.raise_if_not_loaded(bad)
