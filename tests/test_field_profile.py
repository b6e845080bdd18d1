"""The field profile equals a plain-Python count, on captured and on made-up lines."""

import json
import os
from decimal import Decimal

import pytest

import plain_python as plain
from jsonloom import tables
from jsonloom.functions import metadata
from jsonloom.operators import quality

KINDS = [("nulls", type(None)), ("booleans", bool), ("strings", str), ("numbers", (int, float, Decimal)), ("objects", dict), ("lists", list)]
COLUMNS = ["documents", "nulls", "strings", "numbers", "booleans", "objects", "lists", "fractions", "max_bytes"]


def counted(texts):
    found = {}
    for text in texts:
        kind, hit = plain.strict(text, bom=True)
        doc = plain.document(json.loads(text.lstrip(plain.BOM), parse_float=Decimal)) if kind == "object" else None
        for name, value in (doc or {}).items():
            row = found.setdefault(name, dict.fromkeys(COLUMNS, 0) | {"max_bytes": None})
            row["documents"] += 1
            row[next(k for k, t in KINDS if isinstance(value, t))] += 1
            row["fractions"] += isinstance(value, (float, Decimal)) and value != int(value)
            if isinstance(value, str):
                row["max_bytes"] = max(row["max_bytes"] or 0, len(value.encode()))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_captured_documents(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    got = {r.field: r for r in tables.profile_fields(spark, folder).collect()}
    want = counted(r.value for r in tables.hit_lines(spark, folder).collect())
    assert want and {f: {c: r[c] for c in COLUMNS} for f, r in got.items()} == want
    for f, r in got.items():
        assert r.has_column == (f in {*metadata.FIELDS, "create_time", "update_time", "c_dt"})


def test_names_and_numbers(spark):
    # Lines made up for the test.
    texts = ['{"_source":{"a":1.0,"A":1.5,"a.b":null," a":true,"é":"é\\u00e9"}}', '{"_source":{"a":1.50e1,"A":1e-3,"a.b":[1],"é":""}}',
             '{"_source":{"a":12345678901234567890123.5,"A":1e300,"":{}}}', '{"_source":{"a":1,"a":"last"}}', "{bad", '{"_source":{}}', '{"_source":"{\\"a\\":-0.0}"}']
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "path string, line_no long, value string")
    got = {r.field: {c: r[c] for c in COLUMNS} for r in quality.profile_fields(df, ["a"]).collect()}
    assert got == counted([t for t in texts if t != "{bad"])
    assert quality.profile_fields(df.limit(0), ["a"]).count() == 0
