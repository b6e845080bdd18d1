"""Numbers that are taken over as text keep the spelling of the input.

All lines are made up for the tests.
"""

import json

import pytest

from jsonloom.functions import jsonvalue as jv
from jsonloom.operators import hits, quality, typed

LONG = "123456789012345678901234567890123456789012345"
NUMBERS = ["1.50", "3.0", "1e3", "-1.20E-5", "-0", "0", "42", "-7", LONG, "0." + "1" * 60, "1e400"]


def lines_df(spark, values):
    return spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "path string, line_no long, value string")


@pytest.mark.parametrize("wrap", [lambda d: f'﻿ {{"_source":{d}}} ', lambda d: json.dumps({"_source": d})])
def test_numbers_keep_their_text(spark, wrap):
    lines = lines_df(spark, [wrap(f'{{"t":"a \\"1.50\\" b\\\\", "c_md5" : {n} ,"x":[1.50]}}') for n in NUMBERS])
    rows = sorted(hits.enriched_documents(lines).collect(), key=lambda r: r.line_no)
    assert [r.c_md5_source for r in rows] == NUMBERS
    for r in rows:
        doc = json.loads(r.doc)
        assert doc["c_md5_source"] == r.c_md5_source and doc["t"] == 'a "1.50" b\\' and doc["x"] == [1.5]
    escaped = lines_df(spark, ['{"_source":{"c\\u005fmd5":1.50}}'])
    assert hits.enriched_documents(escaped).first().c_md5_source == "1.50"
    copied = hits.copy_field(hits.documents(lines)).selectExpr("line_no", "cast(doc['c_md5_source'] as string) c").collect()
    assert [r.c for r in sorted(copied)] == NUMBERS


def test_metadata_fields_keep_number_text(spark):
    hit = '{"_source":{"c_mc_source":1.50,"n_lb_source":1e3,"c_md5":2.0,"c_nr_source":"1.50","c_bt_source":[1],"data_state":7}}'
    r = typed.typed_records(lines_df(spark, [hit])).first()
    assert (r.c_mc_source, r.n_lb_source, r.c_md5_source, r.c_nr_source, r.c_bt_source, r.data_state) == ("1.50", "1e3", "2.0", "1.50", "[1]", 7)
    message = spark.createDataFrame([(bytearray(b' {"c_mc_source":1.50,"rowkey_source":-0,"data_state":"3"} '),)], "value binary")
    r = typed.typed_messages(message).first()
    assert (r.c_mc_source, r.rowkey_source, r.data_state) == ("1.50", "-0", 3)


GOOD_BUT_LARGE = ['{"_source":{"a":' + "[" * 1100 + ' 1.5, {"b" : "]"} ' + "]" * 1100 + "}}", '{"' + "n" * 60_000 + '":{},"_source":{}}',
                  '{"_source":{"n":' + "7" * 1200 + "}}"]
BAD_AND_LARGE = ['{"_source":{"n":' + "7" * 1200, "[" * 1100 + "]" * 1099, '{"a":[' + "{}," * 1200 + "]}", '{"' + "n" * 60_000 + '":1} x',
                 "{'a':" + "1" * 1001 + "}", '{"a":0' + "1" * 1001 + "}"]


def test_texts_beyond_the_parser_are_told_from_bad_ones(spark):
    lines = lines_df(spark, GOOD_BUT_LARGE + BAD_AND_LARGE + ['{"_source":{}}'])
    listed = {r.line_no: r.reason for r in quality.quarantine_bad_lines(lines).collect()}
    assert listed == {i: jv.BEYOND_LIMIT if i < 3 else jv.NOT_JSON for i in range(9)}
    assert hits.enriched_documents(lines, on_error="set_aside").count() == 1
    assert hits.enriched_documents(lines.where("line_no > 2"), on_error="drop").count() == 1
    for i in range(3):
        with pytest.raises(Exception, match=f"beyond_limit\\) at f:{i}"):
            hits.enriched_documents(lines.where(f"line_no = {i}"), on_error="drop").collect()
