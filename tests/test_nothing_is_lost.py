"""Rows that are easy to lose: unusual lines, files, partitions, labels and buckets."""

import json
import gzip
import os
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jsonloom.functions import metadata
from jsonloom.operators import hits


def hit(name):
    return json.dumps({"_id": name, "_source": {"c_md5": name}}) + "\n"


def test_last_of_repeated_member_names_counts(spark):
    lines = spark.createDataFrame([('{"_source":{"c_md5":"old","c_md5":"new"}}',)], "value string")
    assert hits.enriched_documents(lines).first().c_md5_source == "new"


def test_text_beyond_a_parser_limit_raises_with_its_position(spark):
    lines = spark.createDataFrame([("f", 7, '{"_source":{"n":' + "1" * 1200 + "}}")], "path string, line_no long, value string")
    with pytest.raises(PySparkException, match="beyond_limit. at f:7"):
        hits.enriched_documents(lines, on_error="drop").collect()


def test_state_with_a_final_line_break_is_no_number(spark):
    row = spark.range(1).select(metadata.state_value(F.parse_json(F.lit('"5\\n"'))).alias("bad"),
                                metadata.state_value(F.parse_json(F.lit('"-5"'))).alias("good")).first()
    assert (row.bad, row.good) == (0, -5)
