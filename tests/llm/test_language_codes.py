import os

import numpy as np

from jsonloom.llm import language_codes as lc


def test_held_out_accuracy(spark, data_dir):
    rows = lc.document_languages(spark, os.path.join(data_dir, "sf0.01"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    seen = rows.join(labels, "doc_id").where("held_out and lang_pred <> 'und'").collect()
    assert np.mean([r.lang == r.lang_pred for r in seen]) > 0.97
    assert all(0 <= r.score <= 1 for r in seen)


def test_codewords_are_distinct():
    for n in (1, 2, 3, 5, 6, 40):
        code = lc.codewords(n)
        assert len({tuple(c) for c in code}) == n


def test_odd_rows(spark):
    texts = [(None, "en"), ("", "en"), ("123 !?", "en"), ("the and of " * 9, "en"), ("der und die " * 9, "de"), ("the " * 9, None)]
    df = spark.createDataFrame([(t, k, 1) for t, k in texts * 2], "text string, lang string, score int")
    got = [r.lang_pred for r in lc.predict(df, lc.learn(df)).collect()]
    assert sorted(got) == sorted(["und", "und", "und", "en", "de", "en"] * 2)
    assert {r.lang_pred for r in lc.predict(df, lc.learn(df.limit(0))).collect()} == {"und"}
    assert {r.lang_pred for r in lc.predict(df, lc.learn(df.where("lang = 'en'"))).collect()} == {"und", "en"}
    assert lc.predict(df.limit(0), lc.learn(df)).count() == 0
