import os

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "s", 0), (-3, "12 34", "en", None, 5), (-4, "the of and", None, None, 10)], docs.schema)
    unlabelled = docs.union(odd).withColumn("lang", F.lit(None).cast("string"))
    for start in (docs.union(odd), unlabelled, docs.limit(0)):
        kept = start
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, kept, None)
            assert out.columns[:5] == docs.columns
            kept = out.select(docs.columns).cache()
            if name == "language":
                assert kept.count() == start.where("text rlike '[a-zA-Z]'").count()
        assert (kept.count() > 0) == (start.count() > 0)


def test_run(spark, data_dir):
    corpus = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert corpus.where("size(ids) = 0 or text is null").isEmpty() and corpus.count() > 50


def test_null_and_repeated_ids(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in "abcd"]
    rows = [(i, texts[t], "en", "web", 9) for i, t in ((1, 0), (1, 0), (1, 1), (None, 2), (None, 3), (7, 3))]
    docs = spark.createDataFrame(rows, schema)
    left = corpus_pipeline.without_near_duplicates(spark, docs, None)
    assert sorted(r.text for r in left.collect()) == texts
    same = corpus_pipeline.mixed(spark, docs, None)
    assert sorted(map(str, map(tuple, same.collect()))) == sorted(map(str, rows))


def test_repeated_passages_are_measured_in_words(spark):
    passage = lambda name, n: " ".join(f"{name}{chr(97 + i % 26)}{'xyz'[i // 26]}" for i in range(n))
    short, long = passage("q", 50), passage("", 51)
    texts = [f"one {long} two", f"three {long} four", f"five {short} six", f"seven {short} eight", long]
    docs = spark.createDataFrame([(i, t, "en", "web", 9) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, docs, None).collect()}
    assert left == {0: "one two", 1: "three four", 2: texts[2], 3: texts[3]}


def test_unwanted_languages_go_and_missing_labels_are_filled_in(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    lang = {r.doc_id: r.lang for r in docs.collect()}
    blind = docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang")))
    kept = corpus_pipeline.known_language(spark, blind, None, wanted=("de", "fr")).collect()
    wanted = {i for i, name in lang.items() if name in ("de", "fr")}
    assert len(wanted & {r.doc_id for r in kept}) > 0.95 * len(wanted)
    assert sum(r.doc_id not in wanted for r in kept) < 0.05 * len(kept)
    assert sum(r.lang == lang[r.doc_id] for r in kept) > 0.95 * len(kept)


def test_stages_get_long_texts_in_small_batches(spark, workdir, monkeypatch):
    spark.range(3000).selectExpr("id doc_id", "repeat('long text ', 1000) text").coalesce(1).write.parquet(f"{workdir}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n_rows", "n_bytes"])

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, sf_dir: docs.mapInArrow(sizes, "n_rows long, n_bytes long"))])
    before = spark.conf.get(corpus_pipeline.BATCH_BYTES)
    got = corpus_pipeline.run(spark, workdir).collect()
    assert sum(r.n_rows for r in got) == 3000 and max(r.n_bytes for r in got) < 5 << 20
    assert spark.conf.get(corpus_pipeline.BATCH_BYTES) == before
