"""Turn raw documents into a deduplicated, mixed and tokenised training corpus.

Each stage takes what its predecessor kept, written as Parquet, and returns the
columns of ``documents``; the last one adds the token ids. Rows are told apart by
id and text together, so null and repeated ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonloom.llm import language_codes, mixing, near_dedup, sentencepiece_viterbi, suffix_dedup
from jsonloom.llm.frames import keyed, stored

PASSAGE_WORDS = 51
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str, wanted: tuple[str, ...] | None = None) -> DataFrame:
    """Keep documents in one of the ``wanted`` languages, by default in any that the labels teach.

    The classifier decides for each text, whatever its label says, and fills in a
    missing ``lang``. Null texts and texts without letters go. Without any labels
    to learn from, every text with a letter stays, unless languages are named.
    """
    model = language_codes.learn(docs)
    if not model.languages:
        if wanted:
            raise ValueError("no labelled text to learn the wanted languages from")
        return docs.where(F.col("text").rlike(language_codes.LETTER))
    named = language_codes.predict(docs, model)
    kept = F.col("lang_pred").isin(*wanted) if wanted else F.col("lang_pred") != "und"
    return named.where(kept).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of each repeated row."""
    rows = keyed(docs, "doc_id", "text")
    others = near_dedup.near_duplicates(rows, "_row").where("not kept").select(F.col("id").alias("_row"))
    return rows.join(others, "_row", "left_anti").dropDuplicates(["_row", "_alt"]).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur elsewhere; documents with nothing left go."""
    cut = suffix_dedup.remove_repeats(docs, words=PASSAGE_WORDS)
    return cut.withColumn("text", F.col("kept_text")).where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    rows = keyed(docs, "doc_id", "text").withColumn("_name", F.struct("_row", "_alt"))
    copies = mixing.mix_sources(rows, id_column="_name").groupBy("id").agg(F.sum("copies").cast("int").alias("copies"))
    return (rows.join(copies.select("id.*", "copies"), ["_row", "_alt"]).dropDuplicates(["_row", "_alt"])
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(docs.columns))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each document."""
    return sentencepiece_viterbi.encode(docs, sentencepiece_viterbi.read_model())


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed),
    ("token ids", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus made from ``documents``.

    Meanwhile texts go to Python in batches of about 4 MiB: each task holds a batch
    on both sides, and by default one has up to 10,000 texts, however long.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, "4m")
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES)
        else:
            spark.conf.set(BATCH_BYTES, before)
    return docs
