"""Name the language of texts with error-correcting output codes.

Each language has a codeword of bits, and a binary classifier over hashed byte
n-grams predicts each bit. A text gets the language whose codeword loses least
against the predicted margins, where a classifier counts for a language as much
as its expected margin on that language. Wrong bits are outvoted, and two
codewords that are almost equally near mark the text as ambiguous.

The classifiers are fitted on at most about ``per_language`` labelled rows of
each language. Rows without a label, text or letter teach nothing. A text that
is null or has no letter is ``und`` with score 0, as is every text if nothing
was learned. Input columns named ``lang_pred``, ``score`` and ``ambiguous`` are
replaced.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.frames import with_columns
from jsonloom.llm.texthash import joined, lowered, slices

GRAMS = (2, 3)
FEATURES = 1 << 15
LETTER = r"\p{L}"
SHARPNESS = 6.0


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, the hashed n-gram that starts at each byte; 0 where it would leave the text."""
    text = lowered(data)
    text = np.where(text < 97, 32, text).astype(np.uint32)
    for n in GRAMS:
        gram = np.full(len(text), n, np.uint32)
        for k in range(n):
            gram[:len(text) - k] = gram[:len(text) - k] * np.uint32(0x01000193) ^ text[k:]
        gram = (gram * np.uint32(0x9E3779B1) >> np.uint32(17)).astype(np.int32)
        gram[gram == 0] = 1
        for k in range(1, n):
            gram[np.maximum(offsets[1:] - k, offsets[:-1])[np.diff(offsets) > 0]] = 0
        yield gram


def codewords(languages: int) -> np.ndarray:
    """A codeword of +1 and -1 for each language: all splits for few, well separated random ones for many."""
    if languages <= 5:
        splits = [s for s in itertools.product((1, -1), repeat=languages) if s[0] == 1 and -1 in s]
        return np.array(splits or [[1]]).T.reshape(languages, -1)
    rng = np.random.default_rng(1)
    tries = [rng.choice((-1, 1), (languages, math.ceil(10 * math.log2(languages)))) for _ in range(100)]
    return max(tries, key=lambda code: -(code @ code.T - 2 * code.shape[1] * np.eye(languages)).max())


@dataclass
class Model:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    scale: np.ndarray


def learn(df: DataFrame, text_column: str = "text", label_column: str = "lang", per_language: int = 4000) -> Model:
    """Fit the classifiers on labelled rows."""
    rows = df.select(F.col(text_column).alias("text"), F.col(label_column).alias("label")).where(
        F.col("label").isNotNull() & F.col("text").isNotNull())
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((0, 1)), np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1)), np.ones(1))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            data, offsets = joined(batch.column("text"))
            grams = list(features(data, offsets))
            for i, label in enumerate(batch.column("label").to_pylist()):
                total = found.setdefault(label, np.zeros(FEATURES))
                for g in grams:
                    total += np.bincount(g[offsets[i]:offsets[i + 1]], minlength=FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([v.tobytes() for v in found.values()], pa.binary())],
                                         ["label", "counts"])

    counts = {k: np.zeros(FEATURES) for k in languages}
    for r in rows.where(F.rand(7) < share[F.col("label")]).repartition(8).mapInArrow(count, "label string, counts binary").collect():
        counts[r["label"]] += np.frombuffer(r["counts"])
    table = np.array([counts[k] for k in languages]) + 0.5
    table[:, 0] = 0.5
    table /= table.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((FEATURES, code.shape[1]))
    for bit in range(code.shape[1]):
        yes, no = code[:, bit] > 0, code[:, bit] < 0
        if no.any():
            weights[:, bit] = np.log(table[yes].mean(axis=0)) - np.log(table[no].mean(axis=0))
    weights[0] = 0
    margins = np.maximum(table @ weights * code, 1e-9)
    return Model(languages, code, weights.astype(np.float32), margins / margins.sum(axis=1, keepdims=True), margins.mean(axis=0))


def predict(df: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, its ``score`` (0 to 1) and whether the choice was ``ambiguous``."""
    columns = [np.ascontiguousarray(w) for w in model.weights.T]

    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        text = batch.column(text_column)
        lettered = pc.fill_null(pc.match_substring_regex(text, LETTER), False).to_numpy(zero_copy_only=False)
        if not model.languages or not lettered.any():
            n = len(text)
            return {"lang_pred": pa.array(["und"] * n), "score": pa.array(np.zeros(n)), "ambiguous": pa.array([False] * n)}
        data, offsets = joined(text)
        full = np.flatnonzero(np.diff(offsets))
        margin = np.zeros((len(text), len(columns)))
        for gram in features(data, offsets):
            for bit, weights in enumerate(columns):
                margin[full, bit] += np.add.reduceat(weights[gram], offsets[:-1][full], dtype=np.float64)
        margin /= np.maximum(len(GRAMS) * np.diff(offsets), 1)[:, None] * model.scale
        loss = (model.trust * np.exp(-np.clip(model.code * margin[:, None, :], -20, 20))).sum(axis=2)
        near = np.exp(-SHARPNESS * (loss - loss.min(axis=1, keepdims=True)))
        near /= near.sum(axis=1, keepdims=True)
        best = near.argmax(axis=1)
        order = np.sort(near, axis=1)
        close = order[:, -1] - order[:, -2] < 0.1 if near.shape[1] > 1 else np.zeros(len(near), bool)
        names = np.array(model.languages, object)[best]
        return {"lang_pred": pa.array(np.where(lettered, names, "und"), pa.string()),
                "score": pa.array(np.where(lettered, order[:, -1], 0.0)), "ambiguous": pa.array(close & lettered)}
    return with_columns(df, make, "lang_pred string, score double, ambiguous boolean",
                        lambda batches: slices(batches, text_column, 1 << 20))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels."""
    documents = (spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
                 .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2))
    model = learn(documents.where(~F.coalesce("held_out", F.lit(False))))
    return predict(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
