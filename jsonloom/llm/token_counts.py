"""Count the tokens of texts without keeping the tokens.

Texts reach the tokenizer in Arrow batches cut to about the same number of
bytes, so that a batch of long texts needs no more memory than one of short
texts. Texts are split where the tokenizer always parts words: between a word and the
white space or punctuation after it, and in long stretches without any also after
Chinese punctuation. The counts of the parts add up to that of the whole text, and
short words are encoded once and remembered. A tokenizer with other rules, or with
special tokens that such a cut could hit, gets every text whole.

Strings of special tokens inside a text count as the library counts them by
default. No special tokens are added, and nothing is cut off or filled up. Null
and empty texts have no tokens. Equal texts have equal counts. Every input column is kept but for
one named ``n_tokens``, which is replaced. An empty table gives no rows.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.frames import with_columns
from jsonloom.llm.texthash import slices

BATCH_BYTES = 1 << 20
PART = 1 << 18  # characters of a long text that are split into words at a time
REMEMBERED = 300_000
SHORT = 64
PARTING = re.compile(r"\S(?=[ \n])|[、。，！？；：](?=[一-龥])")
PLAIN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]++")
# The tokenizer takes the control characters 28 to 31 for symbols, Python for white space.
WORD = re.compile(PLAIN.pattern + r"(?=[\s.,;:!?])|[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def parts(text: str, size: int = PART) -> list[str]:
    """``text`` cut into parts of at least ``size`` characters, the last one excepted."""
    found, at = [], 0
    while len(text) - at > size:
        cut = PARTING.search(text, at + size - 1)
        if cut is None:
            break
        found.append(text[at:cut.end()])
        at = cut.end()
    return found + [text[at:]]


def encoded(tokenizer, texts: list[str]) -> list[int]:
    return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class WordCounts(dict):
    """Token counts by word. A missing word is counted, and remembered if it is short."""

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer, self.model = tokenizer, tokenizer.model
        spelling = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelled = {i: spelling.pre_tokenize_str(chr(i))[0][0] for i in range(0x250) if PLAIN.fullmatch(f"{chr(i)}a")}

    def __missing__(self, word: str) -> int:
        if len(word) > SHORT:
            return encoded(self.tokenizer, [word])[0]
        if PLAIN.fullmatch(word):  # the tokenizer would hand it to its model in one piece
            self[word] = len(self.model.tokenize(word.translate(self.spelled)))
        else:
            self[word] = encoded(self.tokenizer, [word])[0]
        return self[word]


class Counter:
    """Counts tokens, and remembers the counts of short words."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(spec)
        words, special = rules.get("pre_tokenizer") or {}, rules.get("added_tokens") or []
        self.divisible = (
            words.get("type") == "ByteLevel" and words.get("use_regex", True) and not words.get("add_prefix_space")
            and not rules.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or PLAIN.fullmatch(t["content"])
                        or re.search(r"[\s.,;:!?、。，！？；：]", t["content"]) for t in special))
        self.seen = WordCounts(self.tokenizer)

    def __call__(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text."""
        if not self.divisible:
            return encoded(self.tokenizer, [t or "" for t in texts])
        if len(texts) == 1 and texts[0]:
            return [sum(self.words(parts(texts[0])))]
        return self.words(texts)

    def words(self, texts: list[str | None]) -> list[int]:
        """The same for texts that may be cut into words all at once."""
        totals = []
        for text in texts:
            totals.append(sum(map(self.seen.__getitem__, WORD.findall(text or ""))))
            if len(self.seen) > REMEMBERED:
                self.seen.clear()
        return totals


@lru_cache(maxsize=1)
def counter(spec: str) -> Counter:
    """The counter of a definition, kept by each Python worker."""
    return Counter(spec)


def count_tokens(df: DataFrame, path: str | None = None, text_column: str = "text") -> DataFrame:
    """``df`` with ``n_tokens``, the number of tokens of each text.

    ``path`` is a definition file of the tokenizers library, read on Spark's
    driver; by default the byte-level one of 50,000 merges in ``TOKENIZER_DIR``.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()

    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"n_tokens": pa.array(counter(spec)(batch.column(text_column).to_pylist()), pa.int64())}

    return with_columns(df, make, "n_tokens long", lambda batches: slices(batches, text_column, BATCH_BYTES))


def document_token_counts(spark, sf_dir: str, context: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a model's ``context``."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > context).alias("over_limit"))
