"""Score texts with a hashed maximum-entropy language model.

A word is found in three steps, each a softmax over sixteen branches: two lead to
its class, given by its last bytes, and the third to one of the groups of words
within the class. Each softmax starts from the corpus counts of its branches and
adds the weights of four features: the previous word, the word before it, both
together, and the previous word's class. A word within its group follows add-one
counts. All counts and weights cover every training text.

Features share a table of weights by hash; it grows with the corpus up to
``1 << MOST_BITS`` weights. Each gradient step adds up the gradients of all
training tokens by feature. While all weights are zero, the gradient follows from
how often each feature was seen before each branch, so the first step only counts.

Texts are encoded once into chunks that know each of their distinct words by a
64-bit hash. For counting, a chunk sends every distinct word once, to the bucket
of its hash range, and gets the corpus counts back in the same order, so a very
frequent word costs no more than a rare one. Only the tokens of a chunk meet
these counts, once the model has scored its texts.

Tokens, weights and sums are packed, without loss, before they are stored or sent.
The features of a chunk's tokens take many times the room of the packed tokens, so
they are made for a slice of the tokens at a time.

Words are parted by the space and the bytes 9 to 13; A to Z are lowered. Every
text ends with one end token, so null and empty texts hold just that one.
Without training texts every count is 0. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.frames import small_batches, stored
from jsonloom.llm.texthash import BYTE_VALUES, SpanHash, joined, lowered, mix, slices, words

WAYS, FACTORS = 16, 3  # branches of a softmax; softmaxes on the way to a group, the first two of which name the class
GROUPS = WAYS ** FACTORS
CLASSES, END_CLASS, START_CLASS = WAYS ** 2, 0, 1
ENDING = 3
LEAST_BITS, MOST_BITS = 16, 23
BLOCK = 1 << 16
STEPS = 2  # more of them fit the training texts better and others worse
PACE = 0.4
SHARE_TOKENS = 16_000_000  # training tokens of a gradient task; each task sends one table of weights
PRIOR = 5.0  # pull towards zero, so that rare features stay close to the corpus counts
SLICE_TOKENS = 1 << 14
CHUNK_TOKENS = 2_000_000
BUCKET_WORDS = 1_000_000
END, START = np.uint64(1), np.uint64(2)


def pack(values: np.ndarray) -> bytes:
    """The values compressed, all first bytes before all second ones and so on."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, count: int, kind: type) -> np.ndarray:
    """The ``count`` values that ``pack`` was given."""
    width = np.dtype(kind).itemsize
    data = np.frombuffer(pa.decompress(packed, count * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(data.reshape(width, count).T).view(kind).ravel()


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token of the texts, and the number of tokens of each."""
    data, offsets = joined(texts)
    starts, stops, first = words(data, offsets)
    spans = SpanHash(BYTE_VALUES[lowered(data)])
    sizes = np.diff(first) + 1
    ends = np.cumsum(sizes) - 1
    inner = np.ones(int(sizes.sum()), bool)
    inner[ends] = False
    hashes, classes = np.full(len(inner), END), np.full(len(inner), END_CLASS, np.uint8)
    hashes[inner] = spans(starts, stops)
    classes[inner] = spans(np.maximum(starts, stops - ENDING), stops) % np.uint64(CLASSES - 2) + np.uint64(2)
    return hashes, classes, sizes


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts: their distinct words in order of hash, and each token as a position among these."""
    made, held = 0, []

    def chunk() -> pa.RecordBatch:
        ids, train, hashes, classes, sizes = zip(*held)
        hashes, classes, sizes = map(np.concatenate, (hashes, classes, sizes))
        train = np.concatenate(train)
        names, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        learned = np.bincount(at[np.repeat(train, sizes)], minlength=len(names))
        columns = {"names": names.tobytes(), "classes": classes[first].tobytes(), "learned": learned.astype(np.int32).tobytes(),
                   "tokens": pack(at.astype(np.int32)), "sizes": sizes.astype(np.int64).tobytes(), "train": train.tobytes()}
        return pa.RecordBatch.from_arrays(
            [pa.array([(TaskContext.get().partitionId() << 32) + made], pa.int64()), pa.array([len(names)], pa.int64()),
             pa.array([[i for part in ids for i in part]], pa.list_(pa.int64()))] + [pa.array([v], pa.binary()) for v in columns.values()],
            ["chunk", "n_names", "ids", *columns])

    for batch in slices(batches, "text"):
        train = batch.column("train").to_numpy(zero_copy_only=False).astype(bool)
        held.append((batch.column("id").to_pylist(), train, *tokens(batch.column("text"))))
        if sum(len(h[2]) for h in held) >= CHUNK_TOKENS:
            yield chunk()
            made, held = made + 1, []
    if held:
        yield chunk()


def send_words(buckets: int):
    """Each chunk's distinct words, cut by hash range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                names, classes, learned = (np.frombuffer(batch.column(c)[i].as_py(), t) for c, t in (
                    ("names", np.uint64), ("classes", np.uint8), ("learned", np.int32)))
                edges = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
                cuts = np.r_[np.searchsorted(names, edges), len(names)]
                parts = [(b, s, e) for b, (s, e) in enumerate(zip(cuts[:-1], cuts[1:])) if e > s]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _, _ in parts], pa.int32()), pa.array([batch.column("chunk")[i].as_py()] * len(parts), pa.int64())]
                    + [pa.array([v[s:e].tobytes() for _, s, e in parts], pa.binary()) for v in (names, classes, learned)],
                    ["bucket", "chunk", "names", "classes", "learned"])
    return run


def groups(names: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The group of each word; its bits are the decisions that lead there."""
    within = GROUPS // CLASSES
    return classes.astype(np.int64) * within + (mix(names) % np.uint64(within)).astype(np.int64)


def count_words(table: pa.Table) -> pa.Table:
    """Corpus counts for each chunk's words of one bucket, and the bucket's totals by group."""
    names, classes, learned = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (
        ("names", np.uint64), ("classes", np.uint8), ("learned", np.int32)))
    known, first, at = np.unique(names, return_index=True, return_inverse=True)
    counts = np.bincount(at, learned, len(known)).astype(np.int64)
    kind = groups(known, classes[first])
    totals = np.r_[np.bincount(kind, counts, GROUPS), np.bincount(kind, counts > 0, GROUPS)].astype(np.int64)
    ends = np.cumsum([0] + [len(v) // 8 for v in table.column("names").to_pylist()])
    n = table.num_rows
    return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"),
                     "counts": pa.array([counts[at[s:e]].tobytes() for s, e in zip(ends, ends[1:])], pa.binary()),
                     "totals": pa.array([totals.tolist()] + [None] * (n - 1), pa.list_(pa.int64()))})


def contexts(names: np.ndarray, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of the four features that hold before each token."""
    first = np.cumsum(sizes) - sizes

    def before(values: np.ndarray, start) -> np.ndarray:
        moved = np.r_[values[:1], values[:-1]]
        moved[first] = start
        return moved

    one = before(names, START)
    two = before(one, START)
    kind = before(classes, START_CLASS).astype(np.uint64)
    return np.stack([(mix(v + np.uint64(i << 56)) >> np.uint64(32)).astype(np.uint32)
                     for i, v in enumerate((one, two, one * np.uint64(3) + mix(two), kind))])


def token_slices(chunks: pa.RecordBatch, i: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Features and groups of the tokens of one chunk, and where each slice of them lies."""
    names, classes, sizes = (np.frombuffer(chunks.column(c)[i].as_py(), t) for c, t in (
        ("names", np.uint64), ("classes", np.uint8), ("sizes", np.int64)))
    at, begin = unpack(chunks.column("tokens")[i].as_py(), int(sizes.sum()), np.int32), np.cumsum(sizes) - sizes
    group = groups(names, classes)
    for start in range(0, len(at), SLICE_TOKENS):
        stop, known = min(start + SLICE_TOKENS, len(at)), min(start, 2)  # features look back over two tokens
        first = start - known
        inner = begin[np.searchsorted(begin, first, side="right"):np.searchsorted(begin, stop)]
        part = at[first:stop]
        context = contexts(names[part], classes[part], np.diff(np.r_[first, inner, stop]))
        yield slice(start, stop), context[:, known:], group[part[known:]]


def training_slices(chunks: pa.RecordBatch, i: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and groups of the training tokens of one chunk, in slices of the same size but for the last."""
    sizes, train = (np.frombuffer(chunks.column(c)[i].as_py(), t) for c, t in (("sizes", np.int64), ("train", bool)))
    learned = np.repeat(train, sizes)
    context, group = np.zeros((4, 0), np.uint32), np.zeros(0, np.int64)
    for where, more, kinds in token_slices(chunks, i):
        context, group = np.concatenate([context, more[:, learned[where]]], axis=1), np.r_[group, kinds[learned[where]]]
        if len(group) >= SLICE_TOKENS:
            yield context[:, :SLICE_TOKENS], group[:SLICE_TOKENS]
            context, group = context[:, SLICE_TOKENS:], group[SLICE_TOKENS:]
    if len(group):
        yield context, group


class Branches:
    """The softmaxes that lead to each group, their chances by corpus counts alone, and the table rows that each one owns."""

    def __init__(self, totals: np.ndarray, size: int):
        mass = (totals[:GROUPS] + totals[GROUPS:] + 1).astype(np.float64)
        sums = [mass.reshape(WAYS ** f, WAYS, -1).sum(axis=2) for f in range(FACTORS)]
        self.chances = np.concatenate([s / s.sum(axis=1, keepdims=True) for s in sums]).astype(np.float32)
        self.known = np.log(self.chances)
        share = np.concatenate([s.sum(axis=1) for s in sums]) / (FACTORS * mass.sum())
        self.rows = (1 + share * (size // WAYS - len(share))).astype(np.uint64)
        self.starts = np.cumsum(self.rows) - self.rows
        steps = np.arange(GROUPS) // WAYS ** np.arange(FACTORS)[::-1, None]
        first = np.cumsum([0] + [WAYS ** f for f in range(FACTORS - 1)])
        self.nodes, self.taken = first[:, None] + steps // WAYS, steps % WAYS

    def find(self, context: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Rows of the table: features by softmaxes by tokens."""
        node = self.nodes.take(group, axis=1)
        return ((context[:, None].astype(np.uint64) * self.rows[node] >> np.uint64(32)) + self.starts[node]).astype(np.intp)

    def predict(self, weights: np.ndarray, rows: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Chance of every branch: softmaxes by tokens by branches."""
        found = self.known.take(self.nodes.take(group, axis=1), axis=0)
        for feature in rows:
            found += weights.take(feature, axis=0)
        np.exp(found, out=found)
        found /= (found.reshape(-1, WAYS) @ np.ones(WAYS, np.float32)).reshape(*found.shape[:2], 1)
        return found


def add_gradients(branches: Branches, weights: np.ndarray | None, size: int):
    """Sums by feature and branch over the training tokens of a task: gradients, or how often each was seen if there are no weights yet."""
    packed = None if weights is None else pack(weights.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, pairs = np.zeros(size, np.int32 if packed is None else np.float32), np.arange(WAYS // 2)
        table = None if packed is None else unpack(packed, size, np.float32).reshape(-1, WAYS)
        for batch in batches:
            for i in range(batch.num_rows):
                for context, group in training_slices(batch, i):
                    rows, taken = branches.find(context, group), branches.taken.take(group, axis=1)
                    if table is None:
                        np.add.at(sums, (rows * WAYS + taken).ravel(), np.int32(1))
                        continue
                    # An unpickled array has a dtype object of its own, with which ``add.at`` is many times slower.
                    missed = -branches.predict(table, rows, group).view(np.float32)
                    missed[np.arange(FACTORS)[:, None], np.arange(len(group)), taken] += 1
                    for feature in rows:  # a complex number adds two branches at once
                        np.add.at(sums.view(np.complex64), (feature[:, :, None] * (WAYS // 2) + pairs).ravel(), missed.ravel().view(np.complex64))
        for b in range(0, size, BLOCK):
            if sums[b:b + BLOCK].any():
                yield pa.RecordBatch.from_arrays([pa.array([b]), pa.array([pack(sums[b:b + BLOCK].astype(np.float32))], pa.binary())], ["block", "sums"])
    return run


def add_blocks(table: pa.Table) -> pa.Table:
    """The sums of one block over all tasks."""
    total = sum(unpack(v.as_py(), BLOCK, np.float32).astype(np.float64) for v in table.column("sums"))
    return pa.table({"block": table.column("block")[:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def first_step(branches: Branches, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights after one step from zero, and the damping of every step, from how often each feature was seen before each branch."""
    chance = np.full_like(seen, 1 / WAYS)
    owned = np.repeat(branches.chances, branches.rows.astype(np.intp), axis=0)
    chance[:len(owned)] = owned
    often = seen.sum(axis=1, keepdims=True)
    gradient, damping = seen - often * chance, often * chance * (1 - chance) + PRIOR
    return np.clip(gradient / damping, -2, 2) * np.float32(PACE), damping


def fit(chunks: DataFrame, branches: Branches, train_tokens: int, size: int) -> np.ndarray:
    """The table of weights that the training tokens teach: rows by branches."""
    shares = chunks.select("names", "classes", "tokens", "sizes", "train").coalesce(4 + train_tokens // SHARE_TOKENS)

    def total(weights: np.ndarray | None) -> np.ndarray:
        table = np.zeros(size, np.float32)
        sums = shares.mapInArrow(add_gradients(branches, weights, size), "block long, sums binary")
        for r in sums.groupBy("block").applyInArrow(add_blocks, "block long, sums binary").toLocalIterator():
            table[r["block"]:r["block"] + BLOCK] = np.frombuffer(r["sums"], np.float32)
        return table.reshape(-1, WAYS)

    weights, damping = first_step(branches, total(None))
    for _ in range(STEPS - 1):
        weights += np.clip((total(weights) - PRIOR * weights) / damping, -2, 2) * np.float32(PACE)
    return weights


def score_groups(branches: Branches, weights: np.ndarray, totals: np.ndarray):
    """What the model adds to the word counts of each text: the way to the group of every token, and the group's mass."""
    inside = np.log10(totals[:GROUPS] + totals[GROUPS:] + 1)
    packed, size = pack(weights.ravel()), weights.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = unpack(packed, size, np.float32).reshape(-1, WAYS)
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = np.frombuffer(batch.column("sizes")[i].as_py(), np.int64)
                score = np.empty(int(sizes.sum()))
                for where, context, group in token_slices(batch, i):
                    chances = branches.predict(table, branches.find(context, group), group)
                    taken = np.take_along_axis(chances, branches.taken.take(group, axis=1)[:, :, None], axis=2)
                    score[where] = np.log10(taken[:, :, 0]).sum(axis=0) - inside[group]
                sums = np.add.reduceat(score, np.cumsum(sizes) - sizes)
                yield pa.RecordBatch.from_arrays([batch.column("chunk").slice(i, 1), pa.array([sums.tobytes()], pa.binary())], ["chunk", "sums"])
    return run


def add_counts(totals: np.ndarray):
    """Scores of the texts of each chunk, from the counts of its words and what the model adds."""
    train_tokens, distinct = int(totals[:GROUPS].sum()), int(totals[GROUPS:].sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sizes, sums = (np.frombuffer(batch.column(c)[i].as_py(), t) for c, t in (("sizes", np.int64), ("sums", np.float64)))
                at = unpack(batch.column("tokens")[i].as_py(), int(sizes.sum()), np.int32)
                counts = np.frombuffer(b"".join(r["counts"] for r in sorted(batch.column("replies")[i].as_py(), key=lambda r: r["bucket"])), np.int64)
                first = np.cumsum(sizes) - sizes
                alone = np.add.reduceat(np.log10(counts + 1)[at], first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, pa.array(sizes), pa.array(np.add.reduceat((counts > 0)[at].astype(np.int64), first)),
                     pa.array(np.full(len(sizes), train_tokens)), pa.array(alone - sizes * np.log10(train_tokens + distinct + 1)),
                     pa.array(alone + sums)], ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", train_column: str = "train") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` for each row.

    Rows whose ``train_column`` is true teach the model. Both scores are log10
    probabilities of the whole text: ``base_score`` by add-one word counts
    alone, ``score`` by the model.
    """
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                     F.coalesce(F.col(train_column), F.lit(False)).alias("train"))
    binary = ", ".join(f"{c} binary" for c in ("names", "classes", "learned", "tokens", "sizes", "train"))
    with small_batches(df.sparkSession):
        chunks = stored(rows.mapInArrow(encode, f"chunk long, n_names long, ids array<long>, {binary}"), "encoded-texts")
    buckets = max(1, -(-(chunks.agg(F.sum("n_names")).first()[0] or 0) // BUCKET_WORDS))
    sent = chunks.select("chunk", "names", "classes", "learned").mapInArrow(
        send_words(buckets), "bucket int, chunk long, names binary, classes binary, learned binary")
    replies = stored(sent.groupBy("bucket").applyInArrow(count_words, "chunk long, bucket int, counts binary, totals array<long>"), "word-counts")
    totals = np.zeros(2 * GROUPS, np.int64)
    for r in replies.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        totals[r["pos"]] = r["n"]
    train_tokens = int(totals[:GROUPS].sum())
    size = 1 << min(max(train_tokens.bit_length() - 2, LEAST_BITS), MOST_BITS)
    branches = Branches(totals, size)
    with small_batches(df.sparkSession):
        weights = fit(chunks, branches, train_tokens, size)
        scored = stored(chunks.select("chunk", "names", "classes", "tokens", "sizes")
                        .mapInArrow(score_groups(branches, weights, totals), "chunk long, sums binary"), "model-scores")
    answered = replies.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "counts")).alias("replies"))
    return (chunks.select("chunk", "ids", "tokens", "sizes").join(scored, "chunk").join(answered, "chunk")
            .mapInArrow(add_counts(totals),
                        "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Log probabilities of every document under a model that six sevenths of them taught."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("train"))
    return score_texts(documents).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
