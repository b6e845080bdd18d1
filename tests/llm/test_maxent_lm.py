import math
import os
import re
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from jsonloom.llm import maxent_lm as lm


def token_lists(texts):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    return [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + ["<end>"] for t in texts]


@pytest.mark.parametrize("sizes", [(lm.CHUNK_TOKENS, lm.BUCKET_WORDS), (5000, 3000)])
def test_counts_equal_plain_python_and_the_model_beats_them(spark, data_dir, monkeypatch, sizes):
    monkeypatch.setattr(lm, "CHUNK_TOKENS", sizes[0])
    monkeypatch.setattr(lm, "BUCKET_WORDS", sizes[1])
    folder = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
    found = dict(zip((r.doc_id for r in rows), token_lists(r.text for r in rows)))
    out = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in found}
    counts = Counter(t for d, ts in found.items() if not out[d] for t in ts)
    total = sum(counts.values())
    got = lm.document_scores(spark, folder).collect()
    assert len(got) == len(rows)
    for r in got:
        want = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            out[r.doc_id], len(found[r.doc_id]), sum(counts[t] > 0 for t in found[r.doc_id]), total)
        assert r.base_score == pytest.approx(want)
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_group_chances_add_up_to_one():
    rng = np.random.default_rng(1)
    size, group = 1 << lm.LEAST_BITS, np.arange(lm.GROUPS)
    branches = lm.Branches(rng.integers(0, 99, 2 * lm.GROUPS), size)
    weights = rng.normal(size=(size // lm.WAYS, lm.WAYS)).astype(np.float32)
    for context in rng.integers(0, 1 << 32, (50, 4), dtype=np.uint32):
        chances = branches.predict(weights, branches.find(np.repeat(context[:, None], lm.GROUPS, axis=1), group), group)
        taken = np.take_along_axis(chances, branches.taken[:, :, None], axis=2)[:, :, 0]
        assert np.isclose(taken.astype(float).prod(axis=0).sum(), 1, atol=1e-4)


def test_scores_equal_a_token_by_token_recomputation(spark):
    texts = ["one two three", "two one three three", "one two", "", "four one two three"] * 3
    names, kinds, sizes = lm.tokens(pa.array(texts))
    group = [int(g) for g in lm.groups(names, kinds)]
    counts, context = Counter(names.tolist()), lm.contexts(names, kinds, sizes)
    masses = [1] * lm.GROUPS
    for name, g in {(n, g) for n, g in zip(names.tolist(), group)}:
        masses[g] += counts[name] + 1
    size = 1 << lm.LEAST_BITS
    totals = np.array([sum(g == k for g in group) for k in range(lm.GROUPS)]
                      + [len({n for n, g in zip(names.tolist(), group) if g == k}) for k in range(lm.GROUPS)])
    rows = lm.Branches(totals, size).find(context, np.array(group))
    weights = {}

    def softmaxes(token):
        """Node, branch taken, and the chances of the branches by counts and by the model."""
        for f in range(lm.FACTORS):
            width = lm.GROUPS // lm.WAYS ** (f + 1)
            node = group[token] // (width * lm.WAYS)
            first = node * width * lm.WAYS
            sums = [sum(masses[first + b * width:first + (b + 1) * width]) for b in range(lm.WAYS)]
            used = [int(r) for r in rows[:, f, token]]
            raised = [m * math.exp(sum(weights.get((r, b), 0) for r in used)) for b, m in enumerate(sums)]
            yield used, group[token] // width % lm.WAYS, [m / sum(sums) for m in sums], [m / sum(raised) for m in raised]

    damping = Counter()
    for step in range(lm.STEPS):
        gradient = Counter()
        for token in range(len(group)):
            for used, taken, known, chances in softmaxes(token):
                for r in used:
                    for b in range(lm.WAYS):
                        gradient[r, b] += (b == taken) - chances[b]
                        damping[r, b] += known[b] * (1 - known[b]) * (step == 0)
        weights = {k: weights.get(k, 0) + lm.PACE * min(2, max(-2, (g - lm.PRIOR * weights.get(k, 0)) / (damping[k] + lm.PRIOR)))
                   for k, g in gradient.items()}
    want, at = [], 0
    for n in sizes:
        want.append(sum(math.log10((counts[names[t]] + 1) / (masses[group[t]])) + sum(math.log10(c[b]) for _, b, _, c in softmaxes(t))
                        for t in range(at, at + n)))
        at += n
    df = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, train boolean")
    got = {r.id: r.score for r in lm.score_texts(df).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(want, abs=1e-3)


def test_words_with_the_same_ending_are_different_contexts(spark):
    taught = [(i, text, True) for i, text in enumerate(["redone sable", "undone table"] * 100)]
    asked = ["redone sable", "redone table", "undone table", "undone sable"]
    df = spark.createDataFrame(taught + [(1000 + i, text, False) for i, text in enumerate(asked)], "doc_id long, text string, train boolean")
    score = {r.id - 1000: r.score for r in lm.score_texts(df).collect()}
    assert score[0] > score[1] + 0.3 and score[2] > score[3] + 0.3


def test_sums_are_sent_packed(spark, monkeypatch):
    kept, stored = {}, lm.stored
    monkeypatch.setattr(lm, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    df = spark.createDataFrame([(i, " ".join(f"w{i * k % 997}" for k in range(200)), True) for i in range(100)], "doc_id long, text string, train boolean")
    lm.score_texts(df)
    size = 1 << lm.LEAST_BITS
    branches = lm.Branches(np.ones(2 * lm.GROUPS, np.int64), size)
    sent = pa.Table.from_batches(lm.add_gradients(branches, None, size)(kept["encoded-texts"].toArrow().to_batches()))
    assert sum(len(v.as_py()) for v in sent.column("sums")) < size
    values = np.random.default_rng(3).normal(size=1000).astype(np.float32)
    assert (lm.unpack(lm.pack(values), 1000, np.float32) == values).all()


@pytest.fixture()
def chunk(monkeypatch):
    """About 500,000 tokens as one chunk, read in slices of 1,000."""
    monkeypatch.setattr(lm, "SLICE_TOKENS", 1000)
    monkeypatch.setattr(lm, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = pa.array([" ".join(f"w{i * k % 997}" for k in range(i % 700)) for i in range(1500)])
    found, = lm.encode([pa.record_batch({"id": pa.array(range(1500)), "text": texts, "train": pa.array([i % 7 != 2 for i in range(1500)])})])
    return texts, found


def test_slices_of_a_chunk_hold_the_features_of_whole_texts(chunk):
    texts, found = chunk
    names, kinds, sizes = lm.tokens(texts)
    where, context, group = zip(*lm.token_slices(found, 0))
    assert [w.start for w in where] == list(range(0, len(names), 1000))
    assert (np.concatenate(context, axis=1) == lm.contexts(names, kinds, sizes)).all()
    assert (np.concatenate(group) == lm.groups(names, kinds)).all()


def test_memory_of_a_chunk_stays_near_that_of_its_tokens(chunk):
    found = chunk[1]
    n_tokens = np.frombuffer(found.column("sizes")[0].as_py(), np.int64).sum()
    size, totals = 1 << lm.LEAST_BITS, np.ones(2 * lm.GROUPS, np.int64)
    branches, weights = lm.Branches(totals, size), np.zeros((size // lm.WAYS, lm.WAYS), np.float32)
    for step in lm.add_gradients(branches, None, size), lm.add_gradients(branches, weights, size), lm.score_groups(branches, weights, totals):
        tracemalloc.start()
        try:
            assert list(step([found]))
            assert tracemalloc.get_traced_memory()[1] < 32 * n_tokens
        finally:
            tracemalloc.stop()


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, True, 0), (2, "", False, 0), (None, "A a\tb", None, 0), (2, "", False, 0)],
                               "doc_id long, text string, train boolean, score int")
    got = lm.score_texts(df).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(1, 1, 1), (1, 1, 1), (1, 1, 1), (4, 1, 1)]
    assert all(r.score <= 0 for r in got)
    assert {r.n_known for r in lm.score_texts(df.where("doc_id = 2")).collect()} == {0}
    assert lm.score_texts(df.limit(0)).count() == 0
