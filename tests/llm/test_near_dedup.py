import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from jsonloom.llm import near_dedup
from jsonloom.llm.components import components
from jsonloom.llm.near_dedup import near_duplicates


def shingles(text, n):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def smallest_reachable(nodes, linked):
    """Component of each node by repeated merging of labels."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return label


def test_components(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(1000 + i, 1001 + i) for i in range(40)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = smallest_reachable({x for e in edges for x in e}, edges)
    assert got == {k: v for k, v in want.items() if k in got}
    assert all(k in got for e in edges if e[0] != e[1] for k in e)


@pytest.mark.parametrize("block", [2048, 3])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(4)
    vocabulary = [f"w{i}é" for i in range(400)]
    texts = [None, "", " \t\n", "Kurz", "kurz", "a b", "A  b", "a b c"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(40, 200))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += texts[-3:]
    sets = [shingles(t, 4) for t in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
              and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(texts)), linked)
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df, shingle=4).collect()}
    assert got == {i: (len(s), want[i], want[i] == i) for i, s in enumerate(sets)}


def test_near_copies_are_joined_by_few_pairs():
    rng = random.Random(5)
    base, rows = [f"w{rng.randrange(900)}" for _ in range(300)], []
    for i in range(80):
        copy = list(base)
        copy[rng.randrange(300)] = f"new{i}"
        rows.append((i, " ".join(copy)))
    texts = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["id", "text"])
    signed = pa.Table.from_batches(near_dedup.signatures(4)([texts])).combine_chunks().to_batches()
    classes = {r["id"]: r for r in signed[0].to_pylist()}
    met = defaultdict(list)
    for batch in near_dedup.index_keys(signed):
        for r in batch.to_pylist():
            met[r["key"]].append(r["id"])
    pairs = []
    for key, ids in met.items():
        sides = [(key, 0, 0, 0, i, classes[i]["n"], i, classes[i]["signature"], classes[i]["parity"]) for i in ids]
        for batch in near_dedup.pairs_apart(True, 80)([pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*sides)], list("klhbingsp"))]):
            pairs += zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())
    assert set(smallest_reachable(range(80), pairs).values()) == {0}
    assert len(pairs) == len(set(pairs)) < 8 * 80


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
