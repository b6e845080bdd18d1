import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jsonloom.llm.suffix_dedup import remove_repeats


def by_brute_force(texts, length):
    """Per text: the bytes left and the number of removed runs."""
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for b in raw:
        for i in range(len(b) - length + 1):
            seen[b[i:i + length]] = seen.get(b[i:i + length], 0) + 1
    out = []
    for b in raw:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        out.append((bytes(c for c, g in zip(b, gone) if not g), sum(g and not p for g, p in zip(gone, [False] + gone))))
    return out


@pytest.mark.parametrize("group", [1024, 2])
def test_removes_what_brute_force_removes(spark, group):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [word(90), word(45), word(150)]
    texts = [None, "", "kurz", "x" * 200, "ab" * 80, word(300)]
    for _ in range(25):
        texts.append(word(rng.randrange(60)) + rng.choice(shared)[rng.randrange(20):] + word(rng.randrange(90)) + rng.choice(shared))
    texts += texts[-2:]
    df = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in remove_repeats(df, length=40, group=group).collect()}
    assert got == dict(enumerate(by_brute_force(texts, 40)))


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(None, "q" * 10 + "w" * 50)] * 2 + [(1, None)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(len(r.kept) for r in remove_repeats(df, length=40).collect()) == [0, 0, 0, 0]
    assert remove_repeats(df.limit(0), length=40).count() == 0


@pytest.mark.parametrize("group", [1024, 2])
def test_passages_in_words_equal_brute_force(spark, group):
    rng = random.Random(8)
    some = lambda n: [rng.choice(["a", "be", "sea", "dé", "x1"]) for _ in range(n)]
    shared = [some(40), some(19), some(70)]
    texts = [None, "", " \n", " ".join(["same"] * 60)]
    for _ in range(25):
        words = some(rng.randrange(30)) + rng.choice(shared)[rng.randrange(9):] + some(rng.randrange(40)) + rng.choice(shared)
        texts.append("".join(w + rng.choice([" ", "\n", "  "]) for w in words))
    texts += texts[-2:]
    split = [re.findall(r"[^ \t-\r]+[ \t-\r]*", t or "") for t in texts]
    bare = [[w.strip() for w in ws] for ws in split]
    seen = Counter(tuple(ws[i:i + 20]) for ws in bare for i in range(len(ws) - 19))
    want = {}
    for n, ws in enumerate(bare):
        gone = {i + k for i in range(len(ws) - 19) if seen[tuple(ws[i:i + 20])] > 1 for k in range(20)}
        lead = (texts[n] or "")[:len(texts[n] or "") - len("".join(split[n]))]
        want[n] = lead + "".join(w for i, w in enumerate(split[n]) if i not in gone)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("kept"))
    got = remove_repeats(df, words=20, group=group).collect()
    assert {r.doc_id: r.kept_text for r in got} == want and {r.spans for r in got} == {"kept"}
