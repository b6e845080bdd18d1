import math
import os
import random

import pytest

from jsonloom.llm.mixing import mix_sources, mixed_documents


def shared_out(sizes, weights):
    """Share the total by weight, again and again, until no source is over three times its size."""
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weights = sum(weights[s] for s in sizes if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else left * weights[s] / open_weights for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_sources_meet_their_targets(spark, data_dir, folder):
    rows = mixed_documents(spark, os.path.join(data_dir, folder))
    source = spark.read.parquet(os.path.join(data_dir, folder, "documents.parquet")).select("doc_id", "source")
    got = rows.join(source, "doc_id").collect()
    names = sorted({r.source for r in got})
    sizes = {s: sum(r["size"] for r in got if r.source == s) for s in names}
    want = shared_out(sizes, {s: i % 3 + 1 for i, s in enumerate(names)})
    for s in names:
        own = [r for r in got if r.source == s]
        assert own[0].source_size == sizes[s] and own[0].target == pytest.approx(want[s])
        assert abs(sum(r.taken for r in own) - want[s]) <= max(30, 0.005 * want[s]), s
    assert all(0 <= r.taken <= 3 * r["size"] for r in got)


def test_odd_rows(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, None, "y"), (None, "w " * 900, None), (4, "c d\n e", "é"), (5, "", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(df).collect()
    assert sorted(r["size"] for r in got) == [0, 0, 2, 2, 2, 900]
    want = shared_out({0: 4, 1: 0, 2: 2, 3: 900}, {0: 1, 1: 2, 2: 3, 3: 1})
    assert {r.source: r.target for r in got} == {"x": want[0], "y": 0, "é": want[2], None: want[3]}
    assert mix_sources(df.limit(0)).count() == 0


def test_rates_solve_the_dual(spark):
    """Rates are those of a plain bisection for one multiplier per source."""
    draw = random.Random(4)
    rows = [(i, "w " * draw.choice([0, 1, 3, 10, 40, 400]), draw.choice("aabbbbbbc")) for i in range(600)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, rate string")
    got = mix_sources(df).collect()
    assert sorted(got) == sorted(mix_sources(df.repartition(5)).collect())
    for source in "abc":
        own = [r for r in got if r.source == source]
        take = lambda m: sum(r["size"] * min(3, math.exp(min(9, m * r["size"]))) for r in own)
        low, high = -20.0, 20.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if take(middle) < own[0].target else (low, middle)
        full = own[0].target >= 3 * own[0].source_size
        for r in own:
            assert r.rate == pytest.approx(3 if full else min(3, math.exp(min(9, low * r["size"]))), rel=1e-5)
            assert math.floor(r.rate + 1e-9) <= r.copies <= math.ceil(r.rate - 1e-9) or not r["size"]
    assert len({r.rate for r in got if r.source == "a"}) > 3
