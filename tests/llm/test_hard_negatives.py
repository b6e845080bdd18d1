import os

import numpy as np
import pytest

from jsonloom.llm.hard_negatives import mine_hard_negatives, spanning_tree, window_scores

SCHEMA = "vec_id long, embedding array<double>, label string, rank string"


def brute_force(rows, anchors, positives=5, negatives=10, window=(30, 90)):
    """The rule stated over all pairs, in plain Python integers."""
    rows = [(i, [int(np.floor(x * 256)) for x in v], label) for i, v, label in rows]
    out = []
    for a, v, label in rows:
        if a not in anchors:
            continue
        scored = sorted(((sum(x * y for x, y in zip(v, w)), b, other) for b, w, other in rows if b != a), key=lambda r: (-r[0], r[1]))
        for ps, p, _ in [r for r in scored if r[2] == label][:positives]:
            near = [r for r in scored if r[2] != label and window[0] * ps <= 100 * r[0] <= window[1] * ps]
            out += [(a, p, n + 1, b, ps, s) for n, (s, b, _) in enumerate(near[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_negatives_equal_brute_force(spark, data_dir, folder):
    table = spark.read.parquet(os.path.join(data_dir, folder, "embeddings.parquet"))
    rows = [r for r in table.dropDuplicates(["vec_id"]).collect() if r.embedding and r.label is not None and r.vec_id is not None
            and all(x is not None and np.isfinite(x) for x in r.embedding)]
    df = spark.createDataFrame([(r.vec_id, r.embedding, r.label) for r in rows], "vec_id long, embedding array<double>, label int")
    want = brute_force([tuple(r) for r in df.collect()], {r.vec_id for r in rows if r.vec_id % 20 == 0})
    got = mine_hard_negatives(df, "id % 20 = 0").collect()
    assert sorted(map(tuple, got)) == want and want


def test_bounds_leave_rows_out_and_keep_the_window():
    draw = np.random.default_rng(3)
    centre = draw.integers(-200, 200, 16)
    anchors = (centre + draw.integers(-3, 4, (60, 16))).astype(float)
    rows = np.vstack([draw.integers(-200, 200, (500, 16)), centre + draw.integers(-20, 20, (40, 16))]).astype(float)
    parent, edge, depth = spanning_tree(anchors)
    order = np.argsort(depth, kind="stable")
    parent, edge, anchors = np.argsort(order)[parent][order], edge[order], anchors[order]
    true = anchors @ rows.T
    low, high = true.max(axis=1) * 0.8, true.max(axis=1) * 0.99
    scores, computed = window_scores(anchors, parent, edge, rows, low, high)
    inside = (true >= low[:, None]) & (true <= high[:, None])
    assert (scores[inside] == true[inside]).all() and inside.any()
    assert computed < true.size / 2


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (2, [0.5, 0.0], "b"), (3, [0.5, 0.0], "b"), (3, [0.5, 0.0], "b"),
            (4, [0.5], "c"), (5, [2.0, 0.0], "b"), (6, [0.0, 1.0], "d")]
    unfit = [(None, [1.0, 0.0], "a"), (7, None, "a"), (8, [1.0, 0.0], None), (9, [1.0, None], "a"), (10, [float("nan"), 1.0], "a"),
             (11, [float("inf"), 1.0], "b"), (12, [], "b")]
    df = spark.createDataFrame([(*r, "x") for r in rows + unfit], SCHEMA)
    got = [tuple(r) for r in mine_hard_negatives(df, "id in (0, 6, 8, 12)").collect()]
    assert sorted(got) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 3, 65536, 32768), (0, 1, 3, 3, 65536, 32768), (0, 1, 4, 4, 65536, 32768)]
    assert mine_hard_negatives(df.limit(0), "id = 0").count() == 0
    assert mine_hard_negatives(df, "id = 999").count() == 0
