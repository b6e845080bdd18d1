import os

import numpy as np
import pytest

from jsonloom.llm.whitening import whiten, whitened_embeddings


def expected(x, weight):
    """Projections by numpy's own covariance and singular vectors."""
    n = int(weight.sum())
    sums = weight @ x
    values, vectors = np.linalg.eigh(np.cov(x.T.astype(float), fweights=weight, bias=True).reshape(x.shape[1], -1))
    order = np.argsort(-values)[:4]
    return n, sums, values[order], vectors[:, order], values.sum()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings_equal_numpy(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    rows = [r for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()
            if r.embedding and all(v is not None and np.isfinite(v) for v in r.embedding)]
    x = np.floor(np.array([r.embedding for r in rows], float) * 256).astype(np.int64)
    once = np.unique(x, axis=0)
    n, sums, values, vectors, trace = expected(once, np.ones(len(once), np.int64))
    got = whitened_embeddings(spark, path).collect()
    assert len(got) == 4 * len(rows)
    by_id = {}
    for r in got:
        by_id.setdefault(r.vec_id, []).append(r)
        assert r.n == n and r.identity_error < 1e-9 and r.explained == pytest.approx(values[r.component - 1] / trace)
    signs = None
    for r, v in zip(rows, x):
        found = sorted(by_id[r.vec_id], key=lambda f: f.component)[::len(by_id[r.vec_id]) // 4]
        if sum(r.vec_id == other.vec_id for other in rows) > 1:
            continue
        want = (v - sums / n) @ vectors / np.sqrt(values)
        have = np.array([f.whitened for f in found])
        signs = np.sign(want * have) if signs is None else signs
        assert have * signs == pytest.approx(want, abs=1e-8)
        assert found[0].deviation == sum(int(n * a - s) ** 2 for a, s in zip(v.tolist(), sums.tolist()))


def test_common_vectors_weigh_one_or_their_count(spark):
    draw = np.random.default_rng(1)
    vectors = [[0.25, 0.5, 0.0]] * 400 + draw.normal(size=(200, 3)).tolist()
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id int, embedding array<double>, component string")
    x = np.floor(np.array(vectors) * 256).astype(np.int64)
    once, count = np.unique(x, axis=0, return_counts=True)
    for by_count, weight in ((False, np.ones(len(once), np.int64)), (True, count)):
        n, sums, values, vectors_, _ = expected(once, weight)
        got = whiten(df, by_count=by_count).collect()
        assert len(got) == 600 * 3 and {r.n for r in got} == {n}
        want = np.abs((x - sums / n) @ vectors_ / np.sqrt(values))
        assert all(abs(r.whitened) == pytest.approx(want[r.vec_id, r.component - 1], abs=1e-8) for r in got)


def test_odd_rows(spark):
    rows = [(None, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [3.0]), (2, None), (3, []), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("-inf"), 1.0]),
            (7, [-1e15, 5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = whiten(df).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (1, 1), (1, 1), (7, 1)]
    x = [[256, 512], [768, 0], [int(-256e15), 1280]]
    sums = [sum(c) for c in zip(*x)]
    assert {int(r.deviation) for r in got} == {sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for v in x}
    assert whiten(df.limit(0)).count() == 0
    assert whiten(df.where("vec_id = 2")).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert whiten(df.limit(2)).count() == 0
