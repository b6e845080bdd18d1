import math
import os

import numpy as np
import pytest

from jsonloom.llm.graph_search import embedding_neighbours, nearest_neighbours
from jsonloom.llm.pivot_search import embedding_inner_products, largest_inner_products

ODD = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan"), 1.0]), (904, [float("inf"), 0.0]), (None, [1.0, 1.0]), (905, [0.0, 0.0])]


def embeddings(spark, data_dir, folder):
    rows = spark.read.parquet(os.path.join(data_dir, folder, "embeddings.parquet")).collect()
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_inner_products_equal_brute_force(spark, data_dir, folder):
    ids, values = embeddings(spark, data_dir, folder)
    whole = np.floor(values * 256).astype(np.int64)
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want += [(int(ids[q]), n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(best)]
    got = embedding_inner_products(spark, os.path.join(data_dir, folder)).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_neighbours_recall_and_distances(spark, data_dir):
    ids, values = embeddings(spark, data_dir, "sf0.1")
    place = {i: n for n, i in enumerate(ids.tolist())}
    got, hits, total = {}, 0, 0
    for r in embedding_neighbours(spark, os.path.join(data_dir, "sf0.1")).collect():
        got.setdefault(r.query_id, []).append(r)
        assert r.score == pytest.approx(math.dist(values[place[r.query_id]], values[place[r.vec_id]]), abs=1e-12)
    for q in ids[ids % 100 == 0].tolist():
        far = np.sqrt(((values - values[place[q]]) ** 2).sum(axis=1))
        want = [int(ids[i]) for i in np.lexsort((ids, far)) if ids[i] != q][:10]
        rows = sorted(got[q], key=lambda r: r.rank)
        assert [(r.score, r.vec_id) for r in rows] == sorted((r.score, r.vec_id) for r in rows) and len(rows) == 10
        hits, total = hits + len(set(want) & {r.vec_id for r in rows}), total + 10
    assert hits / total >= 0.95


def test_odd_rows(spark):
    same = [(i, [0.5, 0.25]) for i in range(40)]
    df = spark.createDataFrame(ODD + same + [(41, [2.0]), (42, [1e30, 1e30])], "vec_id long, embedding array<double>")
    near = nearest_neighbours(df, "id in (3, 41, 902, 905)", k=4).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in near) == [
        (3, 1, 0), (3, 2, 1), (3, 3, 2), (3, 4, 4), (41, 1, 0), (41, 2, 1), (41, 3, 2), (41, 4, 3)]
    top = largest_inner_products(df, "id in (3, 41, 902, 905)", k=2).collect()
    largest = 2 ** 63 - 1
    assert sorted(map(tuple, top)) == [(3, 1, 42, largest), (3, 2, 41, 128 * 512), (41, 1, 42, largest), (41, 2, 0, 512 * 128),
                                       (905, 1, 0, 0), (905, 2, 1, 0)]
    for find in (nearest_neighbours, largest_inner_products):
        assert find(df.limit(0), "id = 1").count() == 0
        assert find(df.where("vec_id = 41"), "id = 41").count() == 0


@pytest.mark.parametrize("find", [embedding_neighbours, embedding_inner_products])
def test_copies_of_queries_are_never_broadcast(spark, data_dir, find):
    plan = find(spark, os.path.join(data_dir, "sf0.1"))._jdf.queryExecution()
    plan.executedPlan().execute().count()
    assert "Broadcast" not in plan.executedPlan().toString()
