"""Nearest neighbours against all inner products, on made-up vectors."""

import numpy as np

from charloom.llm import neighbours
from charloom.llm.vectors import usable_vectors

ROWS = "vec_id long, embedding array<double>, score string, rank string"


def search(spark, rows, every=10, k=20):
    """{query: [(vec_id, score), ...]} in rank order; the table has columns that clash with results."""
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], ROWS).repartition(4)
    vectors, size = usable_vectors(table)
    out = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where(f"vec_id % {every} = 0"), size, k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def all_products(rows, every=10, k=20):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    out = {}
    for q in np.flatnonzero(ids % every == 0):
        score = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[q]][:k]
        out[int(ids[q])] = [(int(ids[i]), score[i]) for i in order]
    return out


def recall(found, wanted):
    return np.mean([len({i for i, _ in found[q]} & {i for i, _ in w}) / len(w) for q, w in wanted.items()])


def test_small_tables_are_searched_exactly_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(200)]
    rows = [(i, v) for i, v in rows if any(v)]
    odd = [(1000, None), (1001, [0.0] * 6), (1002, [1.0] * 5 + [None]), (1003, [float("nan")] * 6), (1004, [1.0] * 5)]
    assert search(spark, rows + odd + rows[:30]) == all_products(rows)


def test_fewer_vectors_than_asked_are_returned_all(spark):
    rows = [(0, [1.0, 0.0]), (3, [0.5, 0.5]), (4, [-1.0, 0.0])]
    assert search(spark, rows) == {0: [(3, 0.5), (4, -1.0)]}
    assert search(spark, rows[:1]) == {}


def test_recall_over_the_index_with_many_copies_and_lengths(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((6000, 48))
    points[: 2000] = points[0]
    points[5000:] *= rng.uniform(0.1, 30, 1000)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    found, wanted = search(spark, rows, every=100), all_products(rows, every=100)
    assert recall(found, wanted) >= 0.95
    # The copies tie: those with the smallest ids are taken, the query left out.
    assert [i for i, _ in found[100]] == [i for i, _ in wanted[100]]


def test_windows_leave_most_vectors_unmeasured():
    rng = np.random.default_rng(6)
    points = rng.standard_normal((4000, 32))
    points /= np.linalg.norm(points, axis=1)[:, None]
    opened = [len(c) for c in neighbours.ProjectionIndex(points).candidates(points[:50])]
    assert np.mean(opened) < 0.4 * len(points)


def test_queries_in_several_groups_find_the_same(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(300)]
    once = search(spark, rows)
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", 7)
    assert search(spark, rows) == once
