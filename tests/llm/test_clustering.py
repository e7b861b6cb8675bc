import hashlib

import numpy as np
import pytest

from seatwise.llm.clustering import Centroids, FAR, LARGEST, cluster_vectors, squared_distances, whole_vectors


def _plain(ids, vectors, clusters, rounds):
    """Every vector against every centroid."""
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), vectors[i].tolist()))
    at = vectors[order[:clusters]]
    for turn in range(rounds + 1):
        apart = ((vectors[:, None] - at) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if turn < rounds:
            at = np.array([vectors[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else at[c]
                           for c in range(len(at))])
    return nearest.tolist(), apart.min(axis=1).tolist(), at.tolist()


@pytest.mark.parametrize("rows,spread,clusters,rounds", [(300, 60, 16, 4), (300, 2, 16, 3), (5, 9, 16, 2), (40, 9, 1, 2), (300, LARGEST, 7, 3)])
def test_search_equals_comparing_all(spark, rows, spread, clusters, rounds):
    rng = np.random.default_rng(rows + spread)
    vectors = rng.integers(-spread, spread + 1, (rows, 3))  # few distinct values make ties and empty clusters
    ids = list(range(rows))
    table = spark.createDataFrame(list(zip(ids, vectors.tolist())), "vec_id long, vector array<int>").repartition(3)
    found, at = cluster_vectors(table, clusters, rounds)
    found = sorted((r.vec_id, r.cluster, r.distance) for r in found.collect())
    nearest, distance, means = _plain(ids, vectors, clusters, rounds)
    assert found == list(zip(ids, nearest, distance)) and at.tolist() == means


def test_bounds_spare_settled_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    at = rng.integers(-1000, 1000, (8, 4))
    vectors = np.repeat(at, 50, axis=0) + rng.integers(-5, 6, (400, 4))
    state = [np.zeros(400, np.int32), np.ones(400, np.int32), np.full(400, FAR), np.zeros(400, np.int64)]
    state = Centroids(at).assign(vectors, *state)
    assert state[0].tolist() == np.repeat(np.arange(8), 50).tolist()
    monkeypatch.setattr(Centroids, "_search", lambda *a: pytest.fail("a settled vector was searched"))
    moved = np.full(8, 3 * 1024)
    assert Centroids(at + 1, moved).assign(vectors, *state)[0].tolist() == np.repeat(np.arange(8), 50).tolist()


def test_only_whole_vectors_count(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.01], "a"), (2, [nan, 1.0], "a"), (3, [inf, 1.0], None), (4, None, "a"), (5, [1.0], "a"), (6, [None, 1.0], "a"),
            (7, [], "a"), (None, [1.0, 2.0], "a"), (1, [0.5, -0.01], "a")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string")
    kept = [(r.vec_id, r.vector) for r in whole_vectors(table, 2, 64).collect()]
    assert kept == [(1, [32, -1]), (None, [64, 128]), (1, [32, -1])]
    found, at = cluster_vectors(whole_vectors(table, 2, 64), 4, 1)
    assert found.count() == 3 and len(at) == 3
    found, at = cluster_vectors(whole_vectors(table, 3, 64), 4, 1)
    assert found.count() == 0 and found.columns == ["vec_id", "cluster", "distance"] and len(at) == 0


def test_squared_distances_do_not_overflow():
    far = np.full((1, 64), LARGEST, np.int32)
    assert squared_distances(far, -far.astype(np.int64))[0] == 64 * (2 * LARGEST) ** 2
