import hashlib
import math

import numpy as np
import pytest

from cartwheel.llm import clusters
from cartwheel.llm.clusters import cluster, hashed_starts, reassign, squared


def brute(points, centroids, rounds):
    """Every vector against every centroid in every round, in exact integers."""
    for turn in range(rounds + 1):
        far = [[sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids] for p in points]
        own = [row.index(min(row)) for row in far]
        if turn == rounds:
            return own, [min(row) for row in far], centroids
        members = [[p for p, o in zip(points, own) if o == c] for c in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for c, m in zip(centroids, members)]


def groups_of_vectors(count, dims, seed):
    rng = np.random.default_rng(seed)
    near = rng.normal(0, 1, (9, dims))[rng.integers(0, 9, count)]
    return (near + rng.normal(0, 0.3, (count, dims))).round(2)


@pytest.mark.parametrize("count, k, block", [(500, 12, 64), (40, 1, 4096), (30, 30, 7)])
def test_clusters_equal_brute_force(spark, monkeypatch, count, k, block):
    monkeypatch.setattr(clusters, "BLOCK", block)
    values = groups_of_vectors(count, 6, seed=count).tolist()
    values[-1] = values[0]
    bad = [None, [], [1.0] * 5, [math.nan] * 6, [None] * 6, [math.inf] * 6]
    rows = [(i, v, 1) for i, v in enumerate(values + bad)] + [(0, values[0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")
    kept = [(i, [math.floor(16 * float(np.float32(x))) for x in v]) for i, v, _ in rows if v not in bad]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    starts = hashed_starts(vectors, k, 6, seed=2, scale=16)
    assert starts.tolist() == [p for _, p in order[:k]]
    found, centroids = cluster(vectors, starts, rounds=5, scale=16)
    own, distance, want = brute([p for _, p in kept], starts.tolist(), 5)
    assert centroids.tolist() == want
    assert sorted(map(tuple, found.collect())) == sorted(zip([i for i, _ in kept], own, distance))
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("clusters_")]


def test_only_vectors_whose_gap_expired_are_measured_again(monkeypatch):
    points = (100 * groups_of_vectors(2000, 6, seed=1)).astype(np.int64)
    measured = []
    monkeypatch.setattr(clusters, "squared", lambda p, c: measured.append(len(p)) or squared(p, c))
    centroids = points[:9].copy()
    heaps = [[] for _ in centroids]
    clusters._push(points, np.arange(len(points)), None, heaps, centroids, np.zeros(9))
    centroids[0] += 1
    reassign(points, heaps, centroids, np.full(9, 6 ** 0.5))
    own = np.empty(len(points), int)
    for c, heap in enumerate(heaps):
        own[[row for _, row in heap]] = c
    assert (own == squared(points, centroids).argmin(axis=1)).all()
    assert measured[0] == 2000 and 0 < measured[1] < 500


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    starts = hashed_starts(vectors, 3, 4, seed=2)
    assert starts.shape == (0, 4) and cluster(vectors, starts)[0].count() == 0
    assert cluster(vectors, np.ones((2, 4), np.int64))[0].count() == 0
