"""Centroid clustering against plain k-means in Python integers.  All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from statframe.llm import centroids


def brute_force(rows, k, size, rounds, scale=256):
    """Cluster and distance of each complete (id, vector), and the final centroids."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centres)):
            mine = [v for (_, v), (_, at) in zip(kept, found) if at == n]
            if mine:
                centres[n] = [sum(column) // len(mine) for column in zip(*mine)]
    return [(i, n, d) for (i, _), (d, n) in zip(kept, assign())], centres


def check(spark, rows, k, size, rounds=5):
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, cluster string, distance int")
    found = centroids.cluster_vectors(table.repartition(3), "vec_id", "embedding", k=k, size=size, rounds=rounds).collect()
    expected, centres = brute_force(rows, k, size, rounds)
    key = lambda r: (r[0] is None, r)
    assert sorted([(r.vec_id, r.cluster, r.distance) for r in found], key=key) == sorted(expected, key=key)
    costs = [sum(d for _, n, d in expected if n == c) for c in range(len(centres))]
    assert all((r.cluster_inertia, r.inertia, r.centroid) == (costs[r.cluster], sum(costs), centres[r.cluster]) for r in found)


def test_equals_brute_force_with_odd_rows(spark):
    pick = random.Random(5)
    middles = [[pick.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [m + pick.gauss(0, 0.2) for m in pick.choice(middles)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(30)] + [rows[8]] * 5
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [None] + [0.0] * 5), (2004, [math.nan] + [0.0] * 5),
             (2005, [0.0] * 5 + [-math.inf]), (None, [0.5] * 6), (2006, [0.0] * 6), (2007, [-0.001] * 6)]
    check(spark, rows, k=12, size=6)


def test_equal_few_and_flat_vectors(spark):
    check(spark, [(i, [0.25, 0.5, -1.0]) for i in range(20)], k=4, size=3)
    check(spark, [(i, [float(i), 0.0, 0.0]) for i in range(3)], k=5, size=3)
    check(spark, [(i, [float(i % 7), float(i % 3), 1.0]) for i in range(60)], k=6, size=3, rounds=1)
    check(spark, [(1, None)], k=5, size=3)
    check(spark, [], k=5, size=3)


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(3)
    rows, centres = rng.integers(-300, 300, (200, 16)), rng.integers(-300, 300, (30, 16))
    simplex = centroids.Simplex(centres, 6)
    a, b = simplex.apexes(rows), simplex.apexes(centres)
    exact = ((rows[:, None] - centres) ** 2).sum(2)
    lower = ((a[:, None] - b) ** 2).sum(2)
    assert a.shape == (200, 6)
    assert (lower <= exact + 1e-3).all() and (exact <= lower + 4 * a[:, None, -1] * b[:, -1] + 1e-3).all()
    possible = centroids.possible_centroids(a, b)
    assert possible[np.arange(200), exact.argmin(1)].all()


def test_far_out_vectors_are_an_error(spark):
    table = spark.createDataFrame([(1, [1e30] * 3)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="exact distances"):
        centroids.cluster_vectors(table, "vec_id", "embedding", size=3)


def test_embedding_clusters(spark, tmp_path):
    pick = random.Random(8)
    rows = [(i, [pick.gauss(0, 0.1) for _ in range(64)]) for i in range(120)] + [(500, None)]
    spark.createDataFrame([(i, v and np.float32(v).tolist(), 0) for i, v in rows], "vec_id long, embedding array<float>, label int"
                          ).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = centroids.embedding_clusters(spark, str(tmp_path)).collect()
    expected, centres = brute_force([(i, v and np.float32(v).tolist()) for i, v in rows], 40, 64, 5)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found) == sorted(
        (i, n, d, digests[n]) for i, n, d in expected)
