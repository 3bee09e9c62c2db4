"""Clusters equal those of a plain k-means that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from droidsift.llm.centroid_clusters import cluster_vectors, possible_gains

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector string"


def plain_kmeans(rows, clusters, rounds, dimensions):
    kept = [
        (n, [math.floor(256 * float(np.float32(x))) for x in v])
        for n, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    ranked = sorted((hashlib.sha256(f"2:{n}".encode()).hexdigest(), v) for n, v in kept if n is not None)
    centroids = [v for _, v in ranked[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, vs in members.items():
            centroids[k] = [sum(column) // len(vs) for column in zip(*vs)]
    found = [(n, *nearest(v)[::-1]) for n, v in kept]
    total = {k: sum(d for _, c, d in found if c == k) for _, k, _ in found}
    shas = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((n, k, d, total[k], sum(total.values()), shas[k]) for n, k, d in found), key=repr)


@pytest.mark.parametrize("spread", [0.02, 0.3, 3000.0])
def test_equals_plain_kmeans(spark, spread):
    random = np.random.default_rng(5)
    middles = random.normal(size=(7, 6))
    rows = [(n, (middles[n % 7] + spread * random.normal(size=6)).astype(np.float32).tolist()) for n in range(400)]
    # Odd rows: repeats, ties between centroids, other lengths, nulls and numbers that aren't finite.
    rows += [rows[3]] * 30 + [(1000 + n, [0.0] * 6) for n in range(40)] + [(None, [0.5] * 6)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0] * 5 + [None])]
    rows += [(2004, [float("nan")] + [1.0] * 5), (2005, [float("-inf")] + [1.0] * 5)]
    table = spark.createDataFrame([(*row, "other", "column") for row in rows], SCHEMA).repartition(5)
    found = cluster_vectors(table, clusters=9, rounds=5, dimensions=6)
    assert sorted((tuple(row) for row in found.collect()), key=repr) == plain_kmeans(rows, 9, 5, 6)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.0, 1.0]), (2, [5.0, 1.0])]
    table = spark.createDataFrame([(*row, "", "") for row in rows], SCHEMA)
    assert sorted(tuple(row) for row in cluster_vectors(table, dimensions=2).collect()) == plain_kmeans(rows, 40, 5, 2)
    assert cluster_vectors(table.where("false"), dimensions=2).collect() == []


def test_gains_bound_every_point_of_the_sphere_and_lie_below_full_drift():
    random = np.random.default_rng(3)
    before = random.normal(size=(8, 5)) * 10
    after = before + random.normal(size=(8, 5))
    radii = random.uniform(0, 6, size=8)
    points = random.normal(size=(4000, 5))
    points *= (random.uniform(size=4000) ** 0.2 / np.linalg.norm(points, axis=1))[:, None]
    gains = possible_gains(before, radii, before, after)
    drifts = np.linalg.norm(after - before, axis=1)
    for k in range(8):
        inside = before[k] + radii[k] * points
        gained = np.linalg.norm(inside[:, None] - before, axis=2) - np.linalg.norm(inside[:, None] - after, axis=2)
        assert np.delete(gained, k, axis=1).max() <= gains[k] + 1e-9
        assert gains[k] <= np.delete(drifts, k).max() + 1e-9
    assert gains.mean() < 0.95 * drifts.max()
