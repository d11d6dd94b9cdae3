"""Clusters against a plain version of the same rounds in whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from cohortlens.llm import centroids


def plain_clusters(rows, clusters, rounds, seed, width, scale):
    """Every vector measured against every centroid, with Python's own numbers."""
    kept = [(vec_id, [math.floor(x * scale) for x in vector]) for vec_id, vector in rows
            if vector is not None and len(vector) == width and all(
                x is not None and math.isfinite(x) and abs(x) * scale < 2 ** 26 for x in vector)]
    order = sorted((hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest(), point)
                   for vec_id, point in kept if vec_id is not None)
    middles = [point for _, point in order[:clusters]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, middle)), n) for n, middle in enumerate(middles))

    for _ in range(rounds):
        members = {}
        for _, point in kept:
            members.setdefault(nearest(point)[1], []).append(point)
        for number, own in members.items():
            middles[number] = [sum(axis) // len(own) for axis in zip(*own)]
    last = [(vec_id, *reversed(nearest(point))) for vec_id, point in kept]
    total = {n: sum(d for _, m, d in last if m == n) for _, n, _ in last}
    digest = [hashlib.sha256(",".join(map(str, middle)).encode()).hexdigest() for middle in middles]
    return [(vec_id, n, d, total[n], sum(total.values()), digest[n]) for vec_id, n, d in last]


def table(spark, rows):
    return spark.createDataFrame([(vec_id, vector, -1) for vec_id, vector in rows],
                                 "vec_id bigint, embedding array<double>, cluster int")


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(6, 8))
    rows = [(i, (middles[i % 6] + rng.normal(size=8) * 0.2).tolist()) for i in range(400)]
    odd = [None, [], [0.0] * 7, [None] * 8, [float("nan")] + [0.0] * 7, [float("inf")] * 8, [1e30] * 8]
    rows += [(500 + i, vector) for i, vector in enumerate(odd)]
    rows += [rows[3], rows[3], (600, [0.0] * 8), (601, [0.0] * 8), (602, [-1e-9] * 8), (None, [0.5] * 8)]
    got = centroids.cluster(table(spark, rows).repartition(5), 7, 4, seed=9, width=8, scale=100)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    want = plain_clusters(rows, 7, 4, 9, 8, 100)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_ties_few_vectors_and_none(spark):
    same = [(i, [1.0, 2.0]) for i in range(5)]
    got = centroids.cluster(table(spark, same), 3, 2, width=2).collect()
    assert {(r.cluster, r.distance, r.inertia) for r in got} == {(0, 0, 0)} and len(got) == 5
    assert len(centroids.cluster(table(spark, same[:1]), 3, 2, width=2).collect()) == 1
    assert centroids.cluster(table(spark, same), width=3).collect() == []


def test_bounds_never_exceed_the_distance():
    rng = np.random.default_rng(2)
    points = rng.integers(-50_000, 50_000, (500, 5))
    seeds = points[:20]
    pivots = centroids.pivot_pairs(seeds)
    found = centroids.Centroids(seeds + 3, pivots)
    exact = np.sqrt(centroids.squared_distances(points, seeds + 3))
    bounds = found.lower_bounds(np.sqrt(centroids.squared_distances(points, pivots)))
    assert (bounds <= exact).all() and bounds.max() > 0.9 * exact.max()
