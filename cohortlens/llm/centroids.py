"""Clustering of vectors around centroids, exact in whole numbers.

Vectors are rounded to a grid, so distances, means and ties are exact and a rerun gives the same
clusters. For any vector q, centroid o and pivots p and s, Ptolemy's inequality gives

    d(q, o) >= |d(q, p) d(o, s) - d(q, s) d(o, p)| / d(p, s).

Distances to a few fixed pivots are stored with each vector, so a round finds with a few
multiplications which centroids cannot be the nearest and measures only the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stages import stored

PIVOT_PAIRS = 8
ROWS_AT_ONCE = 1024
LARGEST = 1 << 26            # of a grid component: 500 squared differences of such fit 64 bits
ROUNDING = 1e-12             # far above what double precision loses in the bound
ASSIGNED = "vec_id bigint, cluster int, distance bigint"
SUMS = "cluster int, count bigint, sums array<bigint>"


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every other, one row per point."""
    return np.stack([((points - other) ** 2).sum(axis=1) for other in others], axis=1)


class Centroids:
    """The centroids of one round, ready to find the nearest for batches of vectors."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray) -> None:
        """``pivots`` has two rows per pair; vectors come with their distances to all of them."""
        self.points = centroids
        self.to_pivots = np.sqrt(squared_distances(centroids, pivots).astype(float)) if len(pivots) else None
        self.apart = [np.sqrt(float(((p - s) ** 2).sum())) for p, s in zip(pivots[::2], pivots[1::2])]

    def lower_bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """For each vector and centroid a distance that the true one cannot fall below."""
        bounds = np.zeros((len(to_pivots), len(self.points)))
        for pair, apart in enumerate(self.apart):
            first, second = 2 * pair, 2 * pair + 1
            a = to_pivots[:, first, None] * self.to_pivots[:, second]
            b = to_pivots[:, second, None] * self.to_pivots[:, first]
            np.maximum(bounds, (np.abs(a - b) - ROUNDING * (a + b)) / apart, out=bounds)
        return bounds * (1 - ROUNDING)

    def nearest(self, points: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each point (the smallest of several) and the squared distance."""
        cluster, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        for at in range(0, len(points), ROWS_AT_ONCE):
            rows = slice(at, at + ROWS_AT_ONCE)
            own, bounds = points[rows], self.lower_bounds(to_pivots[rows])
            likely = bounds.argmin(axis=1)
            reached = ((own - self.points[likely]) ** 2).sum(axis=1)
            possible = bounds <= np.sqrt(reached.astype(float))[:, None] * (1 + ROUNDING)
            exact = np.full(bounds.shape, np.iinfo(np.int64).max)
            for number in np.flatnonzero(possible.any(axis=0)):
                some = np.flatnonzero(possible[:, number])
                exact[some, number] = ((own[some] - self.points[number]) ** 2).sum(axis=1)
            cluster[rows], distance[rows] = exact.argmin(axis=1), exact.min(axis=1)
        return cluster, distance


def pivot_pairs(seeds: np.ndarray, most: int = PIVOT_PAIRS) -> np.ndarray:
    """Up to ``most`` pairs of seeds that lie far apart, each seed in one pair; two rows per pair."""
    if len(seeds) < 2:
        return seeds[:0]
    apart = squared_distances(seeds, seeds)
    left, right = np.triu_indices(len(seeds), 1)
    chosen: list[int] = []
    for pair in np.argsort(-apart[left, right], kind="stable"):
        ends = [int(left[pair]), int(right[pair])]
        if len(chosen) < 2 * most and not set(ends) & set(chosen) and apart[tuple(ends)]:
            chosen += ends
    return seeds[chosen]


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _per_batch(work: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], dict], centroids: np.ndarray,
               pivots: np.ndarray):
    """A function for mapInArrow that hands ``work`` each batch with the nearest centroids."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Centroids(centroids, pivots)
        for batch in batches:
            points = _matrix(batch.column("point"), centroids.shape[1]).astype(np.int64)
            to_pivots = _matrix(batch.column("to_pivots"), len(pivots)) if len(pivots) else np.zeros((len(points), 0))
            yield pa.RecordBatch.from_pydict(work(batch, points, *finder.nearest(points, to_pivots)))

    return mapped


def _sums(batch: pa.RecordBatch, points: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> dict:
    found, counts = np.unique(cluster, return_counts=True)
    return {"cluster": pa.array(found, pa.int32()), "count": pa.array(counts, pa.int64()),
            "sums": pa.array([points[cluster == number].sum(axis=0) for number in found], pa.list_(pa.int64()))}


def _assigned(batch: pa.RecordBatch, points: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> dict:
    return {"vec_id": batch.column("vec_id"), "cluster": pa.array(cluster, pa.int32()),
            "distance": pa.array(distance, pa.int64())}


def _moved(points: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids moved to the floor of the mean of their vectors; those without any stay."""
    parts = points.select("point", "to_pivots").mapInArrow(_per_batch(_sums, centroids, pivots), SUMS)
    totals = (parts.select("cluster", "count", F.posexplode("sums").alias("axis", "part"))
              .groupBy("cluster", "axis").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"),
                                              F.sum("count").alias("count")))
    moved = centroids.copy()
    for row in totals.collect():     # one row per centroid and axis
        moved[row.cluster, row.axis] = int(row.total) // row["count"]
    return moved


def grid_points(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, point): vectors of ``width`` finite components as whole multiples of 1/``scale``."""
    grid = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))
    usable = (F.size("embedding") == width) & F.forall(
        F.col("embedding").cast("array<double>"),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST))
    return vectors.where(usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), grid.cast("array<int>").alias("point"))


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, width: int = 64,
            scale: int = 256) -> DataFrame:
    """Cluster of each vector after ``rounds`` rounds of moving the centroids to the means.

    ``vectors`` has vec_id and embedding; other columns are not read. Components are rounded down
    to multiples of 1/``scale``. Vectors that are null, of another ``width``, or hold a component
    that is null, not finite or not below 2^26 on the grid, are left out; repeated rows count each,
    and rows without a vec_id take part but start no cluster unless all lack one. The first
    centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``; fewer vectors than
    ``clusters`` give fewer clusters, and an empty table an empty result.

    Returns vec_id, cluster, distance (squared, on the grid), cluster_inertia and inertia (its sum
    over the cluster and over all) and centroid_sha256 (of the centroid's components, joined by
    commas). Centroids and sums per cluster pass through the driver; vectors never do.
    """
    points = grid_points(vectors, width, scale)
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(place.asc_nulls_last(), "point").limit(clusters).collect()
    seeds = np.array([row.point for row in first], dtype=np.int64).reshape(len(first), width)
    pivots = pivot_pairs(seeds)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("point"), width).astype(np.int64)
            to_pivots = np.sqrt(squared_distances(own, pivots).astype(float)) if len(pivots) else [[]] * len(own)
            yield batch.append_column("to_pivots", pa.array(list(to_pivots), pa.list_(pa.float64())))

    cached = stored(points.mapInArrow(
        measured, "vec_id bigint, point array<int>, to_pivots array<double>"), "vectors-with-pivots")
    centroids = seeds
    for _ in range(rounds if len(seeds) else 0):
        centroids = _moved(cached, centroids, pivots)
    found = stored(cached.mapInArrow(_per_batch(_assigned, centroids, pivots), ASSIGNED), "clustered-vectors")
    inertia = {row.cluster: int(row.total) for row in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in centroids.tolist()]

    def per_cluster(values: list, kind: str):
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return found.select(
        "vec_id", "cluster", "distance",
        per_cluster([inertia.get(number, 0) for number in range(len(seeds))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        per_cluster(digests, "string").alias("centroid_sha256"))
