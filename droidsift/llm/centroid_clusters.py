"""Exact k-means on integer vectors that skips vectors which can't have changed cluster.

Each vector carries a lower bound on its distance to all centroids but its own. When the
centroids move, the bound has to be loosened by what a centroid may have gained on the
vector. The usual choice is the centroid's full drift. All vectors of a cluster lie in a
sphere around its old centroid, though, and only those straight ahead of a moving centroid
gain its full drift. In the plane through the sphere's centre and the line of movement the
gain is at most drift * cos(angle), where the angle is the smallest one between the movement
and a point of the sphere, seen from the middle of the movement. Centroids that move sideways
or away loosen the bound little or not at all.

A vector whose own centroid is nearer than its bound stays; all others are compared with every
centroid. Distances are exact integers, so the result equals a full comparison, ties included.

The vectors stay distributed. Only sums per cluster, whose size doesn't depend on the input,
go to the driver after each round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droidsift.llm.staging import staged

_STATE = "vec_id long, vector array<bigint>, cluster int, distance long, bound double"
_SUMS = "cluster int, n long, distance long, farthest long, sums array<bigint>"

# Above this, the squared distance of two vectors might not fit into 64 bits.
LARGEST_COMPONENT = 1 << 27
# Bounds are floating-point numbers; a vector stays only if it is nearer by more than this.
SLACK = 1e-6


def whole_vectors(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x), unusable vectors left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = embeddings.select("vec_id", "embedding").where((F.size("embedding") == dimensions) & finite)
    return kept.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one row per vector."""
    largest = int(max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)))
    if largest > LARGEST_COMPONENT:
        raise ValueError(f"vector components beyond {LARGEST_COMPONENT} after scaling")
    if vectors.shape[1] * (2 * largest) ** 2 < 1 << 53:
        # Every number on the way is an integer that a double holds exactly.
        one, two = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((one**2).sum(1)[:, None] - 2 * (one @ two.T) + (two**2).sum(1)).astype(np.int64)
    return np.stack([((vectors - centroid) ** 2).sum(1) for centroid in centroids], axis=1)


def possible_gains(centres: np.ndarray, radii: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Per sphere, the most that any other centroid gained on a point of it by moving."""
    moves = after - before
    drifts = np.linalg.norm(moves, axis=1)
    arms = centres[:, None, :] - (before + after)[None, :, :] / 2
    reach = np.linalg.norm(arms, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((arms * moves).sum(2) / (reach * drifts), -1, 1))
        angle -= np.arcsin(np.clip(radii[:, None] / reach, 0, 1))
        gains = drifts * np.cos(np.clip(angle, 0, np.pi / 2))
    gains = np.where(reach <= radii[:, None], drifts, gains)
    gains[:, drifts == 0] = 0
    np.fill_diagonal(gains, 0)
    return gains.max(1)


def _scan(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid, squared distance to it, and distance to the second nearest."""
    distances = squared_distances(vectors, centroids)
    cluster = distances.argmin(1)
    nearest = distances[np.arange(len(vectors)), cluster]
    if len(centroids) == 1:
        return cluster, nearest, np.full(len(vectors), np.inf)
    return cluster, nearest, np.sqrt(np.partition(distances, 1, axis=1)[:, 1])


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _state(batch: pa.RecordBatch, cluster: np.ndarray, distance: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
    found = [pa.array(cluster, pa.int32()), pa.array(distance, pa.int64()), pa.array(bound, pa.float64())]
    return pa.RecordBatch.from_arrays(
        [batch.column("vec_id"), batch.column("vector"), *found], ["vec_id", "vector", "cluster", "distance", "bound"]
    )


def _first_assignment(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _state(batch, *_scan(_matrix(batch, centroids.shape[1]), centroids))

    return assign


def _next_assignment(
    centroids: np.ndarray, gains: np.ndarray
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch, centroids.shape[1])
            cluster = batch.column("cluster").to_numpy().copy()
            bound = batch.column("bound").to_numpy() - gains[cluster]
            distance = ((vectors - centroids[cluster]) ** 2).sum(1)
            open_ = np.flatnonzero(np.sqrt(distance) + SLACK >= bound)
            if len(open_):
                cluster[open_], distance[open_], bound[open_] = _scan(vectors[open_], centroids)
            yield _state(batch, cluster, distance, bound)

    return assign


def _cluster_sums(state: DataFrame, dimensions: int) -> dict[int, tuple[int, int, int, list[int]]]:
    """Per non-empty cluster: size, summed and largest squared distance, and component sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, cluster = _matrix(batch, dimensions), batch.column("cluster").to_numpy()
            distance = batch.column("distance").to_numpy()
            order = np.argsort(cluster, kind="stable")
            used, first, n = np.unique(cluster[order], return_index=True, return_counts=True)
            if len(used):
                sums = np.add.reduceat(vectors[order], first).tolist()
                total, most = np.add.reduceat(distance[order], first), np.maximum.reduceat(distance[order], first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int32()), pa.array(n), pa.array(total), pa.array(most), pa.array(sums, pa.list_(pa.int64()))],
                    ["cluster", "n", "distance", "farthest", "sums"],
                )

    parts = state.select("vector", "cluster", "distance").mapInArrow(add, _SUMS)
    columns = [F.sum(F.get("sums", F.lit(k))).alias(f"s{k}") for k in range(dimensions)]
    rows = parts.groupBy("cluster").agg(F.sum("n"), F.sum("distance"), F.max("farthest"), *columns).collect()
    return {row[0]: (row[1], row[2], row[3], list(row[4:])) for row in rows}


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: str = "2"
) -> DataFrame:
    """Per vector: vec_id, cluster, distance (squared), cluster_inertia, inertia, centroid_sha256.

    `embeddings` needs vec_id and embedding; other columns are ignored. Vectors of another
    length or with a null or non-finite component are left out. Components become
    floor(scale * x). The first centroids are the vectors with the smallest hashes of seed
    and vec_id; in each round every vector goes to its nearest centroid (the first of
    equals), and every non-empty centroid moves to the floor of its vectors' mean. A last
    assignment follows.

    Repeated rows count as vectors of their own. Rows without vec_id are clustered, but don't
    start a cluster. With fewer vectors than `clusters` there are as many clusters as vectors;
    without any the result is empty. Components above 2**27 after scaling are an error.
    """
    vectors = whole_vectors(embeddings, dimensions, scale)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(rank, "vector").limit(clusters).collect()
    spark = embeddings.sparkSession
    facts = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], f"vec_id long, cluster int, distance long, {facts.split(', ', 1)[1]}")
    centroids = np.array([row.vector for row in first], np.int64)
    state = staged(vectors.mapInArrow(_first_assignment(centroids), _STATE), "clusters")
    for _ in range(rounds):
        sums = _cluster_sums(state, dimensions)
        moved, radii = centroids.copy(), np.zeros(len(centroids))
        for cluster, (n, _, farthest, total) in sums.items():
            moved[cluster] = [component // n for component in total]
            radii[cluster] = np.sqrt(farthest) + SLACK
        gains = possible_gains(centroids, radii, centroids, moved) + SLACK
        centroids = moved
        state = staged(state.mapInArrow(_next_assignment(centroids, gains), _STATE), "clusters")
    sums = _cluster_sums(state, dimensions)
    inertia = sum(total for _, total, _, _ in sums.values())
    rows = [
        (cluster, total, inertia, hashlib.sha256(",".join(map(str, centroids[cluster].tolist())).encode()).hexdigest())
        for cluster, (_, total, _, _) in sums.items()
    ]
    # One row per cluster, whatever the input.
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(spark.createDataFrame(rows, facts)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
