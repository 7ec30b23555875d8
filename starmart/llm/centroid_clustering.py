"""Exact k-means on whole numbers that skips most distances by bounds on the displacement of centroids.

Each vector keeps the distance to its centroid and the least distance to any other one, both as of the
step at which it was last compared with all centroids.  The centroids of every step are kept.  So a bound is
loosened by how far a centroid lies from where it stood then, which is never more than the
sum of its single moves and often far less.  Only vectors whose bounds no longer tell their centroid are
compared again, exactly.

Vectors travel in packed blocks with their bounds.  A block reports only how its moved vectors change the sums
of the clusters, so what leaves a task depends on the number of clusters, not on the number of vectors.  Each
step's blocks are persisted and can be computed again from the input if an executor is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.vectors import matrix, usable
from starmart.session import checkpoint_dir

LARGEST = 1 << 24  # squared distances of smaller components fit 64 bits in up to 8,192 dimensions
BLOCK_NUMBERS = 1 << 20  # components in a block, 4 MB
_BOUNDS = np.dtype([("cluster", "<i4"), ("step", "<i4"), ("own", "<f8"), ("other", "<f8")])
_SLACK = 1e-9  # far above the rounding of square roots, far below any difference that matters


def _whole(x: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(scale * x).astype(np.int64)


def _packed(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        grid = _whole(matrix(batch.column("vector")), scale).astype("<i4")
        step = max(1, BLOCK_NUMBERS // grid.shape[1])
        for at in range(0, len(grid), step):
            part, ids = grid[at:at + step], batch.column("id")[at:at + step]
            start = np.zeros(len(part), _BOUNDS)
            start["cluster"] = -1
            yield pa.record_batch({
                "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                "grid": pa.array([part.tobytes()], pa.binary()), "bounds": pa.array([start.tobytes()], pa.binary()),
                "changes": pa.array([[]], pa.list_(pa.int64()))})


def squared_distances(grid: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``grid`` to all centroids."""
    dims = grid.shape[1]
    if 4 * dims * int(max(np.abs(grid).max(initial=0), np.abs(centroids).max(initial=0))) ** 2 < 2**53:
        a, b = grid.astype(float), centroids.astype(float)  # all sums are whole and fit a double
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    return np.stack([((grid - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def reassign(grid: np.ndarray, bounds: np.ndarray, history: list[np.ndarray]) -> np.ndarray:
    """Set every row's nearest centroid of the last step in ``bounds``; returns the rows compared with all of them."""
    now, step = history[-1], len(history) - 1
    unsure = bounds["cluster"] < 0
    for seen in np.unique(bounds["step"][~unsure]):
        rows = np.flatnonzero((bounds["step"] == seen) & ~unsure)
        moved = np.sqrt(((now - history[seen]).astype(float) ** 2).sum(axis=1))
        most = np.argmax(moved)
        rest = np.delete(moved, most).max(initial=0.0)
        own = bounds["cluster"][rows]
        near = bounds["own"][rows] + moved[own]
        far = bounds["other"][rows] - np.where(own == most, rest, moved[most])
        unsure[rows] = near * (1 + _SLACK) >= far * (1 - _SLACK)
    rows = np.flatnonzero(unsure)
    if len(rows):
        squares = squared_distances(grid[rows], now)
        nearest = squares.argmin(axis=1)  # the first of equal ones
        bounds["cluster"][rows], bounds["step"][rows] = nearest, step
        bounds["own"][rows] = np.sqrt(squares[np.arange(len(rows)), nearest])
        squares[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
        bounds["other"][rows] = np.sqrt(squares.min(axis=1)) if len(now) > 1 else np.inf
    return rows


def _step(batches: Iterator[pa.RecordBatch], history: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reassign the vectors of each block; ``changes`` holds the rise of every cluster's sums and count."""
    k, dims = history[-1].shape
    for batch in batches:
        blocks, changes = [], []
        for packed, held in zip(batch.column("grid"), batch.column("bounds")):
            grid = np.frombuffer(packed.as_buffer(), "<i4").reshape(-1, dims).astype(np.int64)
            bounds = np.frombuffer(held.as_buffer(), _BOUNDS).copy()
            before = bounds["cluster"].copy()
            rows = reassign(grid, bounds, history)
            rows = rows[bounds["cluster"][rows] != before[rows]]
            rise = np.zeros((k, dims + 1), np.int64)
            gone = rows[before[rows] >= 0]
            for cluster in np.unique(bounds["cluster"][rows]):
                come = rows[bounds["cluster"][rows] == cluster]
                rise[cluster] += [*grid[come].sum(axis=0), len(come)]
            for cluster in np.unique(before[gone]):
                left = gone[before[gone] == cluster]
                rise[cluster] -= [*grid[left].sum(axis=0), len(left)]
            blocks.append(bounds.tobytes())
            changes.append(rise.ravel() if len(rows) else [])
        yield pa.record_batch({"ids": batch.column("ids"), "grid": batch.column("grid"),
                               "bounds": pa.array(blocks, pa.binary()), "changes": pa.array(changes, pa.list_(pa.int64()))})


def _members(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, packed, held in zip(batch.column("ids"), batch.column("grid"), batch.column("bounds")):
            grid = np.frombuffer(packed.as_buffer(), "<i4").reshape(-1, centroids.shape[1]).astype(np.int64)
            cluster = np.frombuffer(held.as_buffer(), _BOUNDS)["cluster"]
            yield pa.record_batch({"id": ids.values, "cluster": pa.array(cluster, pa.int32()),
                                   "distance": pa.array(((grid - centroids[cluster]) ** 2).sum(axis=1))})


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: str = "3", id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Cluster vectors of ``dimensions`` finite components by k-means on ``floor(scale * component)``.

    Starts from the vectors whose id hashes lowest with ``seed``, moves each centroid ``rounds`` times to the floor of
    its vectors' mean, and assigns once more; equal distances go to the smaller cluster number.  Returns
    ``(<id_column>, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` per vector, distances squared.
    Null vectors, those of another length or with a null or non-finite component, and those with a whole number beyond
    ``LARGEST`` are left out.  With fewer vectors than clusters each starts one of its own; repeated rows count
    each time, rows without an id are clustered too, and other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    vector = F.col(vector_column)
    fits = (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    kept = vectors.where(usable(vector)).where(fits).select(
        F.col(id_column).alias("id"), vector.cast("array<double>").alias("vector"))
    kind = vectors.schema[id_column].dataType.simpleString()
    first = kept.orderBy(F.asc_nulls_last(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)),
                         "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], f"`{id_column}` {kind}, cluster int, distance bigint, cluster_inertia bigint, "
                                         "inertia bigint, centroid_sha256 string")
    history = [_whole(np.array([r["vector"] for r in first]), scale)]
    k = len(first)
    schema = f"ids array<{kind}>, grid binary, bounds binary, changes array<bigint>"
    blocks, before = kept.mapInArrow(partial(_packed, scale=scale), schema), None
    sums = [[0] * (dimensions + 1) for _ in range(k)]
    for number in range(rounds + 1):
        blocks = blocks.mapInArrow(partial(_step, history=list(history)), schema).persist(StorageLevel.MEMORY_AND_DISK)
        rises = blocks.select(F.posexplode("changes").alias("place", "rise")).groupBy("place").agg(F.sum("rise").alias("rise"))
        for place, rise in rises.collect():  # one row per component of each cluster
            sums[place // (dimensions + 1)][place % (dimensions + 1)] += rise
        if before is not None:
            before.unpersist()
        before = blocks
        if number < rounds:
            history.append(np.array([[s // count for s in total] if count else list(old)
                                     for (*total, count), old in zip(sums, history[-1].tolist())], np.int64))
    found = blocks.mapInArrow(partial(_members, centroids=history[-1]), f"id {kind}, cluster int, distance bigint").checkpoint()
    blocks.unpersist()
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    ends = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for i, c in enumerate(history[-1].tolist())]
    per_cluster = spark.createDataFrame(ends, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight clusters over all embeddings."""
    return cluster_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
