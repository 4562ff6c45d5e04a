"""Clustering of vectors around centroids, in exact integers.

The nearest centroid is found by equal-average equal-variance search: the
centroids are sorted by their component mean and scanned outward from the
vector's own. The distance of the means bounds that of the vectors from below,
and more closely so together with the distance of the deviations, so most
centroids are never compared component by component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: Rows of a batch that are compared at a time.
ROWS = 20_000


class CentroidSearch:
    """Exact nearest centroid of integer vectors; of equally near ones that with the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.order = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.order]
        self.sums, self.deviations = self.measured(self.centroids)

    @staticmethod
    def measured(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the components, and the root of their squared deviations from their mean."""
        sums, width = vectors.sum(axis=1), vectors.shape[1]
        return sums, np.sqrt((width * np.einsum("ij,ij->i", vectors, vectors) - sums**2) / width)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid."""
        (sums, deviations), width, last = self.measured(vectors), vectors.shape[1], len(self.sums)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        best, number = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), last)
        left = np.arange(len(vectors))
        while len(left):
            down = np.where(below[left] >= 0, sums[left] - self.sums[np.maximum(below[left], 0)], np.inf)
            up = np.where(above[left] < last, self.sums[np.minimum(above[left], last - 1)] - sums[left], np.inf)
            # The bounds are lowered by far more than they are rounded, so none rejects a centroid that is as near.
            by_mean = np.minimum(down, up) ** 2 / width * (1 - 1e-9)
            going = by_mean <= best[left]
            left, by_mean, at_below = left[going], by_mean[going], (down <= up)[going]
            at = np.where(at_below, below[left], above[left])
            below[left[at_below]] -= 1
            above[left[~at_below]] += 1
            by_deviation = np.maximum(np.abs(deviations[left] - self.deviations[at]) - 1e-9 * deviations[left], 0) ** 2
            near = by_mean + by_deviation * (1 - 1e-9) <= best[left]
            rows, at = left[near], at[near]
            apart = vectors[rows] - self.centroids[at]
            distance, candidate = np.einsum("ij,ij->i", apart, apart), self.order[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (candidate < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], candidate[better]
            left = left[(below[left] >= 0) | (above[left] < last)]
        return number, best


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id`` and the components times ``scale``, rounded down, as packed 32-bit integers.

    Left out are vectors that are NULL, of another width, or with a NULL or
    non-finite component, and those with one so large that squared distances
    would not fit 64 bits.
    """
    limit = 2**30 // width

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(batch["embedding"].flatten().to_numpy(zero_copy_only=False) * scale).astype("<i4").reshape(-1, width)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], _packed(whole)], ["vec_id", "vector"])

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x) * scale < limit, F.lit(False)))
    return rows.where((F.size("embedding") == width) & fits).mapInArrow(pack, "vec_id long, vector binary")


def _packed(rows: np.ndarray) -> pa.Array:
    size = rows.shape[1] * 4
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * size
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _unpacked(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batch with their vectors."""
    for start in range(0, len(batch), ROWS):
        part = batch.slice(start, ROWS)
        data = b"".join(part["vector"].to_pylist())
        yield part, np.frombuffer(data, "<i4").reshape(-1, width).astype(np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: the mean of the vectors nearest to it, rounded down; where there are none, the old one.

    Tasks sum their vectors by cluster, so that a cluster of any size sends one row per task.
    """
    count, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, total = CentroidSearch(centroids), np.zeros((count, width + 1), np.int64)
        for batch in batches:
            for _, found in _unpacked(batch, width):
                cluster, _ = search.nearest(found)
                for k in np.unique(cluster):
                    members = found[cluster == k]
                    total[k] += np.append(members.sum(axis=0), len(members))
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "total"])

    sums = vectors.mapInArrow(add, "cluster int, total array<long>").select("cluster", F.posexplode("total").alias("at", "value"))
    moved = centroids.copy()
    totals = {(row.cluster, row["at"]): int(row.value) for row in sums.groupBy("cluster", "at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()}
    for (cluster, at), value in totals.items():
        if at < width and totals[cluster, width]:
            moved[cluster, at] = value // totals[cluster, width]
    return moved


def cluster_vectors(vectors: DataFrame, first: Column, folder: str, *, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) by k-means on whole numbers.

    The vectors with the smallest ``first`` are the centroids to start from; of
    equal ones, those with the smallest components. Returns per vector
    ``vec_id``, ``cluster``, ``distance`` (squared), the sums of distances
    ``cluster_inertia`` and ``inertia``, and ``centroid``, the components of its
    centroid. Repeated rows count each; ``whole_vectors`` says which vectors are
    left out. With fewer vectors than clusters there are as many clusters as
    vectors, and none from an empty table.
    """
    kept = stored(whole_vectors(vectors, width, scale), f"{folder}/vectors")
    start = [row.vector for row in kept.orderBy(first.asc_nulls_last(), "vector").limit(clusters).collect()]
    centroids = np.frombuffer(b"".join(start), "<i4").reshape(-1, width).astype(np.int64)
    for _ in range(rounds if start else 0):
        moved = moved_centroids(kept, centroids)
        if np.array_equal(moved, centroids):
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            for part, found in _unpacked(batch, width):
                cluster, distance = search.nearest(found)
                yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(kept.mapInArrow(assign, "vec_id long, cluster int, distance long"), f"{folder}/assigned")
    inertia = {row.cluster: int(row.inertia) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    found = [(k, inertia.get(k, 0), sum(inertia.values()), centroid.tolist()) for k, centroid in enumerate(centroids)]
    places = vectors.sparkSession.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(places), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
