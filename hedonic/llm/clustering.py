"""Centroid clustering whose searches skip centroids by their mean and variance.

For two vectors of ``n`` components, the squared distance is at least ``n`` times the
squared difference of their means plus the squared difference of their deviations (the
lengths of what is left without the mean). Centroids are sorted by mean; a vector scans
them outward from its own mean, rejects those that these two bounds rule out, and ends
once the mean alone rules out all that follow. What remains is compared exactly, in
integers, so the result equals that of comparing every pair.

Vectors are read in small batches, once per round, and never shuffled: a task sends one
sum per centroid. Only centroids, as many as asked for, reach the driver.

Odd rows: vectors of another length, null ones, and those that hold null, non-finite or
too large components (beyond 2**20 after scaling, whose sums could pass 64 bits) take no
part; repeated rows each count; with fewer vectors than centroids, each starts one; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.session import cut_lineage

LENGTH, SCALE = 64, 64
CLUSTERS, ROUNDS, SEED = 16, 3, 1
BATCH_ROWS = 4096
LARGEST = 1 << 20


class Centroids:
    """Integer centroids, sorted by mean, with their deviations."""

    def __init__(self, vectors: np.ndarray):
        self.numbers = np.argsort(vectors.sum(axis=1), kind="stable")
        self.vectors = vectors[self.numbers]
        self.means, self.deviations = _spread(self.vectors)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smaller one if tied, and the squared distance."""
        means, deviations = _spread(vectors)
        count, length = len(self.means), vectors.shape[1]
        above = np.searchsorted(self.means, means)
        below = above - 1
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), count)
        scanning = np.arange(len(vectors))
        while len(scanning):
            low, high, mean = below[scanning], above[scanning], means[scanning]
            down = np.where(low >= 0, np.abs(mean - self.means[low]), np.inf)
            up = np.where(high < count, np.abs(mean - self.means[np.minimum(high, count - 1)]), np.inf)
            at = np.where(down <= up, low, high)
            gap = np.minimum(down, up)
            # Bounds are floating-point numbers; a small allowance keeps them from rejecting an equal distance.
            limit = best[scanning] * (1 + 1e-9) + 1e-3
            open_ = length * gap ** 2 <= limit
            scanning, at, gap, limit = scanning[open_], at[open_], gap[open_], limit[open_]
            went_down = down[open_] <= up[open_]
            below[scanning[went_down]] -= 1
            above[scanning[~went_down]] += 1
            close = length * gap ** 2 + (deviations[scanning] - self.deviations[at]) ** 2 <= limit
            rows, at = scanning[close], at[close]
            apart = vectors[rows] - self.vectors[at]
            distance = np.einsum("ij,ij->i", apart, apart)
            found = self.numbers[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (found < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], found[better]
        return number, best


def _spread(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means, and the lengths of the vectors without their means."""
    means = vectors.mean(axis=1)
    return means, np.sqrt(((vectors - means[:, None]) ** 2).sum(axis=1))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer vectors of a few thousand rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            yield part["vec_id"], part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _sums(centroids: np.ndarray) -> Callable:
    """Per centroid: how many vectors of a task are nearest to it, and their sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, count, total = Centroids(centroids), np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors in _batches(batches):
            number, _ = search.nearest(vectors)
            count += np.bincount(number, minlength=len(centroids))
            np.add.at(total, number, vectors)
        seen = np.flatnonzero(count)
        yield pa.record_batch([pa.array(seen, pa.int32()), pa.array(count[seen]), pa.array(total[seen].tolist(), pa.list_(pa.int64()))],
                              ["cluster", "n", "total"])
    return run


def _assigned(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        for ids, vectors in _batches(batches):
            number, distance = search.nearest(vectors)
            yield pa.record_batch([ids, pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])
    return run


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, length: int = LENGTH, scale: int = SCALE,
            seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of each vector, and the centroids by number.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components are scaled and rounded
    down to integers. The vectors with the least hashes of ``seed`` and id start as centroids;
    each round moves every centroid to the mean of its vectors, rounded down.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = vectors.select("vec_id", "embedding").where(
        (F.size("embedding") == length) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST)))
    kept = kept.select("vec_id", scaled.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in starts], np.int64).reshape(-1, length)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    for _ in range(rounds):
        parts = kept.mapInArrow(_sums(centroids), "cluster int, n long, total array<long>")
        sums = parts.select("cluster", "n", F.posexplode("total").alias("place", "part")).groupBy("cluster", "place").agg(
            F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        centroids = centroids.copy()
        for row in sums.collect():  # one row per centroid and component
            centroids[row.cluster, row.place] = int(row.total) // row.n
    return kept.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), centroids


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's cluster and distance, the summed distances of its cluster and of all, and a digest of its centroid."""
    assigned, centroids = cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    assigned = cut_lineage(assigned)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    known = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
