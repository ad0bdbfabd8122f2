"""Centroid clustering of vectors on a whole-number grid, by equal-average equal-variance search.

Every component x becomes floor(steps * x), so that all sums and distances are exact and do not depend on how the rows
are spread over tasks. The first centroids are the vectors whose ids have the smallest hashes. Each round assigns every
vector to its nearest centroid (ties: the smaller number) and moves each centroid to the floor of its vectors' mean.

The nearest centroid is found without comparing all of them. Centroids are sorted by the mean of their components, and
the search goes outward from the vector's own mean. For vectors of d components with means m, n and deviations (lengths
after the mean is taken off) v, w, the squared distance is at least d * (m - n)^2 + (v - w)^2. So the search ends where
the means alone are too far apart, and passes over centroids whose deviation differs too much. The others are compared
in whole numbers.

Rows whose vector is null, has another number of components, or holds null, NaN or infinite ones are left out. A vector
with a component beyond ``vectors.LARGEST`` stays with null as its cluster and distance, and moves no centroid. Equal
vectors and rows that share a vec_id are all kept and counted. With fewer vectors than centroids there is one centroid
for each vector; an empty table gives an empty result. Columns other than vec_id and embedding are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.llm.common import saved
from spark_defer.llm.vectors import embeddings, matrix, on_grid, usable

#: Rounding of the bounds: they are computed as floating-point numbers and must never exceed the exact distance.
SHARE, SLACK = 1 - 1e-9, 16.0


class Centroids:
    """Centroids in the order of their means, with what the search needs to know of each."""

    def __init__(self, centroids: np.ndarray):
        self.number = np.argsort(centroids.sum(axis=1), kind="stable")
        self.rows = centroids[self.number]
        self.sums = self.rows.sum(axis=1)
        self.deviations = deviations(self.rows)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest centroid, squared distance) for each row of whole numbers."""
        size, count = points.shape[1], len(self.rows)
        sums, spread = points.sum(axis=1), deviations(points)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        best, cluster = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), count)
        left = np.arange(len(points))
        padded = np.concatenate([self.sums.astype(float), [np.inf, -np.inf]])  # positions count and -1
        while len(left):
            down, up = sums[left] - padded[below[left]], padded[above[left]] - sums[left]
            lower = down <= up
            by_mean = np.minimum(down, up) ** 2 / size
            going = by_mean * SHARE - SLACK <= best[left]
            going &= np.isfinite(by_mean)
            left, lower, by_mean = left[going], lower[going], by_mean[going]
            other = np.where(lower, below[left], above[left])
            below[left] -= lower
            above[left] += ~lower
            bound = by_mean + (spread[left] - self.deviations[other]) ** 2
            close = bound * SHARE - SLACK <= best[left]
            rows, other = left[close], other[close]
            exact = ((points[rows] - self.rows[other]) ** 2).sum(axis=1)
            number = self.number[other]
            wins = (exact < best[rows]) | ((exact == best[rows]) & (number < cluster[rows]))
            best[rows[wins]], cluster[rows[wins]] = exact[wins], number[wins]
        return cluster, best


def deviations(rows: np.ndarray) -> np.ndarray:
    """The length of each row after its mean is taken off every component."""
    return np.sqrt(((rows - rows.mean(axis=1, keepdims=True)) ** 2).sum(axis=1))


def _totals(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each task, the number and the sums of the vectors of each centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, sums = Centroids(centroids), np.zeros_like(centroids)
        counts = np.zeros(len(centroids), np.int64)
        for batch in batches:
            points = matrix(batch.column("point"), np.int64)
            cluster, _ = search.nearest(points)
            np.add.at(sums, cluster, points)
            counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(used, pa.int32()), "vectors": counts[used], "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    return run


def _assigned(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        for batch in batches:
            cluster, distance = search.nearest(matrix(batch.column("point"), np.int64))
            yield pa.RecordBatch.from_pydict(
                {"vec_id": batch.column("vec_id"), "cluster": pa.array(cluster, pa.int32()), "distance": distance})

    return run


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.select("point", key.alias("key")).orderBy(F.col("key").asc_nulls_last(), "point").limit(count).collect()
    return np.array([row.point for row in rows], np.int64)


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of the mean of its vectors; one without vectors stays."""
    parts = points.mapInArrow(_totals(centroids), "cluster int, vectors long, sums array<long>")
    parts = parts.select("cluster", "vectors", F.posexplode("sums").alias("position", "part"))
    sums = parts.groupBy("cluster", "position").agg(
        F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("vectors").alias("vectors"))
    result = centroids.copy()
    for row in sums.collect():  # one row for each component of a centroid
        result[row.cluster, row.position] = int(row.total) // row.vectors
    return result


def clustered(vectors: DataFrame, count: int = 8, rounds: int = 10, size: int = 64, steps: int = 1024, seed: int = 3) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 for every usable vector.

    ``vectors`` has the columns vec_id and embedding. Inertia is the sum of squared distances, over the vector's cluster
    and over all. ``count`` centroids of ``size`` components go to every task, so both are parameters, not data.
    """
    kept = vectors.where(usable("embedding") & (F.size("embedding") == size))
    kept = saved(kept.select(F.col("vec_id").cast("long").alias("vec_id"), on_grid("embedding", steps).alias("point")), "points")
    points = kept.where("point IS NOT NULL")
    centroids = first_centroids(points, count, seed)
    if not len(centroids):
        found = kept.select("vec_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("long").alias("distance"))
    else:
        for _ in range(rounds):
            centroids = moved(points, centroids)
        found = points.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long")
        beyond = kept.where("point IS NULL").select("vec_id", F.lit(None).cast("int"), F.lit(None).cast("long"))
        found = saved(found.union(beyond), "clusters")
    sums = found.where("cluster IS NOT NULL").groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()
    total = sum(int(row[1]) for row in sums)
    digests = [hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest() for row in centroids]
    facts = vectors.sparkSession.createDataFrame(
        [(row[0], str(row[1]), str(total), digests[row[0]]) for row in sums],
        "cluster int, cluster_inertia string, inertia string, centroid_sha256 string")
    # a sum beyond 64 bits is null
    facts = facts.withColumns({name: F.col(name).try_cast("long") for name in ("cluster_inertia", "inertia")})
    return found.join(F.broadcast(facts), "cluster", "left").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector of the embeddings table with its cluster."""
    return clustered(embeddings(spark, data_dir))
