"""Exact k-means over integer vectors, by Shallot search.

Each vector remembers its nearest and second-nearest centroid, and bounds of the distance to the
nearest one and to all others. While the bounds stay apart, nothing is compared. Otherwise the
search starts from the closer of the two, walks that centroid's neighbours outwards, and stops
where no centroid can beat the second-best one found so far, so the ball shrinks on the way.
Bounds are floating-point and err on the side of searching; survivors are compared in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.scratch import written
from shopsight.sources.tables import load_table

COMPONENT_LIMIT = 1 << 27  # squared distances of up to 64 such components fit in 64 bits
SLACK = 1e-9
STATE = "near int, second int, upper double, lower double"


def integer_vector(embedding: str, size: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null unless there are ``size`` components, all of them finite.

    A component of ``COMPONENT_LIMIT`` or more raises an error, since distances could then overflow.
    """
    def scaled(x: Column) -> Column:
        whole = F.floor(x.cast("double") * scale)
        return F.when(F.abs(whole) < COMPONENT_LIMIT, whole.cast("int")).otherwise(F.raise_error(F.lit("vector component too large")))

    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when((F.size(embedding) == size) & finite, F.transform(embedding, scaled))


@dataclass
class Centroids:
    """Centroids, how far each moved in the last round, and each one's neighbours from near to far."""

    at: np.ndarray
    moved: np.ndarray

    def __post_init__(self) -> None:
        count = len(self.at)
        apart = np.sqrt(((self.at[:, None].astype(np.float64) - self.at) ** 2).sum(axis=2))
        np.fill_diagonal(apart, -1)
        self.neighbours = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(apart, self.neighbours, axis=1)
        self.half_gap = self.gaps[:, 0] / 2 if count > 1 else np.full(1, np.inf)
        self.others_moved = np.array([np.delete(self.moved, i).max(initial=0) for i in range(count)])

    def squared(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        apart = vectors - self.at[numbers]
        return np.einsum("ij,ij->i", apart, apart)

    def search(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the state of all vectors up to date, in place. Of equally near centroids the smaller number is nearest."""
        upper += self.moved[near]
        lower -= self.others_moved[near]

        def doubtful(rows: np.ndarray) -> np.ndarray:
            safe = np.maximum(lower[rows], self.half_gap[near[rows]])
            return rows[upper[rows] * (1 + SLACK) + SLACK >= safe * (1 - SLACK)]

        rows = doubtful(np.arange(len(vectors)))
        upper[rows] = np.sqrt(self.squared(vectors[rows], near[rows]))
        rows = doubtful(rows)
        if not len(rows) or len(self.at) == 1:
            return
        points = vectors[rows]
        best, best_at = self.squared(points, near[rows]), near[rows].copy()
        other, other_at = self.squared(points, second[rows]), second[rows].copy()
        swap = (other < best) | ((other == best) & (other_at < best_at))
        best[swap], other[swap] = other[swap], best[swap]
        best_at[swap], other_at[swap] = other_at[swap], best_at[swap]

        centre, from_centre = best_at.copy(), np.sqrt(best)
        walking = np.arange(len(rows))
        for step in range(self.neighbours.shape[1]):
            reach = (from_centre[walking] + np.sqrt(other[walking])) * (1 + SLACK) + SLACK
            walking = walking[self.gaps[centre[walking], step] <= reach]
            if not len(walking):
                break
            found_at = self.neighbours[centre[walking], step]
            found = self.squared(points[walking], found_at)
            known = found_at == best_at[walking]
            first = ~known & ((found < best[walking]) | ((found == best[walking]) & (found_at < best_at[walking])))
            next_best = ~known & ~first & ((found < other[walking]) | ((found == other[walking]) & (found_at < other_at[walking])))
            top = walking[first]
            other[top], other_at[top] = best[top], best_at[top]
            best[top], best_at[top] = found[first], found_at[first]
            other[walking[next_best]], other_at[walking[next_best]] = found[next_best], found_at[next_best]
        near[rows], second[rows] = best_at, other_at
        upper[rows], lower[rows] = np.sqrt(best), np.sqrt(other)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _searched(state: DataFrame, centroids: Centroids) -> DataFrame:
    """The vectors with their state after one more assignment."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(x).to_numpy().copy() for x in ("near", "second", "upper", "lower")]
                centroids.search(_matrix(batch), *columns)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), *map(pa.array, columns)], names=batch.schema.names)

    return state.mapInArrow(search, state.schema)


def _mean(state: DataFrame, centroids: Centroids) -> Centroids:
    """Centroids moved to the floor of the mean of their vectors; those without vectors stay."""
    count, size = centroids.at.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            if batch.num_rows:
                near = batch.column("near").to_numpy()
                np.add.at(sums, near, _matrix(batch))
                members += np.bincount(near, minlength=count)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(count), size)), pa.array(np.tile(np.arange(size), count)),
                                          pa.array(sums.ravel()), pa.array(np.repeat(members, size))], names=["cluster", "part", "total", "n"])

    added = state.select("vector", "near").mapInArrow(add, "cluster long, part long, total long, n long")
    at = centroids.at.copy()
    for row in added.groupBy("cluster", "part").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0").collect():
        at[row.cluster, row.part] = row.total // row.n
    return Centroids(at, np.sqrt(((at - centroids.at).astype(np.float64) ** 2).sum(axis=1)))


def _measured(state: DataFrame, centroids: Centroids) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distance = centroids.squared(_matrix(batch), batch.column("near").to_numpy())
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("near"), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return state.mapInArrow(measure, "vec_id long, cluster int, distance long")


def clustered(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
              seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Assign every usable row of ``vectors`` (``vec_id``, ``embedding``) to its nearest centroid after ``rounds`` rounds.

    Returns ``vec_id``, ``cluster`` and the squared ``distance`` in units of ``1 / scale``, and the centroids.
    Rows whose vector is null, of another size, or not finite throughout are left out; repeated rows each count.
    Centroids start as the vectors whose ``seed:vec_id`` has the smallest SHA-256; vectors without an id come last,
    and there are fewer centroids than asked for if there are fewer vectors. Other columns are ignored.
    The state of one round is kept in Spark's cache until the next one is complete.
    """
    whole = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), integer_vector("embedding", size, scale).alias("vector"))
             .filter("vector is not null"))
    order = F.coalesce(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), F.lit("without id"))
    start = np.array([r.vector for r in whole.orderBy(order, "vector").limit(clusters).collect()], np.int64).reshape(-1, size)
    if not len(start):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), start
    centroids = Centroids(start, np.zeros(len(start)))
    infinite = F.lit(float("inf"))
    state = whole.select("vec_id", "vector", F.lit(0).alias("near"), F.lit(min(1, len(start) - 1)).alias("second"),
                         infinite.alias("upper"), F.lit(0.0).alias("lower"))
    before = None
    for _ in range(rounds):
        state = _searched(state, centroids).persist(StorageLevel.MEMORY_AND_DISK)
        centroids = _mean(state, centroids)
        if before is not None:
            before.unpersist()
        before = state
    found = written(_measured(_searched(state, centroids), centroids), "clusters")
    if before is not None:
        before.unpersist()
    return found, centroids.at


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every vector, with the inertia of each cluster and of all, and each centroid's checksum."""
    found, centroids = clustered(load_table(spark, sf_dir, "embeddings"))
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # a row for each of 40 clusters
    total = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    prints = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids.tolist()]
    return (found.join(F.broadcast(sums), "cluster").crossJoin(F.broadcast(total))
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                    F.element_at(F.array(*map(F.lit, prints or [""])), F.col("cluster") + 1).alias("centroid_sha256")))
