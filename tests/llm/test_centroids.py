"""Shallot search against plain k-means in Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from shopsight.llm.centroids import Centroids, clustered, embedding_clusters


def plain_clusters(rows, clusters, rounds, size, scale=256):
    """``vec_id``, cluster and distance of every usable vector, in table order, and the centroids."""
    kept = [(i, [math.floor(float(np.float32(x)) * scale) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted(kept, key=lambda r: ("without id" if r[0] is None else hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in named[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return [(i, *nearest(v)[::-1]) for i, v in kept], centroids


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is None, *(x or 0 for x in r)))


@pytest.mark.parametrize(("clusters", "scale"), [(1, 256), (2, 2), (12, 2), (12, 256), (500, 256)])
def test_equals_plain_k_means(spark, clusters, scale):
    # At scale 2 components are small whole numbers, so many distances are equal.
    rng = np.random.default_rng(clusters)
    vectors = (rng.normal(size=(300, 6)) + 3 * rng.normal(size=(5, 6))[rng.integers(0, 5, 300)]).astype(np.float32).tolist()
    rows = list(enumerate(vectors)) + [(7, vectors[7])] * 60 + [
        (None, vectors[3]), (900, None), (901, []), (902, vectors[0][:5]), (903, [None] * 6), (904, [float("nan")] * 6),
        (905, [float("inf")] + [0.0] * 5), (906, [0.0] * 6)]
    table = spark.createDataFrame([(*r, 1, 2.0) for r in rows], "vec_id long, embedding array<float>, near int, upper double").repartition(5)
    found, centroids = clustered(table, clusters=clusters, size=6, scale=scale)
    wanted, wanted_centroids = plain_clusters(rows, clusters, 5, 6, scale)
    assert by_id(map(tuple, found.collect())) == by_id(wanted)
    assert centroids.tolist() == wanted_centroids


def test_most_vectors_are_not_searched_again():
    rng = np.random.default_rng(1)
    centres = rng.integers(-2000, 2000, (20, 16))
    vectors = centres[rng.integers(0, 20, 5000)] + rng.integers(-50, 50, (5000, 16))
    measured = []

    class Counting(Centroids):
        def squared(self, points, numbers):
            measured.append(len(points))
            return super().squared(points, numbers)

    state = (np.zeros(5000, np.int32), np.ones(5000, np.int32), np.full(5000, np.inf), np.zeros(5000))
    Counting(centres, np.zeros(20)).search(vectors, *state)
    first = sum(measured)
    measured.clear()
    Counting(centres + 1, np.full(20, 4.0)).search(vectors, *state)
    assert sum(measured) < 0.1 * first
    assert (state[0] == ((vectors[:, None] - centres - 1) ** 2).sum(axis=2).argmin(axis=1)).all()


def test_too_large_component_is_an_error(spark):
    with pytest.raises(Exception, match="too large"):
        clustered(spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<double>"), size=1)


def test_empty_table(spark):
    found, centroids = clustered(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.collect() == [] and len(centroids) == 0


def test_digest_of_embeddings(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    wanted, centroids = plain_clusters(rows, 40, 5, 64)
    prints = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = [sum(d for _, k, d in wanted if k == c) for c in range(40)]
    assert by_id(map(tuple, embedding_clusters(spark, root).collect())) == by_id(
        [(i, k, d, inertia[k], sum(inertia), prints[k]) for i, k, d in wanted])
