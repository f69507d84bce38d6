"""Links between vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from shopsight.llm.similar_vectors import cap_filters, similar_vectors


@pytest.mark.parametrize("size", [2, 3, 4, 8, 16, 24, 32, 48, 64, 384])
def test_vectors_just_close_enough_share_a_filter(size):
    rng = np.random.default_rng(size)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one, away = unit(rng.normal(size=(1000, size))), rng.normal(size=(1000, size))
    away = unit(away - (away * one).sum(axis=1, keepdims=True) * one)
    other = 0.931 * one + np.sqrt(1 - 0.931 ** 2) * away
    shared = [bool(set(a) & set(b)) for a, b in zip(cap_filters(one).tolist(), cap_filters(other).tolist())]
    assert np.mean(shared) >= (0.9 if size == 3 else 0.99)


@pytest.mark.parametrize("size", [8, 64])
def test_links_are_exact_and_nearly_complete(spark, size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(60, size))
    vectors = np.concatenate([centres + s * rng.normal(size=centres.shape) for s in (0, 0.1, 0.2, 0.25, 0.3)]).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:5]])
    labels = rng.integers(0, 2, len(vectors))
    labels[-5:] = labels[:5]
    odd = [(1000, None, 1), (1001, [0.0] * size, 1), (1002, [float("nan")] * size, 1), (1003, [None] * size, 1),
           (1004, vectors[0].tolist(), None), (1005, [], 1), (1006, [float("inf")] * size, 1)]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))] + odd
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    links = np.array([found[i].n_links for i in range(len(vectors))])
    assert (links <= close.sum(axis=1)).all() and links.sum() >= 0.97 * close.sum() > 100
    for number, _, _ in odd:
        assert (found[number].n_links, found[number].component_id, found[number].kept) == (0, number, True)
    assert all(found[len(vectors) - 5 + i].component_id <= i for i in range(5))


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
