"""Near-duplicate vectors, found with spherical-cap filters.

A filter is a direction; a vector joins all filters in a cap around itself. The cap is as wide
as its few closest directions need, so every vector has equally many filters, whatever its
length. Close vectors share a filter with high probability, others rarely do. Directions are products of two short random codes, one for each half of the
turned vector, so the filters of a vector are listed from two small tables instead of
comparing it with every direction. Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from shopsight.llm.groups import linked_groups
from shopsight.llm.scratch import written
from shopsight.sources.tables import load_table

CODE_WORDS = 256  # in each half; a turn has the square of it as directions
WORDS_PER_COMPONENT = 4  # short vectors have fewer directions, or close ones would share none
TURNS = 4
CLOSEST = 6  # directions in a vector's cap, in each turn


@functools.lru_cache(maxsize=64)
def turn_codes(size: int, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes of both halves, turned back so that they apply to the vector as it is."""
    rng = np.random.default_rng((size, turn))
    rotation, _ = np.linalg.qr(rng.normal(size=(size, size)))
    codes = []
    for rows in (rotation[: size - size // 2], rotation[size - size // 2:]):
        words = rng.normal(size=(min(CODE_WORDS, WORDS_PER_COMPONENT * size), len(rows)))
        words /= np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1e-12)
        codes.append(words @ rows / np.sqrt(2))
    return codes[0], codes[1]


def _closest_words(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the best ``CLOSEST`` columns of each row, best first."""
    words = np.argpartition(-scores, min(CLOSEST, scores.shape[1]) - 1, axis=1)[:, :CLOSEST]
    found = np.take_along_axis(scores, words, 1)
    order = np.argsort(-found, axis=1, kind="stable")
    return np.take_along_axis(words, order, 1), np.take_along_axis(found, order, 1)


def cap_filters(vectors: np.ndarray) -> np.ndarray:
    """The filters of each unit vector, one row for each."""
    filters = []
    for turn in range(TURNS):
        first, second = turn_codes(vectors.shape[1], turn)
        (a, left), (b, right) = _closest_words(vectors @ first.T), _closest_words(vectors @ second.T)
        # A direction made of the i-th and the j-th best word has i * j - 1 better ones at least.
        i, j = np.array([(i, j) for i in range(a.shape[1]) for j in range(b.shape[1]) if (i + 1) * (j + 1) <= CLOSEST]).T
        best = np.argsort(-(left[:, i] + right[:, j]), axis=1, kind="stable")[:, :CLOSEST]
        filters.append(np.take_along_axis((turn * CODE_WORDS + a[:, i]) * CODE_WORDS + b[:, j], best, 1))
    return np.concatenate(filters, axis=1)


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    stacked = stacked / np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


@F.pandas_udf(ArrayType(LongType()))
def filters_of(vectors: pd.Series) -> pd.Series:
    """The filters of each vector; vectors of different lengths never share one."""
    out = np.empty(len(vectors), object)
    sizes = vectors.map(len).to_numpy()
    for size in np.unique(sizes):
        chosen = np.flatnonzero(sizes == size)
        for begin in range(0, len(chosen), 1024):
            at = chosen[begin:begin + 1024]
            for place, found in zip(at, cap_filters(_unit(vectors.iloc[at])) + (int(size) << 32)):
                out[place] = found
    return pd.Series(out)


@F.pandas_udf(DoubleType())
def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """Cosine of vectors of the same length."""
    out = np.empty(len(a))
    sizes = a.map(len).to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        out[at] = (_unit(a.iloc[at]) * _unit(b.iloc[at])).sum(axis=1)
    return pd.Series(out)


def similar_vectors(table: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``table``.

    Vectors with the same label are linked if their cosine is ``least`` or more. Vectors that
    are null or zero, or hold a null or a number that is not finite, and vectors without a
    label have no links. Equal vectors are compared once and counted as often as they occur.
    """
    good = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    rows = table.select("vec_id", "label", "embedding", good.alias("good"))
    keyed = rows.withColumn("node", F.when(F.col("good"), F.xxhash64("label", "embedding")))
    nodes = written(keyed.filter("good").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")), "vectors")

    caps = nodes.select("node", "label", F.explode_outer(filters_of("embedding")).alias("cap"))
    other = caps.select(F.col("node").alias("b"), "label", "cap")
    pairs = caps.withColumnRenamed("node", "a").join(other, ["label", "cap"]).filter("a < b").select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("embedding").alias(f"vector_{side}"),
                                        F.col("copies").alias(f"copies_{side}")), side)
    links = written(pairs.filter(cosine("vector_a", "vector_b") >= least).select("a", "b", "copies_a", "copies_b"), "close")
    linked = (links.select(F.col("a").alias("node"), F.col("copies_b").alias("n"))
              .union(links.select("b", "copies_a")).groupBy("node").agg(F.sum("n").alias("others")))

    found = (keyed.select("vec_id", "node").join(nodes.select("node", "copies"), "node", "left").join(linked, "node", "left")
             .join(linked_groups(links).withColumnRenamed("id", "node"), "node", "left")
             .withColumn("group", F.coalesce("group", "node")))
    smallest = found.filter("group is not null").groupBy("group").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return found.join(smallest, "group", "left").select(
        "vec_id", (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("others", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return similar_vectors(load_table(spark, sf_dir, "embeddings"))
