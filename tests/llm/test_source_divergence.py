"""Divergence of sources against a calculation with Python integers over all terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopsight.llm.source_divergence import beyond_empty, document_sources, shares, source_divergence

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(docs, top=200):
    counts, having = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((x or "" for x in doc) for doc in docs):
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(UPPER))
        counts[lang, source].update(found)
        having[lang].update(set(found))
    out = set()
    for lang in having:
        kept = [t for t, n in having[lang].items() if n >= 3]
        groups = {s: [c[t] for t in kept] for (x, s), c in counts.items() if x == lang}

        def share(row):
            return [1 + 10**9 * (n + 1) // (sum(row) + len(kept)) for n in row]

        p = {s: share(row) for s, row in groups.items()}
        whole = share([sum(x) for x in zip(*groups.values())])
        for s in groups:
            pairs = [(-sum((a - b) ** 2 // b for a, b in zip(p[s], p[o])), o.encode()) for o in groups if o != s]
            terms = [(-((a - b) ** 2 // b), t.encode()) for a, b, n, t in zip(p[s], whole, groups[s], kept) if n and a > b]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    return out


def assert_same(found, docs, top=200):
    rows = [tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert set(rows) == plain_divergence(docs, top) and len(rows) == len(set(rows))


def test_equals_calculation_over_all_terms(spark):
    rng = np.random.default_rng(0)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)] + ["Äpfel", "it", "IT", "naïve—so", " "]
    docs = [(["en", "de", None][i % 3], [None, "a", "b", "c", "d", "only"][int(rng.integers(0, 5))],
             " ".join(words[int(k) % len(words)] for k in rng.zipf(1.3, 60))) for i in range(600)]
    docs += [("en", "silent", None), ("en", "silent2", "12 3_4"), ("xx", "p", "rare words"), ("xx", "q", None), ("yy", "lonely", "so so so"),
             ("en", "a", "long " * 100_000), ("", "a", "it IT It"), ("de", "d", "")] + [("en", "copies", "again and again")] * 300
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, source string, text string, n int, term string").repartition(7)
    assert_same(source_divergence(table), docs)
    assert_same(source_divergence(table, top_terms=3), docs, top=3)


@pytest.mark.parametrize("rows", [1, 2, 3, 8, 21])
def test_quadtree_equals_dense_sum(rows):
    rng = np.random.default_rng(rows)
    counts = np.where(rng.random((rows, 700)) < 0.03, rng.integers(1, 50, (rows, 700)), 0)
    totals = counts.sum(axis=1) + 5000
    p, empty = shares(counts, totals[:, None]), shares(np.zeros(rows, np.int64), totals)
    dense = ((p[:, None] - p) ** 2 // p).sum(axis=2) - 700 * ((empty[:, None] - empty) ** 2 // empty)
    assert (beyond_empty(counts, totals) == dense).all()


def test_shares_of_very_large_counts_are_exact():
    for count, total in ((10**13, 3 * 10**13 + 7), (0, 10**14), (10**13, 10**13 + 1)):
        assert shares(np.array([count]), np.array([total]))[0] == 1 + 10**9 * (count + 1) // total


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("lang", "source", "text").collect()
    assert_same(document_sources(spark, f"{data_dir}/odd"), docs)
