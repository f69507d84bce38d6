"""Removed bytes against a dictionary of all strings."""

from __future__ import annotations

import hashlib
import random

import pytest

from shopsight.llm.repeated_text import BLOCK_BYTES, LENGTH, without_repeats


def expected(rows):
    first = {}
    for key, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - LENGTH + 1):
            part = raw[i:i + LENGTH]
            first[part] = min(first.get(part, key), key)
    out = {}
    for key, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - LENGTH + 1):
            if first[raw[i:i + LENGTH]] < key:
                gone[i:i + LENGTH] = [True] * LENGTH
        left = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[key] = (len(raw), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return out


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 3000, 100])
def test_removed_bytes_equal_an_exhaustive_search(spark, block_bytes):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(2, 7)))
    passages = [" ".join(word() for _ in range(n)) for n in (8, 9, 10, 12, 30, 200)] + ["=" * 300, "ab" * 90]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 50, "x" * 51, "é" * 40]
    for _ in range(60):
        parts = [rng.choice(passages)[rng.randint(0, 5):] if rng.random() < 0.5 else " ".join(word() for _ in range(20)) for _ in range(6)]
        texts.append("".join(parts))
    texts += texts[-3:]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows] + [(None, "x" * 60, 1)], "doc_id long, text string, start int")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in without_repeats(docs, block_bytes).collect()}
    assert found.pop(None)[:3] == (60, 0, 0)
    assert found == expected(rows)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
