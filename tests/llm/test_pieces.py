"""Sampled segmentations: exact round trip, repeatability, and the right probabilities."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shopsight.llm.pieces import decoded_text, encode_texts, piece_model, sampled_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "   a  b ", "The weather\n\tis fine.", "▁ literal ▁▁ mark", "日本語 😀 ﬁ é", "the " * 3000, "x" * 3000, "ṩ̣̇"]


def test_decoding_gives_the_text_and_keys_repeat_their_draw(spark):
    rows = [(i, x, 5) for i, x in enumerate(TEXTS)] + [(None, "no key here", 5), (4, TEXTS[4], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids int")
    first = decoded_text(sampled_pieces(docs.repartition(3), PATH), PATH).collect()
    again = sampled_pieces(docs.repartition(1), PATH).collect()
    assert all(r.decoded == (r.text or "") for r in first) and len(first) == len(rows)
    order = lambda found: sorted((str(r.doc_id), r.text or "", list(r.piece_ids)) for r in found)
    assert order(first) == order(again)
    other = sampled_pieces(docs, PATH, seed=1).filter("doc_id = 7").first()
    assert list(other.piece_ids) != next(list(r.piece_ids) for r in first if r.doc_id == 7)


def test_draws_follow_the_path_weights():
    model = piece_model(PATH, 1.0)
    word = " these"
    names = {c.decode(): i for i, c in enumerate(model.content) if c and i not in set(model.byte_ids.tolist())}
    weights = {}
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        parts, part = [], word[0]
        for sign, cut in zip(word[1:], cuts):
            if cut:
                parts.append(part)
                part = ""
            part += sign
        parts.append(part)
        if all(p in names for p in parts):
            weights[tuple(names[p] for p in parts)] = np.prod([model.weight[names[p]] for p in parts])
    total = sum(weights.values())
    draws = 40_000
    ids, counts = encode_texts(model, pa.array([word] * draws), np.arange(draws, dtype=np.uint64))
    seen = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    assert set(seen) <= set(weights)
    for path, weight in weights.items():
        assert seen[path] / draws == pytest.approx(weight / total, abs=0.01)
