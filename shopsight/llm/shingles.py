"""Distinct word shingles of many texts, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shopsight.llm.text_arrays import mix, run_hashes, utf8_bytes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += ord("a") - ord("A")
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text in one array, and the ``n + 1`` offsets of the texts.

    Words are runs without ASCII white space, with A-Z in lower case. A text of fewer
    words than ``width`` has one shingle of them all; one without words has none.
    """
    data, offsets = utf8_bytes(texts)
    word = np.concatenate([[False], ~_BLANK[data], [False]])
    start_here = np.zeros(len(data) + 1, bool)
    start_here[offsets] = True
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | start_here[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | start_here[1:])) + 1
    words = run_hashes(_LOWER[data], starts, ends)
    first = np.searchsorted(starts, offsets)  # the first word of each text
    counts = np.diff(first)

    size = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    edges = np.concatenate([[0], np.cumsum(size)])
    owner = np.repeat(np.arange(len(counts)), size)
    at = np.arange(edges[-1]) - edges[owner] + first[owner]
    length = np.minimum(counts[owner], width)
    shingles = mix(length.astype(np.uint64))
    for step in range(width):
        more = step < length
        shingles = np.where(more, mix(shingles * _STEP + words[np.minimum(at + step, len(words) - 1)]), shingles)

    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    kept = np.concatenate([[0], np.cumsum(new)])
    return shingles[new], kept[edges]


def set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit id for each set: equal sets have equal ids."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + _STEP))])
    return mix((sums[offsets[1:]] - sums[offsets[:-1]]) ^ np.diff(offsets).astype(np.uint64) * _STEP)
