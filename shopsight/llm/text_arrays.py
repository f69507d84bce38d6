"""Numpy helpers that work on many texts of an Arrow batch at once.

Batches are cut into slices of bounded text size before numpy expands them, so
a task's memory follows the slice limit and the longest single text, not the
batch size Spark happens to use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_SHIFTS = (np.uint64(30), np.uint64(27), np.uint64(31))
_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> _SHIFTS[0])) * _FACTORS[0]
    values = (values ^ (values >> _SHIFTS[1])) * _FACTORS[1]
    return values ^ (values >> _SHIFTS[2])


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of ``batch`` whose texts hold about ``limit`` bytes; a longer text comes alone."""
    sizes = np.nan_to_num(batch.column(column).cast(pa.binary()).to_pandas().str.len().to_numpy(np.float64))
    start = 0
    filled = 0.0
    for row, size in enumerate(sizes):
        if row > start and filled + size > limit:
            yield batch.slice(start, row - start)
            start, filled = row, 0.0
        filled += size
    if start < batch.num_rows:
        yield batch.slice(start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and the ``n + 1`` offsets of the texts; null counts as empty."""
    parts = [b"" if x is None else x for x in texts.cast(pa.binary()).to_pylist()]
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(x) for x in parts], out=offsets[1:])
    return np.frombuffer(b"".join(parts), np.uint8), offsets


def code_points(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """The joined texts, their code points, and the ``n + 1`` offsets of the texts; null counts as empty."""
    parts = [x or "" for x in texts.to_pylist()]
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(x) for x in parts], out=offsets[1:])
    joined = "".join(parts)
    return joined, np.frombuffer(joined.encode("utf-32-le"), np.uint32), offsets


def powers(count: int, base: int = 0x9E3779B97F4A7C15 | 1) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.ones(max(count, 1), np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


def run_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``symbols[start:end]``; runs are ordered, disjoint and not empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    inside = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    taken = mix((symbols[inside + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)) * _GOLDEN)
    taken *= powers(int(lengths.max()))[inside]
    sums = np.add.reduceat(taken, np.cumsum(lengths) - lengths)
    return mix(sums ^ (lengths.astype(np.uint64) * _GOLDEN))


def gather_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of every range, one range after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))
