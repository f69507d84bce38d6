"""Fast whole-text encoding with a byte-level BPE tokenizer file.

The tokenizers library encodes each distinct pre-token once; numpy finds the
pre-tokens of all texts and puts their ids together. The ids are those the
library gives for the whole text.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa

from shopsight.llm.text_arrays import code_points, gather_ranges, run_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
_APOSTROPHE, _BLANK = ord("'"), ord(" ")


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    import regex

    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            classes[found.start():found.end()] = kind
    return classes


def pretoken_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of all texts begin.

    Pre-tokens are runs of letters, of numbers or of other signs, each with one
    blank before it if there is one; English contractions such as ``'ll``; and
    what white space is left.
    """
    size = len(points)
    if not size:
        return np.zeros(0, np.int64)
    kinds = character_classes()[points]
    text_start = np.zeros(size + 1, bool)
    text_start[offsets] = True
    starts = np.ones(size + 1, bool)
    starts[1:size] = (kinds[1:] != kinds[:-1]) | text_start[1:size]
    run_starts = np.flatnonzero(starts)
    begins, ends = run_starts[:-1], run_starts[1:]

    # The last sign of white space before a word stands alone, or joins the word if it is a blank.
    gap_ends = ends[(kinds[begins] == SPACE) & ~text_start[ends]]
    starts[gap_ends - 1] = True
    starts[gap_ends[points[gap_ends - 1] == _BLANK]] = False

    # A lone apostrophe takes the first letters of the run behind it.
    lone = begins[(points[begins] == _APOSTROPHE) & (ends - begins == 1)]
    lone = lone[starts[lone] & ~text_start[lone + 1]]
    first = points[lone + 1]
    second = np.where(text_start[np.minimum(lone + 2, size)], 0, points[np.minimum(lone + 2, size - 1)])
    taken = np.isin(first, [ord(c) for c in "stmd"]).astype(np.int64)
    for pair in ("re", "ve", "ll"):
        taken[(first == ord(pair[0])) & (second == ord(pair[1]))] = 2
    lone, taken = lone[taken > 0], taken[taken > 0]
    starts[lone + 1] = False
    starts[lone + 1 + taken] = True
    return np.flatnonzero(starts[:size])


class BytePairEncoder:
    """Encodes texts of a byte-level BPE tokenizer file, keeping a bounded cache of pre-tokens."""

    SLOTS = 1 << 21
    POOL_IDS = 1 << 23

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(self.SLOTS, np.uint64)
        self.starts = np.zeros(self.SLOTS, np.int32)
        self.counts = np.zeros(self.SLOTS, np.int32)
        self.pool = np.zeros(self.POOL_IDS, np.uint32)
        self.filled = 0

    def token_bytes(self) -> np.ndarray:
        """The number of text bytes behind each token id."""
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            sizes[number] = len(token.encode()) if token in self.special else len(token)
        return sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text; null counts as empty."""
        joined, points, offsets = code_points(texts)
        if any(x in joined for x in self.special):
            found = [self.tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts.to_pylist()]
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)
        begins = pretoken_starts(points, offsets)
        ends = np.append(begins[1:], len(points))[: len(begins)]
        keys = run_hashes(points, begins, ends)
        slots = (keys & np.uint64(self.SLOTS - 1)).astype(np.int64)
        missing = np.flatnonzero(self.keys[slots] != keys)
        fresh, rows, back = np.unique(keys[missing], return_index=True, return_inverse=True)
        words = [joined[a:b] for a, b in zip(begins[missing[rows]].tolist(), ends[missing[rows]].tolist())]
        ids = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in words]
        counts = np.array([len(x) for x in ids], np.int64)
        new = np.array([i for x in ids for i in x], np.uint32)
        word_starts, word_counts = self.starts[slots].astype(np.int64), self.counts[slots].astype(np.int64)
        pool = self.pool
        if self.filled + len(new) > len(pool):
            pool = np.concatenate([pool[: self.filled], new])
        else:
            pool[self.filled:self.filled + len(new)] = new
        new_starts = self.filled + np.cumsum(counts) - counts
        word_starts[missing], word_counts[missing] = new_starts[back], counts[back]
        out = pool[gather_ranges(word_starts, word_counts)]
        if pool is self.pool:
            at = (fresh & np.uint64(self.SLOTS - 1)).astype(np.int64)
            # Of keys that share a slot the last one stays, whole: every array is written in the same order.
            self.keys[at], self.starts[at], self.counts[at] = fresh, new_starts, counts
            self.filled += len(new)
        else:
            self._clear()
        sums = np.concatenate([[0], np.cumsum(word_counts)])
        return out, np.diff(sums[np.searchsorted(begins, offsets)])


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> BytePairEncoder:
    """The worker process's encoder for a tokenizer file."""
    return BytePairEncoder(path)


def vocabulary_size(path: str) -> int:
    """One more than the largest id of a tokenizer file."""
    with open(path) as file:
        content = json.load(file)
    return 1 + max(max(content["model"]["vocab"].values()), *(x["id"] for x in content["added_tokens"]), 0)
