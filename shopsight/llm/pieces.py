"""Sampled SentencePiece segmentations that can be repeated, and lossless decoding.

Every way to cut a word into pieces is a path through a lattice. A forward pass
sums the weights of all paths to each position; a backward pass then draws one
path with the exact probability of its weight. The draws come from the row's key,
so the same key and text always give the same pieces. Numpy runs both passes for
all words of many texts at once.

BPE models store ranks and no probabilities, so a piece of rank r gets the weight
1 / (r + 10), as word frequencies fall with rank, raised to ``sharpness``.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.text_arrays import code_points, mix, powers, run_hashes, text_slices
from shopsight.sources.tables import load_table

MARK = 0x2581  # the sign that stands for a blank in pieces
_BLANK = ord(" ")
_LITERAL_MARK = 0x110000  # the mark itself in a text; no piece holds it, so its bytes are kept
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NONE = -1


class PieceModel:
    """Lookup tables of a SentencePiece model with byte fallback."""

    SLOTS = 1 << 20

    def __init__(self, path: str, sharpness: float):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=path)
        size = processor.get_piece_size()
        names = [processor.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        normal = [i for i in range(size)
                  if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))]
        self.longest = max(len(names[i]) for i in normal)
        self.content = np.array([b""] * size, object)
        self.content[self.byte_ids] = [bytes([b]) for b in range(256)]
        self.content[normal] = [names[i].replace(chr(MARK), " ").encode() for i in normal]
        self.weight = np.zeros(size + 1)  # the last entry answers for "no piece"
        self.weight[normal] = (np.arange(len(normal)) + 10.0) ** -sharpness
        self.byte_weight = 1e6 ** -sharpness
        keys = np.array([self._key([ord(c) for c in names[i]]) for i in normal], np.uint64)
        if len(np.unique(keys)) != len(keys):
            raise ValueError("two pieces share a hash")
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(normal, np.int64)[order]
        self.known = np.zeros(self.SLOTS, bool)
        self.known[self.keys & np.uint64(self.SLOTS - 1)] = True

    @staticmethod
    def _key(points: list[int]) -> int:
        total = 0
        for point in points:
            total = (total * int(_BASE) + int(mix(np.array([point + 1], np.uint64))[0])) & (1 << 64) - 1
        return int(mix(np.array([total], np.uint64))[0])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids of rolling hashes, or -1."""
        keys = mix(hashes)
        out = np.full(len(keys), _NONE, np.int64)
        maybe = np.flatnonzero(self.known[keys & np.uint64(self.SLOTS - 1)])
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        out[maybe] = np.where(self.keys[at] == keys[maybe], self.ids[at], _NONE)
        return out


class Lattice:
    """All segmentations of some words.

    Words are ranked by falling length, and the signs at one place of all words lie
    side by side, so the forward pass takes one step for each place, for all words.
    """

    def __init__(self, model: PieceModel, points: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.lengths, starts = lengths[order], starts[order]
        size, longest = int(lengths.sum()), int(self.lengths[0])
        words_at = np.searchsorted(-self.lengths, -np.arange(longest), side="left")  # words longer than each place
        self.base = np.cumsum(words_at) - words_at
        place = np.repeat(np.arange(longest), words_at)
        word = np.arange(size) - self.base[place]
        self.points = points[starts[word] + place]

        # piece[i, k] is the piece of k + 1 signs that ends with sign i.
        widest = min(model.longest, longest)
        self.piece = np.full((size, widest), _NONE, np.int32)
        signs = mix(self.points.astype(np.uint64) + np.uint64(1))
        rolling = np.zeros(size, np.uint64)
        for width, power in enumerate(powers(widest), 1):
            at = np.arange(self.base[width - 1], size)
            rolling[at] += signs[self.base[place[at] - width + 1] + word[at]] * power
            self.piece[at, width - 1] = model.find(rolling[at])

        # reached[i, k]: probability that the piece that ends with sign i has k + 1 signs at most.
        # before[k]: total weight of the paths that end k + 1 signs earlier, as a share of those that end just before.
        self.reached = np.zeros((size, widest), np.float32)
        before: list[np.ndarray] = [np.ones(len(order))]
        for first, count in zip(self.base.tolist(), words_at.tolist()):
            rows = slice(first, first + count)
            total = np.zeros(count)
            sums = []
            for k, share in enumerate(before):
                piece = self.piece[rows, k]
                weight = model.weight[piece]
                if k == 0:
                    weight = np.where(piece < 0, model.byte_weight, weight)
                total = total + weight * share[:count]
                sums.append(total)
            for k, value in enumerate(sums):
                self.reached[rows, k] = value / total
            self.reached[rows, len(sums):] = 1
            before = [np.ones(count), *(share[:count] / total for share in before[: widest - 1])]

    def sample(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Draw a path for each word occurrence: piece ids and last signs in text order, and the pieces of each occurrence."""
        rank = self.rank[words]
        place = self.lengths[rank] - 1
        alive = np.arange(len(words))
        steps = []
        while len(alive):
            at = self.base[place] + rank
            draw = mix(seeds + np.uint64(len(steps) * int(_BASE) % (1 << 64))) >> np.uint64(40)
            # The last sum is 1 and a draw is below 1, so some width is always found.
            width = (draw.astype(np.float32)[:, None] / np.float32(1 << 24) >= self.reached[at]).sum(axis=1)
            steps.append((alive, self.piece[at, width], at))
            place = place - width - 1
            on = place >= 0
            alive, rank, place, seeds = alive[on], rank[on], place[on], seeds[on]
        counts = np.zeros(len(words), np.int64)
        for rows, _, _ in steps:
            counts[rows] += 1
        ends = np.cumsum(counts)
        pieces, nodes = np.empty(int(counts.sum()), np.int64), np.empty(int(counts.sum()), np.int64)
        for number, (rows, piece, at) in enumerate(steps):
            place = ends[rows] - 1 - number
            pieces[place], nodes[place] = piece, at
        return pieces, nodes, counts


@functools.lru_cache(maxsize=1)
def piece_model(path: str, sharpness: float) -> PieceModel:
    """The worker process's tables for a model file."""
    return PieceModel(path, sharpness)


def encode_texts(model: PieceModel, texts: pa.Array, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all texts, and the number of ids of each text; null counts as empty."""
    _, points, offsets = code_points(texts)
    if not len(points):
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    points = np.where(points == MARK, _LITERAL_MARK, points)
    points = np.where(points == _BLANK, MARK, points)
    blank = points == MARK
    # No piece has a blank behind another sign, so words can be cut on their own.
    starts = np.zeros(len(points) + 1, bool)
    starts[1:-1] = blank[1:] & ~blank[:-1]
    starts[offsets] = True
    begins = np.flatnonzero(starts[:-1])
    ends = np.append(begins[1:], len(points))
    _, rows, words = np.unique(run_hashes(points, begins, ends), return_index=True, return_inverse=True)
    lattice = Lattice(model, points, begins[rows], ends[rows])
    owner = np.searchsorted(offsets, begins, side="right") - 1
    place = np.arange(len(begins)) - np.searchsorted(begins, offsets)[owner]
    pieces, nodes, counts = lattice.sample(words, mix(seeds[owner] + mix(place.astype(np.uint64))))
    text_counts = np.bincount(owner, weights=counts, minlength=len(texts)).astype(np.int64)

    unknown = np.flatnonzero(pieces < 0)
    if len(unknown):  # signs without a piece become their UTF-8 bytes
        signs = lattice.points[nodes[unknown]]
        encoded = [chr(MARK if s == _LITERAL_MARK else s).encode() for s in signs.tolist()]
        sizes = np.ones(len(pieces), np.int64)
        sizes[unknown] = [len(x) for x in encoded]
        text_of = np.repeat(np.arange(len(texts)), text_counts)
        text_counts = np.bincount(text_of, weights=sizes, minlength=len(texts)).astype(np.int64)
        wide = np.repeat(pieces, sizes)
        wide[np.repeat(pieces < 0, sizes)] = model.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        pieces = wide
    return pieces, text_counts


def sampled_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text",
                   seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """``docs`` with ``piece_ids``: a segmentation of the whole text, drawn with ``key`` and ``seed``.

    A null or empty text has no pieces, and a null key draws like a key of its own.
    Repeated rows get the same pieces. Other columns stay; one named ``piece_ids``
    is replaced.
    """
    docs = docs.drop("piece_ids")
    names = docs.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = piece_model(model, sharpness)
        for batch in batches:
            for part in text_slices(batch, text):
                seeds = part.column(len(names)).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                ids, counts = encode_texts(tables, part.column(text), seeds)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(names)], pieces], names=[*names, "piece_ids"])

    # xxhash64 skips null, so a null key has the hash of the seed alone.
    keyed = docs.withColumn("__draw", F.xxhash64(F.lit(seed), F.col(key)))
    schema = docs.withColumn("piece_ids", F.lit(None).cast("array<int>")).schema
    return keyed.mapInArrow(encode, schema)


def decoded_text(docs: DataFrame, model: str, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the exact text behind the piece ids; null ids give null."""

    @F.pandas_udf("string")
    def decode(column):
        content = piece_model(model, 1.0).content
        return column.map(lambda row: None if row is None else b"".join(content[row]).decode())

    return docs.withColumn(into, decode(ids))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampled pieces of every document, and whether they decode to the very text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    return decoded_text(sampled_pieces(docs, path), path).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))
