"""Token-id files: documents in id order, entropy-coded in independent blocks.

Ids are coded by a range asymmetric numeral system with one static frequency
table for all blocks. A block interleaves many coder states, so numpy decodes a
whole row of ids per step. Blocks are rows of a Parquet dataset: any reader can
take any block, check its sum and decode it alone, or from one of its
checkpoints on.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.byte_pairs import encoder, vocabulary_size
from shopsight.llm.scratch import fresh_folder, written
from shopsight.llm.text_arrays import text_slices
from shopsight.sources.tables import load_table

END_ID = 0
TABLE_BITS = 18
BLOCK_IDS = 1 << 18
LANES = 512
CHECKPOINT_STEPS = 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)

BLOCK_SCHEMA = ("part long, before long, doc_ids array<long>, counts array<long>, ids_crc32 long, "
                "states binary, positions array<long>, payload binary")


@dataclass(frozen=True)
class FrequencyTable:
    """Slots of each id; the slots of all ids add up to ``2 ** TABLE_BITS``."""

    slots: np.ndarray

    @staticmethod
    def of(counts: np.ndarray) -> FrequencyTable:
        """Share the slots out in proportion to ``counts``; every id that occurs gets one at least."""
        total = 1 << TABLE_BITS
        present = counts > 0
        if present.sum() > total:
            raise ValueError("more distinct ids than slots")
        slots = np.zeros(len(counts), np.int64)
        if present.any():
            spare = total - int(present.sum())
            slots[present] = 1 + (counts[present] * (spare / counts.sum())).astype(np.int64)
            slots[np.argmax(slots)] += total - slots.sum()
        return FrequencyTable(slots)

    def coder(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slots and first slot of each id, and the id of each slot."""
        slots = self.slots.astype(np.uint64)
        return slots, np.cumsum(slots) - slots, np.repeat(np.arange(len(slots), dtype=np.uint32), self.slots)


def encode_block(ids: np.ndarray, coder: tuple) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The payload of ``ids``, and the states and payload positions at each checkpoint."""
    slots, first, _ = coder
    bits = np.uint64(TABLE_BITS)
    steps = -(-len(ids) // LANES)
    state = np.full(LANES, _LOW)
    words, states, lengths = [], [], []
    for step in range(steps - 1, -1, -1):
        row = ids[step * LANES:(step + 1) * LANES]
        x, share = state[:len(row)], slots[row]
        full = x >= share << np.uint64(63 - TABLE_BITS)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        whole = x // share
        state[:len(row)] = (whole << bits) + (x - whole * share) + first[row]
        lengths.append(len(words[-1]))
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
    before = np.concatenate([[0], np.cumsum(lengths[::-1])])[:-1] if steps else np.zeros(0, np.int64)
    payload = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    return (payload.astype("<u4").tobytes(), np.array(states[::-1], np.uint64).reshape(-1, LANES),
            before[::CHECKPOINT_STEPS])


def decode_block(payload: bytes, states: np.ndarray, positions: np.ndarray, count: int, coder: tuple,
                 checkpoint: int = 0) -> np.ndarray:
    """The ids of a block that holds ``count``, from the given checkpoint to its end."""
    slots, first, owner = coder
    words = np.frombuffer(payload, "<u4").astype(np.uint64)
    bits, mask = np.uint64(TABLE_BITS), np.uint64((1 << TABLE_BITS) - 1)
    out = np.zeros(count, np.uint32)
    start = checkpoint * CHECKPOINT_STEPS * LANES
    if start >= count:
        return out[:0]
    state, at = states[checkpoint].copy(), int(positions[checkpoint])
    for begin in range(start, count, LANES):
        x = state[:min(LANES, count - begin)]
        slot = x & mask
        row = owner[slot]
        out[begin:begin + len(row)] = row
        x = slots[row] * (x >> bits) + slot - first[row]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | words[at:at + len(low)]
        at += len(low)
        state[:len(row)] = x
    return out[start:]


def id_type(tokenizer: str) -> str:
    """The smallest little-endian integer type that holds every id of a tokenizer file."""
    return "<u2" if vocabulary_size(tokenizer) <= 1 << 16 else "<u4"


def encoded_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and the whole text's ids with the end id, as packed integers of ``id_type``."""
    kind = np.dtype(id_type(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, counts = coder.encode(part.column("text"))
                edges = np.concatenate([[0], np.cumsum(counts + 1)])
                packed = np.full(edges[-1], END_ID, kind)
                is_text = np.ones(edges[-1], bool)
                is_text[edges[1:] - 1] = False
                packed[is_text] = ids
                column = pa.Array.from_buffers(pa.binary(), len(counts), [
                    None, pa.py_buffer((edges * kind.itemsize).astype(np.int32)), pa.py_buffer(packed)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), column],
                                                 names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def id_frequencies(encoded: DataFrame, size: int, kind: str) -> FrequencyTable:
    """The frequency table of all ids; only one count for each id of the vocabulary reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return FrequencyTable.of(counts)


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> FrequencyTable:
    """Encode every text of ``docs`` and write the blocks to ``path`` in ascending ``doc_id`` order.

    Returns the frequency table, which ``path`` + ``-table`` keeps too. A null text
    counts as empty, a null id comes first, and rows with the same id follow each
    other. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    encoded = written(encoded_documents(docs, tokenizer), "encoded")
    kind = id_type(tokenizer)
    table = id_frequencies(encoded, vocabulary_size(tokenizer), kind)
    spark.createDataFrame([(table.slots.tolist(),)], "slots array<long>").coalesce(1).write.parquet(f"{path}-table")

    width = np.dtype(kind).itemsize

    def block(part: int, before: int, keys: list, packed: list, coder: tuple) -> dict:
        ids = np.frombuffer(b"".join(packed), kind).astype("<u4")
        payload, states, positions = encode_block(ids, coder)
        return {"part": part, "before": before, "doc_ids": keys, "counts": [len(x) // width for x in packed],
                "ids_crc32": zlib.crc32(ids), "states": states.astype("<u8").tobytes(),
                "positions": positions.tolist(), "payload": payload}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = table.coder()
        part, before, held, keys, packed = 0, 0, 0, [], []
        kinds = pa.schema([("part", pa.int64()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("counts", pa.list_(pa.int64())), ("ids_crc32", pa.int64()), ("states", pa.binary()),
                           ("positions", pa.list_(pa.int64())), ("payload", pa.binary())])
        for batch in batches:
            for number, key, ids in zip(*(batch.column(x) for x in ("part", "doc_id", "ids"))):
                part, raw = number.as_py(), ids.as_py()
                if packed and held + len(raw) // width > BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([block(part, before, keys, packed, coder)], kinds)
                    before, held, keys, packed = before + held, 0, [], []
                keys.append(key.as_py())
                packed.append(raw)
                held += len(raw) // width
        if packed:
            yield pa.RecordBatch.from_pylist([block(part, before, keys, packed, coder)], kinds)

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "ids")
     .mapInArrow(pack, BLOCK_SCHEMA).write.parquet(path))
    return table


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit integers) and ``start``, the ids of all documents before it."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    table = FrequencyTable(np.array(spark.read.parquet(f"{path}-table").first()["slots"], np.int64))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = table.coder()
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                counts = np.array(x["counts"], np.int64)
                states = np.frombuffer(x["states"], "<u8").reshape(-1, LANES)
                raw = decode_block(x["payload"], states, x["positions"], int(counts.sum()), coder).astype("<u4").tobytes()
                if zlib.crc32(raw) != x["ids_crc32"]:
                    raise ValueError(f"damaged block at {x['part']}:{x['before']}")
                edges = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays([
                    pa.array([x["part"]] * len(counts), pa.int64()), pa.array(x["doc_ids"], pa.int64()),
                    pa.array(x["before"] + edges[:-1], pa.int64()),
                    pa.array([raw[4 * a:4 * b] for a, b in zip(edges, edges[1:])], pa.binary())],
                    names=["part", "doc_id", "inside", "ids"])

    # One row of two numbers for each written part: little enough to add up in one task and to broadcast.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return (blocks.mapInArrow(unpack, "part long, doc_id long, inside long, ids binary").join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("base") + F.col("inside")).alias("start"), "ids"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token files of all documents, read them back, and describe what each document got."""
    path = fresh_folder(spark, "token-files")
    write_token_files(load_table(spark, sf_dir, "documents"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
