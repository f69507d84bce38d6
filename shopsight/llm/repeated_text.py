"""Removal of long strings that an earlier document has already, by prefix-free parsing.

A rolling hash cuts texts into phrases at places that depend on the text alone, so text that
repeats is cut alike wherever it stands. Most phrases occur once and are dropped early. The
others form a dictionary, in which each distinct phrase is searched once, however often the
corpus repeats it. Equal strings have equal triggers, so suffix arrays of the phrases that share
a trigger bring all equal strings together, and each knows its earliest document. The parse then
carries the answer back to every occurrence.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.scratch import written
from shopsight.llm.text_arrays import SLICE_BYTES, gather_ranges, mix, powers, text_slices, utf8_bytes
from shopsight.sources.tables import load_table

LENGTH = 50
TRIGGER = 16  # bytes under the rolling hash
LONGEST_PHRASE = 64  # starts in a phrase at most; only periodic text reaches it
BLOCK_BYTES = 1 << 22  # of phrases in one suffix array; a trigger with more is searched by all tasks
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_usual_powers = functools.cache(lambda base: powers(2 * SLICE_BYTES, base))


def _powers(count: int, base: int) -> np.ndarray:
    """Powers of ``base``, kept for the next slice of texts unless a text is very long."""
    return _usual_powers(base)[:count] if count <= 2 * SLICE_BYTES else powers(count, base)


def phrase_triggers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every start of a string of ``LENGTH`` bytes within one text, and its trigger.

    The trigger is the smallest rolling hash inside the string, so equal strings have equal triggers.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    weighted = _BYTE_VALUES[data] * _powers(len(data), _BASE)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
    least = mix((sums[TRIGGER:] - sums[:-TRIGGER]) * _powers(len(data) - TRIGGER + 1, _INVERSE))
    window, reached = LENGTH - TRIGGER + 1, 1
    while reached < window:
        step = min(reached, window - reached)
        least = np.minimum(least[:-step], least[step:])
        reached += step
    inside = np.zeros(len(data) + 1, np.int64)
    ends = offsets[1:][np.diff(offsets) > 0]
    starts = offsets[:-1][np.diff(offsets) > 0]
    np.add.at(inside, starts, 1)
    np.add.at(inside, np.maximum(ends - LENGTH + 1, starts), -1)
    at = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    return at, least[at]


def _triggers(texts: DataFrame) -> DataFrame:
    """``doc_id`` and the ``trigger`` of each phrase of the text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                at, trigger = phrase_triggers(*(found := utf8_bytes(part.column("text"))))
                new = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (np.diff(at) > 1)])[: len(at)])
                rows = pa.array(np.searchsorted(found[1], at[new], side="right") - 1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(rows), pa.array(trigger[new].view(np.int64))],
                                                 names=["doc_id", "trigger"])

    return texts.select("doc_id", "text").mapInArrow(find, "doc_id long, trigger long")


def _phrases(texts: DataFrame) -> DataFrame:
    """The phrases whose trigger is in ``shared``: where they start and their bytes, the last string's whole length included."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = utf8_bytes(part.column("text"))
                at, trigger = phrase_triggers(data, offsets)
                heads = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (np.diff(at) > 1)])[: len(at)])
                ends = np.append(heads[1:], len(at))[: len(heads)]
                wanted = np.isin(trigger[heads], part.column("shared").flatten().to_numpy().view(np.uint64))
                heads, ends = heads[wanted], ends[wanted]
                pieces = -(-(ends - heads) // LONGEST_PHRASE)
                within = gather_ranges(np.zeros(len(heads), np.int64), pieces) * LONGEST_PHRASE
                first = np.repeat(heads, pieces) + within
                last = np.minimum(first + LONGEST_PHRASE, np.repeat(ends, pieces)) - 1
                rows = np.searchsorted(offsets, at[first], side="right") - 1
                raw, taken = data.tobytes(), pa.array(rows, pa.int64())
                phrases = [raw[start:end] for start, end in zip(at[first].tolist(), (at[last] + LENGTH).tolist())]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(taken), part.column("print").take(taken), pa.array(at[first] - offsets[rows]),
                    pa.array(phrases, pa.binary()), pa.array(trigger[first].view(np.int64))],
                    names=["doc_id", "print", "start", "phrase", "trigger"])

    return texts.mapInArrow(parse, "doc_id long, print long, start long, phrase binary, trigger long")


def earliest_strings(data: np.ndarray, places: np.ndarray, groups: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For the string of ``LENGTH`` bytes at each place, the smallest ``first`` of its equals in the same group.

    Sorts the suffixes by eight more bytes at a time; those that differ from all others are in place and leave.
    ``data`` must reach ``LENGTH`` bytes beyond every place.
    """
    words = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    earliest = first.copy()
    open_places, ranks = np.arange(len(places)), groups
    for depth in [*range(0, LENGTH - 7, 8), LENGTH - 8]:
        word = words[places[open_places] + depth].astype(np.uint64)
        order = np.lexsort((word, ranks))
        open_places, ranks, word = open_places[order], ranks[order], word[order]
        new = np.concatenate([[True], (ranks[1:] != ranks[:-1]) | (word[1:] != word[:-1])])[: len(order)]
        several = ~(new & np.append(new[1:], True)[: len(order)])
        open_places, ranks = open_places[several], np.cumsum(new)[several]
        if not len(open_places):
            return earliest
    heads = np.flatnonzero(np.concatenate([[True], ranks[1:] != ranks[:-1]]))
    least = np.minimum.reduceat(first[open_places], heads)
    earliest[open_places] = np.repeat(least, np.diff(np.append(heads, len(ranks))))
    return earliest


def _searched(block: pa.Table) -> pa.RecordBatch:
    """Runs of strings with the same earliest document, for phrases whose triggers are all complete in ``block``."""
    data, offsets = utf8_bytes(block.column("phrase").combine_chunks())
    counts = np.diff(offsets) - (LENGTH - 1)
    phrase = np.repeat(np.arange(len(counts)), counts)
    places = gather_ranges(offsets[:-1], counts)
    earliest = earliest_strings(data, places, block.column("trigger").to_numpy()[phrase], block.column("first").to_numpy()[phrase])
    heads = np.flatnonzero(np.concatenate([[True], (phrase[1:] != phrase[:-1]) | (earliest[1:] != earliest[:-1])]))
    low = places[heads] - offsets[phrase[heads]]
    owner = pa.array(phrase[heads])
    return pa.RecordBatch.from_arrays([
        block.column("trigger").combine_chunks().take(owner), block.column("id").combine_chunks().take(owner), pa.array(earliest[heads]),
        pa.array(low), pa.array(low + np.diff(np.append(heads, len(phrase)))), pa.nulls(len(heads), pa.binary())], names=_RANGE_COLUMNS)


_RANGE_COLUMNS = ["trigger", "id", "earliest", "low", "high", "phrase"]
_RANGES = "trigger long, id long, earliest long, low long, high long, phrase binary"


def _search(dictionary: DataFrame, block_bytes: int) -> DataFrame:
    """``earliest`` for the strings ``low`` to ``high`` (exclusive) of each phrase.

    Phrases of a trigger with more than ``block_bytes`` come back unsearched, with their bytes in ``phrase``.
    """

    def unsearched(block: pa.Table) -> pa.RecordBatch:
        none = pa.nulls(block.num_rows, pa.int64())
        columns = [block.column(x).combine_chunks() for x in ("trigger", "id", "first", "phrase")]
        return pa.RecordBatch.from_arrays([*columns[:3], none, none, columns[3]], names=_RANGE_COLUMNS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = None, None  # phrases not yet searched, and the trigger that is too large for one array
        for batch in batches:
            for part in text_slices(batch, "phrase", block_bytes):
                table = pa.Table.from_batches([part])
                held = pa.concat_tables([held, table]) if held is not None else table
                if held.column("phrase").nbytes <= block_bytes:
                    continue
                triggers = held.column("trigger").to_numpy()
                if large is not None:
                    passed = int(np.searchsorted(triggers, large, side="right"))
                    if passed:
                        yield unsearched(held.slice(0, passed))
                    held, triggers = held.slice(passed), triggers[passed:]
                    if not len(triggers):
                        held = None
                        continue
                last = int(np.searchsorted(triggers, triggers[-1]))
                if last:
                    yield _searched(held.slice(0, last))
                    held = held.slice(last)
                if held.column("phrase").combine_chunks().nbytes > block_bytes:
                    large = triggers[-1]
                    yield unsearched(held)
                    held = None
        if held is not None:
            passed = int(np.searchsorted(held.column("trigger").to_numpy(), large, side="right")) if large is not None else 0
            if passed:
                yield unsearched(held.slice(0, passed))
            if passed < held.num_rows:
                yield _searched(held.slice(passed))

    return dictionary.repartition("trigger").sortWithinPartitions("trigger").mapInArrow(search, _RANGES)


def _search_large(phrases: DataFrame) -> DataFrame:
    """The same for phrases of very frequent triggers: every string is a row, so that no task gets all of them."""
    places = F.sequence(F.lit(1), F.octet_length("phrase") - (LENGTH - 1))
    strings = phrases.select("trigger", "id", "earliest", F.posexplode(F.transform(
        places, lambda at: F.substring("phrase", at, F.lit(LENGTH)))).alias("place", "string"))
    least = strings.groupBy("string").agg(F.min("earliest").alias("least"))
    return strings.join(least, "string").select("trigger", "id", F.col("least").alias("earliest"),
                                                F.col("place").cast("long").alias("low"), (F.col("place") + 1).cast("long").alias("high"))


def _cut(texts: DataFrame) -> DataFrame:
    """Each text's bytes without the ranges ``start``, ``end`` in ``runs``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, runs in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "text", "runs"))):
                raw = (text or "").encode()
                kept, at, removed, spans = [], 0, 0, 0
                end = -1
                for run in sorted(runs or [], key=lambda r: r["start"]):
                    if run["start"] > end:
                        spans += 1
                        kept.append(raw[at:run["start"]])
                        end = run["start"]
                    removed += max(0, run["end"] - end)
                    at = end = max(end, run["end"])
                kept.append(raw[at:])
                left = b"".join(kept)
                out.append((key, len(raw), removed, spans, hashlib.sha256(left).hexdigest(), left))
            columns = zip(*out) if out else [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def without_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document's bytes without those in a string of ``LENGTH`` bytes that also starts in one with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``. Null text
    counts as empty. Documents without an id lose nothing and take nothing from others; nor do
    documents with the same id from each other. Other columns are ignored. ``block_bytes`` bounds
    a suffix array and doesn't change the result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("print", F.xxhash64("text"))
    named = texts.filter("doc_id is not null and octet_length(text) >= %d" % LENGTH)
    triggers = _triggers(named)
    repeated = written(triggers.groupBy("trigger").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                       .filter("low < high").select("trigger"), "repeated")
    # A document's list is no longer than its text.
    shared = written(triggers.join(repeated, "trigger").groupBy("doc_id").agg(F.collect_set("trigger").alias("shared")), "triggers")
    parse = written(_phrases(named.join(shared, "doc_id")), "parse")

    phrase_id = F.xxhash64("phrase").alias("id")  # told apart within a trigger only
    dictionary = written(parse.groupBy("trigger", "phrase").agg(F.min("doc_id").alias("first")), "dictionary")
    searched = written(_search(dictionary.withColumn("id", phrase_id), block_bytes), "searched")
    ranges = searched.filter("phrase is null").drop("phrase").union(_search_large(searched.filter("phrase is not null")))

    runs = written(parse.select("doc_id", "print", "start", "trigger", phrase_id).join(ranges, ["trigger", "id"]).filter("earliest < doc_id")
                   .groupBy("doc_id", "print").agg(F.collect_list(F.struct(
                       (F.col("start") + F.col("low")).alias("start"),
                       (F.col("start") + F.col("high") - 1 + LENGTH).alias("end"))).alias("runs")), "runs")
    return _cut(texts.join(runs, ["doc_id", "print"], "left").select("doc_id", "text", "runs"))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses to earlier ones."""
    return without_repeats(load_table(spark, sf_dir, "documents")).drop("kept")
