"""Near-duplicate documents by an exact Jaccard join over PartEnum signatures.

Similar sets differ in few shingles. The shingle domain is cut into groups of two
parts, with so many groups that sets which are similar enough have a group with at
most one difference, and so agree in one part of it. Each part's content is a signature.
Set sizes fall into bands, because the number of groups follows from the size.

Sets whose leading shingles are nearly all their own have no partner and get no signatures.
Sets that share a signature are candidates. Equal sets count once. Candidates are
compared exactly, first with one typical set of their signature, and after that only
across groups not linked yet, so a large group of copies never meets itself in pairs.
Those last pairs must pass finer marks first, and few of them are made more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.groups import linked_groups
from shopsight.llm.scratch import written
from shopsight.llm.shingles import set_ids, text_shingles
from shopsight.llm.text_arrays import gather_ranges, mix, text_slices
from shopsight.sources.tables import load_table

BAND_GROWTH = 1.5
MARKS = 8
FINER_MARKS = 32
FIRST_SIGNATURES = 16
WORD_BITS = 17  # a bitmap of wanted keys has 2 ** 17 words of 64 bits
SETS_AT_ONCE = 256


def size_bands(percent: int, longest: int) -> np.ndarray:
    """First set size of each band; smaller sets are similar to equal ones only."""
    edges = [-(-percent // (100 - percent))]
    while edges[-1] <= longest:
        edges.append(int(edges[-1] * BAND_GROWTH) + 1)
    return np.array([*edges, int(edges[-1] * BAND_GROWTH) + 1])


def part_signatures(shingles: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set in one array, and the number of signatures of each set.

    A set near the end of its band has the signatures of the next band too, since
    similar sets may be there.
    """
    sizes = np.diff(offsets)
    edges = size_bands(percent, int(sizes.max(initial=0)))
    band = np.searchsorted(edges, sizes, side="right") - 1
    rows = np.flatnonzero(band >= 0)
    near_end = rows[sizes[rows] * 100 >= percent * edges[band[rows] + 1]]
    rows, band = np.concatenate([rows, near_end]), np.concatenate([band[rows], band[near_end] + 1])
    differences = 2 * (edges[band + 1] - 1) * (100 - percent) // (100 + percent)
    parts = 2 * (differences // 2 + 1)

    base = np.cumsum(parts) - parts
    count = sizes[rows]
    owner = np.repeat(np.arange(len(rows)), count)
    content = shingles[gather_ranges(offsets[rows], count)]
    cell = base[owner] + ((content >> np.uint64(11)) % parts[owner].astype(np.uint64)).astype(np.int64)
    scrambled = mix(content)
    total = int(parts.sum())
    halves = [np.bincount(cell, (scrambled >> np.uint64(shift) & np.uint64(0xFFFFFFFF)).astype(np.float64), total)
              .astype(np.uint64) for shift in (0, 32)]
    sums = halves[0] + (halves[1] << np.uint64(32))
    filled = np.bincount(cell, minlength=total) > 0
    set_of = np.repeat(np.arange(len(rows)), parts)
    place = mix((band[set_of] << 32).astype(np.uint64) + (np.arange(total) - base[set_of]).astype(np.uint64))
    found, found_rows = [mix(sums[filled] ^ place[filled])], [rows[set_of[filled]]]

    # Where a part is empty, agreeing in it says nothing: the other part then gives a signature without each shingle.
    lone = np.flatnonzero(~filled & filled[np.arange(total) ^ 1]) ^ 1
    is_lone = np.zeros(total, bool)
    is_lone[lone] = True
    inside = np.flatnonzero(is_lone[cell])
    at = cell[inside]
    found += [mix(sums[at] - scrambled[inside] ^ mix(place[at])), mix(sums[lone] ^ mix(place[lone]))]
    found_rows += [rows[set_of[at]], rows[set_of[lone]]]
    signatures, owners = np.concatenate(found), np.concatenate(found_rows)
    return signatures[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(sizes))


def leading_shingles(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of its smallest shingles to check for each set, and how many of them no other set may have.

    Similar sets have their first ``k`` common shingles among the smallest of both, as only
    so many others can come before. A set that shares fewer than ``k`` of these has no partner.
    """
    def common(size: np.ndarray) -> np.ndarray:
        return size * (100 - percent) // 200 + 1

    length = np.minimum(sizes, sizes * (100 - percent) // 100 + common(sizes))
    return length, length - common(-(-sizes * percent // 100))


def _described(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``print``, ``n_shingles``, ``set_id`` and ``spare`` of every text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                shingles, offsets = text_shingles(part.column("text"), width)
                sizes = np.diff(offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("print"), pa.array(sizes),
                     pa.array(set_ids(shingles, offsets).view(np.int64)), pa.array(leading_shingles(sizes, percent)[1])],
                    names=["doc_id", "print", "n_shingles", "set_id", "spare"])

    return texts.mapInArrow(describe, "doc_id long, print long, n_shingles long, set_id long, spare long")


def _leading(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``set_id`` and ``shingle`` for the leading shingles of every text."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                shingles, offsets = text_shingles(part.column("text"), width)
                length = leading_shingles(np.diff(offsets), percent)[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(set_ids(shingles, offsets).view(np.int64), length)),
                     pa.array(shingles[gather_ranges(offsets[:-1], length)].view(np.int64))], names=["set_id", "shingle"])

    return texts.mapInArrow(lead, "set_id long, shingle long")


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all sets in one array, and where each set starts."""
    offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return lists.flatten().to_numpy().view(np.uint64), offsets


def _signed(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and each ``signature`` of every set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SETS_AT_ONCE):
                part = batch.slice(start, SETS_AT_ONCE)
                signatures, counts = part_signatures(*_flat(part.column("shingles")), percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column("set_id").to_numpy(), counts)), pa.array(signatures.view(np.int64))],
                    names=["set_id", "signature"])

    return sets.select("set_id", "shingles").mapInArrow(sign, "set_id long, signature long")


def parity_marks(shingles: np.ndarray, offsets: np.ndarray, words: int = MARKS) -> np.ndarray:
    """For each set, whether each of ``64 * words`` cells of the domain holds an odd number of its shingles.

    Each difference between two sets changes one cell, so sets differ in as many shingles as cells at least.
    """
    cells = 64 * words
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = owner * cells + (shingles >> np.uint64(23)).astype(np.int64) % cells
    odd = np.bincount(at, minlength=(len(offsets) - 1) * cells).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(-1, words)


def _shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """``set_id``, ``shingles`` and parity ``marks`` of every text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                shingles, offsets = text_shingles(part.column("text"), width)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))
                marks = pa.array(list(parity_marks(shingles, offsets)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(shingles, offsets).view(np.int64)), lists, marks],
                                                 names=["set_id", "shingles", "marks"])

    return texts.mapInArrow(collect, "set_id long, shingles array<long>, marks array<long>")


def _likely(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` are in ``wanted``, and few others, found without a shuffle of ``rows``.

    The keys are marked in a bitmap of fixed size: with very many of them it lets more other rows pass.
    """
    place = F.xxhash64(*keys)
    word = F.shiftrightunsigned(place, 64 - WORD_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    bitmap = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))  # 2 ** WORD_BITS rows at most
    return (rows.withColumn("word", word).join(F.broadcast(bitmap), "word")
            .filter(F.col("bits").bitwiseAND(bit) != 0).select(rows.columns))


def _finer_marks(sets: DataFrame) -> DataFrame:
    """``set_id`` and ``finer`` parity marks, over more cells, for every set."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SETS_AT_ONCE):
                part = batch.slice(start, SETS_AT_ONCE)
                marks = parity_marks(*_flat(part.column("shingles")), FINER_MARKS)
                yield pa.RecordBatch.from_arrays([part.column("set_id"), pa.array(list(marks), pa.list_(pa.int64()))],
                                                 names=["set_id", "finer"])

    return sets.select("set_id", "shingles").mapInArrow(mark, "set_id long, finer array<long>")


def _unsettled(grouped: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of signatures that several groups have, with the ``finer`` marks and the ``first`` signatures of each set."""
    several = grouped.groupBy("signature").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high")
    rows = written(grouped.join(several.select("signature"), "signature"), "unsettled")
    first = rows.groupBy("set_id").agg(F.slice(F.array_sort(F.collect_list("signature")), 1, FIRST_SIGNATURES).alias("first"))
    return rows.join(written(first.join(_finer_marks(_likely(sets, rows, ["set_id"])), "set_id"), "finer"), "set_id")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, by exact comparison."""
    pairs = written(pairs, "pairs")
    sets = _likely(sets, pairs.select(F.explode(F.array("a", "b")).alias("set_id")), ["set_id"])
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.withColumn("shared", shared)
            .filter(100 * F.col("shared") >= percent * (F.size("set_a") + F.size("set_b") - F.col("shared"))).select("a", "b"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id reachable
    by links. Documents without words stay alone. Rows with the same text always
    share a group, whatever their ids; ids that are null don't name a group.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("print"))
    described = written(_described(texts, width, percent), "sets")
    lone = (_leading(texts, width, percent).groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("high"))
            .filter("set_id = high").groupBy("set_id").agg(F.count("*").alias("lone")))
    first = F.min(F.struct("doc_id", "print")).alias("first")
    sources = written(described.filter("doc_id is not null").groupBy("set_id").agg(first, F.min("spare").alias("spare"))
                      .join(lone, "set_id", "left").filter("coalesce(lone, 0) <= spare").select("first.*"), "sources")
    # An inner join: Spark would move a semi join below the bitmap, and so shuffle every text.
    own_texts = _likely(texts, sources, ["doc_id", "print"]).join(sources, ["doc_id", "print"]).dropDuplicates(["doc_id", "print"])
    sets = written(_shingle_sets(own_texts, width), "shingles")

    signed = _signed(sets, percent)
    # Half a set id tells different sets apart here: a signature is worth keeping if two sets have it.
    half = F.shiftright("set_id", 32).cast("int")
    shared = signed.groupBy("signature").agg(F.min(half).alias("low"), F.max(half).alias("high")).filter("low != high")
    members = written(signed.join(shared.select("signature"), "signature").distinct(), "members")
    candidates = _likely(sets, members, ["set_id"])

    # A shingle that no other candidate has is a sure difference; with too many of them a set has no partner.
    single = (candidates.select("set_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.count("*").alias("n"), F.min("set_id").alias("set_id")).filter("n = 1")
              .groupBy("set_id").agg(F.count("*").alias("own")))
    facts = (candidates.select("set_id", "marks", F.size("shingles").alias("size")).join(single, "set_id", "left").fillna(0, ["own"])
             .filter(100 * F.col("own") <= (100 - percent) * F.col("size")))
    members = written(members.join(facts, "set_id"), "members")

    links = None
    names = ["set_id", "size", "own", "group", "marks"]
    grouped = members.withColumn("group", F.col("set_id"))
    for everyone in (False, False, True):
        if everyone:
            grouped, names = _unsettled(grouped, sets), [*names, "finer", "first"]
        left = grouped.select("signature", *(F.col(x).alias(f"{x}_a") for x in names))
        if everyone:
            right = left.select("signature", *(F.col(f"{x}_a").alias(f"{x}_b") for x in names))
        else:
            typical = F.min_by(F.struct(*names), F.struct("own", "set_id"))
            right = (grouped.groupBy("signature").agg(typical.alias("t"))
                     .select("signature", *(F.col(f"t.{x}").alias(f"{x}_b") for x in names)))
        # At best the sets share all but their own shingles, and together hold the larger set and the other's own.
        both = F.least(F.col("size_a") - F.col("own_a"), F.col("size_b") - F.col("own_b"))
        union = F.greatest(F.col("size_a") + F.col("own_b"), F.col("size_b") + F.col("own_a"))
        apart = sum((F.bit_count(F.col("marks_a")[i].bitwiseXOR(F.col("marks_b")[i])) for i in range(MARKS)), F.lit(0))
        most = (100 - percent) * (F.col("size_a") + F.col("size_b"))
        near = left.join(right, "signature").filter(
            (F.col("group_a") != F.col("group_b")) & (100 * both >= percent * union)
            & ((100 + percent) * apart <= most))
        if everyone:
            # The smallest signature that two sets share always gives their pair; most later ones would repeat it.
            earlier = F.array_min(F.array_intersect("first_a", "first_b")) < F.col("signature")
            changed = F.zip_with("finer_a", "finer_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
            apart = F.aggregate(changed, F.lit(0), lambda total, n: total + n)
            near = near.filter((F.col("set_id_a") < F.col("set_id_b")) & ((100 + percent) * apart <= most)
                               & ~F.coalesce(earlier, F.lit(False)))
        pairs = near.groupBy(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).agg(F.count("*").alias("n"))
        if not everyone:
            pairs = pairs.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
        found = _similar(pairs.select("a", "b"), sets, percent)
        links = written(found if links is None else links.union(found), "similar")
        groups = linked_groups(links)
        grouped = members.join(groups, members["set_id"] == groups["id"], "left").select(
            *members.columns, F.coalesce("group", "set_id").alias("group"))

    named = described.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", "set_id", F.coalesce("group", "set_id").alias("group"))
    smallest = named.filter("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return named.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles are at least 90 % alike."""
    return similar_groups(load_table(spark, sf_dir, "documents"), width=3, percent=90)
