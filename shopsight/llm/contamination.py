"""Benchmark items inside documents, by MinHash search over size classes.

An item counts as contained if a document holds most of its word shingles. If a share
``t`` of an item's ``n`` shingles is enough, at most ``n - ceil(t * n)`` are missing, so
among that many plus one smallest hashes of the item one must be in the document. The
signature of an item is therefore as long as its size class asks for, and the search
misses nothing. What it finds is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.scratch import written
from shopsight.sources.tables import load_table

BROADCAST_ROWS = 500_000
LEAST_WORDS = 3


def _words(text: Column) -> Column:
    """A 64-bit hash of each lower-case word; null counts as empty."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def with_shingles(texts: DataFrame, width: int, shorter: list[int] | None = None) -> DataFrame:
    """``texts`` with ``shingles``, hashes of all runs of ``width`` words; of all words if there are fewer.

    Texts that are longer than a width in ``shorter`` also have their runs of that width.
    """
    hashed = texts.withColumn("words", _words(F.col("text")))
    count = F.size("words")
    none = F.array().cast("array<long>")

    def runs(of: int) -> Column:
        return F.transform(F.sequence(F.lit(1), count - (of - 1)),
                           lambda i: F.xxhash64(*(F.element_at("words", (i + k).cast("int")) for k in range(of))))

    shingles = F.when(count >= width, runs(width))
    for few in range(1, width):
        shingles = shingles.when(count == few, runs(few))
    shingles = shingles.otherwise(none)
    for few in shorter or []:
        shingles = F.concat(shingles, F.when(count > few, runs(few)).otherwise(none))
    return hashed.withColumn("shingles", shingles).drop("words")


def item_signatures(items: DataFrame, percent: int) -> DataFrame:
    """``item_id`` and ``shingle`` for the smallest hashes of each item, as many as its size class needs."""
    size = F.size("shingles")
    # Items of 2^k to 2^(k+1) - 1 shingles are one class; the largest of the class sets the length.
    largest = F.pow(F.lit(2), F.floor(F.log2(size)) + 1) - 1
    length = (F.floor(largest * (100 - percent) / 100) + 1).cast("int")
    return items.filter(size > 0).select(
        "item_id", F.explode(F.slice(F.array_sort("shingles"), F.lit(1), length)).alias("shingle"))


def contained_items(docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for each benchmark item that a document contains.

    A document contains an item if it has ``percent`` of the item's distinct shingles or
    more. An item with fewer words than ``width`` must be there as a whole, with its words in
    a row; items of under ``LEAST_WORDS`` words say too little about a longer text, and match
    documents that consist of them only. Items and documents without words never match; rows
    whose id is null are left out; rows with the same ids give one row, with their largest containment.
    """
    named = benchmark.select("item_id", "text").filter("item_id is not null")
    items = written(with_shingles(named, width).select("item_id", F.array_distinct("shingles").alias("shingles")), "items")
    lengths = named.select(F.size(_words(F.col("text"))).alias("n")).filter(F.col("n").between(LEAST_WORDS, width - 1)).distinct()
    shorter = sorted(row.n for row in lengths.collect())  # fewer than ``width`` numbers
    signatures = written(item_signatures(items, percent).distinct(), "item-signatures")
    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    # Signatures of a benchmark are small as a rule; beyond the checked size the join is shuffled.
    small = signatures.count() <= BROADCAST_ROWS
    probe = F.broadcast(signatures) if small else signatures
    # The outer form keeps Spark from adding a filter that computes all shingles once more; the join drops nulls.
    found = written(with_shingles(texts, width, shorter).select("doc_id", F.explode_outer("shingles").alias("shingle"))
                    .join(probe, "shingle").select("doc_id", "item_id").distinct(), "found")

    sources = with_shingles(texts.join(found.select("doc_id").distinct(), "doc_id", "left_semi"), width, shorter)
    pairs = (sources.select("doc_id", F.col("shingles").alias("held")).join(found, "doc_id").join(items, "item_id"))
    share = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    return (pairs.select("doc_id", "item_id", share.alias("containment")).filter(F.col("containment") * 100 >= percent)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return contained_items(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark"))
