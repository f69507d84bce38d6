"""Shards against what any random order must hold, and against the rows that went in."""

from __future__ import annotations

from collections import Counter

import pytest

from shopsight.llm.shuffled_shards import document_shards, write_shards


def shards_of(spark, rows, schema, folder, name="out", **options):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}-in")
    write_shards(spark.read.parquet(f"{folder}/{name}-in"), f"{folder}/{name}", **options)
    return sorted(spark.read.parquet(f"{folder}/{name}").collect(), key=lambda r: (r.shard, r.slot))


def assert_even(found, count, shards):
    sizes = Counter(r.shard for r in found)
    assert sum(sizes.values()) == count and set(sizes) <= set(range(shards))
    assert max(sizes.values()) - min(sizes[x] for x in range(shards)) <= 1
    for shard, size in sizes.items():
        assert [r.slot for r in found if r.shard == shard] == list(range(size))


@pytest.mark.parametrize(("count", "shards"), [(1, 24), (23, 24), (100, 7), (501, 24)])
def test_every_row_is_in_one_even_shard(spark, scratch, count, shards):
    # Columns named like those that the operator adds, nulls everywhere, an empty text, a very long one and one row 50 times.
    odd = [(None, None, None, None), (1, "", None, "a"), (2, "ä" * 300_000, 7, None)]
    rows = (odd + [(3, "again", 3, "b")] * 50 + [(i, f"text {i}", i, "c") for i in range(4, 500)])[:count]
    found = shards_of(spark, rows, "doc_id long, text string, slot long, bucket string", scratch, shards=shards, bucket_bytes=4096)
    assert_even(found, count, shards)
    assert Counter(tuple(r.record) for r in found) == Counter(rows)


def test_order_follows_the_seed_and_is_well_mixed(spark, scratch):
    rows = [(i, str(i)) for i in range(2000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/in")
    docs = spark.read.parquet(f"{scratch}/in")
    orders = []
    for name, seed in (("a", 0), ("b", 0), ("c", 1)):
        write_shards(docs, f"{scratch}/{name}", shards=4, seed=seed, bucket_bytes=2048)
        found = sorted(spark.read.parquet(f"{scratch}/{name}").collect(), key=lambda r: (r.shard, r.slot))
        orders.append([r.record.doc_id for r in found])
    assert orders[0] == orders[1] != orders[2]
    for order in orders:
        # Means of 500 of 2000 random ids lie around 999.5 with a deviation of 25; neighbours are 667 apart on average.
        assert all(abs(sum(order[x:x + 500]) / 500 - 999.5) < 130 for x in range(0, 2000, 500))
        assert 550 < sum(abs(a - b) for a, b in zip(order, order[1:])) / 1999 < 780


def test_empty_table(spark, scratch):
    assert shards_of(spark, [], "doc_id long, text string", scratch) == []


def test_digest_of_documents(spark, data_dir):
    import zlib

    root = f"{data_dir}/odd"
    found = document_shards(spark, root).collect()
    texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    wanted = Counter((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in texts)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == wanted
    assert_even(found, len(texts), 24)
