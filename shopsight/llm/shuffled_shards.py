"""Training shards in random order, by a two-pass external shuffle.

The first pass scatters records into buckets that fit in memory, by a seeded hash of the
place each record is stored at, so that not even repeated records gather in one bucket.
The second pass shuffles each bucket with Spark's ``shuffle`` function, a Fisher-Yates
shuffle, and writes it. Bucket after bucket gives one random order of all records, which
is cut into shards of equal length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.scratch import fresh_folder
from shopsight.sources.tables import load_table

BUCKET_BYTES = 16 << 20


def record_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text, none if it is null, and 8 for its length."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def write_shards(docs: DataFrame, path: str, shards: int = 24, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write every row of ``docs`` to the new folder ``path``, in random order, in ``shards`` shards.

    The files hold ``shard``, ``slot`` (0, 1, ... within the shard) and ``record``, a struct of the
    row's own columns, whatever their names and values. Shards differ by one row at most; with
    fewer rows than shards some are empty. ``docs`` must be a table stored in files, since rows
    are told apart by file and position. The same files, seed and bucket size give the same shards.
    """
    place = docs.metadataColumn("_metadata")
    rows = docs.select(F.struct(place["file_path"], place["row_index"]).alias("place"),
                       F.struct(*(docs[f"`{x}`"] for x in docs.columns)).alias("record"))
    stored_bytes = rows.agg(F.sum(record_size("record.text"))).first()[0] or 0
    buckets = -(-stored_bytes // bucket_bytes) or 1
    scattered = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets)).cast("int"))

    # One row for each bucket, so this window stays small.
    counts = scattered.groupBy("bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                           F.sum("n").over(Window.partitionBy()).alias("total")).repartitionById(buckets, "bucket")

    # Partition and bucket have the same number: it seeds the shuffle, together with the seed itself.
    filled = (scattered.repartitionById(buckets, "bucket").groupBy("bucket")
              .agg(F.sort_array(F.collect_list(F.struct("place", "record"))).alias("rows")))
    shuffled = filled.select("bucket", F.shuffle("rows", F.lit(seed)).alias("rows")).join(starts, "bucket")
    position = shuffled.select("start", "total", F.posexplode("rows").alias("at", "row")).withColumn("at", F.col("start") + F.col("at"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    (position.withColumn("shard", F.expr(f"at * {shards} div total"))
     .select(F.col("shard").cast("int"), (F.col("at") - first).alias("slot"), "row.record").write.parquet(path))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum, as read back from the shards."""
    path = fresh_folder(spark, "shards")
    write_shards(load_table(spark, sf_dir, "documents"), path)
    text = F.coalesce("record.text", F.lit(""))
    return spark.read.parquet(path).select(
        "record.doc_id", record_size("record.text").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
