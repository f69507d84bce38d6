"""Streaming review classification and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators.reviews import classify_reviews
from shopsight.sources.files import TEXT_CSV_OPTIONS
from shopsight.streaming.metrics import REVIEW_STREAM_SCHEMA


def start_review_classification(spark: SparkSession, raw_uri: str, clean_uri: str, checkpoint_uri: str,
                                run_id: str, keyword: str = "good", files_per_trigger: int = 1,
                                available_now: bool = True):
    """Classify review CSV objects as they land and append the flags to the clean zone.

    The file source lists new objects in modification-time order and skips
    names starting with ``_`` or ``.``; its checkpointed log guarantees that
    every object is processed once, and the Parquet sink commits each batch
    exactly once. Objects in sub-folders are read too, and a record with the
    wrong number of fields stops the job instead of being cut or padded. Each batch
    has a fixed cost, so let it take many objects (``files_per_trigger``) where they are small.
    """
    raw = (spark.readStream.schema("cid string, review_str string").options(**TEXT_CSV_OPTIONS)
           .option("recursiveFileLookup", "true").option("mode", "FAILFAST")
           .option("maxFilesPerTrigger", files_per_trigger).csv(raw_uri))
    writer = (classify_reviews(raw, run_id=run_id, keyword=keyword).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint_uri).option("path", clean_uri))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_review_dedup(spark: SparkSession, source_uri: str, out_uri: str, checkpoint_uri: str,
                       files_per_trigger: int = 1, available_now: bool = True):
    """Pass each review the first time its ``review_id`` is seen; re-sent copies are dropped.

    Seen ids live in the state store, which is checkpointed, so they are
    remembered across batches and restarts.
    """
    reviews = (spark.readStream.schema(REVIEW_STREAM_SCHEMA)
               .option("maxFilesPerTrigger", files_per_trigger).parquet(source_uri))
    writer = (reviews.dropDuplicates(["review_id"]).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_uri).option("path", out_uri))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_output(spark: SparkSession, out_uri: str) -> DataFrame:
    return spark.read.parquet(out_uri)
