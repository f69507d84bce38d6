"""Per-customer behaviour metrics kept up to date while purchases and reviews arrive.

Both streams are mapped onto one shape ``(customer_id, lines, amount, reviews,
positives)`` and unioned, so a single streaming aggregation keeps the four
running totals ``P, S, R, G`` of every customer in the state store. Each
micro-batch emits only the customers it changed (update mode). The sink
writes every batch to its own folder ``batch=<id>``, replacing it when a
batch is replayed after a restart, so nothing is counted twice. The current
metrics are the latest row per customer across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.keys import review_customer_id
from shopsight.functions.money import line_amount
from shopsight.functions.text import keyword_flag
from shopsight.operators.metrics import metrics_from_totals

PURCHASE_STREAM_SCHEMA = (
    "invoice_number string, stock_code string, detail string, quantity int, invoice_date timestamp_ntz, "
    "unit_price decimal(8,3), customer_id int, country string"
)
REVIEW_STREAM_SCHEMA = "review_id bigint, cid string, review_str string"
TOTALS = ("purchase_lines", "amount_spent", "num_reviews", "num_positive_reviews")


def customer_totals_stream(purchases: DataFrame, reviews: DataFrame, keyword: str = "good") -> DataFrame:
    """Streaming running totals per customer from the two input streams."""
    p = purchases.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id"), F.lit(1).cast("bigint").alias("lines"), line_amount().alias("amount"),
        F.lit(0).cast("bigint").alias("reviews"), F.lit(0).cast("bigint").alias("positives"))
    r = reviews.select(
        review_customer_id("cid").alias("customer_id"), F.lit(0).cast("bigint").alias("lines"),
        F.lit(None).cast("decimal(19,3)").alias("amount"), F.lit(1).cast("bigint").alias("reviews"),
        F.when(keyword_flag("review_str", keyword), 1).otherwise(0).cast("bigint").alias("positives"),
    ).where(F.col("customer_id").isNotNull())
    return p.unionByName(r).groupBy("customer_id").agg(
        F.sum("lines").alias("purchase_lines"), F.sum("amount").alias("amount_spent"),
        F.sum("reviews").alias("num_reviews"), F.sum("positives").alias("num_positive_reviews"))


def write_batch(out_uri: str):
    """A sink that writes each batch to its own folder, replacing it when the batch runs again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_uri.rstrip('/')}/batch={batch_id}")
    return write


def start_behaviour_metrics(spark: SparkSession, purchase_uri: str, review_uri: str, out_uri: str,
                            checkpoint_uri: str, keyword: str = "good", files_per_trigger: int = 1,
                            available_now: bool = True, processing_time: str | None = None):
    """Start the streaming metrics job; returns the ``StreamingQuery``."""
    purchases = (spark.readStream.schema(PURCHASE_STREAM_SCHEMA)
                 .option("maxFilesPerTrigger", files_per_trigger).parquet(purchase_uri))
    reviews = (spark.readStream.schema(REVIEW_STREAM_SCHEMA)
               .option("maxFilesPerTrigger", files_per_trigger).parquet(review_uri))
    writer = (customer_totals_stream(purchases, reviews, keyword).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_uri).foreachBatch(write_batch(out_uri)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_metrics(spark: SparkSession, out_uri: str) -> DataFrame:
    """The metrics as of the last completed batch: latest totals per customer, join-shaped."""
    updates = spark.read.parquet(out_uri)
    latest = updates.groupBy("customer_id").agg(F.max_by(F.struct(*TOTALS), "batch").alias("totals"))
    totals = (latest.select("customer_id", "totals.*")
              .where((F.col("purchase_lines") > 0) & (F.col("num_reviews") > 0)))
    return metrics_from_totals(totals)


def _insert_batch(table_uri: str):
    from shopsight.sinks.warehouse import insert_if_absent

    def write(batch: DataFrame, batch_id: int) -> None:
        ready = batch.where((F.col("purchase_lines") > 0) & (F.col("num_reviews") > 0))
        insert_if_absent(batch.sparkSession, metrics_from_totals(ready), table_uri, f"stream-{batch_id}")
    return write


def start_new_customer_inserts(spark: SparkSession, purchase_uri: str, review_uri: str, table_uri: str,
                               checkpoint_uri: str, keyword: str = "good", files_per_trigger: int = 1,
                               available_now: bool = True):
    """Insert each customer into the warehouse table in the batch where it first has both
    purchases and reviews, with its metrics as of that batch.

    Stored rows are never updated: later batches skip customers the table
    already holds. A batch that runs again after a restart only inserts
    customers that are still missing, so none is inserted twice.
    """
    purchases = (spark.readStream.schema(PURCHASE_STREAM_SCHEMA)
                 .option("maxFilesPerTrigger", files_per_trigger).parquet(purchase_uri))
    reviews = (spark.readStream.schema(REVIEW_STREAM_SCHEMA)
               .option("maxFilesPerTrigger", files_per_trigger).parquet(review_uri))
    writer = (customer_totals_stream(purchases, reviews, keyword).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_uri).foreachBatch(_insert_batch(table_uri)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
