"""Alerts on invoices that arrive long after their date.

Purchase lines and arrival times come as two streams, in any order. Both are mapped onto one
shape, so a single streaming aggregation keeps a small row for each invoice: a stream-stream
join would have to keep every line until its arrival time is known. An invoice can arrive at any
time, so its row is never given up; keep the state in RocksDB when there are many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.money import line_amount
from shopsight.functions.times import utc_time
from shopsight.streaming.metrics import PURCHASE_STREAM_SCHEMA, write_batch

ARRIVAL_STREAM_SCHEMA = "invoice_number string, received_at timestamp"
ALERT_COLUMNS = ("invoice_number", "invoice_date", "received_at", "lines", "amount")


def late_invoices(purchases: DataFrame, arrivals: DataFrame, limit: str = "48 hours") -> DataFrame:
    """Invoices received more than ``limit`` after their earliest line; dates are read as UTC.

    Works on tables and on streams. Of a stream, a batch has the late invoices that it changed.
    """
    lines = purchases.where(F.col("invoice_number").isNotNull()).select(
        "invoice_number", "invoice_date", F.lit(None).cast("timestamp").alias("received_at"), F.lit(1).alias("line"), line_amount().alias("amount"))
    times = arrivals.where(F.col("invoice_number").isNotNull()).select(
        "invoice_number", F.lit(None).cast("timestamp_ntz").alias("invoice_date"), "received_at", F.lit(0).alias("line"),
        F.lit(None).cast("decimal(19,3)").alias("amount"))
    invoices = lines.unionByName(times).groupBy("invoice_number").agg(
        F.min("invoice_date").alias("invoice_date"), F.min("received_at").alias("received_at"),
        F.sum("line").alias("lines"), F.sum("amount").alias("amount"))
    return invoices.where(utc_time("received_at") > F.col("invoice_date") + F.expr(f"INTERVAL {limit}")).select(*ALERT_COLUMNS)


def start_late_invoice_alerts(spark: SparkSession, purchase_uri: str, arrival_uri: str, alert_uri: str, checkpoint_uri: str,
                              limit: str = "48 hours", files_per_trigger: int = 1, processing_time: str | None = None):
    """Start the alert job; returns the ``StreamingQuery``.

    Each batch writes its alerts at once, to a folder of its own that is replaced if the batch runs
    again after a restart. An invoice whose lines arrive in several batches is reported again with the
    new totals; :func:`read_alerts` shows it once. Without ``processing_time`` the job ends after all present files.
    """
    purchases = (spark.readStream.schema(PURCHASE_STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(purchase_uri))
    arrivals = (spark.readStream.schema(ARRIVAL_STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(arrival_uri))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (late_invoices(purchases, arrivals, limit).writeStream.outputMode("update").option("checkpointLocation", checkpoint_uri)
            .foreachBatch(write_batch(alert_uri)).trigger(**trigger).start())


def read_alerts(spark: SparkSession, alert_uri: str) -> DataFrame:
    """One row for each late invoice, as of the last batch that changed it."""
    schema = "invoice_number string, invoice_date timestamp_ntz, received_at timestamp, lines bigint, amount decimal(29,3), batch bigint"
    return (spark.read.schema(schema).parquet(alert_uri).groupBy("invoice_number")
            .agg(F.max_by(F.struct(*ALERT_COLUMNS[1:]), "batch").alias("alert")).select("invoice_number", "alert.*"))
