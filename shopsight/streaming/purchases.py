"""Streaming purchase validation and daily spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.money import line_amount
from shopsight.operators.purchases import PURCHASE_COLUMNS, quarantine_reason
from shopsight.streaming.metrics import PURCHASE_STREAM_SCHEMA
from shopsight.workspace import reliable_checkpoint


def start_purchase_quarantine(spark: SparkSession, source_uri: str, out_uri: str, checkpoint_uri: str,
                              files_per_trigger: int = 1, available_now: bool = True):
    """Route each arriving line to ``route=clean`` or ``route=<reason>`` under ``out_uri``.

    The file sink commits every batch through its metadata log, so each input
    line lands in exactly one output exactly once, also across restarts.
    """
    lines = (spark.readStream.schema(PURCHASE_STREAM_SCHEMA)
             .option("maxFilesPerTrigger", files_per_trigger).parquet(source_uri))
    routed = lines.select(*PURCHASE_COLUMNS, F.coalesce(quarantine_reason(), F.lit("clean")).alias("route"))
    writer = (routed.writeStream.format("parquet").outputMode("append").partitionBy("route")
              .option("checkpointLocation", checkpoint_uri).option("path", out_uri))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_quarantine(spark: SparkSession, out_uri: str) -> DataFrame:
    """Quarantined lines with their reason, as committed by the sink."""
    return (spark.read.parquet(out_uri).where(F.col("route") != "clean")
            .select(*PURCHASE_COLUMNS, F.col("route").alias("reason")))


def read_clean(spark: SparkSession, out_uri: str) -> DataFrame:
    return spark.read.parquet(out_uri).where(F.col("route") == "clean").select(*PURCHASE_COLUMNS)


def _day_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day").agg(F.sum("lines").cast("bigint").alias("lines"),
                                    F.sum("amount").cast("decimal(29,3)").alias("amount"))


def _daily_batch(out_uri: str, order_col: str, max_lag_seconds: int, block_rows: int):
    base = out_uri.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Largest event time of all earlier batches, as text so that no time zone can shift it.
        carry_in = None
        if batch_id > 0:
            carry_in = (spark.read.parquet(f"{base}/state").where(F.col("batch") < batch_id)
                        .agg(F.max("max_seen").cast("string").alias("m")).first()["m"])
        carried = F.lit(carry_in).cast("timestamp_ntz")
        rows = batch.where(F.col("invoice_date").isNotNull()).withColumn(
            "_blk", F.floor(F.col(order_col) / F.lit(block_rows)))
        blocks = rows.groupBy("_blk").agg(F.max("invoice_date").alias("_bmax"))
        before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
        carry = blocks.select("_blk", F.max("_bmax").over(before).alias("_carry"))
        within = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        scored = rows.join(carry, "_blk").withColumn(
            "_prior", F.greatest(carried, F.col("_carry"),
                                 F.max("invoice_date").over(within)))
        late = F.coalesce(F.col("invoice_date") < F.col("_prior") - F.expr(
            f"INTERVAL {int(max_lag_seconds)} SECONDS"), F.lit(False))
        scored = reliable_checkpoint(scored.withColumn("_late", late))
        (scored.where("_late").drop("_blk", "_carry", "_prior", "_late")
         .write.mode("overwrite").parquet(f"{base}/late/batch={batch_id}"))
        (scored.where(~F.col("_late")).groupBy(F.to_date("invoice_date").alias("day"))
         .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).alias("amount"))
         .write.mode("overwrite").parquet(f"{base}/days/batch={batch_id}"))
        newest = F.greatest(carried, F.max("invoice_date"))
        scored.agg(newest.alias("max_seen")).write.mode("overwrite").parquet(f"{base}/state/batch={batch_id}")
        # Days that ended between the former and the new time limit can't change any more.
        lag = F.expr(f"INTERVAL {int(max_lag_seconds)} SECONDS")
        limit = spark.read.parquet(f"{base}/state").where(F.col("batch") == batch_id).select((F.col("max_seen") - lag).alias("_limit"))
        day_end = F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
        (_day_totals(spark.read.parquet(f"{base}/days").where(F.col("batch") <= batch_id))
         .join(F.broadcast(limit), (day_end <= F.col("_limit")) & F.coalesce(day_end > carried - lag, F.lit(True)))
         .drop("_limit").write.mode("overwrite").parquet(f"{base}/closed/batch={batch_id}"))

    return process


def start_daily_spend(spark: SparkSession, source_uri: str, out_uri: str, checkpoint_uri: str,
                      order_col: str = "arrival", max_lag_seconds: int = 172_800,
                      files_per_trigger: int = 1, available_now: bool = True, block_rows: int = 100_000):
    """Daily spend by invoice time over a purchase stream, diverting lines that arrive too late.

    A line is late when its invoice time is more than ``max_lag_seconds``
    older than the newest invoice time of every line that arrived before it
    (``order_col`` gives the arrival order, like a log offset). The rule is
    applied exactly, row by row, also inside a micro-batch: the newest time so
    far is carried from batch to batch in a one-row state file, and within a
    batch it is built from bounded blocks of consecutive rows. Late lines go
    unchanged to ``late/``; the others are summed per day into ``days/``. A day
    that can't change any more is written once, to ``closed/``.
    Every output folder is keyed by batch id and replaced on replay.
    """
    schema = PURCHASE_STREAM_SCHEMA + f", {order_col} bigint"
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_uri)
    writer = (lines.writeStream.option("checkpointLocation", checkpoint_uri)
              .foreachBatch(_daily_batch(out_uri, order_col, max_lag_seconds, block_rows)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_spend(spark: SparkSession, out_uri: str) -> DataFrame:
    """Per-day lines and spend summed over all batches so far."""
    return _day_totals(spark.read.parquet(f"{out_uri.rstrip('/')}/days"))


def closed_days(spark: SparkSession, out_uri: str) -> DataFrame:
    """Days that can no longer change, each as written once when every later line for it would be late."""
    return spark.read.parquet(f"{out_uri.rstrip('/')}/closed").select("day", "lines", "amount")
