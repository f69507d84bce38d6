"""The warehouse metrics table: insert-if-absent, first write wins.

Under the table's folder, ``rows`` holds one partition per insert, each with a name
never used before, and ``finished`` names the inserts that ended. Readers see
finished inserts only, so a half-written one never shows, and no insert replaces
another: running again with the same id, also with other input, only adds customers
that are still missing. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.workspace import reliable_checkpoint

METRICS_SCHEMA = ("customer_id bigint, amount_spent decimal(20,4), "
                  "num_positive_reviews bigint, num_reviews bigint")
METRICS_COLUMNS = ("customer_id", "amount_spent", "num_positive_reviews", "num_reviews")


def _conform(df: DataFrame) -> DataFrame:
    return df.select(F.col("customer_id").cast("bigint"), F.col("amount_spent").cast("decimal(20,4)"),
                     F.col("num_positive_reviews").cast("bigint"), F.col("num_reviews").cast("bigint"))


def _stored(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(f"{METRICS_SCHEMA}, batch string").parquet(f"{uri.rstrip('/')}/rows")


def _write_batch(df: DataFrame, uri: str, batch: str, finish_mode: str) -> str:
    """Write the rows, then name the insert as finished; return its name."""
    name = f"{batch}-{uuid.uuid4().hex}"
    base = uri.rstrip("/")
    df.withColumn("batch", F.lit(name)).write.mode("append").partitionBy("batch").parquet(f"{base}/rows")
    df.sparkSession.range(1).select(F.lit(name).alias("batch")).write.mode(finish_mode).parquet(f"{base}/finished")
    return name


def create_metrics_table(initial: DataFrame, uri: str, batch: str = "initial") -> None:
    """Create the metrics table from existing rows; fails, and changes nothing, if there is one."""
    _write_batch(_conform(initial), uri, batch, "error")


def read_metrics_table(spark: SparkSession, uri: str) -> DataFrame:
    """The rows of all finished inserts."""
    finished = spark.read.schema("batch string").parquet(f"{uri.rstrip('/')}/finished")
    return _stored(spark, uri).join(finished, "batch", "left_semi").select(*METRICS_COLUMNS)


def check_batch_keys(batch: DataFrame) -> None:
    """Reject a batch holding a NULL or repeated ``customer_id`` (one small aggregate)."""
    row = batch.agg(F.count(F.lit(1)).alias("n"), F.count("customer_id").alias("non_null"),
                    F.count_distinct("customer_id").alias("distinct")).first()
    if row["non_null"] != row["n"]:
        raise ValueError("batch holds a NULL customer_id")
    if row["distinct"] != row["n"]:
        raise ValueError("batch holds a repeated customer_id")


def insert_if_absent(spark: SparkSession, batch: DataFrame, uri: str, batch_id: str) -> DataFrame:
    """Append rows of ``batch`` whose customer the table does not hold; return the rows added.

    The batch is computed once, then checked and inserted from its checkpoint. The
    anti-join reads only the key column of the stored table.
    """
    fresh = reliable_checkpoint(_conform(batch))
    check_batch_keys(fresh)
    stored_keys = read_metrics_table(spark, uri).select("customer_id")
    name = _write_batch(fresh.join(stored_keys, "customer_id", "left_anti"), uri, batch_id, "append")
    return _stored(spark, uri).where(F.col("batch") == name).select(*METRICS_COLUMNS)
