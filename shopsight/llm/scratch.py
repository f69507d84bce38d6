"""Shared scratch folders, and tables written there to cut a plan."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopsight.workspace import ensure_checkpoint_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, under the folder that ``spark.checkpoint.dir`` names."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared scratch folder as Parquet, and read again.

    Nothing reads the shuffle files of the finished step again, so Spark is asked to remove them at once.
    """
    spark = frame.sparkSession
    path = fresh_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)
