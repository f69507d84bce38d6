"""Named Parquet tables in a folder: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def user_purchase(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "user_purchase")


def movie_review(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "movie_review")


def review_labels(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "review_labels")


def prior_metrics(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "prior_metrics")


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "landing_files")
