"""Checks over the landing bucket's object inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.sources import objects, tables


def landing_file_validation(spark: SparkSession, root: str) -> DataFrame:
    """Kind, header check, record count and well-formedness of every landing object."""
    return objects.landing_file_validation(tables.landing_files(spark, root))
