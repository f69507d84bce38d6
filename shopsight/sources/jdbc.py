"""Parallel extraction from a relational store over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_partitioned(spark: SparkSession, url: str, query: str, partition_column: str,
                     lower_bound: int, upper_bound: int, num_partitions: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of ``query`` in ``num_partitions`` parallel ranges of ``partition_column``.

    The bounds only decide the range widths: the first range also takes
    values below ``lower_bound`` and NULLs, the last also takes values above
    ``upper_bound``, so no row is lost or read twice. Credentials belong in
    ``properties`` (or the Spark configuration), never in code.
    """
    return spark.read.jdbc(
        url=url, table=f"({query}) extract_source", column=partition_column,
        lowerBound=lower_bound, upperBound=upper_bound, numPartitions=num_partitions,
        properties=dict(properties or {}))
