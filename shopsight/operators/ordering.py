"""Running totals and running maxima over a global order, without a single-task window.

A window ``ORDER BY`` with no ``PARTITION BY`` sends every row to one task.
These helpers cut the order into contiguous blocks instead: each block is
summarised to one row, the block summaries (a small table with a proven size
bound: one row per block) are combined in order, and each block then finishes
its own running value inside a window partitioned by block.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_blocks(df: DataFrame, value_col: str, blocks: int = 256) -> DataFrame:
    """Add ``block``: contiguous, ordered ranges of ``value_col`` of roughly equal size.

    Split points come from one approximate-quantile aggregate and are at most
    ``blocks`` values, so collecting them is bounded.
    """
    probs = [i / blocks for i in range(1, blocks)]
    row = df.agg(F.percentile_approx(F.col(value_col).cast("double"), probs, 10_000).alias("q")).first()
    splits = sorted({float(x) for x in (row["q"] or [])})
    splits = [float("-inf")] + splits + [float("inf")]
    if len(splits) < 3:
        return df.withColumn("block", F.lit(0))
    dbl = "__value_as_double"
    out = Bucketizer(splits=splits, inputCol=dbl, outputCol="block", handleInvalid="keep").transform(
        df.withColumn(dbl, F.col(value_col).cast("double")))
    return out.withColumn("block", F.col("block").cast("int")).drop(dbl)


def cumulative_counts(df: DataFrame, order_col: str, count_col: str, blocks: int = 256) -> DataFrame:
    """Add ``cum_prev``, ``cum`` (running sum of ``count_col`` by ``order_col``) and ``total``.

    ``order_col`` must be unique in ``df`` (for example one row per distinct value).
    """
    blocked = value_blocks(df, order_col, blocks)
    per_block = blocked.groupBy("block").agg(F.sum(count_col).alias("block_n"))
    ordered = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "block",
        F.coalesce(F.sum("block_n").over(ordered), F.lit(0)).alias("offset"),
        F.sum("block_n").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocked.join(F.broadcast(offsets), "block")
        .withColumn("cum", F.col("offset") + F.sum(count_col).over(within))
        .withColumn("cum_prev", F.col("cum") - F.col(count_col))
        .drop("offset", "block")
    )
