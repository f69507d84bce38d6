"""Approximate answers whose cost stays flat as the data grows.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summary
behind ``percentile_approx`` are mergeable sketches: every task builds a
small sketch and only sketches cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.keys import review_customer_id
from shopsight.functions.money import line_amount


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct readable customer keys among the reviews."""
    return reviews.agg(F.approx_count_distinct(review_customer_id("cid"), rsd).cast("bigint").alias("reviewers"))


def approx_distinct_customers_by_country(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and estimated distinct customers per stored country value."""
    return purchases.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))


def approx_line_amount_quantiles(purchases: DataFrame,
                                 probabilities: Sequence[float] = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Quantiles of line amounts with rank error at most ``1/accuracy`` of the count."""
    ps = [float(p) for p in probabilities]
    q = purchases.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()).agg(
        F.percentile_approx(line_amount().cast("double"), ps, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("amount"))
    return q.select(F.inline(pairs))


def approx_top_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product codes with the most lines.

    Per-code line counts are aggregated map-side, so the shuffle carries at
    most one row per code per task, and the final pick is a distributed top-k.
    The counts are exact, which meets any error bound.
    """
    return (purchases.where(F.col("stock_code").isNotNull())
            .groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines"))
            .orderBy(F.col("lines").desc(), F.col("stock_code")).limit(k))
