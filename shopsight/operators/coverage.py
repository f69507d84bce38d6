"""Who the join-shaped metrics leave out, and how today's metrics relate to the warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.keys import review_customer_id


def _review_keys(reviews: DataFrame) -> DataFrame:
    return reviews.select(review_customer_id("cid").alias("customer_id")).where(F.col("customer_id").isNotNull())


def reviewers_without_purchases(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review customer ids that no purchase line carries, with their review counts.

    Both sides are reduced to one row per customer before the anti-join.
    """
    counted = _review_keys(reviews).groupBy("customer_id").agg(F.count(F.lit(1)).alias("reviews"))
    buyers = purchases.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return counted.join(buyers, "customer_id", "left_anti")


def buyers_without_reviews(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Purchasing customers with no review under a readable key, with their line counts."""
    counted = (purchases.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchase_lines")))
    return counted.join(_review_keys(reviews).distinct(), "customer_id", "left_anti")


def new_customer_keys(today: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of today's metrics whose customer the stored table does not hold yet."""
    return today.join(stored.select(F.col("customer_id").cast("bigint").alias("_k")),
                      today["customer_id"].cast("bigint") == F.col("_k"), "left_anti")


def metrics_drift(today: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify every customer as new, gone, same or changed between stored and fresh metrics."""
    t = today.select(F.col("customer_id").cast("bigint").alias("customer_id"),
                     F.col("amount_spent").alias("fresh_amount"),
                     F.col("num_positive_reviews").alias("fresh_pos"), F.col("num_reviews").alias("fresh_n"),
                     F.lit(True).alias("in_today"))
    s = stored.select(F.col("customer_id").cast("bigint").alias("customer_id"),
                      F.col("amount_spent").cast("decimal(20,4)").alias("stored_amount"),
                      F.col("num_positive_reviews").alias("stored_pos"), F.col("num_reviews").alias("stored_n"),
                      F.lit(True).alias("in_stored"))
    j = t.join(s, "customer_id", "full_outer")
    same = (F.col("fresh_amount").eqNullSafe(F.col("stored_amount"))
            & F.col("fresh_pos").eqNullSafe(F.col("stored_pos"))
            & F.col("fresh_n").eqNullSafe(F.col("stored_n")))
    status = (F.when(F.col("in_stored").isNull(), F.lit("new"))
              .when(F.col("in_today").isNull(), F.lit("gone"))
              .when(same, F.lit("same")).otherwise(F.lit("changed")))
    return j.select("customer_id", status.alias("status"), "stored_amount",
                    F.col("fresh_amount").cast("decimal(20,4)").alias("fresh_amount"))
