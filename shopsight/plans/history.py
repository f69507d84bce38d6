"""The customer metrics of every past day.

What is stored is not the metrics but what each day added to them: one small row for each
customer with new purchases or reviews, in a partition of its own. A day can be added in any
order and any number of times, since it replaces its own partition only. The metrics of any day,
and how long they held, follow from the days up to it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.money import line_amount
from shopsight.functions.times import utc_date
from shopsight.operators.metrics import METRICS_COLUMNS, metrics_from_totals
from shopsight.operators.reviews import keyed_reviews

ADDED_SCHEMA = ("customer_id int, purchase_lines bigint, amount_spent decimal(38,3), num_reviews bigint, "
                "num_positive_reviews bigint, day date")
TOTALS = ("purchase_lines", "amount_spent", "num_reviews", "num_positive_reviews")


def added_by_day(purchases: DataFrame, reviews: DataFrame, invoice_arrivals: DataFrame, review_arrivals: DataFrame,
                 keyword: str = "good") -> DataFrame:
    """What each day (UTC) of arrival adds to each customer's totals; rows without an arrival time are left out.

    Lines are summed up by invoice and customer before they meet their arrival time, and reviews are
    reduced to a flag, so neither a large invoice nor long texts go through a join.
    """
    none = F.lit(0).cast("bigint")
    bought = (purchases.where(F.col("customer_id").isNotNull() & F.col("invoice_number").isNotNull())
              .groupBy("invoice_number", "customer_id").agg(F.count(F.lit(1)).alias("purchase_lines"), F.sum(line_amount()).alias("amount_spent"))
              .join(invoice_arrivals.select("invoice_number", utc_date("received_at").alias("day")), "invoice_number")
              .select("customer_id", "day", "purchase_lines", "amount_spent", none.alias("num_reviews"), none.alias("num_positive_reviews")))
    flagged = (keyed_reviews(reviews, keyword, "review_id").where(F.col("customer_id").isNotNull())
               .join(review_arrivals.select("review_id", utc_date("received_at").alias("day")), "review_id")
               .select("customer_id", "day", none.alias("purchase_lines"), F.lit(None).cast("decimal(38,3)").alias("amount_spent"),
                       F.lit(1).cast("bigint").alias("num_reviews"),
                       F.coalesce(F.col("positive_review").cast("bigint"), none).alias("num_positive_reviews")))
    return (bought.unionByName(flagged).groupBy("customer_id", "day").agg(*(F.sum(x).alias(x) for x in TOTALS))
            .select("customer_id", F.col("purchase_lines"), F.col("amount_spent").cast("decimal(38,3)"), "num_reviews", "num_positive_reviews", "day"))


def add_days(added: DataFrame, store_uri: str) -> None:
    """Store the days in ``added``. A day stored before is replaced, so adding it again changes nothing."""
    (added.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(store_uri))


def stored_days(spark: SparkSession, store_uri: str) -> DataFrame:
    return spark.read.schema(ADDED_SCHEMA).parquet(store_uri)


def metrics_on(spark: SparkSession, store_uri: str, day: date | str) -> DataFrame:
    """All customers' metrics at the end of ``day``; later days are not read."""
    totals = (stored_days(spark, store_uri).where(F.col("day") <= F.lit(str(day)).cast("date"))
              .groupBy("customer_id").agg(*(F.sum(x).alias(x) for x in TOTALS)))
    return metrics_from_totals(totals.where("purchase_lines > 0 AND num_reviews > 0"))


def metrics_history(spark: SparkSession, store_uri: str) -> DataFrame:
    """Each customer's metrics with the days they held: from ``valid_from`` until before ``valid_to``, NULL if they still do.

    A customer has one stored row a day at most, so even the busiest one is small here.
    """
    by_day = Window.partitionBy("customer_id").orderBy("day")
    totals = stored_days(spark, store_uri).select(
        "customer_id", "day", *(F.sum(x).over(by_day).alias(x) for x in TOTALS)).where("purchase_lines > 0 AND num_reviews > 0")
    metrics = metrics_from_totals(totals, "day")
    values = F.struct(*METRICS_COLUMNS[1:])
    changed = metrics.withColumn("before", F.lag(values).over(by_day)).where(~F.col("before").eqNullSafe(values))
    return changed.select("customer_id", F.col("day").alias("valid_from"), F.lead("day").over(by_day).alias("valid_to"), *METRICS_COLUMNS[1:])
