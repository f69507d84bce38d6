"""Per-customer behaviour metrics: purchases joined to classified reviews.

The published metrics come from an inner many-to-many join of purchase lines
and reviews on the customer id, grouped by customer. For a customer with ``P``
purchase lines summing to ``S`` and ``R`` reviews of which ``G`` are positive,
that join yields ``amount_spent = S*R``, ``num_positive_reviews = P*G`` and
``num_reviews = P*R``. These inflated figures are the intended output.

Rather than materialising ``P*R`` pairs (a single busy customer can produce
billions), each side is aggregated to one row per customer first, with
map-side partial aggregation, and the two small results are joined one-to-one
and multiplied. The answer is identical and the shuffle carries at most one
row per customer per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.money import line_amount
from shopsight.operators.reviews import keyed_reviews, review_counts_by_customer

METRICS_COLUMNS = ("customer_id", "amount_spent", "num_positive_reviews", "num_reviews")


def customer_purchase_totals(purchases: DataFrame) -> DataFrame:
    """Line count and exact spend per customer, before any join with reviews.

    ``purchase_lines`` counts every line, including lines with a NULL amount,
    because such lines still join to reviews.
    """
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("purchase_lines"), F.sum(line_amount()).alias("amount"))
    )


def customer_metrics_without_fanout(purchases: DataFrame, reviews: DataFrame,
                                    keyword: str = "good") -> DataFrame:
    """``P``, ``S``, ``R`` and ``G`` per customer present on both sides, each counted once."""
    p = customer_purchase_totals(purchases)
    r = review_counts_by_customer(reviews, keyword)
    return p.join(r, "customer_id", "inner").select(
        "customer_id", "purchase_lines", F.col("amount").alias("amount_spent"),
        "num_reviews", "num_positive_reviews",
    )


def behaviour_metrics(purchases: DataFrame, reviews: DataFrame, keyword: str = "good") -> DataFrame:
    """Spend and review counts per customer, equal to grouping the full pairwise join.

    Columns: ``customer_id int, amount_spent decimal(20,4),
    num_positive_reviews bigint, num_reviews bigint``. Money stays exact
    decimal throughout and is cast once at the end.
    """
    return metrics_from_totals(customer_metrics_without_fanout(purchases, reviews, keyword))


def metrics_from_totals(totals: DataFrame, *columns: str) -> DataFrame:
    """Turn once-counted ``P, S, R, G`` into the published join-shaped metrics, after further ``columns``."""
    return totals.select(
        *columns,
        F.col("customer_id").cast("int").alias("customer_id"),
        (F.col("amount_spent") * F.col("num_reviews")).cast("decimal(20,4)").alias("amount_spent"),
        (F.col("purchase_lines") * F.col("num_positive_reviews")).cast("bigint").alias("num_positive_reviews"),
        (F.col("purchase_lines") * F.col("num_reviews")).cast("bigint").alias("num_reviews"),
    )


def behaviour_metrics_from_classified(purchases: DataFrame, classified: DataFrame) -> DataFrame:
    """The same metrics from reviews already classified as ``(cid, positive_review, ...)``."""
    from shopsight.functions.keys import review_customer_id

    r = (
        classified.select(review_customer_id("cid").alias("customer_id"), "positive_review")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("num_reviews"),
             F.count_if(F.col("positive_review")).alias("num_positive_reviews"))
    )
    p = customer_purchase_totals(purchases)
    totals = p.join(r, "customer_id", "inner").select(
        "customer_id", "purchase_lines", F.col("amount").alias("amount_spent"),
        "num_reviews", "num_positive_reviews")
    return metrics_from_totals(totals)


def purchase_review_pairs(purchases: DataFrame, reviews: DataFrame, keyword: str = "good",
                          copies_at_once: int = 1000) -> DataFrame:
    """Every pairing of a purchase line with a review of the same customer.

    A customer with ``P`` lines and ``R`` reviews yields ``P*R`` rows, so one busy
    customer can dwarf everyone else. Reviews are therefore reduced to counts per
    customer and flag before the join, so that no text goes through it, and large
    counts are cut into chunks of ``copies_at_once``. Joined rows, each standing for a
    chunk of pairs, are dealt evenly to all tasks before the pairs are written out.

    A customer with more than one task's share of all lines is busy, and there are fewer of
    those than tasks. Their lines are dealt to all tasks for the join, and their chunks copied to each.
    """
    tasks = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = purchases.where(F.col("customer_id").isNotNull()).select("customer_id", "quantity", "unit_price")
    counted = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    share = F.broadcast(counted.agg((F.sum("n") / tasks).alias("share")))
    busy = F.broadcast(counted.crossJoin(share).where("n > share").select("customer_id", F.lit(True).alias("busy")))
    counts = (keyed_reviews(reviews, keyword).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id", "positive_review").agg(F.count(F.lit(1)).alias("copies")))
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1, F.lit(copies_at_once).cast("bigint"))
    chunks = counts.withColumn("start", F.explode(starts)).select(
        "customer_id", "positive_review", F.least(F.col("copies") - F.col("start"), F.lit(copies_at_once)).alias("copies"))
    some_task = F.when(F.col("busy"), F.floor(F.rand(seed=1) * tasks).cast("int")).otherwise(0)
    every_task = F.when(F.col("busy"), F.sequence(F.lit(0), F.lit(tasks - 1))).otherwise(F.array(F.lit(0)))
    dealt = (lines.join(busy, "customer_id", "left").withColumn("task", some_task).drop("busy")
             .join(chunks.join(busy, "customer_id", "left").withColumn("task", F.explode(every_task)).drop("busy"), ["customer_id", "task"])
             .repartition(tasks))
    return dealt.select("customer_id", "quantity", "unit_price",
                        F.explode(F.array_repeat("positive_review", F.col("copies").cast("int"))).alias("positive_review"))
