"""How customers come back: monthly cohorts and shopping sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.money import line_amount


def customer_cohort_retention(purchases: DataFrame) -> DataFrame:
    """For the customers who first bought in each month, how many of them bought in each later month.

    Lines are reduced to one row for each customer and month first, so that customers can be counted
    without looking for distinct ones in a busy month.
    """
    active = (purchases.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
              .select("customer_id", F.trunc("invoice_date", "month").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort")
    months_since = F.months_between("month", "cohort").cast("int").alias("months_since")
    counts = (active.select("month", first).groupBy("cohort", months_since).agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"), "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def shopping_sessions(purchases: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits of each customer: purchases with no more than ``gap`` between one and the next.

    A day of one customer is the largest piece that a task looks at. What a day needs from the days
    before it, their last purchase and their last session start, is carried over from one row for each
    day. So a customer with a large part of all lines is worked on by many tasks.
    """
    lines = (purchases.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
             .groupBy("customer_id", "invoice_date", "invoice_number")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).alias("amount"))
             .withColumn("day", F.to_date("invoice_date")))
    days = Window.partitionBy("customer_id").orderBy("day")
    within = Window.partitionBy("customer_id", "day").orderBy("invoice_date")

    ends = (lines.groupBy("customer_id", "day").agg(F.max("invoice_date").alias("end"))
            .select("customer_id", "day", F.lag("end").over(days).alias("before")))
    previous = F.coalesce(F.lag("invoice_date").over(within), F.col("before"))
    opens = previous.isNull() | (F.col("invoice_date") > previous + F.expr(f"INTERVAL {gap}"))
    marked = lines.join(ends, ["customer_id", "day"]).withColumn("opened", F.when(opens, F.col("invoice_date")))

    opened = (marked.groupBy("customer_id", "day").agg(F.max("opened").alias("last"))
              .select("customer_id", "day", F.max("last").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("carried")))
    start = F.coalesce(F.max("opened").over(within), F.col("carried"))
    return (marked.join(opened, ["customer_id", "day"]).withColumn("session_start", start)
            .groupBy("customer_id", "session_start")
            .agg(F.max("invoice_date").alias("session_end"), F.count_distinct("invoice_number").alias("invoices"),
                 F.sum("lines").alias("lines"), F.sum("amount").cast("decimal(29,3)").alias("amount")))
