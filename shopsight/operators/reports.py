"""Dashboard datasets over the warehouse metrics table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.money import bin_label, spend_bin, spend_bin_index


def average_spend(metrics: DataFrame) -> DataFrame:
    """One row: mean ``amount_spent`` over rows where it is not NULL, as a double."""
    return metrics.agg(F.avg("amount_spent").cast("double").alias("average_spent"))


def spend_bin_labels(metrics: DataFrame, width: int = 10000, bins: int = 10) -> DataFrame:
    """Each customer with the label of its half-open spend bin."""
    return metrics.select("customer_id", "amount_spent",
                          spend_bin("amount_spent", width, bins).alias("spending_bin"))


def spending_distribution(metrics: DataFrame, width: int = 10000, bins: int = 10) -> DataFrame:
    """Customers per non-empty spend bin, ordered by the bin's lower edge.

    Rows are counted per bin index (a tiny key space, so partial aggregation
    leaves at most ``bins`` rows per task); labels are attached afterwards.
    """
    labels = F.array(*[F.lit(bin_label(k * width, width, bins)) for k in range(bins)])
    return (
        metrics.groupBy(spend_bin_index("amount_spent", width, bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("bin")
        .select(F.element_at(labels, F.col("bin") + 1).alias("spending_bin"), "count")
    )


def spend_quantiles(metrics: DataFrame,
                    probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """Exact lower nearest-rank quantiles of the non-NULL ``amount_spent``.

    For each ``p`` the answer is the smallest stored value ``v`` with at least
    ``ceil(p*n)`` values ``<= v``. Values are counted per distinct amount and
    ranked with a cumulative sum over the sorted distinct amounts; the sort is
    a range-partitioned distributed sort, not a single-task window, because
    the cumulative count is built from per-partition totals.
    """
    from shopsight.operators.ordering import cumulative_counts

    values = metrics.where(F.col("amount_spent").isNotNull())
    per_value = values.groupBy("amount_spent").agg(F.count(F.lit(1)).alias("n"))
    cum = cumulative_counts(per_value, "amount_spent", "n")
    # Each distinct value answers the probabilities whose needed rank falls in (cum_prev, cum].

    def need(p):
        # As a decimal, 0.07 of 100 values is 7 and not a little more.
        return F.greatest(F.ceil(p.cast("decimal(12,10)") * F.col("total")), F.lit(1))

    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    answered = F.filter(ps, lambda p: (need(p) > F.col("cum_prev")) & (need(p) <= F.col("cum")))
    return cum.select(F.explode(answered).alias("p"),
                      F.col("amount_spent").cast("decimal(20,4)").alias("amount"))
