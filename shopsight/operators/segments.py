"""Behaviour segments of customers by spend, purchase frequency and review activity.

Features per customer (one aggregation per input): spend, lines and invoices
from the purchases; reviews and the positive share from the reviews. Counts
and spend are log-scaled (sign kept for negative spend) and standardised, and
k-means, an iterative clustering, groups the customers. Customers without
reviews are kept with zero review activity.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.money import line_amount
from shopsight.operators.reviews import review_counts_by_customer
from shopsight.workspace import reliable_checkpoint


def _signed_log(c):
    return F.signum(c) * F.log1p(F.abs(c))


def customer_features(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    p = (purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(F.coalesce(F.sum(line_amount()), F.lit(0)).cast("double").alias("spend"),
              F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_number").alias("invoices")))
    r = review_counts_by_customer(reviews)
    return (p.join(r, "customer_id", "left")
            .select("customer_id", "spend", "lines", "invoices",
                    F.coalesce("num_reviews", F.lit(0)).alias("reviews"),
                    F.coalesce(F.col("num_positive_reviews") / F.col("num_reviews"), F.lit(0.0)).alias("positive_share")))


def customer_segments(purchases: DataFrame, reviews: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``(customer_id, segment, spend, lines, invoices, reviews, positive_share)`` per purchasing customer."""
    feats = reliable_checkpoint(customer_features(purchases, reviews))
    scaled_in = feats.select("*", _signed_log(F.col("spend")).alias("f_spend"),
                             F.log1p("lines").alias("f_lines"), F.log1p("invoices").alias("f_invoices"),
                             F.log1p("reviews").alias("f_reviews"), F.col("positive_share").alias("f_share"))
    assembled = VectorAssembler(inputCols=["f_spend", "f_lines", "f_invoices", "f_reviews", "f_share"],
                                outputCol="raw").transform(scaled_in)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=50).fit(scaled)
    return model.transform(scaled).select("customer_id", F.col("segment").cast("int"), "spend", "lines",
                                          "invoices", "reviews", "positive_share")
