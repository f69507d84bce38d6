"""Purchase, coverage, sketch and label queries over a folder of named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import coverage, customers, labels, metrics, products, purchases, sketches
from shopsight.sources import tables


def _p(spark: SparkSession, root: str) -> DataFrame:
    return tables.user_purchase(spark, root)


def purchase_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return purchases.purchase_quality_report(_p(spark, root))


def purchase_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return purchases.purchase_quarantine(_p(spark, root))


def duplicate_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return purchases.duplicate_purchase_lines(_p(spark, root))


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    return purchases.invoice_totals(_p(spark, root))


def cancellations_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return purchases.cancellations_by_customer(_p(spark, root))


def country_spend(spark: SparkSession, root: str) -> DataFrame:
    return purchases.country_spend(_p(spark, root))


def monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    return purchases.monthly_spend(_p(spark, root))


def daily_spend(spark: SparkSession, root: str) -> DataFrame:
    return purchases.daily_spend(_p(spark, root))


def customer_country_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return purchases.customer_country_conflicts(_p(spark, root))


def product_description_variants(spark: SparkSession, root: str) -> DataFrame:
    return purchases.product_description_variants(_p(spark, root))


def customer_purchase_span(spark: SparkSession, root: str) -> DataFrame:
    return purchases.customer_purchase_span(_p(spark, root))


def top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return purchases.top_customers_by_spend(_p(spark, root))


def top_products_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    return purchases.top_products_by_quantity(_p(spark, root))


def late_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return purchases.late_purchase_lines(_p(spark, root))


def reviewers_without_purchases(spark: SparkSession, root: str) -> DataFrame:
    return coverage.reviewers_without_purchases(_p(spark, root), tables.movie_review(spark, root))


def buyers_without_reviews(spark: SparkSession, root: str) -> DataFrame:
    return coverage.buyers_without_reviews(_p(spark, root), tables.movie_review(spark, root))


def new_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    today = metrics.behaviour_metrics(_p(spark, root), tables.movie_review(spark, root))
    return coverage.new_customer_keys(today, tables.prior_metrics(spark, root))


def metrics_drift_vs_prior(spark: SparkSession, root: str) -> DataFrame:
    today = metrics.behaviour_metrics(_p(spark, root), tables.movie_review(spark, root))
    return coverage.metrics_drift(today, tables.prior_metrics(spark, root))


def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_reviewers(tables.movie_review(spark, root))


def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_country(_p(spark, root))


def approx_line_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_line_amount_quantiles(_p(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_products(_p(spark, root))


def classifier_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    return labels.classifier_label_agreement(tables.movie_review(spark, root), tables.review_labels(spark, root))


def credit_note_matching(spark: SparkSession, root: str) -> DataFrame:
    return products.credit_note_matching(_p(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products.products_bought_together(_p(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_cohort_retention(_p(spark, root))


def shopping_sessions(spark: SparkSession, root: str) -> DataFrame:
    return customers.shopping_sessions(_p(spark, root))
