"""The daily customer-behaviour run and its steps, as Spark jobs over storage locations.

Locations are passed in as URIs (a local folder, HDFS or an object store
configured through the Hadoop settings); credentials come from the Spark
configuration, never from code. The lake has three zones under one root:

* ``raw/movie_review/`` and ``raw/user_purchase/`` hold landed CSV copies,
* ``clean/movie_review/`` holds classified reviews as Parquet,
* ``results/`` holds the metrics CSV and the dashboard datasets.

Every step replaces its own output, so a run stopped at any point can be
started again with the same run id and ends in the same state. The warehouse
table is only ever appended to, one partition per insert (see
``shopsight.sinks.warehouse``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.keys import review_customer_id
from shopsight.operators.metrics import behaviour_metrics_from_classified
from shopsight.operators.purchases import PURCHASE_COLUMNS, quarantine_reason
from shopsight.operators.reports import average_spend, spending_distribution
from shopsight.operators.reviews import classify_reviews
from shopsight.sinks.files import write_csv, write_parquet, write_split
from shopsight.sinks.warehouse import insert_if_absent, read_metrics_table
from shopsight.sources.files import PURCHASE_SCHEMA, read_purchase_extract, read_text_csv

RESULT_SCHEMA = ("customer_id int, amount_spent decimal(20,4), "
                 "num_positive_reviews bigint, num_reviews bigint")
SPLIT_SCHEMA = f"{PURCHASE_SCHEMA}, reason string, usable boolean"


@dataclass(frozen=True)
class Lake:
    """Zone locations under one lake root."""

    root: str

    def _at(self, key: str) -> str:
        return f"{self.root.rstrip('/')}/{key}"

    @property
    def raw_reviews(self) -> str:
        return self._at("raw/movie_review")

    @property
    def raw_purchases(self) -> str:
        return self._at("raw/user_purchase")

    @property
    def clean_reviews(self) -> str:
        return self._at("clean/movie_review")

    @property
    def metrics_csv(self) -> str:
        return self._at("results/behaviour_metrics")

    @property
    def unreadable_keys(self) -> str:
        return self._at("results/unreadable_review_keys")

    @property
    def average_spend(self) -> str:
        return self._at("results/average_spend")

    @property
    def spending_distribution(self) -> str:
        return self._at("results/spending_distribution")


def land_reviews(spark: SparkSession, incoming_uri: str, lake: Lake) -> DataFrame:
    """Copy incoming review CSV objects into the raw zone, replacing the last copy.

    Records are parsed and written back as RFC 4180 CSV, so quotes, commas and
    line breaks inside reviews survive. An unreadable object fails the step.
    """
    write_csv(read_text_csv(spark, incoming_uri).select("cid", "review_str"), lake.raw_reviews)
    return read_text_csv(spark, lake.raw_reviews)


def extract_purchases(spark: SparkSession, source: DataFrame, lake: Lake) -> DataFrame:
    """Land a full snapshot of the purchase source in the raw zone as CSV, replacing the last copy.

    ``source`` is the purchase table as read from the relational store, for
    example with :func:`shopsight.sources.jdbc.read_partitioned`.
    """
    write_csv(source, lake.raw_purchases)
    return read_purchase_extract(spark, lake.raw_purchases)


def split_purchases(purchases: DataFrame, uri: str) -> None:
    """Write usable lines and quarantined ones, with their reason, to two datasets under ``uri``, from one pass."""
    reason = quarantine_reason()
    write_split(purchases.select(*PURCHASE_COLUMNS, reason.alias("reason"), reason.isNull().alias("usable")), uri, "usable")


def read_usable_purchases(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(SPLIT_SCHEMA).parquet(uri).where("usable").select(*PURCHASE_COLUMNS)


def read_quarantined_purchases(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(SPLIT_SCHEMA).parquet(uri).where("NOT usable").select(*PURCHASE_COLUMNS, "reason")


def classify_raw_reviews(spark: SparkSession, raw_uri: str, clean_uri: str, run_id: str,
                         keyword: str = "good") -> DataFrame:
    """Classify the raw review CSV objects and replace the clean Parquet dataset."""
    raw = read_text_csv(spark, raw_uri)
    write_parquet(classify_reviews(raw, run_id=run_id, keyword=keyword), clean_uri)
    return spark.read.parquet(clean_uri)


def unreadable_review_keys(raw_reviews: DataFrame) -> DataFrame:
    """One row: the number of ``reviews`` whose ``cid`` names no customer (they cannot join)."""
    return raw_reviews.agg(F.count_if(review_customer_id("cid").isNull()).alias("reviews"))


def export_metrics(spark: SparkSession, purchases: DataFrame, classified: DataFrame, lake: Lake) -> DataFrame:
    """Compute the metrics and replace the result CSV; return the result as read back."""
    metrics = behaviour_metrics_from_classified(purchases, classified)
    write_csv(metrics, lake.metrics_csv)
    return read_result_csv(spark, lake.metrics_csv)


def read_result_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Read the metrics CSV back with its declared schema."""
    return spark.read.schema(RESULT_SCHEMA).option("header", "true").option("mode", "FAILFAST").csv(uri)


def publish_dashboard(metrics: DataFrame, lake: Lake) -> None:
    """Write the one-row average-spend dataset and the spend-distribution dataset."""
    write_parquet(average_spend(metrics), lake.average_spend)
    write_parquet(spending_distribution(metrics), lake.spending_distribution)


def review_classification_job(spark: SparkSession, raw_uri: str, clean_uri: str, run_id: str,
                              keyword: str = "good") -> DataFrame:
    """Daily classifier job: raw review CSV in, clean Parquet out (replaced)."""
    return classify_raw_reviews(spark, raw_uri, clean_uri, run_id, keyword)


def behaviour_metrics_export_job(spark: SparkSession, raw_purchase_uri: str, raw_review_uri: str,
                                 lake: Lake, run_id: str, keyword: str = "good") -> DataFrame:
    """Export variant: metrics from the raw purchase extract and classified reviews, as one replaceable CSV."""
    write_parquet(unreadable_review_keys(read_text_csv(spark, raw_review_uri)), lake.unreadable_keys)
    classified = classify_raw_reviews(spark, raw_review_uri, lake.clean_reviews, run_id, keyword)
    purchases = read_purchase_extract(spark, raw_purchase_uri)
    return export_metrics(spark, purchases, classified, lake)


def behaviour_metrics_table_job(spark: SparkSession, today: DataFrame, table_uri: str, run_id: str) -> DataFrame:
    """Table variant: add today's metrics for customers the table does not hold yet; return the table."""
    insert_if_absent(spark, today, table_uri, run_id)
    return read_metrics_table(spark, table_uri)


def daily_run(spark: SparkSession, purchase_source: DataFrame, incoming_reviews_uri: str, lake: Lake,
              run_id: str, mode: str = "export", table_uri: str | None = None,
              keyword: str = "good") -> DataFrame:
    """The whole daily run in one Spark application.

    Lands reviews, extracts purchases, classifies, computes the metrics, and
    then either writes the CSV result and both dashboard datasets
    (``mode='export'``, returns the spend distribution) or inserts customers
    new to the warehouse table (``mode='table'``, returns the table). Every
    read happens before the first write of the publishing step, so a failed
    read leaves the published outputs untouched.
    """
    if mode not in ("export", "table"):
        raise ValueError("mode must be 'export' or 'table'")
    if not run_id:
        raise ValueError("run_id is required")
    if mode == "table" and table_uri is None:
        raise ValueError("table mode needs table_uri")
    land_reviews(spark, incoming_reviews_uri, lake)
    purchases = extract_purchases(spark, purchase_source, lake)
    classified = classify_raw_reviews(spark, lake.raw_reviews, lake.clean_reviews, run_id, keyword)
    if mode == "export":
        metrics = export_metrics(spark, purchases, classified, lake)
        publish_dashboard(metrics, lake)
        return spark.read.parquet(lake.spending_distribution).orderBy(
            F.split(F.regexp_replace("spending_bin", "\\+", ""), "-")[0].cast("bigint"))
    today = behaviour_metrics_from_classified(purchases, classified)
    return behaviour_metrics_table_job(spark, today, table_uri, run_id)
