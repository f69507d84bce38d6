"""Hand labels of reviews: resolving repeated labels and checking the keyword rule against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.text import keyword_flag


def latest_label(labels: DataFrame) -> DataFrame:
    """Each review's label from its latest labelling row; NULL when that row was unsure."""
    return labels.groupBy("review_id").agg(F.max_by("positive", "labeled_at").alias("label"))


def latest_known_label(labels: DataFrame) -> DataFrame:
    """Each review's label from its latest labelling row that gave an answer."""
    return (labels.where(F.col("positive").isNotNull())
            .groupBy("review_id").agg(F.max_by("positive", "labeled_at").alias("label")))


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id; re-sent copies are identical."""
    return reviews.dropDuplicates(["review_id"])


def classifier_label_agreement(reviews: DataFrame, labels: DataFrame, keyword: str = "good") -> DataFrame:
    """Labelled reviews counted by (human label, keyword flag)."""
    flagged = reviews.select("review_id", keyword_flag("review_str", keyword).alias("flagged"))
    known = latest_label(labels).where(F.col("label").isNotNull())
    # Join first, then drop the re-sent copies: the join's partitioning on
    # review_id serves the de-duplication, so no second shuffle is needed.
    return (known.join(flagged, "review_id").dropDuplicates(["review_id"])
            .groupBy("label", "flagged").agg(F.count(F.lit(1)).alias("reviews")))
