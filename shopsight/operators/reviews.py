"""Review-side operators: classification, tokens, keys and review counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.keys import review_customer_id
from shopsight.functions.text import keyword_flag, normalize_keyword, remove_stop_words, tokenize


def classify_reviews(reviews: DataFrame, run_id: str, keyword: str = "good",
                     stop_words: tuple[str, ...] | None = None) -> DataFrame:
    """Flag each review positive when its text holds ``keyword`` as an exact token.

    One output row per input row ``(cid, positive_review, insert_date)``; the
    run id is stamped as ``insert_date``. This is a single projection: no
    shuffle and no Python, so it streams through whole-stage codegen.
    """
    if run_id is None or run_id == "":
        raise ValueError("run_id is required")
    return reviews.select(
        F.col("cid"),
        keyword_flag("review_str", keyword, stop_words).alias("positive_review"),
        F.lit(run_id).alias("insert_date"),
    )


def review_tokens(reviews: DataFrame, stop_words: tuple[str, ...] | None = None) -> DataFrame:
    """Tokens of each review, before and after English stop-word removal."""
    tokens = tokenize("review_str")
    return reviews.select(
        "review_id",
        tokens.alias("tokens"),
        remove_stop_words(tokens, stop_words).alias("clean_tokens"),
    )


def keyed_reviews(reviews: DataFrame, keyword: str = "good", *columns: str) -> DataFrame:
    """``(customer_id, positive_review)`` per review, after further ``columns``; unusable keys become NULL."""
    return reviews.select(
        *columns,
        review_customer_id("cid").alias("customer_id"),
        keyword_flag("review_str", keyword).alias("positive_review"),
    )


def review_counts_by_customer(reviews: DataFrame, keyword: str = "good") -> DataFrame:
    """Reviews and positive reviews per readable customer key.

    Partial aggregation runs before the shuffle, so a customer who writes a
    third of all reviews still sends one row per task across the network.
    """
    return (
        keyed_reviews(reviews, keyword)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("num_reviews"),
             F.count_if(F.col("positive_review")).alias("num_positive_reviews"))
    )


def review_dedup(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``; re-sent reviews are exact copies, so any copy will do."""
    return reviews.select("review_id", "cid", "review_str").dropDuplicates(["review_id"])


def review_customer_keys(reviews: DataFrame) -> DataFrame:
    """Each distinct ``cid`` text with the customer id it names and how often it occurs."""
    counted = reviews.groupBy("cid").agg(F.count(F.lit(1)).alias("reviews"))
    key = review_customer_id("cid")
    return counted.select("cid", key.alias("customer_id"), key.isNotNull().alias("valid"), "reviews")


def keyword_review_counts(reviews: DataFrame,
                          keywords: Sequence[str] = ("good", "great", "bad", "boring")) -> DataFrame:
    """How many reviews each candidate keyword would flag positive.

    Every keyword is tested in the same scan: the counts are columns of one
    global aggregate, unpivoted into one row per keyword afterwards.
    """
    kws = list(dict.fromkeys(normalize_keyword(k) for k in keywords))
    aggs = [F.count_if(keyword_flag("review_str", k)).alias(f"k{i}") for i, k in enumerate(kws)]
    totals = reviews.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("reviews"))
                      for i, k in enumerate(kws)])
    return totals.select(F.inline(pairs))


def review_word_counts(reviews: DataFrame, stop_words: tuple[str, ...] | None = None) -> DataFrame:
    """Occurrences and reviews per non-empty clean token over all reviews.

    Each review emits every token once as an occurrence and each distinct token
    once as a review hit; both land in one aggregation by token, so the job
    needs a single shuffle with map-side partial sums and no review ids.
    """
    clean = F.filter(remove_stop_words(tokenize("review_str"), stop_words), lambda t: t != "")
    hits = F.concat(
        F.transform(clean, lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("rev"))),
        F.transform(F.array_distinct(clean),
                    lambda t: F.struct(t.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("rev"))),
    )
    return (
        reviews.select(F.inline(hits))
        .groupBy("token")
        .agg(F.sum("occ").cast("bigint").alias("occurrences"), F.sum("rev").cast("bigint").alias("reviews"))
    )
