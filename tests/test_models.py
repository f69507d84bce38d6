"""Quality of the sentiment model, of its use over time and of recommendations, and shape of the customer segments."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from itertools import islice

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shopsight.functions.text import keyword_flag
from shopsight.operators import recommendations, sentiment
from shopsight.plans import models


def test_sentiment_held_out_accuracy(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.1"
    out = models.sentiment_model_training(spark, root, model_uri=str(tmp_path / "model"))
    row = out.agg(F.count(F.lit(1)).alias("n"),
                  F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("acc"),
                  F.count("predicted").alias("non_null")).first()
    assert row["n"] > 0 and row["non_null"] == row["n"]
    assert row["acc"] >= 0.70
    assert out.where(~sentiment.is_held_out()).count() == 0
    assert sentiment.load_sentiment_model(str(tmp_path / "model")) is not None


def test_held_out_labels_never_reach_training(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    reviews = spark.read.parquet(f"{root}/movie_review.parquet")
    labels = spark.read.parquet(f"{root}/review_labels.parquet")
    flipped = labels.withColumn("positive", F.when(sentiment.is_held_out(), ~F.col("positive"))
                                .otherwise(F.col("positive")))
    a = sentiment.train_sentiment_model(reviews, labels)
    b = sentiment.train_sentiment_model(reviews, flipped)
    sa = sentiment.score_reviews(a, reviews).select("review_id", F.col("score").alias("a"))
    sb = sentiment.score_reviews(b, reviews).select("review_id", F.col("score").alias("b"))
    assert sa.join(sb, "review_id").where(F.abs(F.col("a") - F.col("b")) > 1e-9).count() == 0


def test_scoring_covers_every_review(spark, data_dir):
    root = f"{data_dir}/odd"
    scored = models.sentiment_scoring(spark, root)
    n_ids = spark.read.parquet(f"{root}/movie_review.parquet").select("review_id").distinct().count()
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("lo"), F.max("score").alias("hi"),
                     F.count_distinct("review_id").alias("ids")).first()
    assert row["n"] == row["ids"] == n_ids
    assert 0.0 <= row["lo"] <= row["hi"] <= 1.0
    assert scored.where((F.col("score") >= 0.5) != F.col("positive_review")).count() == 0


def test_segments_cover_every_buyer(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    seg = models.customer_segments(spark, root)
    buyers = spark.read.parquet(f"{root}/user_purchase.parquet").where("customer_id IS NOT NULL") \
        .select("customer_id").distinct().count()
    assert seg.count() == buyers
    assert seg.select("segment").distinct().count() <= 4


def test_recommendations_are_new_to_the_customer_and_nearly_as_good_as_best_sellers(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.1"
    purchases = spark.read.parquet(f"{root}/user_purchase.parquet")
    out = models.product_recommendations(spark, root, model_uri=str(tmp_path / "recommender")).collect()
    assert PipelineModel.load(str(tmp_path / "recommender")).stages

    known = purchases.where("customer_id IS NOT NULL AND stock_code IS NOT NULL AND quantity > 0 AND invoice_date IS NOT NULL")
    cut = "invoice_date < TIMESTAMP_NTZ'2025-11-01 00:00:00'"
    before, after = defaultdict(set), defaultdict(set)
    for side, rows in ((before, known.where(cut)), (after, known.where(f"NOT {cut}"))):
        for row in rows.select("customer_id", "stock_code").distinct().collect():
            side[row.customer_id].add(row.stock_code)
    sold = [r.stock_code for r in known.where(cut).groupBy("stock_code").count().orderBy(F.desc("count"), "stock_code").collect()]
    found = defaultdict(dict)
    for row in out:
        found[row.customer_id][row.rank] = row.stock_code
    assert found.keys() == before.keys()
    hits = best_sellers = 0
    for customer, bought in before.items():
        codes = found[customer]
        assert sorted(codes) == list(range(1, min(10, len(sold) - len(bought)) + 1))
        assert len(set(codes.values())) == len(codes) and not bought & set(codes.values()) and set(codes.values()) <= set(sold)
        hits += len(after[customer] & set(codes.values()))
        best_sellers += len(after[customer] & set(islice((x for x in sold if x not in bought), len(codes))))
    assert hits >= 0.9 * best_sellers > 100


def test_recommendations_use_nothing_after_the_cut_and_stop_where_products_end(spark):
    rows = [(c, p, 1, datetime(2025, 5, 1)) for c in range(30) for p in "abcdef" if (c + ord(p)) % 3] + [(99, p, 1, datetime(2025, 5, 1)) for p in "abcdef"]
    later = [(1, "new", 5, datetime(2025, 11, 1)), (500, "a", 1, datetime(2025, 12, 1)), (2, "z", -1, datetime(2025, 5, 1)),
             (3, "z", 1, None), (None, "z", 1, datetime(2025, 5, 1)), (4, None, 1, datetime(2025, 5, 1))]
    schema = "customer_id int, stock_code string, quantity int, invoice_date timestamp_ntz"
    found = []
    for table in (rows, rows + later):
        bought = recommendations.bought_products(spark.createDataFrame(table, schema).coalesce(1))
        out = recommendations.recommend_products(recommendations.train_recommender(bought), bought, k=3).collect()
        found.append({(r.customer_id, r.stock_code) for r in out})
    assert found[0] == found[1] == {(c, p) for c in range(30) for p in "abcdef" if (c + ord(p)) % 3 == 0}


def test_sentiment_drift_counts_each_arrived_review_once(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    reviews, arrivals = (spark.read.parquet(f"{root}/{x}.parquet") for x in ("movie_review", "review_arrivals"))
    labels = spark.read.parquet(f"{root}/review_labels.parquet")
    days = models.review_sentiment_drift(spark, root).collect()
    scores = {r.review_id: r.positive_review for r in models.sentiment_scoring(spark, root).collect()}
    flags = {r.review_id: bool(r.flag) for r in reviews.select("review_id", keyword_flag("review_str", "good").alias("flag")).collect()}
    wanted = defaultdict(list)
    for row in arrivals.select("review_id", F.date_format("received_at", "yyyy-MM-dd").alias("day")).collect():  # the session is in UTC
        if row.review_id in scores:
            wanted[row.day].append((scores[row.review_id], flags[row.review_id]))
    assert {str(r.day): r.reviews for r in days} == {d: len(x) for d, x in wanted.items()}
    for row in days:
        by_model, by_keyword = (sum(x) / row.reviews for x in zip(*wanted[str(row.day)]))
        assert (row.model_share, row.keyword_share, row.gap) == pytest.approx((by_model, by_keyword, by_model - by_keyword))
    examples = sentiment.labelled_examples(reviews, labels).where(~sentiment.is_held_out())
    positive = examples.agg(F.avg(F.col("label").cast("int")).alias("share")).first()["share"]
    assert abs(sum(r.model_share * r.reviews for r in days) / sum(r.reviews for r in days) - positive) < 0.25
