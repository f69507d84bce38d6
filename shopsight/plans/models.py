"""Model-backed queries over a folder of named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import recommendations, segments, sentiment
from shopsight.sources import tables


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.customer_segments(tables.user_purchase(spark, root), tables.movie_review(spark, root))


def sentiment_model_training(spark: SparkSession, root: str, model_uri: str | None = None) -> DataFrame:
    reviews, labels = tables.movie_review(spark, root), tables.review_labels(spark, root)
    model = sentiment.train_sentiment_model(reviews, labels, model_uri)
    return sentiment.held_out_predictions(model, reviews, labels)


def sentiment_scoring(spark: SparkSession, root: str, model_uri: str | None = None) -> DataFrame:
    reviews, labels = tables.movie_review(spark, root), tables.review_labels(spark, root)
    model = sentiment.train_sentiment_model(reviews, labels, model_uri)
    return sentiment.score_reviews(model, reviews)


def review_sentiment_drift(spark: SparkSession, root: str) -> DataFrame:
    reviews = tables.movie_review(spark, root)
    model = sentiment.train_sentiment_model(reviews, tables.review_labels(spark, root))
    return sentiment.sentiment_drift(model, reviews, tables.load_table(spark, root, "review_arrivals"))


def product_recommendations(spark: SparkSession, root: str, model_uri: str | None = None) -> DataFrame:
    bought = recommendations.bought_products(tables.user_purchase(spark, root))
    return recommendations.recommend_products(recommendations.train_recommender(bought, model_uri), bought)
