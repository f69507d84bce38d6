"""A trained sentiment model to replace the keyword stand-in.

Examples are the reviews that carry a hand label: each review's label is its
latest answered label, and its text is the review text (re-sent copies are
identical). Reviews whose id is divisible by 5 are held out for evaluation
and never used in training. The model is a Spark ML pipeline: word tokens
(letters and digits, lower-cased, English stop words removed), a vocabulary
of the words shared by enough reviews, and multinomial naive Bayes. Training
and scoring are distributed Spark jobs; only the fitted vocabulary and
per-class weights live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, SQLTransformer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.text import keyword_flag
from shopsight.functions.times import utc_date
from shopsight.operators.labels import latest_known_label

HOLDOUT_MODULUS = 5


def is_held_out(review_id: Column | str = "review_id") -> Column:
    """Evaluation reviews: those whose id is divisible by 5."""
    c = F.col(review_id) if isinstance(review_id, str) else review_id
    return (c % HOLDOUT_MODULUS) == 0


def labelled_examples(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """``(review_id, text, label)`` for every labelled review that exists."""
    known = latest_known_label(labels)
    texts = reviews.join(known.select("review_id"), "review_id", "left_semi").dropDuplicates(["review_id"])
    return (known.join(texts, "review_id")
            .select("review_id", F.coalesce("review_str", F.lit("")).alias("text"), "label"))


def sentiment_pipeline(min_doc_share: float = 0.03, smoothing: float = 1.0) -> Pipeline:
    """Words present per review, limited to words used by at least ``min_doc_share`` of the
    training reviews, then multinomial naive Bayes. The shared vocabulary keeps the
    common tone words and drops the long tail of rare tokens that only add noise."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}']+", toLowercase=True),
        StopWordsRemover(inputCol="words", outputCol="clean"),
        CountVectorizer(inputCol="clean", outputCol="features", minDF=min_doc_share, binary=True),
        SQLTransformer(statement="SELECT *, CAST(label AS double) AS target FROM __THIS__"),
        NaiveBayes(featuresCol="features", labelCol="target", smoothing=smoothing, modelType="multinomial"),
    ])


def train_sentiment_model(reviews: DataFrame, labels: DataFrame, model_uri: str | None = None) -> PipelineModel:
    """Fit the pipeline on the labelled, not held-out reviews; optionally save it to ``model_uri``."""
    train = labelled_examples(reviews, labels).where(~is_held_out())
    model = sentiment_pipeline().fit(train)
    if model_uri:
        model.write().overwrite().save(model_uri)
    return model


def _scored(model: PipelineModel, df: DataFrame) -> DataFrame:
    out = model.transform(df.withColumn("label", F.lit(None).cast("boolean")) if "label" not in df.columns else df)
    return out.withColumn("score", vector_to_array("probability")[1])


def held_out_predictions(model: PipelineModel, reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """``(review_id, label, predicted)`` for every held-out labelled review."""
    test = labelled_examples(reviews, labels).where(is_held_out())
    return _scored(model, test).select("review_id", "label", (F.col("score") >= 0.5).alias("predicted"))


def score_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """One row per distinct review: the model's probability of a positive review and its flag."""
    distinct = reviews.dropDuplicates(["review_id"]).select(
        "review_id", "cid", F.coalesce("review_str", F.lit("")).alias("text"))
    return _scored(model, distinct).select("review_id", "cid", "score",
                                           (F.col("score") >= 0.5).alias("positive_review"))


def sentiment_drift(model: PipelineModel, reviews: DataFrame, arrivals: DataFrame, keyword: str = "good") -> DataFrame:
    """Share of the reviews arriving on each day (UTC) that the model and the keyword call positive.

    Reviews without an arrival time are left out, and re-sent copies count once. Texts are
    judged where they are read; only the two flags go through the joins.
    """
    judged = (_scored(model, reviews.select("review_id", "review_str", F.coalesce("review_str", F.lit("")).alias("text")))
              .select("review_id", (F.col("score") >= 0.5).cast("int").alias("by_model"),
                      F.coalesce(keyword_flag("review_str", keyword), F.lit(False)).cast("int").alias("by_keyword"))
              .dropDuplicates(["review_id"]))
    return (judged.join(arrivals.select("review_id", utc_date("received_at").alias("day")), "review_id")
            .groupBy("day").agg(F.count(F.lit(1)).alias("reviews"), F.avg("by_model").alias("model_share"),
                                F.avg("by_keyword").alias("keyword_share"))
            .withColumn("gap", F.col("model_share") - F.col("keyword_share")))


def load_sentiment_model(model_uri: str) -> PipelineModel:
    return PipelineModel.load(model_uri)
