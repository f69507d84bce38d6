"""Products that customers are likely to buy next, learnt from what all customers bought so far.

The model is Spark ML's alternating least squares on how often each customer bought each
product. It is one pipeline, with the numbering of the product codes, so that it can be saved
and loaded as a whole. Only purchases before a cut-off time are ever used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.workspace import reliable_checkpoint

CUT = "2025-11-01 00:00:00"


def bought_products(purchases: DataFrame, cut: str = CUT) -> DataFrame:
    """How many lines each customer had of each product before ``cut``, credit notes aside."""
    return (purchases.where(F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & (F.col("quantity") > 0)
                            & (F.col("invoice_date") < F.lit(cut).cast("timestamp_ntz")))
            .groupBy("customer_id", "stock_code").agg(F.count(F.lit(1)).alias("times")))


def train_recommender(bought: DataFrame, model_uri: str | None = None, rank: int = 10, regularization: float = 1.0,
                      seed: int = 17) -> PipelineModel:
    """Fit the model to :func:`bought_products` and, if ``model_uri`` is given, save it there.

    Strong regularization keeps customers with few purchases close to what everybody buys.
    """
    model = Pipeline(stages=[
        StringIndexer(inputCol="stock_code", outputCol="product", stringOrderType="alphabetAsc"),
        ALS(userCol="customer_id", itemCol="product", ratingCol="times", implicitPrefs=True, rank=rank, regParam=regularization, seed=seed),
    ]).fit(bought)
    if model_uri:
        model.write().overwrite().save(model_uri)
    return model


def recommend_products(model: PipelineModel, bought: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products each customer is most likely to buy of those it hasn't bought; fewer if no more are left.

    A customer with ``n`` products needs a list of ``n + k``, so that ``k`` are new. Customers with
    lists of similar length are served together: nobody gets a list more than twice as long as needed,
    and one customer who bought nearly everything doesn't lengthen the lists of all.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    factors = model.stages[-1]
    products = model.stages[0].transform(bought.select("stock_code").distinct())
    needed = reliable_checkpoint(
        bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        .select("customer_id", F.ceil(F.log2(F.col("n") + k)).cast("int").alias("doublings")))
    lists = [factors.recommendForUserSubset(needed.where(F.col("doublings") == row.doublings), 1 << row.doublings)
             for row in needed.select("doublings").distinct().collect()]
    if not lists:
        return needed.select("customer_id", F.lit("").alias("stock_code"), F.lit(0).alias("rank"))
    listed = reduce(DataFrame.union, lists).select("customer_id", F.inline("recommendations"))
    new = (listed.join(products, "product").join(bought, ["customer_id", "stock_code"], "left_anti"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("rating"), "stock_code")
    return new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("customer_id", "stock_code", "rank")
