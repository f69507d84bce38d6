"""Customer-behaviour analytics on Spark: purchases, reviews, metrics and dashboard datasets."""
