"""Command that classifies a folder of raw review CSV files into a Parquet folder.

    spark-submit --py-files shopsight.zip classify_reviews.py --input RAW --output CLEAN --run-id 2025-04-08

It replaces what an earlier run wrote. A missing folder or an unreadable file ends it with an error status.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shopsight.plans.jobs import review_classification_job


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Flag positive reviews.")
    parser.add_argument("--input", required=True, help="folder of raw review CSV files, sub-folders included")
    parser.add_argument("--output", required=True, help="folder for the classified reviews")
    parser.add_argument("--run-id", required=True, help="text stored with every review")
    parser.add_argument("--keyword", default="good", help="word that makes a review positive")
    chosen = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("classify reviews").getOrCreate()
    review_classification_job(spark, chosen.input, chosen.output, chosen.run_id, chosen.keyword)


if __name__ == "__main__":
    main()
