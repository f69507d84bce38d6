"""Command for the whole daily run, as a scheduler starts it.

    spark-submit --py-files shopsight.zip daily_run.py --purchases TABLE --reviews INCOMING --lake LAKE \\
        --table WAREHOUSE --run-id 2025-12-23 [--mode export]

``table`` mode adds customers that the warehouse table doesn't hold yet; ``export`` mode replaces the
metrics CSV and the dashboard datasets and leaves the table alone. Any step that fails ends the command
with an error status before the warehouse table changes.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shopsight.plans.jobs import Lake, daily_run


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Land, classify and publish one day.")
    parser.add_argument("--purchases", required=True, help="Parquet table of purchase lines")
    parser.add_argument("--reviews", required=True, help="folder of incoming review CSV files, sub-folders included")
    parser.add_argument("--lake", required=True, help="folder for the raw and clean zones and the results")
    parser.add_argument("--table", help="folder of the warehouse metrics table; needed in table mode")
    parser.add_argument("--run-id", required=True, help="text stored with every review of the run")
    parser.add_argument("--mode", choices=("table", "export"), default="table")
    parser.add_argument("--keyword", default="good", help="word that makes a review positive")
    chosen = parser.parse_args(arguments)
    if chosen.mode == "table" and not chosen.table:
        parser.error("table mode needs --table")
    if not chosen.run_id:
        parser.error("--run-id is empty")
    spark = SparkSession.builder.appName("daily run").getOrCreate()
    daily_run(spark, spark.read.parquet(chosen.purchases), chosen.reviews, Lake(chosen.lake), chosen.run_id, chosen.mode, chosen.table, chosen.keyword)


if __name__ == "__main__":
    main()
