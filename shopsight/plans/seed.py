"""Seeding the purchase store from the source system's CSV export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.money import parse_invoice_date
from shopsight.sources.files import SEED_PURCHASE_SCHEMA, read_typed_csv


def _switch(spark: SparkSession, table: str, columns: str, uri: str) -> None:
    """Let ``table`` read the folder ``uri``; its former folder stays as it is."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{uri}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{uri}'")
    spark.catalog.refreshTable(table)


def seed_purchase_store(spark: SparkSession, export_uri: str, store_uri: str,
                        database: str = "retail") -> DataFrame:
    """Load the export by position into a typed staging table, and into one with the parsed timestamp.

    Both tables are written to fresh folders under ``store_uri``, and the catalog's
    tables switch to them only after every record and date has parsed. So the load can
    be repeated, and a malformed export leaves the former tables readable.
    """
    base = store_uri.rstrip("/")
    load = uuid.uuid4().hex
    staging, final = f"{base}/user_purchase_staging-{load}", f"{base}/user_purchase-{load}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{base}/{database}.db'")
    read_typed_csv(spark, export_uri).write.parquet(staging)
    parsed = parse_invoice_date("invoice_date_str")
    checked = F.when(F.col("invoice_date_str").isNotNull() & parsed.isNull(),
                     F.raise_error(F.concat(F.lit("unparseable invoice date: "), F.col("invoice_date_str")))
                     ).otherwise(parsed).cast("timestamp_ntz")
    spark.read.schema(SEED_PURCHASE_SCHEMA).parquet(staging).withColumn("invoice_date", checked).write.parquet(final)
    _switch(spark, f"{database}.user_purchase_staging", SEED_PURCHASE_SCHEMA, staging)
    _switch(spark, f"{database}.user_purchase", f"{SEED_PURCHASE_SCHEMA}, invoice_date timestamp_ntz", final)
    return spark.table(f"{database}.user_purchase")
