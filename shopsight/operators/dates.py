"""Invoice date text of the source export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.money import parse_invoice_date


def parse_invoice_dates(records: DataFrame, text_col: str = "invoice_date_str") -> DataFrame:
    """Each distinct non-empty date text with its parsed timestamp; unparseable text fails the query."""
    texts = records.select(F.col(text_col).alias("invoice_date_str")).where(
        F.col("invoice_date_str").isNotNull() & (F.col("invoice_date_str") != "")).distinct()
    parsed = parse_invoice_date("invoice_date_str")
    checked = F.when(parsed.isNull(), F.raise_error(
        F.concat(F.lit("unparseable invoice date: "), F.col("invoice_date_str")))).otherwise(parsed)
    return texts.select("invoice_date_str", checked.cast("timestamp_ntz").alias("invoice_date"))
