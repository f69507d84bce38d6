"""Purchase-side reports: data quality, invoices, countries, calendar and rankings.

Amounts are exact: ``quantity * unit_price`` is ``decimal(19,3)`` and its sums
are ``decimal(29,3)``. NULL products are skipped by ``sum``; a group whose
every product is NULL sums to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.money import line_amount

PURCHASE_COLUMNS = ("invoice_number", "stock_code", "detail", "quantity", "invoice_date",
                    "unit_price", "customer_id", "country")

# Data-quality rules, in report order.
QUALITY_RULES = (
    "null_customer_id", "null_quantity", "null_unit_price", "null_detail", "null_country",
    "null_invoice_date", "non_positive_price", "negative_quantity_outside_cancellation", "repeated_row",
)


def is_cancellation(invoice_number: Column | str = "invoice_number") -> Column:
    """Credit notes have an invoice number starting with an upper-case ``C``."""
    c = F.col(invoice_number) if isinstance(invoice_number, str) else invoice_number
    return F.coalesce(c.startswith("C"), F.lit(False))


def _rule_flags() -> list[Column]:
    return [
        F.col("customer_id").isNull(),
        F.col("quantity").isNull(),
        F.col("unit_price").isNull(),
        F.col("detail").isNull(),
        F.col("country").isNull(),
        F.col("invoice_date").isNull(),
        F.coalesce(F.col("unit_price") <= 0, F.lit(False)),
        F.coalesce((F.col("quantity") < 0) & ~is_cancellation(), F.lit(False)),
    ]


def purchase_quality_report(purchases: DataFrame) -> DataFrame:
    """Rows breaking each data-quality rule; all nine rules are always reported.

    Exact copies are found by grouping on every column (NULL equals NULL),
    which collapses copies map-side; the rule counts are then weighted sums
    over the distinct rows, so the whole report needs one shuffle.
    """
    grouped = purchases.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    sums = [F.sum(F.when(flag, F.col("k")).otherwise(0)).alias(rule)
            for rule, flag in zip(QUALITY_RULES, _rule_flags())]
    sums.append(F.sum(F.col("k") - 1).alias("repeated_row"))
    totals = grouped.agg(*sums)
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("rows"))
                      for r in QUALITY_RULES])
    return totals.select(F.inline(pairs))


def quarantine_reason() -> Column:
    """``no_customer``, ``no_amount`` or NULL for a usable line."""
    return (F.when(F.col("customer_id").isNull(), F.lit("no_customer"))
            .when(F.col("quantity").isNull() | F.col("unit_price").isNull(), F.lit("no_amount")))


def purchase_quarantine(purchases: DataFrame) -> DataFrame:
    """Quarantined lines, unchanged, with the reason they cannot feed spend metrics."""
    return (purchases.select(*PURCHASE_COLUMNS, quarantine_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def duplicate_purchase_lines(purchases: DataFrame) -> DataFrame:
    """Distinct line values occurring at least twice, with their number of copies."""
    return (purchases.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def invoice_totals(purchases: DataFrame) -> DataFrame:
    """Lines, exact value and earliest time of each invoice, marking credit notes."""
    return (
        purchases.groupBy("invoice_number")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).alias("amount"),
             F.min("invoice_date").alias("invoice_date"))
        .select("invoice_number", "lines", "amount", "invoice_date",
                is_cancellation().alias("is_cancellation"))
    )


def cancellations_by_customer(purchases: DataFrame) -> DataFrame:
    """Cancelled lines, credit notes and cancelled value per customer."""
    return (
        purchases.where(F.col("customer_id").isNotNull() & F.col("invoice_number").startswith("C"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("cancelled_lines"),
             F.count_distinct("invoice_number").alias("cancelled_invoices"),
             F.sum(line_amount()).alias("cancelled_amount"))
    )


def country_spend(purchases: DataFrame) -> DataFrame:
    """Lines, distinct customers and exact spend per stored country value."""
    return purchases.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("customers"),
        F.sum(line_amount()).alias("amount"))


def monthly_spend(purchases: DataFrame) -> DataFrame:
    """Lines, invoices, active customers and spend per calendar month (``yyyy-MM``)."""
    return (
        purchases.where(F.col("invoice_date").isNotNull())
        .groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_number").alias("invoices"),
             F.count_distinct("customer_id").alias("customers"), F.sum(line_amount()).alias("amount"))
    )


def daily_spend(purchases: DataFrame) -> DataFrame:
    """Lines and spend per calendar day of the invoice time, late lines included."""
    return (
        purchases.where(F.col("invoice_date").isNotNull())
        .groupBy(F.to_date("invoice_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).alias("amount"))
    )


def customer_country_conflicts(purchases: DataFrame) -> DataFrame:
    """Customers recorded under two or more distinct countries."""
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("country").alias("countries"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("countries") >= 2)
    )


def normalize_description(detail: Column | str = "detail") -> Column:
    """Trim, collapse inner white-space runs to one space and upper-case (Unicode-aware)."""
    c = F.col(detail) if isinstance(detail, str) else detail
    collapsed = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.upper(F.regexp_replace(collapsed, r"^ | $", ""))


def product_description_variants(purchases: DataFrame) -> DataFrame:
    """Product codes with two or more distinct descriptions, before and after normalising."""
    return (
        purchases.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(F.count_distinct("detail").alias("variants"),
             F.count_distinct(normalize_description()).alias("normalized_variants"))
        .where(F.col("variants") >= 2)
    )


def customer_purchase_span(purchases: DataFrame) -> DataFrame:
    """First and last purchase, invoices and active days per customer."""
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("invoice_date").alias("first_purchase"), F.max("invoice_date").alias("last_purchase"),
             F.count_distinct("invoice_number").alias("invoices"),
             F.count_distinct(F.to_date("invoice_date")).alias("active_days"))
    )


def top_k_with_ties(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Rows whose rank by ``value_col`` (descending, ties share a rank) is at most ``k``.

    The k-th largest value is found with a distributed top-k (each task keeps
    only its k best rows), so no task ever sorts the whole input. All rows at
    or above that value are kept, and the ranks are computed over that small set.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    candidates = df.where(F.col(value_col).isNotNull())
    cut = candidates.orderBy(F.col(value_col).desc()).limit(k).agg(F.min(value_col).alias("cut"))
    kept = candidates.join(F.broadcast(cut), F.col(value_col) >= F.col("cut")).drop("cut")
    return kept.withColumn("rank", F.rank().over(Window.orderBy(F.col(value_col).desc())).cast("int"))


def top_customers_by_spend(purchases: DataFrame, k: int = 20) -> DataFrame:
    """Customers with the highest exact spend, ranked; ties at the cut are kept."""
    amounts = (purchases.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.sum(line_amount()).alias("amount")))
    return top_k_with_ties(amounts, "amount", k).select("customer_id", "amount", "rank")


def top_products_by_quantity(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Products with the largest net quantity (credit notes netted off), ranked with ties kept."""
    qty = (purchases.where(F.col("stock_code").isNotNull())
           .groupBy("stock_code").agg(F.sum("quantity").cast("bigint").alias("quantity")))
    return top_k_with_ties(qty, "quantity", k).select("stock_code", "quantity", "rank")


def late_purchase_lines(purchases: DataFrame, max_lag_seconds: int = 172_800,
                        block_rows: int = 1_000_000) -> DataFrame:
    """Lines whose invoice time is more than ``max_lag_seconds`` older than any line stored before them.

    Table order is file path order, then row order within a file; ``position``
    is the 1-based place in that order. ``purchases`` must be a Parquet scan so
    that each row's file and row index are known. The running maximum is built
    from blocks of ``block_rows`` consecutive rows: block summaries carry the
    maximum into each block, and each block finishes its own running maximum
    in a window of bounded size. The block summaries (one row per block) are
    joined back without a broadcast hint; adaptive execution broadcasts them
    only when their measured size is small.
    """
    rows = purchases.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index"),
        "invoice_number", "invoice_date",
    ).withColumn("blk", F.floor(F.col("row_index") / F.lit(block_rows)))
    blocks = rows.groupBy("file", "blk").agg(
        F.count(F.lit(1)).alias("n"), F.max("invoice_date").alias("blk_max"))
    before = Window.orderBy("file", "blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(
        "file", "blk",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.max("blk_max").over(before).alias("max_before"),
    )
    within = Window.partitionBy("file", "blk").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    scored = (
        rows.join(carry, ["file", "blk"])
        .withColumn("prior_max", F.greatest(F.col("max_before"), F.max("invoice_date").over(within)))
        .withColumn("lag_seconds", F.expr("timestampdiff(SECOND, invoice_date, prior_max)"))
    )
    late = F.col("invoice_date") < F.col("prior_max") - F.expr(f"INTERVAL {int(max_lag_seconds)} SECONDS")
    return scored.where(late).select(
        (F.col("rows_before") + F.col("row_index") - F.col("blk") * block_rows + 1).cast("bigint").alias("position"),
        "invoice_number", "invoice_date", F.col("lag_seconds").cast("bigint").alias("lag_seconds"))
