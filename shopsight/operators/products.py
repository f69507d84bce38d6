"""How products are bought and returned: credit notes traced to sales, and products that share baskets."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.workspace import reliable_checkpoint

CREDIT_COLUMNS = ("invoice_number", "stock_code", "customer_id", "quantity", "invoice_date")


def credit_note_matching(purchases: DataFrame) -> DataFrame:
    """Every credit note line with the customer's latest sale of the same product at or before its time.

    Of several invoices at that time the one with the smallest number counts. Both sale columns are NULL
    where there is no such sale, which includes lines without customer, product or time.

    Lines are first reduced to one row for each customer, product and time, and the latest sale is
    carried along these. So no credit line is ever paired with all sales of its product, and the many
    lines of a busy customer are small before they meet.
    """
    is_credit = F.col("invoice_number").startswith("C")
    keys = ["customer_id", "stock_code", "invoice_date"]
    complete = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull()
    credits = purchases.where(is_credit).select(*CREDIT_COLUMNS)

    sold = F.when(~is_credit, F.col("invoice_number"))
    times = (purchases.where(complete & (is_credit | (~is_credit & (F.col("quantity") > 0))))
             .groupBy(*keys).agg(F.min(sold).alias("sold"), F.bool_or(is_credit).alias("credited")))
    so_far = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_date")
    sale = F.when(F.col("sold").isNotNull(), F.struct(F.col("sold").alias("number"), F.col("invoice_date").alias("date")))
    latest = times.withColumn("sale", F.last(sale, ignorenulls=True).over(so_far)).where("credited").select(*keys, "sale")

    # Lines with a NULL key can't match; they stay out of the join, where they would all meet in one task.
    matched = credits.where(complete).join(latest, keys).select(
        *CREDIT_COLUMNS, F.col("sale.number").alias("sale_invoice_number"), F.col("sale.date").alias("sale_date"))
    return matched.union(credits.where(~complete).select(
        *CREDIT_COLUMNS, F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")))


def products_bought_together(purchases: DataFrame, min_support: str | Decimal = "0.001") -> DataFrame:
    """Pairs of products on at least ``min_support`` of all baskets, with how much more often than chance.

    A basket is the set of products on one invoice other than a credit note. ``lift`` is 1 for products
    bought independently of each other.

    A pair can't be more frequent than its rarer product, so products below the limit go before any
    pair is made. At most ``mean basket size / min_support`` products are left, however many baskets
    there are: this bounds both the broadcast and the pairs of the largest basket.
    """
    share = Decimal(min_support)
    if not 0 < share <= 1:
        raise ValueError("min_support must be above 0 and at most 1")
    baskets = reliable_checkpoint(
        purchases.where(~F.col("invoice_number").startswith("C") & F.col("stock_code").isNotNull())
        .groupBy("invoice_number").agg(F.collect_set("stock_code").alias("codes")))
    total = baskets.agg(F.count(F.lit(1)).alias("n"))
    frequent = reliable_checkpoint(
        baskets.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("with_code"))
        .crossJoin(F.broadcast(total)).where(F.col("with_code") >= F.lit(share) * F.col("n")))

    reduced = (baskets.select("invoice_number", F.explode("codes").alias("code"))
               .join(F.broadcast(frequent.select("code")), "code").groupBy("invoice_number")
               .agg(F.sort_array(F.collect_list("code")).alias("codes")))
    pairs = (reduced.select("codes", F.posexplode("codes").alias("at", "code_a"))
             .select("code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b"))
             .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("baskets")))
    a = frequent.select(F.col("code").alias("code_a"), F.col("with_code").alias("with_a"), "n")
    b = frequent.select(F.col("code").alias("code_b"), F.col("with_code").alias("with_b"))
    number = {x: F.col(x).cast("double") for x in ("baskets", "n", "with_a", "with_b")}
    return (pairs.join(F.broadcast(a), "code_a").join(F.broadcast(b), "code_b")
            .where(F.col("baskets") >= F.lit(share) * F.col("n"))
            .select("code_a", "code_b", "baskets", (number["baskets"] / number["n"]).alias("support"),
                    (number["baskets"] * number["n"] / (number["with_a"] * number["with_b"])).alias("lift")))
