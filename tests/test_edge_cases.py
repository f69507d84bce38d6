"""Hand-computed cases: fan-out metrics, bins, dates, CSV round trips, insert-if-absent, salting."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopsight.functions.money import parse_invoice_date, spend_bin
from shopsight.operators.metrics import behaviour_metrics, purchase_review_pairs
from shopsight.operators.reports import average_spend, spending_distribution
from shopsight.sinks.warehouse import create_metrics_table, insert_if_absent, read_metrics_table
from shopsight.sources.files import read_text_csv

PURCHASE_SCHEMA = "customer_id int, quantity int, unit_price decimal(8,3)"
REVIEW_SCHEMA = "review_id bigint, cid string, review_str string"


def _small(spark):
    # Purchases and reviews made up for the test.
    purchases = spark.createDataFrame([
        (1, 2, Decimal("10")), (1, 1, Decimal("5.5")), (2, -3, Decimal("4")), (3, 1, Decimal("7")),
        (5, None, Decimal("2")), (6, 1000, Decimal("10")), (None, 9, Decimal("1")),
    ], PURCHASE_SCHEMA)
    reviews = spark.createDataFrame([
        (1, "1", "A GOOD film"), (2, " 01 ", "good."), (3, "1", "not good"), (4, "2", "dull"),
        (5, "4", "good"), (6, "5", "so\tgood"), (7, "6", "goodness"), (8, None, "good"), (9, "1.0", "good"),
    ], REVIEW_SCHEMA)
    return purchases, reviews


def test_fan_out_metrics_by_hand(spark):
    purchases, reviews = _small(spark)
    got = {r["customer_id"]: (r["amount_spent"], r["num_positive_reviews"], r["num_reviews"])
           for r in behaviour_metrics(purchases, reviews).collect()}
    assert got == {
        1: (Decimal("76.5000"), 4, 6),
        2: (Decimal("-12.0000"), 0, 1),
        5: (None, 1, 1),
        6: (Decimal("10000.0000"), 0, 1),
    }


def test_dashboard_over_small_metrics(spark):
    purchases, reviews = _small(spark)
    m = behaviour_metrics(purchases, reviews)
    assert average_spend(m).first()["average_spent"] == pytest.approx(3354.8333333)
    assert [tuple(r) for r in spending_distribution(m).collect()] == [
        ("0-9999", 2), ("10000-19999", 1), ("90000+", 1)]


def test_pairs_of_a_busy_customer_are_whole(spark):
    purchases, reviews = _small(spark)
    hot = spark.createDataFrame([(7, q, Decimal("1.5")) for q in range(40)], PURCHASE_SCHEMA)
    hot_reviews = spark.createDataFrame([(100 + i, "7", "good" if i % 3 else "bad") for i in range(25)],
                                        REVIEW_SCHEMA)
    p, r = purchases.unionByName(hot), reviews.unionByName(hot_reviews)
    chunked = purchase_review_pairs(p, r, copies_at_once=8)
    direct = purchase_review_pairs(p, r)
    cols = ["customer_id", "quantity", "unit_price", "positive_review"]
    a = chunked.groupBy(*cols).count().collect()
    b = direct.groupBy(*cols).count().collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert chunked.where("customer_id = 7").count() == 40 * 25
    assert chunked.where("customer_id = 7 and positive_review").count() == 40 * 16


def test_bin_edges(spark):
    values = [("-5",), ("0",), ("9999.99",), ("10000",), ("89999.99",), ("90000",), (None,)]
    df = spark.createDataFrame(values, "a string").select(F.col("a").cast("decimal(20,4)").alias("a"))
    got = [r[0] for r in df.select(spend_bin("a")).collect()]
    assert got == ["0-9999", "0-9999", "0-9999", "10000-19999", "80000-89999", "90000+", "90000+"]
    nan = spark.createDataFrame([(float("nan"),)], "a double").select(spend_bin("a")).first()[0]
    assert nan == "90000+"


def test_invoice_date_parsing(spark):
    df = spark.createDataFrame([("12/1/2010 8:26",), ("12/01/2010 08:26",)], "t string")
    got = {r[0] for r in df.select(parse_invoice_date("t")).collect()}
    assert got == {dt.datetime(2010, 12, 1, 8, 26)}
    for bad in ("13/1/2010 8:26", "12/1/10 8:26"):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "t string").select(parse_invoice_date("t")).collect()


def test_insert_if_absent_first_write_wins(spark, tmp_path):
    uri = str(tmp_path / "table")
    schema = "customer_id bigint, amount_spent decimal(20,4), num_positive_reviews bigint, num_reviews bigint"
    create_metrics_table(spark.createDataFrame([(1, Decimal("1.0"), 1, 1)], schema), uri)
    batch = spark.createDataFrame([(1, Decimal("9.0"), 9, 9), (2, Decimal("2.0"), 2, 2)], schema)
    insert_if_absent(spark, batch, uri, "run-1")
    first = sorted(map(tuple, read_metrics_table(spark, uri).collect()))
    assert first == [(1, Decimal("1.0000"), 1, 1), (2, Decimal("2.0000"), 2, 2)]
    insert_if_absent(spark, batch, uri, "run-1")
    insert_if_absent(spark, batch, uri, "run-2")
    assert sorted(map(tuple, read_metrics_table(spark, uri).collect())) == first
    with pytest.raises(ValueError):
        insert_if_absent(spark, batch.unionByName(batch), uri, "run-3")
    with pytest.raises(ValueError):
        insert_if_absent(spark, spark.createDataFrame([(None, None, 0, 0)], schema), uri, "run-4")
