"""Metrics of past days and alerts on late invoices, against calculations over the whole tables."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from shopsight.operators.metrics import behaviour_metrics
from shopsight.plans import history
from shopsight.streaming import invoices

PURCHASES = "invoice_number string, stock_code string, detail string, quantity int, invoice_date timestamp_ntz, unit_price decimal(8,3), customer_id int, country string"


def test_history_equals_the_metrics_of_each_day(spark, data_dir, scratch):
    tables = [spark.read.parquet(f"{data_dir}/odd/{x}.parquet") for x in ("user_purchase", "movie_review", "invoice_arrivals", "review_arrivals")]
    added = history.added_by_day(*tables)
    store = f"{scratch}/history"
    middle = F.col("day") < F.lit("2025-07-01").cast("date")
    history.add_days(added.where(~middle), store)
    history.add_days(added.where(middle), store)
    ranges = sorted(map(tuple, history.metrics_history(spark, store).collect()), key=lambda r: r[:2])
    history.add_days(added.where("day BETWEEN '2025-06-01' AND '2025-09-01'"), store)
    assert sorted(map(tuple, history.metrics_history(spark, store).collect()), key=lambda r: r[:2]) == ranges

    purchases, reviews, invoice_arrivals, review_arrivals = tables
    arrived = {}  # the session is in UTC
    for day in ("2025-01-20", "2025-06-30", "2025-10-05", "2026-12-31"):
        received = F.to_date("received_at") <= F.lit(day).cast("date")
        arrived[day] = behaviour_metrics(purchases.join(invoice_arrivals.where(received), "invoice_number", "left_semi"),
                                         reviews.join(review_arrivals.where(received), "review_id", "left_semi"))
    for day, metrics in arrived.items():
        wanted = set(map(tuple, metrics.collect()))
        assert set(map(tuple, history.metrics_on(spark, store, day).collect())) == wanted
        at = date.fromisoformat(day)
        assert {(r[0], *r[3:]) for r in ranges if r[1] <= at and (r[2] is None or at < r[2])} == wanted
    for before, after in zip(ranges, ranges[1:]):
        if before[0] == after[0]:
            assert before[2] == after[1] and before[3:] != after[3:]
        else:
            assert before[2] is None


def test_a_day_that_changes_no_metric_starts_no_range(spark, scratch):
    day = datetime(2025, 3, 1, 12)
    purchases = [(str(i), "a", None, q, day, Decimal(2), 1, None) for i, q in enumerate((1, 0, 3))]
    arrivals = [(str(i), day + timedelta(days=i)) for i in range(3)]
    reviews, received = [(1, "1", "bad")], [(1, day - timedelta(days=3))]
    added = history.added_by_day(spark.createDataFrame(purchases, PURCHASES), spark.createDataFrame(reviews, "review_id long, cid string, review_str string"),
                                 spark.createDataFrame(arrivals, "invoice_number string, received_at timestamp"),
                                 spark.createDataFrame(received, "review_id long, received_at timestamp"))
    store = f"{scratch}/history"
    history.add_days(added, store)
    found = sorted(map(tuple, history.metrics_history(spark, store).collect()), key=lambda r: r[1])
    # A line of amount 0 raises the number of joined reviews, so here each day counts; without lines there is no metric.
    assert [(r[1].day, r[2] and r[2].day, r[3], r[5]) for r in found] == [(1, 2, 2, 1), (2, 3, 2, 2), (3, None, 8, 3)]
    history.add_days(spark.createDataFrame([(1, 0, Decimal(0), 0, 0, date(2025, 3, 9))], history.ADDED_SCHEMA), store)
    assert sorted(map(tuple, history.metrics_history(spark, store).collect()), key=lambda r: r[1]) == found


def test_alerts_equal_the_whole_tables_after_restarts(spark, scratch):
    day = datetime(2025, 5, 1)
    lines, arrivals = [], []
    for i in range(60):
        for k in range(i % 4 + 1):
            price = None if i % 7 == 0 else Decimal("1.5")
            lines.append((str(i), "a", None, k, None if i % 11 == 0 else day + timedelta(hours=k), price, 1, None))
        if i % 9:
            arrivals.append((str(i), day + timedelta(hours=48, microseconds=[-1, 0, 1][i % 3])))
    lines += [(None, "a", None, 1, day, Decimal(1), 1, None)] * 2
    arrivals += [("unknown", day + timedelta(days=9))]
    # Lines of one invoice are spread over the files, and either side of an invoice may come first.
    for step in range(3):
        spark.createDataFrame(lines[step::3], PURCHASES).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        part = arrivals[(2 - step)::3]
        spark.createDataFrame(part, invoices.ARRIVAL_STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/arrivals")
        query = invoices.start_late_invoice_alerts(spark, f"{scratch}/lines", f"{scratch}/arrivals", f"{scratch}/alerts", f"{scratch}/checkpoint")
        query.awaitTermination()
        seen = {r.invoice_number for r in invoices.read_alerts(spark, f"{scratch}/alerts").collect()}
        assert seen
    wanted = {}
    received = dict(arrivals)
    for number in {r[0] for r in lines} & received.keys():
        own = [r for r in lines if r[0] == number]
        dates, amounts = [r[4] for r in own if r[4]], [r[3] * r[5] for r in own if r[5] is not None]
        if dates and received[number] - min(dates) > timedelta(hours=48):
            wanted[number] = (number, min(dates), received[number], len(own), sum(amounts) if amounts else None)
    found = list(map(tuple, invoices.read_alerts(spark, f"{scratch}/alerts").collect()))
    assert Counter(found) == Counter(wanted.values()) and len(found) > 10


def test_late_invoices_do_not_depend_on_the_session_time_zone(spark):
    rows = spark.createDataFrame([("1", "a", None, 1, datetime(2025, 3, 29, 12), Decimal(1), 1, None)], PURCHASES)
    times = spark.sql("SELECT '1' AS invoice_number, TIMESTAMP'2025-03-31 12:00:00.000001 UTC' AS received_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "Europe/Berlin", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert invoices.late_invoices(rows, times).count() == 1
            assert invoices.late_invoices(rows, times, "172801 seconds").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
