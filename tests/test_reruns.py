"""Jobs run again with other input. All rows and files are made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shopsight.plans.seed import seed_purchase_store
from shopsight.sinks.warehouse import METRICS_SCHEMA, create_metrics_table, insert_if_absent, read_metrics_table
from shopsight.streaming.metrics import PURCHASE_STREAM_SCHEMA
from shopsight.streaming.purchases import closed_days, read_daily_spend, start_daily_spend


def test_stored_metrics_survive_a_rerun_with_other_input(spark, scratch):
    def rows(*pairs):
        return spark.createDataFrame([(key, Decimal(value), 0, 1) for key, value in pairs], METRICS_SCHEMA)

    def stored():
        return {r.customer_id: int(r.amount_spent) for r in read_metrics_table(spark, table).collect()}

    table = f"{scratch}/table"
    create_metrics_table(rows((1, 1)), table)
    added = insert_if_absent(spark, rows((1, 5), (2, 2), (3, 3)), table, "r1")
    assert sorted(r.customer_id for r in added.collect()) == [2, 3]
    insert_if_absent(spark, rows((2, 99), (4, 4)), table, "r1")
    assert stored() == {1: 1, 2: 2, 3: 3, 4: 4}
    rows((5, 5)).selectExpr("*", "'r2-stopped' batch").write.mode("append").partitionBy("batch").parquet(f"{table}/rows")
    assert 5 not in stored()
    with pytest.raises(Exception, match="(?i)exists"):
        create_metrics_table(rows((7, 7)), table)
    assert 7 not in stored()


def test_seed_load_repeats_and_a_bad_file_changes_nothing(spark, tmp_path):
    export = tmp_path / "export"
    export.mkdir()
    header = "a,b,c,d,e,f,g,h\n"
    (export / "one.csv").write_text(header + "I1,S,x,1,1/2/2025 3:04,1.5,7,UK\n")
    store = str(tmp_path / "store")
    for _ in range(2):
        found = seed_purchase_store(spark, str(export), store, "seed_test").collect()
        assert [(r.invoice_number, r.invoice_date) for r in found] == [("I1", datetime(2025, 1, 2, 3, 4))]
    (export / "two.csv").write_text(header + "I2,S,x,1,not a date,1.5,7,UK\n")
    with pytest.raises(Exception, match="not a date"):
        seed_purchase_store(spark, str(export), store, "seed_test")
    assert spark.table("seed_test.user_purchase").count() == 1


def test_each_closed_day_is_written_once(spark, scratch):
    start = datetime(2025, 1, 1, 10)
    for batch, days in enumerate(([0, 0, 1], [2, 4], [0, 5, 8])):
        rows = [("I", "S", "x", 1, start + timedelta(days=d), Decimal(2), 1, "UK", 10 * batch + i) for i, d in enumerate(days)]
        spark.createDataFrame(rows, PURCHASE_STREAM_SCHEMA + ", arrival bigint").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        start_daily_spend(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state").awaitTermination()
    first = date(2025, 1, 1)
    closed = sorted(((r.day - first).days, r.lines) for r in closed_days(spark, f"{scratch}/out").collect())
    assert closed == [(0, 2), (1, 1), (2, 1), (4, 1), (5, 1)]
    assert {(r.day - first).days for r in read_daily_spend(spark, f"{scratch}/out").collect()} == {0, 1, 2, 4, 5, 8}
    assert spark.read.parquet(f"{scratch}/out/late").count() == 1
