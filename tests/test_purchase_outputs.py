"""What jobs write must hold every input row, and failures must show. All files are made up for the test."""

from __future__ import annotations

import os
import subprocess
import sys
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from shopsight.commands import classify_reviews, daily_run
from shopsight.operators.metrics import purchase_review_pairs
from shopsight.plans import jobs
from shopsight.sinks.warehouse import METRICS_SCHEMA, create_metrics_table, read_metrics_table
from shopsight.sources.files import PURCHASE_SCHEMA
from shopsight.sources.objects import landing_file_validation
from shopsight.streaming.purchases import read_clean, read_quarantine, start_purchase_quarantine
from shopsight.streaming.reviews import read_output, start_review_classification

DAY = datetime(2025, 3, 1, 9, 5, 7)
ROWS = [("1", "a", "", 1, DAY, Decimal("1.250"), 7, ""), ("1", "a", None, 1, None, None, 7, None), (None, "", ' "x",\n\\N ', None, DAY, Decimal(0), None, "NULL"),
        ("", None, "\\", 2, DAY, Decimal("-1"), 7, '""')] * 2


def test_extract_tells_empty_text_from_null(spark, scratch):
    source = spark.createDataFrame(ROWS, PURCHASE_SCHEMA)
    assert Counter(map(tuple, jobs.extract_purchases(spark, source, jobs.Lake(scratch)).collect())) == Counter(ROWS)


def test_extract_with_a_fractional_customer_id_fails(spark, tmp_path):
    lake = jobs.Lake(str(tmp_path))
    (tmp_path / "raw/user_purchase").mkdir(parents=True)
    line = "1,a,b,1,2025-03-01 09:05:07,1.5,{},x\n"
    head = "invoice_number,stock_code,detail,quantity,invoice_date,unit_price,customer_id,country\n"
    (tmp_path / "raw/user_purchase/a.csv").write_text(head + line.format("1012345.0") + line.format(""))
    assert {r.customer_id for r in jobs.read_purchase_extract(spark, lake.raw_purchases).collect()} == {1012345, None}
    (tmp_path / "raw/user_purchase/b.csv").write_text(head + line.format("1012345.6"))
    with pytest.raises(Exception, match="not a customer id: 1012345.6"):
        jobs.read_purchase_extract(spark, lake.raw_purchases).collect()


@pytest.mark.parametrize("rows", [ROWS, [], ROWS[:1]])
def test_usable_and_quarantined_lines_are_the_input(spark, scratch, rows):
    jobs.split_purchases(spark.createDataFrame(rows, PURCHASE_SCHEMA), f"{scratch}/split")
    usable = [tuple(r) for r in jobs.read_usable_purchases(spark, f"{scratch}/split").collect()]
    quarantined = [tuple(r) for r in jobs.read_quarantined_purchases(spark, f"{scratch}/split").collect()]
    assert Counter(usable + [r[:-1] for r in quarantined]) == Counter(rows)
    assert {(r[6] is None, r[-1]) for r in quarantined} <= {(True, "no_customer"), (False, "no_amount")}
    assert all(None not in (r[3], r[5], r[6]) for r in usable)


def test_streamed_lines_are_split_without_loss(spark, scratch):
    spark.createDataFrame(ROWS, PURCHASE_SCHEMA).write.parquet(f"{scratch}/in")
    start_purchase_quarantine(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    found = [tuple(r) for r in read_clean(spark, f"{scratch}/out").collect()]
    found += [tuple(r)[:8] for r in read_quarantine(spark, f"{scratch}/out").collect()]
    assert Counter(found) == Counter(ROWS)


def test_streamed_reviews_come_from_sub_folders_and_a_bad_record_stops_the_job(spark, tmp_path):
    raw, out = tmp_path / "raw", str(tmp_path / "out")
    (raw / "may").mkdir(parents=True)
    (raw / "a.csv").write_text("cid,review_str\n1,so good\n")
    (raw / "may/b.csv").write_text('cid,review_str\n2,"two\nlines"\n')
    start_review_classification(spark, str(raw), out, str(tmp_path / "checkpoint"), "run").awaitTermination()
    assert sorted(map(tuple, read_output(spark, out).collect())) == [("1", True, "run"), ("2", False, "run")]
    (raw / "may/c.csv").write_text("cid,review_str\n3,one,too many\n")
    with pytest.raises(Exception, match="(?i)malformed|failed"):
        start_review_classification(spark, str(raw), out, str(tmp_path / "checkpoint"), "run").awaitTermination()


def test_header_of_reviews_in_sub_folders(spark):
    rows = [("raw/movie_review/may/a.csv", "cid,review_str\n"), ("raw/movie_review_old/a.csv", "cid,review_str\n")]
    found = landing_file_validation(spark.createDataFrame(rows, "path string, body string")).collect()
    assert [r.header_ok for r in found] == [True, False]


def test_pairs_of_a_busy_customer_are_complete(spark):
    lines = [("1", "a", None, i, None, Decimal(1), 1 if i % 3 else i, None) for i in range(300)] + [("1", "a", None, 0, None, None, None, None)]
    reviews = [(i, str(i % 40), "good" if i % 2 else "bad") for i in range(200)] + [(999, "1", None)]
    found = Counter(map(tuple, purchase_review_pairs(spark.createDataFrame(lines, PURCHASE_SCHEMA),
                                                     spark.createDataFrame(reviews, "review_id long, cid string, review_str string"), copies_at_once=2).collect()))
    flag = {"good": True, "bad": False, None: None}
    assert found == Counter((x[6], x[3], x[5], flag[r[2]]) for x in lines for r in reviews if str(x[6]) == r[1])


def test_daily_run_command(spark, tmp_path):
    (tmp_path / "incoming/may").mkdir(parents=True)
    (tmp_path / "incoming/may/a.csv").write_text("cid,review_str\n7,so good\n8,bad\n")
    spark.createDataFrame(ROWS + [("1", "a", None, 2, DAY, Decimal(3), 8, None)], PURCHASE_SCHEMA).write.parquet(str(tmp_path / "purchases"))
    table = str(tmp_path / "table")
    create_metrics_table(spark.createDataFrame([(7, Decimal(5), 1, 1)], METRICS_SCHEMA), table)

    def run(*more, reviews="incoming"):
        daily_run.main(["--purchases", str(tmp_path / "purchases"), "--reviews", str(tmp_path / reviews), "--lake", str(tmp_path / "lake"), *more])

    def stored():
        return sorted(map(tuple, read_metrics_table(spark, table).collect()))

    run("--run-id", "1", "--mode", "export")
    assert len(stored()) == 1 and spark.read.parquet(jobs.Lake(str(tmp_path / "lake")).average_spend).count() == 1
    for more in (["--table", table], ["--table", table, "--run-id", ""], ["--run-id", "1"], ["--table", table, "--run-id", "1", "--mode", "weekly"]):
        with pytest.raises(SystemExit) as ended:
            run(*more)
        assert ended.value.code == 2
    with pytest.raises(Exception, match="(?i)not.exist"):
        run("--table", table, "--run-id", "1", reviews="nowhere")
    assert len(stored()) == 1
    for run_id in ("2", "3"):
        run("--table", table, "--run-id", run_id)
        assert stored() == [(7, Decimal(5), 1, 1), (8, Decimal(6), 0, 1)]


@pytest.mark.parametrize("command", [classify_reviews, daily_run])
def test_failed_commands_end_with_an_error_status(command, tmp_path):
    folders = {classify_reviews: ["--input", "nowhere", "--output", "out"], daily_run: ["--purchases", "nowhere", "--reviews", "nowhere", "--lake", "lake", "--table", "table"]}
    root = os.path.dirname(os.path.dirname(os.path.dirname(command.__file__)))
    environment = os.environ | {"PYTHONPATH": root, "PYSPARK_SUBMIT_ARGS": "--master local[1] --conf spark.ui.enabled=false pyspark-shell"}
    ended = subprocess.run([sys.executable, command.__file__, *folders[command], "--run-id", "1"], cwd=tmp_path, env=environment, capture_output=True, timeout=120)
    assert ended.returncode != 0 and b"nowhere" in ended.stderr and not os.listdir(tmp_path)
