"""Inputs that must be read whole, and keys and tokens with unusual line ends. All files are made up for the test."""

from __future__ import annotations

import pytest

from shopsight.functions.keys import review_customer_id
from shopsight.functions.text import keyword_flag
from shopsight.sources.files import prefix_record_counts, read_text_csv


def test_reviews_in_sub_folders_are_read_and_bad_records_fail(spark, tmp_path):
    folder = tmp_path / "raw" / "movie_review"
    (folder / "may 2025").mkdir(parents=True)
    (folder / "a.csv").write_text("cid,review_str\n1,fine\n")
    (folder / "may 2025" / "b+c d.csv").write_text("cid,review_str\n2,good\n3,bad\n")
    assert sorted(r.cid for r in read_text_csv(spark, str(folder)).collect()) == ["1", "2", "3"]
    counts = {r.path: r.records for r in prefix_record_counts(spark, str(tmp_path), "raw/movie_review").collect()}
    assert counts == {"raw/movie_review/a.csv": 1, "raw/movie_review/may 2025/b+c d.csv": 2}
    (folder / "bad.csv").write_text("cid,review_str\n4,one,too many\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_text_csv(spark, str(folder)).collect()


def test_line_ends_that_are_not_separators(spark):
    rows = [("123\n", "good \u2028"), ("123", "good \u0085"), (" 7 ", "good \u2029")]
    found = spark.createDataFrame(rows, "cid string, review_str string").select(
        review_customer_id().alias("key"), keyword_flag("review_str", "good").alias("flag")).collect()
    assert [r.key for r in found] == [None, 123, 7]
    assert all(r.flag for r in found)
