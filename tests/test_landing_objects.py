"""Checks of raw CSV objects against Python's own parser. All files, broken ones included, are made up for the test."""

from __future__ import annotations

import csv
import io
import random

from shopsight.sources.objects import landing_file_validation


def parsed(body):
    records = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    try:
        strict = [r for r in csv.reader(io.StringIO(body, newline=""), strict=True) if r]
        return max(len(records) - 1, 0), len({len(r) for r in strict}) <= 1
    except csv.Error:
        return max(len(records) - 1, 0), False


def test_objects_are_judged_as_a_parser_does(spark):
    rng = random.Random(5)
    bodies = ["", 'a,b\n1,5" pipe\n', 'a,b\r\n1,"x\r\ny ""z"", "\r\n\r\n', 'a,b\n1,"x"y\n', 'a,b\n1,"']
    bodies += ["".join(rng.choice(['"', '"', ",", "\n", "\r\n", "x", " "]) for _ in range(rng.randrange(16))) for _ in range(3000)]
    rows = [(f"raw/movie_review/{i}.csv", body) for i, body in enumerate(bodies)]
    found = {r.path: (r.records, r.well_formed) for r in landing_file_validation(spark.createDataFrame(rows, "path string, body string")).collect()}
    assert [(body, found[path]) for path, body in rows if found[path] != parsed(body)] == []


def test_large_objects_are_judged_too(spark):
    head = "cid,review_str\n"
    rows = [("raw/movie_review/open.csv", head + '1,"' + "long, text\n" * 100_000), ("raw/movie_review/closed.csv", head + '1,"' + 'a ""b""\n' * 100_000 + '"\n'),
            ("raw/movie_review/_SUCCESS", "")]
    found = {r.path.rsplit("/", 1)[1]: tuple(r)[1:] for r in landing_file_validation(spark.createDataFrame(rows, "path string, body string")).collect()}
    assert found == {"open.csv": ("data", True, 1, False), "closed.csv": ("data", True, 1, True), "_SUCCESS": ("marker", None, None, None)}
