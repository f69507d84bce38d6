"""Tokenizer and keyword rules, checked against Spark ML's transformers and hand cases."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from shopsight.functions.text import english_stop_words, keyword_flag, remove_stop_words, tokenize
from shopsight.operators.reviews import classify_reviews


def test_stop_words_are_spark_defaults(spark):
    assert list(english_stop_words()) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(english_stop_words()) == 181


CASES = [
    ("GOOD film", ["good", "film"], ["good", "film"], True),
    ("good.", ["good."], ["good."], False),
    ("goodness", ["goodness"], ["goodness"], False),
    ("good<br />", ["good<br", "/>"], ["good<br", "/>"], False),
    ("not good", ["not", "good"], ["good"], True),
    ("a  good\tone ", ["a", "", "good", "one"], ["", "good", "one"], True),
    ("the a\ngood", ["the", "a", "good"], ["good"], True),
    (" good", ["", "good"], ["", "good"], True),
    ("x\x0bgood", ["x", "good"], ["x", "good"], True),
    ("so\xa0good", ["so\xa0good"], ["so\xa0good"], False),
    ("", [""], [""], False),
    ("   ", [], [], False),
    ("line\r\ngood\r\n", ["line", "", "good"], ["line", "", "good"], True),
    (None, None, None, None),
]


def test_hand_cases(spark):
    df = spark.createDataFrame([(t,) for t, *_ in CASES], "review_str string")
    out = df.select(tokenize("review_str").alias("t"),
                    remove_stop_words(tokenize("review_str")).alias("c"),
                    keyword_flag("review_str", "good").alias("f")).collect()
    for (text, tokens, clean, flag), row in zip(CASES, out):
        assert (row.t, row.c, row.f) == (tokens, clean, flag), text


def test_keyword_rules(spark):
    df = spark.createDataFrame([("Not this one",), ("GREAT",)], "review_str string")
    row = df.select(keyword_flag("review_str", "NOT").alias("stop"),
                    keyword_flag("review_str", "Great").alias("upper")).collect()
    assert [r.stop for r in row] == [False, False]
    assert [r.upper for r in row] == [False, True]
    with pytest.raises(ValueError):
        keyword_flag("review_str", "")
    with pytest.raises(ValueError):
        classify_reviews(df.withColumn("cid", F.lit("1")), run_id="")


texts = st.text(alphabet=st.sampled_from(list("goodNOT tx.\t\n\r\x0b\x0c\xa0<>éÉ")), max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_matches_spark_ml(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, review_str string")
    ml = StopWordsRemover(inputCol="tok", outputCol="clean").transform(
        Tokenizer(inputCol="review_str", outputCol="tok").transform(df))
    ours = df.select("i", tokenize("review_str").alias("t"),
                     remove_stop_words(tokenize("review_str")).alias("c"),
                     keyword_flag("review_str", "good").alias("f"))
    theirs = ml.select("i", "tok", "clean", F.array_contains("clean", "good").alias("f"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, theirs.collect()))
