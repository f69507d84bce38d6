"""Benchmark search against exact containment, and language prediction on held-out rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopsight.llm import language
from shopsight.llm.contamination import contained_items
from shopsight.llm.language import document_languages, identified, train
from shopsight.sources.tables import load_table


def shingles(text, width=5):
    words = (text or "").lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_contained_items_are_those_of_an_exact_search(spark):
    rng = random.Random(2)
    some = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    items = [(i, some(rng.choice([2, 3, 4, 6, 15, 40, 60]))) for i in range(40)]
    texts = [None, "", "w1"]
    for _ in range(150):
        inside = list(rng.choice(items)[1])
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            inside[rng.randrange(len(inside))] = "changed"
        texts.append(" ".join(some(rng.randrange(80)) + inside + some(rng.randrange(300))))
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[5]), (5, texts[5])], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in items] + [(90, None), (None, "w1"), (91, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in contained_items(docs, bench).collect()}
    want = {}
    for d, text in enumerate(texts):
        for i, words in items:
            item = shingles(" ".join(words))
            # Items of three or four words are searched as a whole, shorter ones only as whole documents.
            share = len(item & shingles(text, len(words) if 3 <= len(words) < 5 else 5)) / len(item)
            if share >= 0.8:
                want[d, i] = share
    assert found == want and len(want) > 50


def test_held_out_languages(spark, data_dir):
    docs = load_table(spark, f"{data_dir}/sf0.01", "documents").select("doc_id", "lang")
    found = document_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").filter("held_out").collect()
    assert len(found) > 150
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.93


def test_a_language_of_few_repeated_texts_is_learned(spark):
    german = [f"der Hund und das kleine Haus nummer {chr(97 + i)} stehen nicht weit von hier" for i in range(20)]
    rows = spark.range(60_000).selectExpr(f"element_at(array({str(german)[1:-1]}), int(id % 20) + 1) AS text", "'de' AS lang")
    english = [(f"the dog and the little house number {i} are not far from here", "en") for i in range(300)]
    network = train(rows.union(spark.createDataFrame(english, rows.schema)), documents=200)
    assert network.languages == ["de", "en"]
    asked = spark.createDataFrame([("die Kinder stehen nicht weit von hier",), ("the children are not far from here",)], "text string")
    assert {r.lang_pred for r in identified(asked, network).collect()} == {"de", "en"}


def test_odd_texts_and_tables(spark):
    network = train(spark.createDataFrame([("the cat and that", "en"), ("der Hund und das", "de"), (None, "en"), ("x", None)], "text string, lang string"))
    rows = [(1, None, 1), (2, "", 1), (3, "123 !?", 1), (4, "der " * 5000, 1)]
    found = {r.doc_id: (r.lang_pred, r.score) for r in identified(spark.createDataFrame(rows, "doc_id long, text string, score int"), network).collect()}
    assert [found[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3 and found[4][0] in ("de", "en")
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identified(nothing, train(nothing)).collect() == []
    assert contained_items(nothing, spark.createDataFrame([], "item_id long, text string")).collect() == []


def test_the_limit_for_unknown_text_heeds_every_labelled_document(spark, monkeypatch):
    """Texts wrongly found unknown raise the limit, wherever the hashes of their ids fall."""
    monkeypatch.setattr(language, "identified", lambda docs, network: docs)
    rare = (F.col("doc_id") < 200) & (
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) >= F.lit(1 << 29))
    judged = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang")).withColumns(
        {"lang_pred": F.when(rare, "und").otherwise("en"), "score": F.lit(0.99)})
    assert judged.filter("lang_pred = 'und'").count() > 41
    assert language.unknown_limit(judged, None) == pytest.approx(0.99)
