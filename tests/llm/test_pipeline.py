"""The whole pipeline on a small corpus. Secrets here are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from shopsight.sources.tables import load_table


def test_stages_keep_clean_documents_and_act_on_the_others(spark, data_dir, tmp_path):
    real = load_table(spark, f"{data_dir}/sf0.001", "documents")
    words = " ".join(f"word{i}" for i in range(60))
    leak = load_table(spark, f"{data_dir}/sf0.001", "benchmark").orderBy("item_id").first().text
    rows = [(9001, None), (9002, " 12 "), (9003, words), (9004, words + " more"), (9005, "before " + leak + " after"),
            (9006, "here password = 'abcDEF123456789' and 0123456789abcdef0123 stop")]
    planted = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], real.schema)
    real.union(planted).write.parquet(f"{tmp_path}/documents.parquet")
    load_table(spark, f"{data_dir}/sf0.001", "benchmark").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not {9001, 9002, 9004, 9005} & set(found)
    assert found[9003].text == words and len(found[9003].piece_ids) > 60
    assert found[9006].text == "here <secret>' and <secret> stop"
    assert len(found) > 100


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "the cat sat here", None), (2, "der Hund schl\u00e4ft", None), (3, " 12 ", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()) == [1, 2]


def test_documents_in_no_known_language_go_and_the_others_stay(spark, data_dir):
    real = load_table(spark, f"{data_dir}/sf0.01", "documents").select("doc_id", "text", "lang")
    rng = random.Random(3)
    # Made-up texts of random letters.
    noise = [(-1 - i, "".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(900)), None) for i in range(40)]
    kept = corpus_pipeline.identify_language(spark, real.union(spark.createDataFrame(noise, real.schema)), "")
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    clean = {r.doc_id for r in real.filter(F.col("text").rlike(r"\p{L}")).select("doc_id").collect()}
    assert clean <= ids and len(ids - clean) <= 4
