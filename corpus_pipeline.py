"""Prepare a corpus of documents for training, stage by stage.

Each stage takes the documents that the one before it kept. ``run`` writes what a stage
returns and reads it again, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm import contamination, language, pieces, secrets, similar_sets
from shopsight.llm.scratch import written
from shopsight.sources.tables import load_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that the network finds to be in no known language.

    How sure the network must be follows from labelled documents that it was not trained on.
    Where no document has a language label, nothing can be learned, and all with letters stay.
    """
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    network = language.train(docs.filter(~language.held_out()), unknown=True)
    if not network.languages:
        return lettered
    limit = language.unknown_limit(lettered.filter(language.held_out()), network)
    found = language.identified(lettered, network)
    return found.filter((F.col("lang_pred") != language.UNDETERMINED) | (F.col("score") <= limit)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates.

    Documents without an id stay, as no other can stand for them by name.
    """
    groups = similar_sets.similar_groups(docs, width=5, percent=80)
    copies = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = contamination.contained_items(docs, load_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put ``<secret>`` in place of every secret; all documents stay."""
    return secrets.masked(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def sample_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation that decodes to the very text."""
    return pieces.sampled_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("pieces", sample_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
