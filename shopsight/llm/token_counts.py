"""Token counts of document sections from one encoding of the whole text.

Encoding sections one by one gives other tokens than the whole text has, so the
text is encoded once. Each token's byte range is then matched with the sections'
ranges, and a stated rule settles tokens that cross a boundary.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopsight.llm.byte_pairs import encoder
from shopsight.llm.text_arrays import text_slices, utf8_bytes
from shopsight.sources.tables import load_table

RULES = ("first", "last", "share")


def tokens_between(token_edges: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section ``bounds[i]:bounds[i + 1]``; sections are ordered and leave no gap.

    ``token_edges`` are the byte positions around the tokens. A token that
    crosses a boundary counts for the section of its ``first`` or ``last`` byte,
    or for each in proportion to its bytes there (``share``).
    """
    if rule == "first":
        return np.diff(np.searchsorted(token_edges[:-1], bounds)).astype(np.float64)
    if rule == "last":
        return np.diff(np.searchsorted(token_edges[1:], bounds, side="right")).astype(np.float64)
    return np.diff(np.interp(bounds, token_edges, np.arange(len(token_edges))))


def section_token_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                         separator: str = "\n", rule: str = "first") -> DataFrame:
    """One row per section of each text: key, section number, byte range and ``n_tokens``.

    A section ends behind each ``separator`` (one ASCII sign), so a text's sections
    hold all its bytes, and their counts add up to the tokens of the whole text.
    A null or empty text has one section without tokens. Repeated rows are
    counted each for itself, and a null key stays null. Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    if len(separator.encode()) != 1:
        raise ValueError("separator must be one ASCII sign")
    sign = separator.encode()[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        sizes = coder.token_bytes()
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = part.column("text")
                data, offsets = utf8_bytes(texts)
                ids, _ = coder.encode(texts)
                edges = np.concatenate([[0], np.cumsum(sizes[ids])])
                cuts = np.flatnonzero(data == sign) + 1
                # A text's start is a bound of its own even if the text before it ended with a separator or is empty.
                cuts = cuts[~np.isin(cuts, offsets)]
                owner = np.searchsorted(offsets, cuts, side="right") - 1
                rows = np.concatenate([np.arange(part.num_rows), owner])
                starts = np.concatenate([offsets[:-1], cuts])
                order = np.lexsort((starts, rows))
                rows, starts = rows[order], starts[order]
                bounds = np.append(starts, offsets[-1])
                first = np.flatnonzero(np.diff(rows, prepend=-1))
                number = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
                yield pa.RecordBatch.from_arrays([
                    part.column("key").take(pa.array(rows)), pa.array(number, pa.int64()),
                    pa.array(starts - offsets[rows], pa.int64()), pa.array(bounds[1:] - offsets[rows], pa.int64()),
                    pa.array(tokens_between(edges, bounds, rule), pa.float64())],
                    names=["key", "section", "start_byte", "end_byte", "n_tokens"])

    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    found = source.mapInArrow(count, f"key {kind}, section long, start_byte long, end_byte long, n_tokens double")
    return found.withColumnRenamed("key", key)


def document_section_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every line of every document; a token belongs to the line of its first byte."""
    return section_token_counts(load_table(spark, sf_dir, "documents"),
                                os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
