"""How far the sources of each language differ in their use of words, by a K²-quadtree.

Term counts form a matrix of groups (a language and a source) by terms, most of it zero. A
quadtree halves rows and columns until a quadrant is empty or a few cells long. Two groups are
compared by walking down their quadrants together. Where both are empty, all terms add the same
amount, which is known without a look at them; only the other leaves are computed cell by cell.

A term's share ``p`` in a group is ``1 + floor(UNIT * (count + 1) / (N + V))``, with ``N`` words and
``V`` terms in all; the divergence of ``p`` from ``q`` is ``floor((p - q)² / q)``. All numbers are whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.scratch import written
from shopsight.sources.tables import load_table

UNIT = 10**9
LEAF = 8  # terms in a leaf, all of one group
CELLS_AT_ONCE = 1 << 21
PAIRS_AT_ONCE = 1 << 18
COUNTS_AT_ONCE = 1 << 19

# A to Z become lower case; other ASCII signs than letters separate terms; bytes beyond ASCII stay.
_TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """Runs of letters and non-ASCII signs, with A to Z in lower case."""
    return text.encode().translate(_TERM_BYTES).split()


def _counted(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each term in each group, and documents ``docs`` with it; a null term stands for the group itself."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> pa.RecordBatch:
            out = [(*group, None, 0, 0) for group in found]
            out += [(*group, term.decode(), n, having[term]) for group, (all_, having) in found.items() for term, n in all_.items()]
            found.clear()
            kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["lang", "source", "term", "n", "docs"])

        for batch in batches:
            new = 0
            for lang, source, text in zip(*(batch.column(x).to_pylist() for x in ("lang", "source", "text"))):
                words = terms(text)
                all_, having = found[lang, source]
                new -= len(all_)
                all_.update(words)
                having.update(set(words))
                new += len(all_)
                if new > COUNTS_AT_ONCE:
                    yield rows()
                    new = 0
            if sum(len(x) for x, _ in found.values()) > COUNTS_AT_ONCE:
                yield rows()
        if found:
            yield rows()

    plain = docs.select(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("lang", "source", "text")))
    return (plain.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``p`` of every count; in two steps, so that no product exceeds 64 bits."""
    whole, rest = np.divmod((counts + 1) * 10**5, totals)
    return 1 + whole * 10**4 + rest * 10**4 // totals


def joint_leaves(filled: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows ``a < b`` and leaf columns of the matrix ``filled`` where either row has something, found from the top down.

    Rows number a power of two, and columns a multiple of it.
    """
    levels = [filled]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append(below[::2, ::2] | below[1::2, ::2] | below[::2, 1::2] | below[1::2, 1::2])
    top = np.arange(levels[-1].shape[1])
    waiting = [(len(levels) - 1, np.zeros_like(top), np.zeros_like(top), top)]
    while waiting:
        level, a, b, column = waiting.pop()
        some = levels[level][a, column] | levels[level][b, column]
        a, b, column = a[some], b[some], column[some]
        if level == 0:
            yield a[a < b], b[a < b], column[a < b]
            continue
        child = np.arange(8)
        a, b, column = ((x[:, None] * 2 + (child >> bit & 1)).ravel() for bit, x in enumerate((a, b, column)))
        ordered = a <= b
        a, b, column = a[ordered], b[ordered], column[ordered]
        for start in range(0, len(a), PAIRS_AT_ONCE):
            part = slice(start, start + PAIRS_AT_ONCE)
            waiting.append((level - 1, a[part], b[part], column[part]))


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def beyond_empty(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each two rows of ``counts``, by how much their divergence exceeds that of rows without any count."""
    rows, columns = counts.shape
    height = 1 << (rows - 1).bit_length()
    width = -(-columns // (LEAF * height)) * height
    padded = np.zeros((height, width * LEAF), np.int64)
    padded[:rows, :columns] = counts
    totals = np.concatenate([totals, np.ones(height - rows, np.int64)])
    p = shares(padded, totals[:, None]).reshape(height, width, LEAF)
    empty = shares(np.zeros(height, np.int64), totals)
    out = np.zeros((height, height), np.int64)
    for a, b, column in joint_leaves((padded != 0).reshape(height, width, LEAF).any(axis=2)):
        real = b < rows
        a, b, column = a[real], b[real], column[real]
        for x, y in ((a, b), (b, a)):
            more = divergence(p[x, column], p[y, column]).sum(axis=1) - LEAF * divergence(empty[x], empty[y])
            np.add.at(out, (x, y), more)
    return out[:rows, :rows]


def _pair_sums(matrix: DataFrame, groups: dict[str, tuple[list[str], np.ndarray]]) -> DataFrame:
    """What terms with a count add to the divergence of each ``source`` from each ``item``, for every language."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(sources), len(sources)), np.int64) for lang, (sources, _) in groups.items()}
        places = {lang: {source: i for i, source in enumerate(sources)} for lang, (sources, _) in groups.items()}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                totals = groups[lang][1]
                # Terms of many sources first, so that zeros lie together.
                columns = sorted(batch.filter(pa.array(langs == lang)).column("cells").to_pylist(), key=len, reverse=True)
                step = max(1, CELLS_AT_ONCE // len(totals))
                for part in (columns[x:x + step] for x in range(0, len(columns), step)):
                    counts = np.zeros((len(totals), len(part)), np.int64)
                    for at, cells in enumerate(part):
                        for cell in cells:
                            counts[places[lang][cell["source"]], at] = cell["n"]
                    sums[lang] += beyond_empty(counts, totals)
        for lang, found in sums.items():
            a, b = np.nonzero(found)
            names = pa.array(groups[lang][0], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)),
                                              pa.array(found[a, b])], names=["lang", "source", "item", "more"])

    return (matrix.select("lang", "cells").mapInArrow(compare, "lang string, source string, item string, more long")
            .groupBy("lang", "source", "item").agg(F.sum("more").alias("more")))


def _share(count: str, words: str) -> Column:
    return F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * ({count} + 1)) div greatest({words} + n_terms, 1)")


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language by the terms that at least ``least_docs`` of its documents have.

    For each (``lang``, ``source``), part ``pair`` has its divergence from every other source of the
    language, and part ``term`` the ``top_terms`` terms that it uses more than the whole language does,
    with ``value`` and ``rank``. Equal values follow the item's UTF-8 order. Null in text, language or
    source counts as an empty string. A group without terms has pairs only, and a language without
    terms has pairs of value 0. Other columns are ignored.

    The result has a row for each two sources of a language, so the list of groups, of which each
    task gets a copy, is never longer than about the square root of the result.
    """
    cells = written(_counted(docs), "terms")
    matrix = written(cells.filter("term is not null").groupBy("lang", "term")
                     .agg(F.collect_list(F.struct("source", "n")).alias("cells"), F.sum("n").alias("total"), F.sum("docs").alias("docs"))
                     .filter(F.col("docs") >= least_docs).drop("docs"), "matrix")
    counts = matrix.select("lang", "term", "total", F.inline("cells"))
    words = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    langs = matrix.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_words"))
    groups = written(cells.filter("term is null").select("lang", "source").join(words, ["lang", "source"], "left").join(langs, "lang", "left")
                     .fillna(0), "groups")

    listed: dict = defaultdict(list)
    for row in groups.filter("n_terms > 0").orderBy(F.desc("words"), "source").collect():
        listed[row.lang].append((row.source, row.words + row.n_terms))
    sums = _pair_sums(matrix, {lang: ([s for s, _ in rows], np.array([n for _, n in rows])) for lang, rows in listed.items()})
    one = groups.select("lang", "source", "n_terms", _share("0", "words").alias("p"))
    other = groups.select("lang", F.col("source").alias("item"), _share("0", "words").alias("q"))
    pairs = (one.join(other, "lang").filter("source != item").join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.expr("n_terms * ((p - q) * (p - q) div q) + coalesce(more, 0)").alias("value")))
    used = (counts.join(groups, ["lang", "source"])
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                    _share("n", "words").alias("p"), _share("total", "lang_words").alias("q"))
            .filter("p > q").select("lang", "source", "part", "item", F.expr("(p - q) * (p - q) div q").alias("value")))
    return _ranked(pairs).union(_ranked(used).filter(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of each language differ, over all documents."""
    return source_divergence(load_table(spark, sf_dir, "documents"))
