"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from shopsight.llm import similar_sets
from shopsight.llm.similar_sets import similar_groups


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))


def all_pairs(rows, width, percent):
    sets = [shingle_set(text, width) for _, text in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((top(i), top(j)))
                group[y] = x
    least = {}
    for i, (key, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), key), key)
    return {key: (len(s), least[top(i)]) for i, ((key, _), s) in enumerate(zip(rows, sets))}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words))
        words[at:at + rng.choice([0, 1])] = [f"new{rng.randrange(10**6)}"] * rng.choice([0, 1, 1])
    return words


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, width, percent):
    rng = random.Random(width)
    texts = [None, "", "  \n", "One", "one ", "two words", "Two\twords", "all rights reserved . " * 50]
    for size in (8, 12, 20, 45, 90, 200, 700):
        for _ in range(4):
            base = [f"w{rng.randrange(500)}" for _ in range(size)]
            copies = [base] + [edited(rng, base, rng.randint(0, max(1, size // 25))) for _ in range(12)]
            texts += [" ".join(x) for x in copies] + [" ".join(edited(rng, copies[-1], 1))]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, x, "x") for i, x in rows], "doc_id long, text string, set_id string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, width, percent).collect()}
    assert found == all_pairs(rows, width, percent)


def test_odd_tables(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (7, None)]
    found = sorted((r.doc_id or -1, r.component_id) for r in similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(-1, 4), (4, 4), (4, 4), (7, 7)]


def test_few_pairs_just_under_the_threshold_are_compared_exactly(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{at}{rng.choice('ab') if at < 160 else ''}" for at in range(600))) for i in range(40)]
    compared, exactly = [], similar_sets._similar

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return exactly(pairs, sets, percent)

    monkeypatch.setattr(similar_sets, "_similar", counted)
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs(rows, 1, 80)
    assert compared[-1] < 40 * 39 / 2 / 4
