"""Personal data in texts, found by rules and weighed by weak supervision.

Rules give sure spans: mail and IP addresses, card and phone numbers. Looser number
patterns give further candidates. Three labelers, each of which can vote either way,
judge every candidate: its prefix, the words in front of it, and its shape.
Expectation-maximisation over the counts of vote patterns estimates how reliable each
labeler is, without labelled data. A logistic classifier on features of the span then
learns these probabilities and decides on the candidates. Sure spans always stay.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.spans import count_kind, pattern_spans, span_list
from shopsight.sources.tables import load_table

# Possessive repeats keep Java's matcher from recursing on long runs, and match the same text.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A local phone number: groups of digits without a country code.
LOOSE = {"number": r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,5}[\x20.-][0-9]{2,5}(?![0-9.-])"}
CUES = r"(?i)(?:mail|write|phone|tel|call|fax|mobile|contact|card|visa|ip|host|server|address)\W*(?:\w+\W+)?$"
LABELERS = ("prefix", "context", "shape")


def _passes_luhn(digits: Column) -> Column:
    def value(place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(place % 2 == 1, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + value(place)) % 10 == 0


def rule_spans(text: Column) -> Column:
    """The sure spans of a text, ordered by kind and start."""
    found = {kind: pattern_spans(text, kind, pattern) for kind, pattern in RULES.items()}
    found["ip"] = F.filter(found["ip"], lambda s: F.forall(
        F.split(s["value"], r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255)))
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    found["card"] = F.filter(found["card"], lambda s: F.length(digits(s)).between(16, 19) & _passes_luhn(digits(s)))
    found["phone"] = F.filter(found["phone"], lambda s: F.length(digits(s)).between(8, 15))
    return F.concat(*(found[kind] for kind in RULES))


def _features(span: Column) -> Column:
    """One sign, 0 or 1, for each feature of a candidate; the first ones are the labelers' votes."""
    value, before = span["value"], span["before"]
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    thousands = value.rlike(r"^[0-9]{2,3}([\x20.])[0-9]{3}\1[0-9]{3}$") & ~value.startswith("0")
    features = [
        value.rlike(r"^\(?0|^\("), before.rlike(CUES), digits.between(9, 12) & ~thousands,
        value.contains("-"), value.contains("/"), value.contains("."), value.rlike("[0-9]{4}$"),
        before.rlike(r"[0-9$\x{20AC}\x{A3}%#]\W*$"), before.rlike(r":\s*$"),
    ]
    return F.concat(*(feature.cast("int").cast("string") for feature in features))


def fit_votes(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability of personal data for every vote pattern, from how often each pattern occurs.

    Labelers are taken to err independently; each is assumed better than chance at the start.
    """
    patterns = [format(i, f"0{len(LABELERS)}b") for i in range(2 ** len(LABELERS))]
    prior, hit, false = 0.5, [0.8] * len(LABELERS), [0.2] * len(LABELERS)
    share: dict[str, float] = {}
    for _ in range(rounds):
        for pattern in patterns:
            yes, no = math.log(prior), math.log(1 - prior)
            for vote, h, f in zip(pattern, hit, false):
                yes += math.log(h if vote == "1" else 1 - h)
                no += math.log(f if vote == "1" else 1 - f)
            share[pattern] = 1 / (1 + math.exp(min(700.0, no - yes)))
        total = sum(counts.values())
        positive = sum(counts.get(p, 0) * share[p] for p in patterns)
        # One added vote of each kind keeps every rate inside (0, 1).
        prior = (positive + 1) / (total + 2)
        for i in range(len(LABELERS)):
            votes = [p for p in patterns if p[i] == "1"]
            hit[i] = (sum(counts.get(p, 0) * share[p] for p in votes) + 4) / (positive + 5)
            false[i] = (sum(counts.get(p, 0) * (1 - share[p]) for p in votes) + 1) / (total - positive + 5)
    return share


def fit_classifier(counts: dict[str, int], share: dict[str, float], steps: int = 30) -> list[float]:
    """Weights of a logistic classifier, the constant first, that learns ``share`` of each candidate's votes.

    ``counts`` says how often each combination of features occurs.
    """
    signs = np.array([[1, *map(int, features)] for features in counts], float)
    wanted = np.array([share[features[:len(LABELERS)]] for features in counts])
    # Large tables count like 10,000 candidates, so the pull towards zero stays the same.
    often = np.array(list(counts.values()), float)
    often *= min(1.0, 10_000 / often.sum())
    weights = np.zeros(signs.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(signs @ weights, -30, 30)))
        slope = signs.T @ (often * (guess - wanted)) + 0.1 * weights
        bend = (signs * (often * guess * (1 - guess))[:, None]).T @ signs + 0.1 * np.eye(len(weights))
        move = np.linalg.solve(bend, slope)
        weights -= move / max(1.0, np.abs(move).max() / 2)
    return weights.tolist()


def personal_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``sure_spans`` and ``more_spans``, arrays of kind, start, end, value and context.

    Null text counts as empty and has no spans. Other columns stay as they are; columns
    with these two names are replaced. Only the counts of the 512 combinations of features reach the driver.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({"sure_spans": rule_spans(content), "more_spans": pattern_spans(content, "number", LOOSE["number"])})
    free = F.filter("more_spans", lambda s: ~F.exists("sure_spans", lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
    found = found.withColumn("more_spans", free)
    # The outer form keeps Spark from adding a filter that searches all texts once more.
    seen = found.select(F.explode_outer(F.transform("more_spans", _features)).alias("features")).filter("features is not null")
    counts = {row["features"]: row["count"] for row in seen.groupBy("features").count().orderBy("features").collect()}
    if not counts:
        return found
    votes: dict[str, int] = {}
    for features, count in counts.items():
        votes[features[:len(LABELERS)]] = votes.get(features[:len(LABELERS)], 0) + count
    constant, *weights = fit_classifier(counts, fit_votes(votes))

    def personal(span: Column) -> Column:
        bits = F.transform(F.split(_features(span), ""), lambda bit: bit.cast("double"))
        weighed = F.zip_with(bits, F.array(*map(F.lit, weights)), lambda bit, weight: bit * weight)
        return F.aggregate(weighed, F.lit(constant), lambda total, x: total + x) >= 0

    return found.withColumn("more_spans", F.filter("more_spans", personal))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_spans(load_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(count_kind(F.col("sure_spans"), kind).alias(f"n_{kind}") for kind in RULES),
                        F.sha2(span_list(F.col("sure_spans")), 256).alias("base_sha256"),
                        span_list(F.concat("sure_spans", "more_spans")).alias("spans"))
