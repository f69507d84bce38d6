"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal runs. Other long tokens go through a battery of tests for the encoding that
their signs suggest: are the signs used evenly (chi-squared), do high and low signs
alternate as often as chance has it (runs), and is each sign independent of the one
before (serial correlation)? A token is a secret if it passes all three and is spelt too
unlike written text: by its letters, and by how capitals, digits and separators follow one
another. How unlike is too unlike follows, by false-discovery control, from all tokens of
about the same length in the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.spans import SPANS, count_kind, pattern_spans, span_list
from shopsight.sources.tables import load_table

KINDS = ("assign", "access", "hex")
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Shorter runs would be dropped anyway, and no later start in such a run gives a longer one.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"

ALPHABETS = {"0123456789abcdef": 16, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567": 32,
             "0123456789abcdefghijklmnopqrstuvwxyz": 36, "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ": 36,
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/": 64}
# Rate of each letter in written text, about the mean of English, French, German and Spanish.
LETTERS = {"eansirt": 0.083, "odluch": 0.043, "mpgbfvw": 0.0173, "kyzjqx": 0.0055}
# How often a small letter (a), capital (A), digit (0) or separator (-) follows another in names, paths and slugs.
FOLLOWS = {"aa": 0.78, "aA": 0.08, "a0": 0.05, "a-": 0.09, "Aa": 0.55, "AA": 0.33, "A0": 0.05, "A-": 0.07,
           "0a": 0.08, "0A": 0.06, "00": 0.66, "0-": 0.20, "-a": 0.55, "-A": 0.20, "-0": 0.20, "--": 0.05}
TEST_LIMIT = 3.3  # standard deviations; a random token fails a test about once in a thousand
STEPS = 8  # histogram steps for each factor of ten of a p-value


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, ordered by start and then kind."""
    assign = F.filter(pattern_spans(text, "assign", ASSIGN),
                      lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 12)
    spans = F.concat(assign, pattern_spans(text, "access", ACCESS), pattern_spans(text, "hex", HEX))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise((rank(a) - rank(b)).cast("int")))


def _sum(values: Column, of) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + of(x).cast("double"))


def _log_text(same: Column, kinds: Column) -> Column:
    """How much likelier a token is as written text than as random signs of the kinds it has, as a logarithm."""
    count = lambda whole, pattern: F.length(whole) - F.length(F.regexp_replace(whole, pattern, ""))
    parts = [(count(same, f"(?i)[{letters}]"), rate) for letters, rate in LETTERS.items()]
    parts += [(count(kinds, "0"), 1 / 10), (count(kinds, "-"), 1 / 2)]
    parts += [(count(kinds, f"{pair[0]}(?={pair[1]})"), rate) for pair, rate in FOLLOWS.items()]
    likelihood = sum((number * math.log(rate) for number, rate in parts), F.lit(math.log(1 / 4)))
    size = 10 + 26 * kinds.contains("a").cast("int") + 26 * kinds.contains("A").cast("int") + 2 * kinds.contains("-").cast("int")
    return likelihood + F.length(same) * F.log(size.cast("double"))


def battery(value: Column) -> Column:
    """Test results of one token: ``uniform``, ``runs`` and ``serial`` in standard deviations, and ``p_text``.

    ``p_text`` bounds the chance that written text is spelt as unlike text as this token.
    """
    hexes, base32, small, capital, base64 = ALPHABETS
    same = F.translate(value, "-_", "+/")
    alphabet = F.when(same.rlike("^[0-9a-f]+$"), hexes).when(same.rlike("^[A-Z2-7]+$"), base32).when(
        same.rlike("^[0-9a-z]+$"), small).when(same.rlike("^[0-9A-Z]+$"), capital).otherwise(base64)

    def tests(x: Column) -> Column:
        places, size, n = x["places"], F.length(x["alphabet"]).cast("double"), F.size(x["places"]).cast("double")
        squares = _sum(F.array_distinct(places), lambda p: F.pow(F.size(F.filter(places, lambda q: q == p)), 2))
        freedom = size - 1
        chi = size * squares / n - n
        uniform = (F.pow(chi / freedom, 1 / 3) - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom))
        pairs = F.arrays_zip(F.slice(places, 1, F.size(places) - 1).alias("a"), F.slice(places, 2, F.size(places) - 1).alias("b"))
        middle = (size - 1) / 2
        changes = _sum(pairs, lambda p: ((p["a"] > middle) != (p["b"] > middle)).cast("int"))
        runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        product = _sum(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))
        serial = product / (F.sqrt(n - 1) * (size * size - 1) / 12)
        # A likelihood ratio of c or more has a chance of at most 1/c; eight sets of kinds could be chosen from.
        p_text = F.least(F.lit(1.0), 8 * F.exp(_log_text(x["same"], x["kinds"])))
        return F.struct(uniform.alias("uniform"), runs.alias("runs"), serial.alias("serial"), p_text.alias("p_text"))

    kinds = F.translate(same, "".join(ALPHABETS)[-64:], "A" * 26 + "a" * 26 + "0" * 10 + "--")
    given = F.struct(alphabet.alias("alphabet"), same.alias("same"), kinds.alias("kinds"), F.transform(
        F.split(same, ""), lambda c: F.instr(alphabet, c) - 1).alias("places"))
    return F.transform(F.array(given), tests)[0]


def discovery_limit(counts: dict[int, int], rate: float) -> int:
    """The smallest histogram step whose tokens, and all beyond, hold false discoveries to ``rate``."""
    total, seen, limit = sum(counts.values()), 0, max(counts, default=0) + 1
    for step in sorted(counts, reverse=True):
        seen += counts[step]
        if total * 10 ** (-step / STEPS) <= rate * seen:
            limit = step
    return limit


def secret_spans(docs: DataFrame, text: str = "text", rate: float = 0.01) -> DataFrame:
    """``docs`` with ``sure_spans`` and ``more_spans``, arrays of kind, start, end, value and context.

    Null text counts as empty and has no spans. Other columns stay as they are; columns with
    these two names are replaced. Only histograms of p-values reach the driver.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({"sure_spans": known_secrets(content), "more_spans": pattern_spans(content, "random", TOKEN)})
    free = F.filter("more_spans", lambda s: ~F.exists("sure_spans", lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
    tested = F.transform(free, lambda s: F.struct(s.alias("span"), battery(s["value"]).alias("tests")))
    found = found.withColumn("more_spans", tested)
    step = lambda t: F.floor(-STEPS * F.log10(F.greatest(t["tests"]["p_text"], F.lit(1e-30)))).cast("int")
    # Classes of length, each 1.4 times as long as the one before.
    length = lambda t: F.least(F.floor(2 * F.log2(F.length(t["span"]["value"]) / 20)), F.lit(8)).cast("int")
    # The outer form keeps Spark from adding a filter that searches all texts once more.
    places = F.explode_outer(F.transform("more_spans", lambda t: F.struct(length(t).alias("length"), step(t).alias("step"))))
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for row in found.select(places.alias("at")).filter("at is not null").groupBy("at.length", "at.step").count().collect():
        counts[row["length"]][row["step"]] = row["count"]
    limits = F.array(*(F.lit(discovery_limit(counts[n], rate)) for n in range(9)))
    random = F.filter("more_spans", lambda t: (step(t) >= F.element_at(limits, length(t) + 1)) & (t["tests"]["uniform"] < TEST_LIMIT)
                      & (F.abs(t["tests"]["runs"]) < TEST_LIMIT) & (F.abs(t["tests"]["serial"]) < TEST_LIMIT))
    return found.withColumn("more_spans", F.transform(random, lambda t: t["span"]).cast(SPANS))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secret_spans(load_table(spark, sf_dir, "documents").select("doc_id", "text"))
    everything = F.array_sort(F.concat("sure_spans", "more_spans"), lambda a, b: a["start"] - b["start"])
    return found.select("doc_id", *(count_kind(F.col("sure_spans"), kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(span_list(F.col("sure_spans")), 256).alias("base_sha256"), span_list(everything).alias("spans"))


def masked(docs: DataFrame, text: str = "text", mask: str = "<secret>") -> DataFrame:
    """``docs`` with ``mask`` in place of every secret; spans that overlap share one. Null text stays null."""
    found = secret_spans(docs.select("*", F.col(text).alias("__text")), "__text")
    ordered = F.array_sort(F.concat("sure_spans", "more_spans"), lambda a, b: a["start"] - b["start"])

    def add(done, span):
        gap = F.substring("__text", done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(
            span["start"] < done["at"], done["text"]).otherwise(F.concat(done["text"], gap, F.lit(mask))).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    cut = F.aggregate(ordered, start, add, lambda done: F.concat(done["text"], F.substring("__text", done["at"] + 1, F.length("__text"))))
    return found.withColumn(text, F.when(F.size(ordered) > 0, cut).otherwise(F.col("__text"))).select(
        *(name for name in docs.columns))
