"""Pattern matches with their places in a text, as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def pattern_spans(text: Column, kind: str, pattern: str, context: int = 24) -> Column:
    """Every match of ``pattern`` in ``text``, leftmost first and without overlaps.

    ``start`` and ``end`` (exclusive) count code points; ``before`` holds up to
    ``context`` signs in front of the match, but none of an earlier match. Texts without a
    match are read once. The pattern must not match empty text.
    """
    # The texts between matches and the matches alternate, so their lengths give every place.
    pieces = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")),
                      lambda x: x["hit"].isNotNull())

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        piece["hit"].alias("value"), F.right(piece["gap"], F.lit(context)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(done["found"], span).alias("found"))

    start = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, add, lambda done: done["found"])).otherwise(no_spans())


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
