"""Object-level checks over a bucket inventory of ``(path, body)`` rows.

An inventory lists every object, including the ``_SUCCESS`` markers and the
hidden temporary objects that file readers skip, so it is the right input for
checking a landing bucket before a run. Quoted fields are cut out of a body by
pattern; what is left splits into records and fields, whatever their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header lines expected in the landing folders.
PURCHASE_HEADER = "invoice_number,stock_code,detail,quantity,invoice_date,unit_price,customer_id,country"
REVIEW_HEADER = "cid,review_str"
REVIEW_FOLDER = "raw/movie_review"

# A quote opens a field only at the field's start. The possessive repeats keep Java's matcher from recursing.
QUOTED = r'(?<![^,\r\n])"(?:[^"]++|"")*+("?)'


def object_kind(name: Column) -> Column:
    return (F.when(name.startswith("_"), "marker").when(name.startswith("."), "temporary")
            .when(name.endswith(".csv"), "data").otherwise("other"))


def expected_header(path: Column) -> Column:
    return F.when(path.startswith(REVIEW_FOLDER + "/"), REVIEW_HEADER).otherwise(PURCHASE_HEADER)


def without_quoted(body: Column) -> Column:
    """``body`` with ``""`` in place of every quoted field, and a single quote for one that is never closed."""
    return F.regexp_replace(F.coalesce(body, F.lit("")), QUOTED, '"$1')


def record_lines(bare: Column) -> Column:
    """The records of a text without quoted fields, header included. Blank lines are not records."""
    return F.filter(F.split(bare, r"\r\n|\r|\n", -1), lambda line: line != "")


def record_count(lines: Column) -> Column:
    return F.greatest(F.size(lines) - 1, F.lit(0)).cast("long")


def landing_file_validation(objects: DataFrame) -> DataFrame:
    """One row per object: kind, header check, record count and well-formedness (data objects only).

    Quoted fields may span lines and doubled quotes are literal quotes. Well formed means every
    quote is closed, only a separator follows it, and every record has as many fields as the header.
    """
    data = F.col("kind") == "data"
    first = F.rtrim(F.substring_index(F.coalesce("body", F.lit("")), "\n", 1), F.lit("\r"))
    fields = F.array_distinct(F.transform("lines", lambda line: F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))))
    broken = F.col("bare").rlike(r'(?<![^,\r\n])"(?:\z|"[^,\r\n])')
    found = objects.withColumn("kind", object_kind(F.substring_index("path", "/", -1)))
    found = found.withColumn("bare", F.when(data, without_quoted(F.col("body")))).withColumn("lines", record_lines(F.col("bare")))
    return found.select("path", "kind", F.when(data, first == expected_header(F.col("path"))).alias("header_ok"),
                        F.when(data, record_count(F.col("lines"))).alias("records"),
                        F.when(data, ~broken & (F.size(fields) <= 1)).alias("well_formed"))
