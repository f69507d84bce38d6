"""CSV and Parquet readers for the raw and clean zones of the object store.

Free text is read as RFC 4180 CSV: fields may be quoted with doubled inner
quotes and a quoted field may span lines. ``multiLine`` parsing cannot split a
file across tasks, so parallelism comes from the number of objects; downstream
stages read Parquet, which splits freely. Spark's file listing skips names
starting with ``_`` or ``.``, so markers and half-written temporary objects are
never read as data.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Typed layout of the source system's purchase export, by field position.
SEED_PURCHASE_SCHEMA = (
    "invoice_number string, stock_code string, detail string, quantity int, "
    "invoice_date_str string, unit_price decimal(8,3), customer_id int, country string"
)

# Source schema of the purchase table.
PURCHASE_SCHEMA = (
    "invoice_number string, stock_code string, detail string, quantity int, "
    "invoice_date timestamp_ntz, unit_price decimal(8,3), customer_id int, country string"
)

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

# Text that no field holds. Named as the NULL text, it keeps Spark from reading quoted empty text as NULL too.
NO_TEXT = "\0"

# Options that keep free text exact in both directions.
TEXT_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_text_csv(spark: SparkSession, uri: str, rfc4180: bool = True) -> DataFrame:
    """Read CSV objects with column names from the header and every column as text.

    ``rfc4180=False`` gives Spark's plain defaults (only ``header`` set), under
    which doubled quotes and quoted line breaks are not understood. Objects in
    sub-folders are read too. Under RFC 4180 a record with the wrong number of
    fields fails the read, so none is cut or padded.
    """
    reader = spark.read.option("header", "true").option("recursiveFileLookup", "true")
    if rfc4180:
        reader = reader.options(**TEXT_CSV_OPTIONS).option("mode", "FAILFAST")
    return reader.csv(uri)


def read_typed_csv(spark: SparkSession, uri: str, schema: str = SEED_PURCHASE_SCHEMA) -> DataFrame:
    """Load CSV objects, those in sub-folders too, into declared types by field position, skipping each header.

    Any record with the wrong number of fields or a value that does not fit
    its type fails the whole load (``FAILFAST``).
    """
    reader = (spark.read.schema(schema).options(**TEXT_CSV_OPTIONS)
              .option("enforceSchema", "true").option("mode", "FAILFAST").option("recursiveFileLookup", "true"))
    return reader.csv(uri)


def read_inferred_csv(spark: SparkSession, uri: str,
                      text_columns: tuple[str, ...] = ("invoice_number", "stock_code", "detail", "country"),
                      ntz_columns: tuple[str, ...] = ("invoice_date",)) -> DataFrame:
    """Read CSV objects with column types detected from the data.

    Detection looks at the values present, so a code column that happens to
    hold only digits would come out numeric; ``text_columns`` stay text
    whatever the sample shows, and ``ntz_columns`` are read as timestamps
    without time zone. The detected schema is then applied in a second,
    typed read.
    """
    inferred = (spark.read.options(**TEXT_CSV_OPTIONS).option("inferSchema", "true")
                .option("timestampFormat", TIMESTAMP_TEXT).csv(uri).schema)
    fields = []
    for f in inferred.fields:
        if f.name in text_columns:
            fields.append(T.StructField(f.name, T.StringType(), True))
        elif f.name in ntz_columns:
            fields.append(T.StructField(f.name, T.TimestampNTZType(), True))
        else:
            fields.append(T.StructField(f.name, f.dataType, True))
    return (spark.read.schema(T.StructType(fields)).options(**TEXT_CSV_OPTIONS)
            .option("timestampNTZFormat", TIMESTAMP_TEXT).option("mode", "FAILFAST").csv(uri))


def read_purchase_extract(spark: SparkSession, uri: str) -> DataFrame:
    """Read a landed purchase extract back with the source schema.

    An empty field is NULL and ``""`` is an empty text. ``customer_id`` may be
    written as ``'1012345.0'`` by other tools, so it is read as an exact decimal
    and then narrowed to an integer; an id with a real fraction fails the read.
    """
    schema = PURCHASE_SCHEMA.replace("customer_id int", "customer_id decimal(20,3)")
    df = (spark.read.schema(schema).options(**TEXT_CSV_OPTIONS).option("mode", "FAILFAST").option("nullValue", NO_TEXT)
          .option("timestampNTZFormat", TIMESTAMP_TEXT).csv(uri))
    customer = F.col("customer_id")
    fraction = F.raise_error(F.concat(F.lit("not a customer id: "), customer.cast("string")))
    return df.withColumn("customer_id", F.when(customer != F.floor(customer), fraction).otherwise(customer).cast("int"))


def read_parquet_glob(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """Read all Parquet files in ``folder`` whose names match ``pattern`` as one relation."""
    return spark.read.option("pathGlobFilter", pattern).parquet(folder)


def object_key(file_path, root: str):
    """Object key of a file: its path relative to the bucket root."""
    marker = "/" + re.sub(r"^[a-zA-Z0-9]+:/*", "", root).strip("/") + "/"
    return F.substring_index(F.concat(F.lit("/"), F.regexp_replace(file_path, "^[a-zA-Z0-9]+:/*", "")), marker, -1)


def prefix_record_counts(spark: SparkSession, root: str, prefix: str = "raw/user_purchase") -> DataFrame:
    """Every data object under ``root/prefix/`` (a folder, any depth) with its CSV record count.

    Records are counted by Spark's CSV reader in place; objects holding only a
    header are taken from a listing of the same folder (only paths are read,
    not contents) so they appear with a count of 0.
    """
    base = f"{root.rstrip('/')}/{prefix.strip('/')}"
    records = (spark.read.options(**TEXT_CSV_OPTIONS).option("recursiveFileLookup", "true").csv(base)
               .select(object_key(F.url_decode(F.replace(  # the metadata column is percent-encoded, the listing is not
                   F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), root).alias("path"))
               .groupBy("path").agg(F.count(F.lit(1)).alias("records")))
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
               .select(object_key(F.col("path"), root).alias("path")))
    return (listing.join(records, "path", "left")
            .select("path", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))
