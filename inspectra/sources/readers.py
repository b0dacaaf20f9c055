"""Readers for the inspection and listing tables, CSV deliveries and LIBSVM."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inspectra.sources import schemas

CORRUPT_COLUMN = "_corrupt_record"

# CSV options for every CSV this package writes: RFC 4180 quoting (a quote
# inside a field is doubled); null is written as an empty unquoted field and
# the empty string as a quoted empty field (""); white space is kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

# Reading back: an empty unquoted field is null and a quoted "" is the empty
# string.  The parser already gives null for an empty unquoted field; the
# null marker is set to a control character that never occurs in the data, so
# that the quoted empty string is not also turned into null.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_inspections(spark: SparkSession, path: str) -> DataFrame:
    """Inspection rows from Parquet, with the explicit inspections schema."""
    return spark.read.schema(schemas.INSPECTIONS).parquet(path)


def read_listing_responses(spark: SparkSession, path: str) -> DataFrame:
    """Listing search responses from Parquet, with the explicit nested schema."""
    return spark.read.schema(schemas.LISTING_RESPONSES).parquet(path)


def read_listing_responses_json(spark: SparkSession, path: str) -> DataFrame:
    """Listing search responses as JSON lines, one response per line."""
    return spark.read.schema(schemas.LISTING_RESPONSES).json(path)


def read_cuisine_vocab(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CUISINE_VOCAB).parquet(path)


def read_violation_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.VIOLATION_CATALOG).parquet(path)


def normalize_header(name: str) -> str:
    """Each white-space character of a header name becomes '_'."""
    return re.sub(r"\s", "_", name)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header`, in one projection."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def read_inspections_csv(spark: SparkSession, path: str, lower_case: bool = True) -> DataFrame:
    """Inspection records delivered as headered CSV, typed with an explicit schema.

    Spark applies a CSV schema by position, so the schema is built in the
    order of the file's header: each header name has its white space turned
    into '_' (and is lower-cased), known columns take their inspections type
    and unknown ones are text.  Records that fail to parse keep their raw text
    in ``_corrupt_record``; see :func:`parse_failures`.
    """
    header = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true").csv(path).columns
    names = [normalize_header(h).lower() if lower_case else normalize_header(h) for h in header]
    known = {f.name: f.dataType for f in schemas.INSPECTIONS.fields}
    fields = [T.StructField(n, known.get(n, T.StringType())) for n in names]
    fields.append(T.StructField(CORRUPT_COLUMN, T.StringType()))
    df = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", "true")  # quoted fields may hold line breaks
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("enforceSchema", "true")
        .schema(T.StructType(fields))
        .csv(path)
    )
    wanted = [c for c in schemas.INSPECTION_COLUMNS if c in names]
    return df.select(*wanted, *[c for c in names if c not in known], CORRUPT_COLUMN)


def parse_failures(df: DataFrame) -> DataFrame:
    """One row with the number of records that failed to parse.

    The count refers to every column, so the parser converts all of them (a
    pruned read checks only the columns a query needs).
    """
    every = F.hash(*[F.col(c) for c in df.columns if c != CORRUPT_COLUMN])
    return df.agg(F.count(F.when(F.col(CORRUPT_COLUMN).isNotNull(), every)).alias("n_failed"))


# What a text must look like, and parse as, to fit a type; the first type that every value of a column fits is its own.
# A text that fits one of the numeric types, the first three, fits those after it, too. The others share no texts.
_DATE, _TIME, _ZONE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}", r"[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?", r" ?(Z|UTC|[+-][0-9]{2}:?[0-9]{2})"
CSV_TYPES = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "date": _DATE,
    "timestamp": f"{_DATE}[T ]{_TIME}({_ZONE})?",
    "boolean": r"(?i:true|false)",
}


def first_type(value: Column) -> Column:
    """The place in ``CSV_TYPES`` of the first type that a text fits, one past the last if it fits none; null for an empty text."""
    looks_like = lambda *patterns: value.rlike(f"^({'|'.join(patterns)})\\z")
    none = F.lit(len(CSV_TYPES))
    first = F.coalesce(*[F.when(looks_like(pattern) & value.try_cast(kind).isNotNull(), i)
                         for i, (kind, pattern) in enumerate(CSV_TYPES.items())], none)
    # Most texts look like no type at all: one search tells, instead of one for each type.
    return F.when(value != "", F.when(looks_like(*CSV_TYPES.values()), first).otherwise(none))


def infer_csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """(position, column_name, data_type) of every column of a headered CSV, judged by all its values.

    Empty values fit every type; a column without others is text.
    """
    rows = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true").csv(path)
    names = [normalize_header(c).lower() for c in rows.columns]
    rows = rows.toDF(*[f"c{i}" for i in range(len(names))])
    # One row per value: the test of a text is one small expression, however many columns there are.
    values = rows.select(F.posexplode(F.array(*rows.columns)).alias("position", "value"))
    found = values.select("position", first_type(F.col("value")).alias("type")).groupBy("position").agg(
        F.min("type").alias("least"), F.max("type").alias("most"))
    numeric = F.col("most") <= list(CSV_TYPES).index("double")
    kind = F.array(*[F.lit(k) for k in [*CSV_TYPES, "string"]])[F.col("most")]
    # Joined to the header, as a file without rows has columns, too.
    header = spark.range(1).select(F.posexplode(F.array(*[F.lit(n) for n in names])).alias("position", "column_name"))
    return header.join(found, "position", "left").select(
        "position", "column_name", F.when(numeric | (F.col("least") == F.col("most")), kind).otherwise("string").alias("data_type"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headered CSV folder written by this package, with a given schema."""
    return spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Labelled vectors from LIBSVM text, with a fixed feature count."""
    return spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path)
