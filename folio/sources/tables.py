"""Declared schemas and readers for the tables the engine works on.

Every reader passes its schema to ``spark.read`` so that no footer is sampled to
infer types and so that a file whose columns differ fails at read time instead
of producing wrong answers later.  Readers return lazy DataFrames: Catalyst
prunes the columns a query does not use and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

BOOK_TEXTS_SCHEMA = T.StructType(
    [
        T.StructField("book_id", T.StringType()),
        T.StructField("book_url", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("book_id", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

SEARCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("book_id", T.StringType()),
        T.StructField("max_rows", T.IntegerType()),
        T.StructField("source", T.StringType()),
    ]
)

ENCODED_ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("charset", T.StringType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("body", T.BinaryType()),
    ]
)

ANTHOLOGIES_SCHEMA = T.StructType(
    [T.StructField("book_id", T.StringType()), T.StructField("content", T.StringType())]
)

VISITOR_SEARCHES_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("visitor_id", T.LongType()),
        T.StructField("searched_at", T.TimestampNTZType()),
        T.StructField("word", T.StringType()),
    ]
)

SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "archives": ARCHIVES_SCHEMA,
    "book_texts": BOOK_TEXTS_SCHEMA,
    "word_counts": INDEX_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "encoded_archives": ENCODED_ARCHIVES_SCHEMA,
    "anthologies": ANTHOLOGIES_SCHEMA,
    "visitor_searches": VISITOR_SEARCHES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _same_fields(found: T.StructType, declared: T.StructType) -> bool:
    # Nullability is not part of the check: Parquet round trips make every
    # column nullable.
    def names_and_types(schema: T.StructType) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in schema.fields]

    return names_and_types(found) == names_and_types(declared)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, strict: bool = False
) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema.

    With ``strict`` the footers of all files are read first, in tasks, and merged; a
    file with another column or type raises :class:`SchemaMismatch`.  A column that
    only some files lack reads as NULL there, which the index check reports.
    Without it, Spark's own check applies: a column whose stored type cannot be
    read as the declared type fails the scan.
    """
    if strict:
        try:
            found = spark.read.option("mergeSchema", "true").parquet(path).schema
        except Exception as exc:
            if "MERGE_SCHEMA" not in str(exc) and "MERGE_INCOMPATIBLE" not in str(exc):
                raise
            raise SchemaMismatch(f"files of {path} differ in a column's type") from exc
        if not _same_fields(found, schema):
            raise SchemaMismatch(
                f"{path} has columns {found.simpleString()}, "
                f"expected {schema.simpleString()}"
            )
    return spark.read.schema(schema).parquet(path)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LISTINGS_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, ARCHIVES_SCHEMA)


def read_book_texts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, BOOK_TEXTS_SCHEMA)


def read_word_counts(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    return read_table(spark, path, INDEX_SCHEMA, strict=strict)


def read_search_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SEARCH_REQUESTS_SCHEMA)


def spread_small_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a freshly read table over the cores when it has fewer splits.

    A table stored as one small file with one row group is read by one task,
    which then tokenizes or unzips everything alone.  When a plain scan yields
    fewer partitions than ``min_partitions`` (default: the default parallelism)
    its rows are spread round-robin first; a large table already has many
    splits, so this leaves it untouched.  Call it on scans only: counting the
    partitions of a plan with shuffles would run those shuffles.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
