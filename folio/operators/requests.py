"""Reports over the search request log.

The log is redelivered at least once: about 2% of rows are exact copies of an
earlier row.  Every report counts distinct ``request_id`` values, so copies
never count twice.  Counting distinct ids inside a grouped aggregate is planned
by Spark as a two-level aggregate (group by key and id, then by key), so a term
asked for by a tenth of all requests is still spread over every reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.text import duckdb_lower, is_blank, is_single_token, lower_text

# DuckDB statements that state what the log reports return, over tables
# registered as views under their own names.
DEDUP_SEARCH_REQUESTS_SQL = """
SELECT DISTINCT request_id, requested_at, logged_at, kind, word, book_id, max_rows, source
FROM search_requests
"""

SEARCH_TERM_POPULARITY_SQL = f"""
SELECT {duckdb_lower("word")} AS term, count(DISTINCT request_id) AS requests,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM search_requests WHERE kind = 'word' AND word IS NOT NULL
GROUP BY 1
"""

HOURLY_SEARCH_VOLUME_SQL = """
SELECT date_trunc('hour', requested_at) AS hour, kind,
       count(DISTINCT request_id) AS requests, count(DISTINCT source) AS sources
FROM search_requests GROUP BY 1, 2
"""

LATE_SEARCH_REQUESTS_SQL = """
SELECT DISTINCT request_id, requested_at, logged_at,
       CAST(epoch_us(logged_at) - epoch_us(requested_at) AS DOUBLE) / 1e6 AS delay_seconds
FROM search_requests
WHERE logged_at > requested_at + INTERVAL 1 HOUR
"""

BOOK_SEARCH_POPULARITY_SQL = """
SELECT r.book_id, count(DISTINCT r.request_id) AS requests,
       bool_or(i.book_id IS NOT NULL) AS indexed
FROM search_requests r
LEFT JOIN (SELECT DISTINCT book_id FROM word_counts) i ON i.book_id = r.book_id
WHERE r.kind = 'book' AND r.book_id IS NOT NULL
GROUP BY r.book_id
"""

_WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

VALIDATE_SEARCH_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, kind, word, book_id, max_rows FROM search_requests)
SELECT request_id, 'no_word' AS rule FROM r
  WHERE kind = 'word' AND (word IS NULL OR regexp_full_match(word, '{_WHITE_SPACE_CLASS}*'))
UNION ALL
SELECT request_id, 'not_one_token' FROM r
  WHERE kind = 'word' AND word IS NOT NULL
    AND NOT regexp_full_match(word, '{_WHITE_SPACE_CLASS}*')
    AND NOT regexp_full_match({duckdb_lower("word")}, '[\\p{{L}}\\p{{N}}_]+')
UNION ALL
SELECT request_id, 'no_book' FROM r WHERE kind = 'book' AND (book_id IS NULL OR book_id = '')
UNION ALL
SELECT request_id, 'bad_limit' FROM r WHERE max_rows IS NOT NULL AND max_rows <= 0
"""

MISSING_BOOKS_SQL = """
SELECT book_id, count(DISTINCT request_id) AS requests
FROM search_requests r
WHERE kind = 'book' AND book_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM word_counts w WHERE w.book_id = r.book_id)
GROUP BY book_id
"""


def dedup_search_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; copies of a request are identical."""
    return requests.dropDuplicates(["request_id"])


def search_term_popularity(requests: DataFrame) -> DataFrame:
    """Per lowercased term: distinct requests and first and last request times."""
    return (
        requests.where((F.col("kind") == "word") & F.col("word").isNotNull())
        .groupBy(lower_text("word").alias("term"))
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
    )


def hour_of(column: str) -> Column:
    """The hour of a time without a zone, whatever the session's time zone."""
    return F.expr(
        f"{column} - make_dt_interval(0, 0, extract(MINUTE FROM {column}), extract(SECOND FROM {column}))"
    )


def hourly_search_volume(requests: DataFrame) -> DataFrame:
    """Distinct requests and sources per (hour of request time, kind)."""
    return requests.groupBy(
        hour_of("requested_at").alias("hour"), "kind"
    ).agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct("source").alias("sources"),
    )


def late_search_requests(requests: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Requests logged more than ``lateness_seconds`` after they were made.

    ``delay_seconds`` keeps microsecond precision.
    """
    delay = F.expr("CAST(CAST(logged_at - requested_at AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    return (
        dedup_search_requests(requests)
        .where(delay > lateness_seconds)
        .select(
            "request_id",
            "requested_at",
            "logged_at",
            delay.cast("double").alias("delay_seconds"),
        )
    )


def book_search_popularity(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Per requested book id (as typed): distinct requests and whether it is indexed."""
    asked = (
        requests.where((F.col("kind") == "book") & F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    indexed = index.select("book_id").distinct().withColumn("indexed", F.lit(True))
    return asked.join(indexed, "book_id", "left").select(
        "book_id", "requests", F.coalesce("indexed", F.lit(False)).alias("indexed")
    )


def missing_books(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Requested book ids (exact strings) that the index does not hold."""
    asked = (
        requests.where((F.col("kind") == "book") & F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    # Distinct ids first: partial aggregation shrinks the index side to one row
    # per book before the join, so a book holding many rows is not one task.
    return asked.join(index.select("book_id").distinct(), "book_id", "left_anti")


def validate_search_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot be answered as typed: ``(request_id, rule)``.

    Rules: ``no_word`` (word request with a NULL or blank word), ``not_one_token``
    (a word whose lowercase form is not exactly one token), ``no_book`` (book
    request with a NULL or empty id), ``bad_limit`` (``max_rows <= 0``).
    """
    reqs = dedup_search_requests(requests)
    is_word = F.col("kind") == "word"
    no_word = is_word & (F.col("word").isNull() | is_blank("word"))
    not_one_token = (
        is_word
        & F.col("word").isNotNull()
        & ~is_blank("word")
        & ~is_single_token(lower_text("word"))
    )
    no_book = (F.col("kind") == "book") & (
        F.col("book_id").isNull() | (F.col("book_id") == "")
    )
    bad_limit = F.col("max_rows").isNotNull() & (F.col("max_rows") <= 0)
    rules = F.array(
        F.when(no_word, F.lit("no_word")),
        F.when(not_one_token, F.lit("not_one_token")),
        F.when(no_book, F.lit("no_book")),
        F.when(bad_limit, F.lit("bad_limit")),
    )
    return reqs.select("request_id", F.explode(F.array_compact(rules)).alias("rule"))
