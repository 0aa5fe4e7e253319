"""Statistics over the corpus and the index: word frequencies and book sizes.

All of them are grouped aggregates with partial (map-side) aggregation, so a
word used by every book or a book holding a large share of the rows is
combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import tokens
from folio.operators.index import TOKENS_SQL, tokenize_corpus

# DuckDB statements that state what these statistics return, over tables
# registered as views under their own names.
WORD_BOOK_FREQUENCY_SQL = """
SELECT word, count(DISTINCT book_id) AS books, sum(count)::BIGINT AS total
FROM word_counts GROUP BY word
"""

CORPUS_WORD_TOTALS_SQL = (
    "SELECT word, count(*) AS occurrences, count(DISTINCT book_id) AS books FROM ("
    + TOKENS_SQL
    + ") AS t GROUP BY word"
)

BOOK_TOKEN_STATS_SQL = r"""
WITH rows_ AS (
  SELECT book_id, count(*) AS rows, sum(coalesce(length(content), 0))::BIGINT AS chars
  FROM book_texts GROUP BY book_id),
tok AS (""" + TOKENS_SQL + r"""),
t AS (SELECT book_id, count(*) AS tokens, count(DISTINCT word) AS distinct_words
      FROM tok GROUP BY book_id)
SELECT r.book_id, r.rows, r.chars,
       coalesce(t.tokens, 0) AS tokens, coalesce(t.distinct_words, 0) AS distinct_words
FROM rows_ r LEFT JOIN t USING (book_id)
"""

INDEX_ROWS_PER_BOOK_SQL = """
SELECT book_id, count(*) AS words, sum(count)::BIGINT AS tokens, max(count) AS max_count,
       count(*) / (SELECT count(*) FROM word_counts)::DOUBLE AS share
FROM word_counts GROUP BY book_id
"""

BOOK_UNIQUE_WORDS_SQL = """
WITH u AS (SELECT word FROM word_counts GROUP BY word HAVING count(DISTINCT book_id) = 1)
SELECT book_id, count(DISTINCT word) AS unique_words, sum(count)::BIGINT AS unique_tokens
FROM word_counts JOIN u USING (word) GROUP BY book_id
"""


def word_book_frequency(index: DataFrame) -> DataFrame:
    """Per indexed word: number of distinct books using it and its total count."""
    return index.groupBy("word").agg(
        F.count_distinct("book_id").alias("books"), F.sum("count").alias("total")
    )


def corpus_word_totals(corpus: DataFrame) -> DataFrame:
    """Per corpus token: all its occurrences and the distinct books containing it."""
    return tokenize_corpus(corpus).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("book_id").alias("books"),
    )


def book_token_stats(corpus: DataFrame) -> DataFrame:
    """Per corpus book id: rows, characters, tokens and distinct words.

    Characters are Unicode code points; NULL content counts 0.  Rows and
    characters come from one aggregate over the corpus rows, tokens from one
    over the (book, word) index, joined on the book id.
    """
    sizes = corpus.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.length("content"), F.lit(0))).cast("long").alias("chars"),
    )
    words = (
        tokenize_corpus(corpus)
        .groupBy("book_id", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("book_id")
        .agg(
            F.sum("n").cast("long").alias("tokens"),
            F.count(F.lit(1)).alias("distinct_words"),
        )
    )
    words = words.withColumnRenamed("book_id", "counted_id")
    # Rows without an id are counted together, like those of a book.
    return sizes.join(words, sizes["book_id"].eqNullSafe(words["counted_id"]), "left").select(
        "book_id",
        "rows",
        "chars",
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
    )


def book_token_totals(corpus: DataFrame) -> DataFrame:
    """Per corpus book id: its number of tokens (0 for a book without any)."""
    lines = corpus.select("book_id", F.explode_outer(F.split("content", "\n")).alias("line"))
    return lines.groupBy("book_id").agg(
        F.sum(F.size(F.coalesce(tokens("line"), F.array().cast("array<string>")))).cast("long").alias("tokens")
    )


def index_rows_per_book(index: DataFrame) -> DataFrame:
    """Per indexed book: rows, summed counts, largest count and share of all rows.

    The share divides by the table's row count, a scalar subquery over the
    per-book rows, so no stage gathers all books into one task.
    """
    per_book = index.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("words"),
        F.sum("count").alias("tokens"),
        F.max("count").alias("max_count"),
    )
    total = per_book.agg(F.sum("words")).scalar()
    return per_book.select(
        "book_id",
        "words",
        "tokens",
        "max_count",
        (F.col("words") / total.cast("double")).alias("share"),
    )


def book_unique_words(index: DataFrame) -> DataFrame:
    """Per book: words no other book uses, and the sum of their counts in it."""
    pairs = index.groupBy("book_id", "word").agg(F.sum("count").alias("count"))
    unique = (
        pairs.groupBy("word")
        .agg(F.min("book_id").alias("lo"), F.max("book_id").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("word", F.col("lo").alias("book_id"))
    )
    return (
        pairs.join(unique, ["book_id", "word"])
        .groupBy("book_id")
        .agg(
            F.count(F.lit(1)).alias("unique_words"),
            F.sum("count").cast("long").alias("unique_tokens"),
        )
    )
