"""Building the word index: tokens per book, counted per (book_id, word).

The index ``(book_id STRING, word STRING, count BIGINT)`` is both the inverted
index (word → books) and the forward index (book → words).  Building it is one
narrow stage (lowercase, tokenize, explode, partial count) followed by a single
hash shuffle on ``(book_id, word)``.  Because the word is part of the shuffle key,
a book that holds a large share of all tokens is still spread over every
reducer, and the partial count collapses its repeated words before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import duckdb_lower, tokens

# DuckDB statements that state what the index queries return, over tables
# registered as views under their own names.
TOKENS_SQL = (
    "SELECT book_id, unnest(regexp_extract_all("
    + duckdb_lower("content")
    + r", '[\p{L}\p{N}_]+')) AS word FROM book_texts"
)

WORD_INDEX_SQL = (
    "SELECT book_id, word, count(*) AS count FROM ("
    + TOKENS_SQL
    + ") AS t GROUP BY book_id, word"
)

LIST_INDEXED_BOOKS_SQL = "SELECT DISTINCT book_id FROM word_counts"

INDEX_OF_LISTING_HTML_SQL = (
    "SELECT book_id, word, count(*) AS count FROM ("
    "SELECT CAST(page_id AS VARCHAR) AS book_id, unnest(regexp_extract_all("
    + duckdb_lower("html")
    + r", '[\p{L}\p{N}_]+')) AS word FROM listings) AS t GROUP BY book_id, word"
)


def explode_tokens(
    df: DataFrame, keep: list[str], text_col: str = "content", keep_empty: bool = False
) -> DataFrame:
    """``keep`` columns plus one ``word`` row per token of ``text_col``.

    Texts are cut into lines before tokenizing: a newline never lies inside a
    token, so the tokens are the same, and a very long text never becomes one
    array holding all its tokens.  With ``keep_empty`` a row whose text has no
    tokens (or is NULL) still gives rows, with a NULL word.
    """
    explode = F.explode_outer if keep_empty else F.explode
    lines = df.select(*keep, explode(F.split(text_col, "\n")).alias("_line"))
    return lines.select(*keep, explode(tokens("_line")).alias("word"))


def tokenize_corpus(corpus: DataFrame) -> DataFrame:
    """One row ``(book_id, word)`` per token occurrence of every corpus row.

    Repeated rows give their tokens again; NULL or token-free content gives no
    rows (``explode``, not ``explode_outer``).  Texts are cut into lines before
    tokenizing: a newline never lies inside a token, so the tokens are the
    same, and a very long book never becomes one array holding all its tokens.
    """
    return explode_tokens(corpus, ["book_id"])


def build_word_index(corpus: DataFrame) -> DataFrame:
    """Count every word per book: ``(book_id, word, count)``.

    Rows sharing a book id add up, exact copies included.  A book without
    tokens has no rows.  A book's counts sum to its number of tokens.
    """
    return (
        tokenize_corpus(corpus)
        .groupBy("book_id", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def order_for_storage(index: DataFrame) -> DataFrame:
    """Order index rows as they are stored: book id, then count, both descending.

    The word is a third, ascending key.  It does not change the promised order
    but makes every sort key distinct, so the range partitioner can split a book
    whose rows mostly share one count instead of sending them to one task.
    """
    return index.orderBy(F.desc("book_id"), F.desc("count"), F.asc("word"))


def list_indexed_books(index: DataFrame) -> DataFrame:
    """Every distinct book id of an index, compared as exact strings."""
    return index.select("book_id").distinct()


def book_word_sets(index: DataFrame) -> DataFrame:
    """Distinct ``(book_id, word)`` pairs of an index, counts ignored."""
    return index.select("book_id", "word").distinct()
