"""Named jobs over a folder of tables, each a function of ``(spark, root)``.

``root`` is a folder holding ``<table>.parquet`` for the tables a job reads:
``listings``, ``archives``, ``book_texts``, ``word_counts`` (the stored index)
and ``search_requests``.  Each function returns a lazy DataFrame, except where
the job itself must write (ingest, rewrite, quarantine), which it does under a
fresh folder of the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.functions.text import duckdb_lower
from folio.operators import archives as arch
from folio.operators import approx, encoded, forms, frames, history, missing, quotations, quality, relevance, search, stats
from folio.operators import requests as req
from folio.operators.index import (
    WORD_INDEX_SQL,
    build_word_index,
    list_indexed_books,
    tokenize_corpus,
)
from folio.plans import ingest
from folio.sources.corpus import as_corpus
from folio.sources.store import work_root
from folio.sources.tables import (
    read_archives,
    read_book_texts,
    read_listings,
    read_search_requests,
    read_table,
    read_word_counts,
    SCHEMAS,
    spread_small_input,
    table_path,
)

# Parameters of the single-key searches run as named jobs.
SEARCH_WORD = "Lantern"
SEARCH_BOOK = "1000"
RESULT_SIZE = 10
ALL_TERMS_QUERY = "The lantern, river"
PREFIX_QUERY = "Lan"
FIRST_BOOKS = 30
SIMILARITY = 0.8
TOP_TERMS = 20

# DuckDB statements that state what the searches return, over tables registered
# as views under their own names, with the parameters above.
TOP_BOOKS_FOR_WORD_SQL = f"""
SELECT book_id, word, count FROM word_counts
WHERE word = {duckdb_lower(repr(SEARCH_WORD))}
ORDER BY count DESC, book_id LIMIT {RESULT_SIZE}
"""

TOP_WORDS_OF_BOOK_SQL = f"""
SELECT word, count FROM word_counts WHERE book_id = '{SEARCH_BOOK}'
ORDER BY count DESC, word LIMIT {RESULT_SIZE}
"""

TOP_BOOKS_PER_SEARCHED_WORD_SQL = f"""
WITH w AS (SELECT DISTINCT {duckdb_lower("word")} AS word FROM search_requests
           WHERE kind = 'word' AND word IS NOT NULL),
r AS (SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY count DESC, book_id) AS INT)
             AS rank, book_id, count
      FROM word_counts WHERE word IN (SELECT word FROM w))
SELECT word, rank, book_id, count FROM r WHERE rank <= {RESULT_SIZE}
"""

TOP_WORDS_PER_BOOK_SQL = f"""
SELECT * FROM (
  SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY count DESC, word) AS INT)
         AS rank, word, count FROM word_counts)
WHERE rank <= {RESULT_SIZE}
"""

FRESH_INDEX_WORD_SEARCH_SQL = f"""
WITH fresh AS ({WORD_INDEX_SQL})
SELECT book_id, word, count FROM fresh
WHERE word = {duckdb_lower(repr(SEARCH_WORD))}
ORDER BY count DESC, book_id LIMIT {RESULT_SIZE}
"""

ANSWERS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, kind, word, book_id, coalesce(max_rows, 10) AS k
           FROM search_requests),
wr AS (SELECT request_id, kind, {duckdb_lower("word")} AS w, k FROM r
       WHERE kind = 'word' AND word IS NOT NULL AND k > 0),
wl AS (SELECT word, book_id, count,
              row_number() OVER (PARTITION BY word ORDER BY count DESC, book_id) AS rank
       FROM word_counts WHERE word IN (SELECT w FROM wr)),
br AS (SELECT request_id, kind, book_id AS b, k FROM r
       WHERE kind = 'book' AND book_id IS NOT NULL AND k > 0),
bl AS (SELECT book_id, word, count,
              row_number() OVER (PARTITION BY book_id ORDER BY count DESC, word) AS rank
       FROM word_counts WHERE book_id IN (SELECT b FROM br))
SELECT wr.request_id, wr.kind, CAST(wl.rank AS INT) AS rank, wl.book_id, wl.word, wl.count
FROM wr JOIN wl ON wl.word = wr.w AND wl.rank <= wr.k
UNION ALL
SELECT br.request_id, br.kind, CAST(bl.rank AS INT) AS rank, bl.book_id, bl.word, bl.count
FROM br JOIN bl ON bl.book_id = br.b AND bl.rank <= br.k
"""

UNANSWERED_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, kind, word, book_id, max_rows FROM search_requests),
x AS (
  SELECT request_id, kind, CASE
    WHEN max_rows <= 0 THEN 'bad_limit'
    WHEN kind = 'word' AND word IS NULL THEN 'missing_input'
    WHEN kind = 'book' AND book_id IS NULL THEN 'missing_input'
    WHEN kind = 'word' AND NOT EXISTS (
      SELECT 1 FROM word_counts w WHERE w.word = {duckdb_lower("r.word")}) THEN 'unknown_word'
    WHEN kind = 'book' AND NOT EXISTS (
      SELECT 1 FROM word_counts w WHERE w.book_id = r.book_id) THEN 'unknown_book'
    END AS reason
  FROM r)
SELECT request_id, kind, reason FROM x WHERE reason IS NOT NULL
"""

EXPOSURE_SQL = f"""
WITH a AS ({ANSWERS_SQL})
SELECT book_id, count(*) AS appearances, count(*) FILTER (WHERE rank = 1) AS top_hits,
       count(DISTINCT request_id) AS requests, count(DISTINCT word) AS words
FROM a WHERE kind = 'word' GROUP BY book_id
"""

ALL_TERMS_SQL = f"""
WITH t AS (SELECT DISTINCT unnest(regexp_extract_all({duckdb_lower(repr(ALL_TERMS_QUERY))},
                                                     '[\\p{{L}}\\p{{N}}_]+')) AS word),
b AS (SELECT book_id, sum(count)::BIGINT AS score, min(count) AS min_count
      FROM word_counts WHERE word IN (SELECT word FROM t)
      GROUP BY book_id HAVING count(DISTINCT word) = (SELECT count(*) FROM t))
SELECT CAST(row_number() OVER (ORDER BY score DESC, book_id) AS INT) AS rank,
       book_id, score, min_count
FROM b ORDER BY score DESC, book_id LIMIT {RESULT_SIZE}
"""

PREFIX_SQL = f"""
WITH b AS (SELECT book_id, sum(count)::BIGINT AS total, count(DISTINCT word) AS words
           FROM word_counts WHERE starts_with(word, {duckdb_lower(repr(PREFIX_QUERY))})
           GROUP BY book_id)
SELECT CAST(row_number() OVER (ORDER BY total DESC, book_id) AS INT) AS rank,
       book_id, total, words
FROM b ORDER BY total DESC, book_id LIMIT {RESULT_SIZE}
"""


SEARCH_CALLS_SQL = f"""
WITH calls AS (SELECT DISTINCT word, max_rows FROM search_requests WHERE kind = 'word'),
r AS (SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY count DESC, book_id) AS INT) AS rank, book_id, count
      FROM word_counts)
SELECT calls.word, max_rows, rank, book_id, count FROM calls JOIN r ON r.word = {duckdb_lower("calls.word")} AND rank <= max_rows
"""


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_listings(spark, table_path(root, "listings"))


def _archives(spark: SparkSession, root: str) -> DataFrame:
    # Unzipping is per-row Python work: spread a table that arrives in few splits.
    return spread_small_input(read_archives(spark, table_path(root, "archives")))


def write_report(df: DataFrame, spark: SparkSession, name: str) -> str:
    """Write a side report (quarantine, audit, pending list) to a fresh folder."""
    folder = work_root(spark, name)
    df.write.parquet(folder)
    return folder


def _corpus(spark: SparkSession, root: str) -> DataFrame:
    # Tokenizing is the heavy per-row work: spread a corpus that arrives in few splits.
    return spread_small_input(read_book_texts(spark, table_path(root, "book_texts")))


def _index(spark: SparkSession, root: str) -> DataFrame:
    return read_word_counts(spark, table_path(root, "word_counts"))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_search_requests(spark, table_path(root, "search_requests"))


# --- index building -------------------------------------------------------


def tokenize_book_texts(spark: SparkSession, root: str) -> DataFrame:
    return tokenize_corpus(_corpus(spark, root))


def word_index_of_book_texts(spark: SparkSession, root: str) -> DataFrame:
    return build_word_index(_corpus(spark, root))


def index_listing_html(spark: SparkSession, root: str) -> DataFrame:
    listings = read_listings(spark, table_path(root, "listings"))
    return build_word_index(as_corpus(listings, "page_id", "html", "url"))


def ingest_book_texts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_index(_corpus(spark, root), work_root(spark, "index"))


def upsert_book_texts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.upsert_books(
        _index(spark, root), _corpus(spark, root), work_root(spark, "index")
    )


def rewrite_word_counts_by_word(spark: SparkSession, root: str) -> DataFrame:
    return ingest.rewrite_by_word(_index(spark, root), work_root(spark, "index-by-word"))


# --- searches -------------------------------------------------------------


def search_one_word(spark: SparkSession, root: str) -> DataFrame:
    return search.search_word(_index(spark, root), SEARCH_WORD, RESULT_SIZE)


def search_one_book(spark: SparkSession, root: str) -> DataFrame:
    return search.search_book(_index(spark, root), SEARCH_BOOK, RESULT_SIZE)


def indexed_books(spark: SparkSession, root: str) -> DataFrame:
    return list_indexed_books(_index(spark, root))


def missing_requested_books(spark: SparkSession, root: str) -> DataFrame:
    return req.missing_books(_requests(spark, root), _index(spark, root))


def search_all_requested_words(spark: SparkSession, root: str) -> DataFrame:
    return search.batch_search_words(_requests(spark, root), _index(spark, root), RESULT_SIZE)


def search_all_books(spark: SparkSession, root: str) -> DataFrame:
    return search.top_words_per_book(_index(spark, root), RESULT_SIZE)


def answer_logged_requests(spark: SparkSession, root: str) -> DataFrame:
    return search.answer_search_requests(_requests(spark, root), _index(spark, root))


def unanswered_logged_requests(spark: SparkSession, root: str) -> DataFrame:
    return search.unanswered_search_requests(_requests(spark, root), _index(spark, root))


def result_exposure_per_book(spark: SparkSession, root: str) -> DataFrame:
    return search.book_result_exposure(_requests(spark, root), _index(spark, root))


def search_every_term(spark: SparkSession, root: str) -> DataFrame:
    terms = search.query_terms(spark, ALL_TERMS_QUERY)
    return search.search_all_terms(_index(spark, root), terms, RESULT_SIZE)


def search_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    return search.search_word_prefix(_index(spark, root), PREFIX_QUERY, RESULT_SIZE)


def suggest_for_unknown_words(spark: SparkSession, root: str) -> DataFrame:
    return search.fuzzy_word_suggestions(_requests(spark, root), _index(spark, root))


# --- search log -----------------------------------------------------------


def dedup_logged_requests(spark: SparkSession, root: str) -> DataFrame:
    return req.dedup_search_requests(_requests(spark, root))


def term_popularity(spark: SparkSession, root: str) -> DataFrame:
    return req.search_term_popularity(_requests(spark, root))


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    return req.hourly_search_volume(_requests(spark, root))


def late_requests(spark: SparkSession, root: str) -> DataFrame:
    return req.late_search_requests(_requests(spark, root))


def requested_book_popularity(spark: SparkSession, root: str) -> DataFrame:
    return req.book_search_popularity(_requests(spark, root), _index(spark, root))


def invalid_requests(spark: SparkSession, root: str) -> DataFrame:
    flagged = req.validate_search_requests(_requests(spark, root))
    return spark.read.parquet(write_report(flagged, spark, "request-quarantine"))


# --- statistics -----------------------------------------------------------


def indexed_word_frequency(spark: SparkSession, root: str) -> DataFrame:
    return stats.word_book_frequency(_index(spark, root))


def corpus_word_frequency(spark: SparkSession, root: str) -> DataFrame:
    return stats.corpus_word_totals(_corpus(spark, root))


def corpus_book_sizes(spark: SparkSession, root: str) -> DataFrame:
    return stats.book_token_stats(_corpus(spark, root))


def index_size_per_book(spark: SparkSession, root: str) -> DataFrame:
    return stats.index_rows_per_book(_index(spark, root))


def words_only_one_book_uses(spark: SparkSession, root: str) -> DataFrame:
    return stats.book_unique_words(_index(spark, root))


# --- listings and manifest ------------------------------------------------


# --- archives -------------------------------------------------------------


def members_of_archives(spark: SparkSession, root: str) -> DataFrame:
    return arch.archive_members(_archives(spark, root))


def corpus_of_archives(spark: SparkSession, root: str) -> DataFrame:
    corpus, quarantine = arch.extract_corpus(_archives(spark, root))
    write_report(quarantine, spark, "archive-quarantine")
    return corpus


def decode_losses_of_archives(spark: SparkSession, root: str) -> DataFrame:
    return arch.archive_decode_losses(_archives(spark, root))


def failed_archive_fetches(spark: SparkSession, root: str) -> DataFrame:
    return arch.archive_fetch_failures(_archives(spark, root))


def current_archive_downloads(spark: SparkSession, root: str) -> DataFrame:
    return arch.current_downloads(_archives(spark, root))


def ingest_listings_and_archives(spark: SparkSession, root: str) -> DataFrame:
    out = ingest.ingest_from_listings(
        _listings(spark, root), _archives(spark, root), work_root(spark, "index")
    )
    for name in ("pages_without_fetch", "links_without_download", "quarantine"):
        write_report(out[name], spark, name.replace("_", "-"))
    return out["index"]


def ingest_book_texts_resumably(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_in_batches(_corpus(spark, root), work_root(spark, "batched-ingest"))


# --- checks and comparisons -----------------------------------------------


def check_stored_index(spark: SparkSession, root: str) -> DataFrame:
    index = read_word_counts(spark, table_path(root, "word_counts"), strict=True)
    return quality.validate_stored_index(index)


def check_book_texts(spark: SparkSession, root: str) -> DataFrame:
    flagged = quality.validate_corpus(_corpus(spark, root))
    return spark.read.parquet(write_report(flagged, spark, "corpus-quarantine"))


def compare_fresh_and_stored_index(spark: SparkSession, root: str) -> DataFrame:
    return quality.compare_index_versions(_corpus(spark, root), _index(spark, root))


# --- similar books --------------------------------------------------------


# --- approximate statistics -----------------------------------------------


def estimated_words_per_book(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_words_per_book(_corpus(spark, root))


def estimated_books_per_word(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_word_book_frequency(_corpus(spark, root))


def estimated_top_search_terms(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_search_words(_requests(spark, root), TOP_TERMS)


def estimated_book_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_book_length_quantiles(_corpus(spark, root))


def estimated_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_vocabulary_size(_corpus(spark, root))


# --- learning -------------------------------------------------------------


# --- added jobs -----------------------------------------------------------


def index_of_latest_downloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest.index_latest_downloads(_archives(spark, root))


def search_stored_index_with_sql(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the corpus to a fresh store, name it as a view, run the word search in SQL."""
    stored = ingest.ingest_index(_corpus(spark, root), work_root(spark, "index"))
    view = search.register_index(stored, "stored_word_counts")
    return search.sql_search_word(spark, view, SEARCH_WORD, RESULT_SIZE)


def ingest_books_not_indexed(spark: SparkSession, root: str) -> DataFrame:
    out = ingest.ingest_new_books(
        _listings(spark, root), _archives(spark, root), _index(spark, root), work_root(spark, "index")
    )
    for name in ("links_without_download", "quarantine"):
        write_report(out[name], spark, name.replace("_", "-"))
    return out["index"]


def lost_books(spark: SparkSession, root: str) -> DataFrame:
    return missing.trace_missing_books(
        _listings(spark, root), _archives(spark, root), _index(spark, root), _requests(spark, root),
        work_root(spark, "lost-urls"),
    )


def relevant_books(spark: SparkSession, root: str) -> DataFrame:
    return relevance.search_by_relevance(_requests(spark, root), _index(spark, root), RESULT_SIZE)


def phrase_answers(spark: SparkSession, root: str) -> DataFrame:
    return relevance.answer_phrase_searches(_requests(spark, root), _corpus(spark, root), RESULT_SIZE)


def texts_of_encoded_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every text of the archives in other encodings, with reports of bad archives and charsets."""
    archives = read_table(spark, table_path(root, "encoded_archives"), SCHEMAS["encoded_archives"])
    out = encoded.extract_encoded_archives(spread_small_input(archives))
    write_report(out["quarantine"], spark, "encoded-quarantine")
    write_report(out["wrong_charsets"], spark, "wrong-charsets")
    return out["texts"]


def book_texts_without_frames(spark: SparkSession, root: str) -> DataFrame:
    """The corpus without headers and licences, with a report of the frame lines found."""
    corpus = _corpus(spark, root)
    found = spark.read.parquet(write_report(frames.frame_lines(corpus), spark, "frame-lines"))
    return frames.strip_book_frames(corpus, found)


def current_downloads_of_requested_books(spark: SparkSession, root: str) -> DataFrame:
    """What each book request could have found at its moment."""
    return history.downloads_at_request(_requests(spark, root), _archives(spark, root))


def searches_that_follow(spark: SparkSession, root: str) -> DataFrame:
    """Which search follows which in a visit, with a stored table of the sessions."""
    searches = read_table(spark, table_path(root, "visitor_searches"), SCHEMAS["visitor_searches"])
    linked = spark.read.parquet(write_report(history.search_sessions(searches), spark, "session-searches"))
    write_report(history.session_table(linked), spark, "search-sessions")
    return history.follow_up_searches(linked)


def keywords_of_books(spark: SparkSession, root: str) -> DataFrame:
    """The words that set each indexed book apart from the others."""
    return relevance.book_keywords(_index(spark, root), RESULT_SIZE)


def calls_of_search_function(spark: SparkSession, root: str) -> DataFrame:
    """The word search as a table function, joined with all logged calls in SQL."""
    return search.answer_search_calls(_requests(spark, root), _index(spark, root))


def relevant_books_from_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The most relevant books of every search, from stored blocks that can matter."""
    folder = work_root(spark, "posting-blocks")
    relevance.write_posting_blocks(_index(spark, root), folder)
    return relevance.search_posting_blocks(_requests(spark, root), folder, RESULT_SIZE)


def passages_quoted_by_anthologies(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the corpus that anthologies quote, also with some words changed."""
    quoting = read_table(spark, table_path(root, "anthologies"), SCHEMAS["anthologies"])
    return quotations.quoted_passages(quoting, _corpus(spark, root))


def forms_of_indexed_words(spark: SparkSession, root: str) -> DataFrame:
    """The other forms of every indexed word, by endings learnt from the vocabulary."""
    vocabulary = _index(spark, root).select("word").distinct()
    vocabulary = spark.read.parquet(write_report(vocabulary, spark, "vocabulary"))
    return forms.word_forms(vocabulary, forms.learn_endings(vocabulary))
