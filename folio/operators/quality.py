"""Checks of the stored index and the raw corpus, and index-to-index comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import duckdb_lower, has_token, id_from_url, is_single_token
from folio.operators.index import WORD_INDEX_SQL, build_word_index
from folio.sources.store import checkpoint_root

# DuckDB statements that state what the checks return, over tables registered
# as views under their own names.
VALIDATE_STORED_INDEX_SQL = r"""
WITH d AS (SELECT book_id, word FROM word_counts
           WHERE book_id IS NOT NULL AND word IS NOT NULL
           GROUP BY book_id, word HAVING count(*) > 1)
SELECT book_id, word, count, 'null_book' AS rule FROM word_counts
  WHERE book_id IS NULL OR book_id = ''
UNION ALL
SELECT book_id, word, count, 'bad_word' FROM word_counts
  WHERE word IS NULL OR NOT regexp_full_match(word, '[\p{L}\p{N}_]+') OR lower(word) <> word
UNION ALL
SELECT book_id, word, count, 'bad_count' FROM word_counts WHERE count IS NULL OR count < 1
UNION ALL
SELECT w.book_id, w.word, w.count, 'duplicate_key' FROM word_counts w JOIN d USING (book_id, word)
"""

VALIDATE_CORPUS_SQL = f"""
WITH v AS (SELECT book_id, book_url, content, count(*) AS copies FROM book_texts GROUP BY ALL),
pb AS (SELECT book_id, count(*) AS variants FROM v GROUP BY book_id),
r AS (SELECT b.book_id, b.book_url, b.content, v.copies, pb.variants
      FROM book_texts b
      JOIN v ON b.book_id = v.book_id AND b.book_url IS NOT DISTINCT FROM v.book_url
            AND b.content IS NOT DISTINCT FROM v.content
      JOIN pb ON pb.book_id = b.book_id)
SELECT book_id, book_url, 'null_content' AS rule FROM r WHERE content IS NULL
UNION ALL
SELECT book_id, book_url, 'no_tokens' FROM r
  WHERE content IS NOT NULL
    AND len(regexp_extract_all({duckdb_lower("content")}, '[\\p{{L}}\\p{{N}}_]+')) = 0
UNION ALL
SELECT book_id, book_url, 'repeated_row' FROM r WHERE copies > 1
UNION ALL
SELECT book_id, book_url, 'shared_id' FROM r WHERE variants > 1
UNION ALL
SELECT book_id, book_url, 'id_url_mismatch' FROM r
  WHERE book_url IS NOT NULL
    AND split_part(string_split(book_url, '/')[-1], '.', 1) <> book_id
"""

COMPARE_INDEX_VERSIONS_SQL = f"""
WITH new AS ({WORD_INDEX_SQL}),
old AS (SELECT book_id, word, count FROM word_counts),
both_ AS (SELECT DISTINCT book_id FROM new INTERSECT SELECT DISTINCT book_id FROM old)
SELECT coalesce(o.book_id, n.book_id) AS book_id, coalesce(o.word, n.word) AS word,
       o.count AS old_count, n.count AS new_count
FROM (SELECT * FROM old WHERE book_id IN (SELECT book_id FROM both_)) o
FULL OUTER JOIN (SELECT * FROM new WHERE book_id IN (SELECT book_id FROM both_)) n
  ON o.book_id = n.book_id AND o.word = n.word
WHERE o.count IS DISTINCT FROM n.count
"""


def validate_stored_index(index: DataFrame) -> DataFrame:
    """Every broken invariant of every index row: ``(book_id, word, count, rule)``.

    Rules: ``null_book`` (NULL or empty id), ``bad_word`` (NULL, or not exactly
    one lowercase token of itself), ``bad_count`` (NULL or below 1) and
    ``duplicate_key`` (another row has the same id and word; all such rows are
    reported).  Duplicates are found with a window partitioned by the full key,
    so the check shuffles on ``(book_id, word)`` and no book is one task.
    """
    key = Window.partitionBy("book_id", "word")
    rows = index.select(
        "book_id",
        "word",
        "count",
        F.count(F.lit(1)).over(key).alias("copies"),
    )
    rules = F.array(
        F.when(F.col("book_id").isNull() | (F.col("book_id") == ""), F.lit("null_book")),
        F.when(
            F.col("word").isNull() | ~F.coalesce(is_single_token("word"), F.lit(False)),
            F.lit("bad_word"),
        ),
        F.when(F.col("count").isNull() | (F.col("count") < 1), F.lit("bad_count")),
        F.when(
            F.col("book_id").isNotNull() & F.col("word").isNotNull() & (F.col("copies") > 1),
            F.lit("duplicate_key"),
        ),
    )
    return rows.select(
        "book_id", "word", "count", F.explode(F.array_compact(rules)).alias("rule")
    )


def validate_corpus(corpus: DataFrame) -> DataFrame:
    """Corpus rows that would index badly or ambiguously: ``(book_id, book_url, rule)``.

    Rules: ``null_content``, ``no_tokens``, ``repeated_row`` (another row equal
    in all columns, NULL equal to NULL; every copy flagged), ``shared_id``
    (another row with the same id differs in url or content) and
    ``id_url_mismatch`` (the id taken from the url differs from the book id).

    Rows are compared through a SHA-256 digest of the content, so texts are
    never shuffled: rows are grouped by ``(book_id, book_url, digest)`` with
    their number of copies, the number of such variants per book decides
    ``shared_id``, and each group is expanded back to one row per copy.
    """
    rows = corpus.select(
        "book_id",
        "book_url",
        F.sha2(F.col("content"), 256).alias("digest"),
        F.col("content").isNull().alias("null_content"),
        (F.col("content").isNotNull() & ~has_token("content")).alias("no_tokens"),
    )
    variants = rows.groupBy("book_id", "book_url", "digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("null_content").alias("null_content"),
        F.max("no_tokens").alias("no_tokens"),
    )
    per_book = variants.groupBy("book_id").agg(F.count(F.lit(1)).alias("variants"))
    per_book = per_book.withColumnRenamed("book_id", "counted_id")
    flagged = variants.join(per_book, variants["book_id"].eqNullSafe(per_book["counted_id"]))
    rules = F.array(
        F.when(F.col("null_content"), F.lit("null_content")),
        F.when(F.col("no_tokens"), F.lit("no_tokens")),
        F.when(F.col("copies") > 1, F.lit("repeated_row")),
        F.when(F.col("variants") > 1, F.lit("shared_id")),
        F.when(
            F.col("book_url").isNotNull() & (id_from_url("book_url") != F.col("book_id")),
            F.lit("id_url_mismatch"),
        ),
    )
    return (
        flagged.select(
            "book_id",
            "book_url",
            "copies",
            F.explode(F.array_compact(rules)).alias("rule"),
        )
        .select(
            "book_id",
            "book_url",
            "rule",
            F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy"),
        )
        .drop("_copy")
    )


def compare_index_versions(corpus: DataFrame, stored: DataFrame) -> DataFrame:
    """Word-level differences between a fresh index of ``corpus`` and ``stored``.

    Only books present in both indexes are compared.  Returns ``(book_id, word,
    old_count, new_count)`` for words whose counts differ or that one side lacks.
    """
    # Stored once: the comparison reads the fresh rows twice.
    checkpoint_root(corpus.sparkSession)
    new = build_word_index(corpus).checkpoint()
    old = stored.select("book_id", "word", "count")
    common = new.select("book_id").distinct().join(
        old.select("book_id").distinct(), "book_id"
    )
    n = new.join(common, "book_id", "left_semi").withColumnRenamed("count", "new_count")
    o = old.join(common, "book_id", "left_semi").withColumnRenamed("count", "old_count")
    return (
        o.join(n, ["book_id", "word"], "full_outer")
        .where(~F.col("old_count").eqNullSafe(F.col("new_count")))
        .select("book_id", "word", "old_count", "new_count")
    )
