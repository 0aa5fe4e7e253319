"""Searches over the word index.

Single-key searches bind the key as a literal, so Catalyst folds the lowercasing
and pushes ``word = '...'`` or ``book_id = '...'`` into the Parquet scan, and
plans ``ORDER BY ... LIMIT k`` as one ``TakeOrderedAndProject`` that keeps k rows
per task.  Table-level searches rank with ``row_number() <= k``, which Spark
plans as a partial ``WindowGroupLimit`` before the shuffle: a word used by
every book, or a book holding a large share of the index, sends at most k rows
per map task to its reducer.

Ties are broken explicitly (book id or word, ascending in code point order), so
results do not depend on partitioning.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import lower_text, strip_white_space, tokens
from folio.sources.store import checkpoint_root


class UnknownBook(ValueError):
    """A book search named an id the index does not hold."""


def _check_k(k: int) -> int:
    if k is None or int(k) < 0:
        raise ValueError(f"result size must be a non-negative integer, got {k!r}")
    return int(k)


def search_word(index: DataFrame, word: str, k: int = 10) -> DataFrame:
    """The books that use ``word`` most: ``(book_id, word, count)``, top ``k``.

    The word is lowercased but not trimmed or split, and it is bound as a
    literal, so quotes or SQL text in it are only characters.
    """
    if word is None:
        raise ValueError("search word must not be NULL")
    k = _check_k(k)
    return (
        index.where(F.col("word") == lower_text(F.lit(word)))
        .orderBy(F.desc("count"), F.asc("book_id"))
        .limit(k)
        .select("book_id", "word", "count")
    )


def is_indexed(index: DataFrame, book_id: str) -> bool:
    """True when the index holds at least one row for ``book_id`` (exact string)."""
    return not index.where(F.col("book_id") == F.lit(book_id)).limit(1).isEmpty()


def search_book(index: DataFrame, book_id: str, k: int = 10) -> DataFrame:
    """The ``k`` words one book uses most: ``(word, count)``.

    ``book_id`` is compared as an exact string.  An id with no index rows raises
    :class:`UnknownBook` naming it; the check is a pushed-down ``LIMIT 1`` scan.
    """
    k = _check_k(k)
    if book_id is None or not is_indexed(index, book_id):
        raise UnknownBook(f"book id {book_id!r} is not indexed")
    return (
        index.where(F.col("book_id") == F.lit(book_id))
        .orderBy(F.desc("count"), F.asc("word"))
        .limit(k)
        .select("word", "count")
    )


# Tasks that share the index rows of one asked word or book.
SLICES = 16
# Up to this k, Spark cuts each map task's rows to a key's first k before the shuffle.
GROUP_LIMIT = 1000


def rank_within(df: DataFrame, key: str, order: list, k: int) -> DataFrame:
    """Keep each ``key``'s first ``k`` rows by ``order``, with ``rank`` from 1.

    Every map task sends at most ``k`` rows of a key, so a key that holds a large
    share of the rows does not gather in one task.  For a ``k`` beyond what Spark cuts
    by itself, slices of each key are ranked first and only the survivors meet.
    """
    if k > GROUP_LIMIT:
        row = F.xxhash64(*[F.col(c) for c in df.columns])
        first = Window.partitionBy(key, "_slice").orderBy(*order)
        df = (
            df.withColumn("_slice", F.pmod(row, F.lit(SLICES)))
            .withColumn("_r", F.row_number().over(first))
            .where(F.col("_r") <= F.lit(k))
            .drop("_r", "_slice")
        )
    w = Window.partitionBy(key).orderBy(*order)
    return (
        df.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .withColumn("rank", F.col("rank").cast("int"))
    )


def rows_asked_for(index: DataFrame, key: str, asked: DataFrame) -> DataFrame:
    """The index rows whose ``key`` (``word`` or ``book_id``) is in ``asked``.

    Every asked key carries all slice numbers, so if the join has to shuffle, the rows
    of a word that every book uses go to many tasks.
    """
    other = "book_id" if key == "word" else "word"
    slices = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("_slice")
    keys = asked.select(key).distinct().select(key, slices)
    sliced = index.withColumn("_slice", F.pmod(F.xxhash64(other), F.lit(SLICES)).cast("int"))
    return sliced.join(keys, [key, "_slice"]).drop("_slice")


def top_books_per_word(index: DataFrame, words: DataFrame, k: int = 10) -> DataFrame:
    """Word search for every word of ``words`` (column ``word``, matched exactly).

    Returns ``(word, rank, book_id, count)``; words without index rows give none.
    Only the rows of these words are ranked.
    """
    k = _check_k(k)
    found = rows_asked_for(index, "word", words)
    return rank_within(found, "word", [F.desc("count"), F.asc("book_id")], k).select(
        "word", "rank", "book_id", "count"
    )


def top_words_per_book(index: DataFrame, k: int = 10, books: DataFrame | None = None) -> DataFrame:
    """Book search for every indexed book, or for the ids in ``books``.

    Returns ``(book_id, rank, word, count)``; unknown ids give no rows.
    """
    k = _check_k(k)
    found = index if books is None else rows_asked_for(index, "book_id", books)
    return rank_within(found, "book_id", [F.desc("count"), F.asc("word")], k).select(
        "book_id", "rank", "word", "count"
    )


def searched_words(requests: DataFrame) -> DataFrame:
    """Distinct lowercased (not trimmed) words of the logged word searches."""
    return (
        requests.where((F.col("kind") == "word") & F.col("word").isNotNull())
        .select(lower_text("word").alias("word"))
        .distinct()
    )


def batch_search_words(requests: DataFrame, index: DataFrame, k: int = 10) -> DataFrame:
    """Run the word search, top ``k``, for every word users searched."""
    return top_books_per_word(index, searched_words(requests), k)


def _distinct_requests(requests: DataFrame) -> DataFrame:
    # Copies of a request are identical in every column, so any copy will do.
    return requests.dropDuplicates(["request_id"])


def answer_search_requests(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Answer every logged search once, each with its own result size.

    ``k = max_rows`` (10 when NULL); ``k <= 0`` gives nothing.  Word requests get
    the word search of their lowercased word; book requests get the book search
    of their exact id, and an unknown or NULL id gives no rows.  One row per
    (request, answer row): ``(request_id, kind, rank, book_id, word, count)``.

    The ranked lists are computed once per distinct word or book, up to the
    largest ``k`` any request asked for, then joined to the requests, so a word
    asked for by a tenth of all requests is ranked once.
    """
    reqs = (
        _distinct_requests(requests)
        .select(
            "request_id",
            "kind",
            F.coalesce(F.col("max_rows"), F.lit(10)).alias("k"),
            lower_text("word").alias("qword"),
            F.col("book_id").alias("qbook"),
        )
        .where(F.col("k") > 0)
    )
    word_reqs = reqs.where((F.col("kind") == "word") & F.col("qword").isNotNull())
    book_reqs = reqs.where((F.col("kind") == "book") & F.col("qbook").isNotNull())

    # The largest result size asked for bounds every ranked list.  It is one
    # scalar, and it lets Spark cut each list per map task before the shuffle.
    kmax = reqs.agg(F.max("k")).first()[0] or 0

    word_lists = top_books_per_word(index, word_reqs.select(F.col("qword").alias("word")), kmax)
    book_lists = top_words_per_book(index, kmax, books=book_reqs.select(F.col("qbook").alias("book_id")))
    return _first_rows(word_reqs, word_lists, "qword", "word").unionByName(
        _first_rows(book_reqs, book_lists, "qbook", "book_id")
    )


def _first_rows(reqs: DataFrame, lists: DataFrame, asked: str, key: str) -> DataFrame:
    """The first ``k`` rows of its list for every request.

    Lists are cut at ranks 2, 4, 8 and so on, and a request meets only the parts that
    ``k`` reaches, so a short answer never passes over a long list.
    """
    part = lambda c: F.floor(F.log2(c)).cast("int")
    parts = reqs.select("request_id", "kind", "k", F.col(asked).alias(key), F.explode(F.sequence(F.lit(0), part("k"))).alias("part"))
    return (
        parts.join(lists.withColumn("part", part("rank")), [key, "part"])
        .where(F.col("rank") <= F.col("k"))
        .select("request_id", "kind", "rank", "book_id", "word", "count")
    )


def unanswered_search_requests(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Requests whose answer is empty, with the first reason that applies.

    Reasons, in order: ``bad_limit`` (``max_rows <= 0``), ``missing_input``
    (NULL word or book id), ``unknown_word``, ``unknown_book``.  Known words and
    books are found with semi joins against the index's distinct keys.
    """
    reqs = _distinct_requests(requests).select(
        "request_id",
        "kind",
        "max_rows",
        lower_text("word").alias("qword"),
        F.col("book_id").alias("qbook"),
    )
    known_words = index.select(F.col("word").alias("qword")).distinct()
    known_books = index.select(F.col("book_id").alias("qbook")).distinct()
    words_found = known_words.withColumn("word_found", F.lit(True))
    books_found = known_books.withColumn("book_found", F.lit(True))
    flagged = (
        reqs.join(words_found, "qword", "left")
        .join(books_found, "qbook", "left")
        .select(
            "request_id",
            "kind",
            F.when(F.col("max_rows") <= 0, "bad_limit")
            .when((F.col("kind") == "word") & F.col("qword").isNull(), "missing_input")
            .when((F.col("kind") == "book") & F.col("qbook").isNull(), "missing_input")
            .when((F.col("kind") == "word") & F.col("word_found").isNull(), "unknown_word")
            .when((F.col("kind") == "book") & F.col("book_found").isNull(), "unknown_book")
            .alias("reason"),
        )
    )
    return flagged.where(F.col("reason").isNotNull())


def book_result_exposure(requests: DataFrame, index: DataFrame) -> DataFrame:
    """How often each book appears in the answers to logged word searches.

    Answers are counted, not written out: a book at rank r of a word's list is in the
    answer of every request for that word with a result size of r or more.
    """
    size = F.coalesce(F.col("max_rows"), F.lit(10))
    asked = (
        _distinct_requests(requests)
        .where((F.col("kind") == "word") & F.col("word").isNotNull() & (size > 0))
        .groupBy(lower_text("word").alias("word"), size.alias("rank"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    kmax = asked.agg(F.max("rank")).first()[0] or 0
    lists = top_books_per_word(index, asked.select("word"), kmax).select("word", "rank", "book_id")
    reaching = Window.partitionBy("word").orderBy(F.desc("rank")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    shown = (
        lists.unionByName(asked, allowMissingColumns=True)
        .withColumn("requests", F.sum("n").over(reaching))
        .where(F.col("n").isNull() & (F.col("requests") > 0))
    )
    # A book that a list names twice counts once among the requests and words.
    per_word = shown.groupBy("word", "book_id").agg(
        F.sum("requests").alias("appearances"),
        F.sum(F.when(F.col("rank") == 1, F.col("requests")).otherwise(0)).alias("top_hits"),
        F.max("requests").alias("requests"),
    )
    return per_word.groupBy("book_id").agg(
        *[F.sum(c).alias(c) for c in ("appearances", "top_hits", "requests")], F.count(F.lit(1)).alias("words")
    )


def query_terms(spark, query: str) -> list[str]:
    """Distinct tokens of a search query, tokenized as the index is.

    The query is one short user string; tokenizing it with the same Spark
    expression as the corpus guarantees the terms match indexed words.
    """
    row = spark.range(1).select(F.array_distinct(tokens(F.lit(query))).alias("t")).first()
    return sorted(row["t"] or [])


def search_all_terms(index: DataFrame, terms: list[str], k: int = 10) -> DataFrame:
    """Books that contain every term, ranked by the terms' combined count.

    Returns ``(rank, book_id, score, min_count)``: ``score`` sums the terms'
    counts in the book and ``min_count`` is the smallest of them.
    """
    k = _check_k(k)
    if not terms:
        return index.sparkSession.createDataFrame(
            [], "rank int, book_id string, score bigint, min_count bigint"
        )
    per_book = (
        index.where(F.col("word").isin(list(terms)))
        .groupBy("book_id")
        .agg(
            F.count_distinct("word").alias("terms"),
            F.sum("count").alias("score"),
            F.min("count").alias("min_count"),
        )
        .where(F.col("terms") == len(terms))
    )
    return _rank_all(per_book, [F.desc("score"), F.asc("book_id")], k).select(
        "rank", "book_id", "score", "min_count"
    )


def _rank_all(df: DataFrame, order: list, k: int) -> DataFrame:
    # A global top-k with its rank: a row_number window without partitioning
    # under a `<= k` filter becomes a per-task limit, then a k-row final sort.
    w = Window.orderBy(*order)
    return (
        df.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .withColumn("rank", F.col("rank").cast("int"))
    )


def search_word_prefix(index: DataFrame, prefix: str, k: int = 10) -> DataFrame:
    """Books using words that start with ``prefix`` most.

    Returns ``(rank, book_id, total, words)``: the summed counts and the number
    of distinct matching words per book.  The prefix is lowercased; an empty
    prefix is an error.
    """
    k = _check_k(k)
    if prefix is None or prefix == "":
        raise ValueError("prefix must not be empty")
    per_book = (
        index.where(F.col("word").startswith(lower_text(F.lit(prefix))))
        .groupBy("book_id")
        .agg(F.sum("count").alias("total"), F.count_distinct("word").alias("words"))
    )
    return _rank_all(per_book, [F.desc("total"), F.asc("book_id")], k).select(
        "rank", "book_id", "total", "words"
    )


def _positions(lo: F.Column, hi: F.Column) -> F.Column:
    """``[lo .. hi]`` as an array, empty when ``hi < lo``."""
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def _deletion_variants(words: DataFrame, col: str, max_edits: int) -> DataFrame:
    """Each string with up to ``max_edits`` (at most 2) code points deleted, as ``variant``.

    Two strings within Levenshtein distance d share a variant made by deleting
    at most d code points from each, so joining on variants finds every
    candidate pair without comparing all pairs.  Deleted positions are
    enumerated with ``explode(sequence(...))`` and cut with ``substring``, all
    compiled by whole-stage codegen; positions ``i < j`` are enumerated once,
    so a string yields about ``n * n / 2`` variants.
    """
    if not 0 <= max_edits <= 2:
        raise ValueError("max_edits must be 0, 1 or 2")
    keep = [F.col(c) for c in words.columns]
    w = F.col(col)
    n = F.length(w)
    rest = F.lit(1 << 30)
    parts = [words.select(*keep, w.alias("variant"))]
    if max_edits >= 1:
        ones = words.select(*keep, F.explode(_positions(F.lit(1), n)).alias("_i"))
        i = F.col("_i")
        parts.append(
            ones.select(
                *keep, F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, rest)).alias("variant")
            )
        )
    if max_edits >= 2:
        twos = words.select(*keep, F.explode(_positions(F.lit(1), n)).alias("_i")).select(
            *keep, "_i", F.explode(_positions(F.col("_i") + 1, n)).alias("_j")
        )
        i, j = F.col("_i"), F.col("_j")
        parts.append(
            twos.select(
                *keep,
                F.concat(
                    F.substring(w, F.lit(1), i - 1),
                    F.substring(w, i + 1, j - i - 1),
                    F.substring(w, j + 1, rest),
                ).alias("variant"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Longest words compared by their deletion variants, whose number grows with the square of
# the length; longer ones are compared by pairs of segments, always the same few.
VARIANT_LENGTH = 7


def _near_by_segments(queries: DataFrame, words: DataFrame, max_edits: int) -> DataFrame:
    """Pairs ``(query, word)`` that share two segments of the word at nearly the same places.

    A word is cut into ``max_edits + 2`` segments.  Each edit touches one of them, if an
    insertion counts for the segment after it (at the end, for the last), so at least two
    stay as they are and no pair within that distance is missed.  Edits around the two
    shift them, by no more than ``max_edits`` in all.  Two segments are half of the word or
    more, which few other words share, and their number does not grow with its length.
    """
    parts, edits = max_edits + 2, F.lit(max_edits)
    pairs = F.inline(
        F.array(*[F.struct(F.lit(a).alias("first"), F.lit(b).alias("second")) for a, b in combinations(range(parts), 2)])
    )
    begin = lambda part: F.floor(part * F.col("length") / F.lit(parts)).cast("int")

    def segment(text: str, part: str, shift: F.Column) -> F.Column:
        start = begin(F.col(part))
        return F.substring(F.col(text), start + shift + 1, begin(F.col(part) + 1) - start)

    def both(text: str, shift: F.Column, next_shift: F.Column) -> F.Column:
        return F.concat(segment(text, "first", shift), segment(text, "second", next_shift)).alias("letters")

    key = ["length", "first", "second"]
    segments = words.select("word", F.length("word").alias("length"), pairs).select(
        "word", *key, both("word", F.lit(0), F.lit(0))
    )
    n, shift, next_shift = F.length("query"), F.col("shift"), F.col("next_shift")
    shifts = F.explode(F.sequence(-edits, edits))
    last_shift = n - F.col("length")
    asked = (
        queries.select("query", F.explode(F.sequence(n - edits, n + edits)).alias("length"))
        .where(F.col("length") > VARIANT_LENGTH)
        .select("query", "length", pairs)
        .select("*", shifts.alias("shift"))
        .where((F.col("first") > 0) | (shift == 0))
        .select("*", shifts.alias("next_shift"))
        .where((F.col("second") > F.col("first") + 1) | (next_shift == shift))
        .where((F.col("second") < parts - 1) | (next_shift == last_shift))
        .where(F.abs(shift) + F.abs(next_shift - shift) + F.abs(last_shift - next_shift) <= edits)
        .select("query", *key, both("query", shift, next_shift))
    )
    return asked.join(segments, [*key, "letters"]).select("query", "word")


def fuzzy_word_suggestions(
    requests: DataFrame, index: DataFrame, max_distance: int = 2, per_query: int = 3
) -> DataFrame:
    """Suggest indexed words for searched words the index lacks.

    Queries are the searched words, lowercased and stripped of Unicode white
    space, that are non-empty and not indexed.  Candidates are indexed words
    within Levenshtein distance ``max_distance``; only those at the smallest
    distance found are kept, ranked by the number of books using them
    (descending), then the word.  Returns ``(query, rank, suggestion, distance,
    books)``.
    """
    checkpoint_root(index.sparkSession)
    vocab = index.groupBy("word").agg(F.count_distinct("book_id").alias("books")).checkpoint()  # read five times below
    queries = (
        requests.where((F.col("kind") == "word") & F.col("word").isNotNull())
        .select(strip_white_space(lower_text("word")).alias("query"))
        .where(F.col("query") != "")
        .distinct()
        .join(vocab.select(F.col("word").alias("query")), "query", "left_anti")
    )
    # Only words whose length is within max_distance of some query length can
    # qualify; the bounds are two scalars over the (small) query table.
    bounds = queries.agg(
        F.struct(F.min(F.length("query")).alias("lo"), F.max(F.length("query")).alias("hi"))
    ).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    candidates = vocab.select("word").where(
        (F.length("word") >= lo - max_distance) & (F.length("word") <= hi + max_distance)
    )
    short = F.length("word") <= VARIANT_LENGTH
    qv = _deletion_variants(queries.where(F.length("query") <= VARIANT_LENGTH + max_distance), "query", max_distance)
    wv = _deletion_variants(candidates.where(short), "word", max_distance)
    pairs = (
        qv.join(wv, "variant")
        .where(F.abs(F.length("query") - F.length("word")) <= max_distance)
        .select("query", "word")
        .unionByName(_near_by_segments(queries, candidates.where(~short), max_distance))
        .distinct()
        .withColumn("distance", F.levenshtein("query", "word", max_distance))
        .where(F.col("distance") >= 0)
        .join(vocab, "word")
    )
    best = Window.partitionBy("query")
    ranked = pairs.withColumn("best", F.min("distance").over(best)).where(
        F.col("distance") == F.col("best")
    )
    return rank_within(ranked, "query", [F.desc("books"), F.asc("word")], per_query).select(
        "query",
        "rank",
        F.col("word").alias("suggestion"),
        F.col("distance").cast("int").alias("distance"),
        "books",
    )


def register_index(index: DataFrame, name: str = "word_counts") -> str:
    """Name ``index`` as a temporary view so it can be queried with SQL."""
    index.createOrReplaceTempView(name)
    return name


# SQL of the two searches over a named index view.  The view, the key and the
# result size are bound as parameters, never spliced into the text, so quotes
# in a word are only characters and ids are compared as strings.
WORD_SEARCH_STATEMENT = (
    "SELECT book_id, word, count FROM IDENTIFIER(:view) "
    "WHERE word = lower(:word) ORDER BY count DESC, book_id LIMIT :k"
)
BOOK_SEARCH_STATEMENT = (
    "SELECT word, count FROM IDENTIFIER(:view) "
    "WHERE book_id = :book ORDER BY count DESC, word LIMIT :k"
)


def sql_search_word(spark, view: str, word: str, k: int = 10) -> DataFrame:
    """The word search as a parameterized SQL statement over the view ``view``."""
    if word is None:
        raise ValueError("search word must not be NULL")
    return spark.sql(WORD_SEARCH_STATEMENT, args={"view": view, "word": word, "k": _check_k(k)})


def sql_search_book(spark, view: str, book_id: str, k: int = 10) -> DataFrame:
    """The book search as a parameterized SQL statement over the view ``view``."""
    k = _check_k(k)
    exists = spark.sql(
        "SELECT 1 FROM IDENTIFIER(:view) WHERE book_id = :book LIMIT 1",
        args={"view": view, "book": book_id},
    )
    if book_id is None or exists.isEmpty():
        raise UnknownBook(f"book id {book_id!r} is not indexed")
    return spark.sql(BOOK_SEARCH_STATEMENT, args={"view": view, "book": book_id, "k": k})


# The word search as a SQL table function.  Calls that come from a table meet the index
# on their words first, and only the rows found are ranked.
WORD_SEARCH_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted STRING, k INT)
RETURNS TABLE (rank INT, book_id STRING, count BIGINT)
RETURN SELECT rank, book_id, count FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, book_id) AS INT) AS rank, book_id, count
  FROM {view} WHERE word = lower({name}.wanted))
WHERE rank <= {name}.k
"""

SEARCH_CALLS_STATEMENT = """
SELECT c.word, c.max_rows, r.rank, r.book_id, r.count
FROM {calls} AS c, LATERAL word_search(c.word, c.max_rows) AS r
"""


def register_word_search(index: DataFrame, name: str = "word_search", view: str = "searched_word_counts") -> str:
    """Make the word search over ``index`` callable by ``name`` from SQL.

    ``SELECT * FROM word_search('Lantern', 10)`` gives the rows of ``search_word``, with
    their rank; a NULL word, a NULL k or one below 1 gives none.  ``LATERAL`` joins the
    function with a table of calls.  ``name`` and ``view`` are plain identifiers.
    """
    if not (name.isidentifier() and view.isidentifier()):
        raise ValueError(f"not an identifier: {name!r}, {view!r}")
    register_index(index, view)
    index.sparkSession.sql(WORD_SEARCH_FUNCTION.format(name=name, view=view))
    return name


def answer_search_calls(requests: DataFrame, index: DataFrame) -> DataFrame:
    """One SQL statement that joins every different word search with the function's answer."""
    register_word_search(index)
    calls = requests.where("kind = 'word'").select("word", "max_rows").distinct()
    return index.sparkSession.sql(SEARCH_CALLS_STATEMENT, calls=calls)
